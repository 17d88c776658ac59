"""Resumable job that counts words per folder in a file tree."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import decode_file, words
from tallymark.plans.joins import lookup_join
from tallymark.sources.stored_table import PartitionedTable


class FolderCounts:
    """A stored table of ``(folder, word, n)`` with one partition per folder.

    The partition key is a hash of the folder name, so names that differ only in case or contain
    slashes or other special characters do not collide on any file system. A folder without words
    is marked as processed by a sentinel row with a null word, which is filtered out on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = PartitionedTable(
            spark,
            path,
            "folder STRING, word STRING, n BIGINT",
            visible="word IS NOT NULL",
        )

    def read(self, folder: str | None = None) -> DataFrame:
        """Read the counts for all folders, or scan only the given folder's partition."""
        if folder is None:
            return self._table.read()
        return self._table.read_partition(hashlib.sha256(folder.encode()).hexdigest())

    def count(self, files: DataFrame, steps: int = 2) -> None:
        """Count words in the unprocessed folders of a ``(folder, content)`` table.

        Folders are split into ``steps`` name ranges, each committed separately, so an interruption
        loses only the current step. If ``files`` is laid out by folder, each step reads only its
        own range.
        """
        if steps < 1:
            raise ValueError(f"need at least one step, got {steps}")
        pending = self._not_stored(files.select("folder", "content"))
        for first, last in _folder_ranges(pending, steps):
            self._store(pending.filter(F.col("folder").between(first, last)))

    def recount(self, files: DataFrame, folder: str) -> None:
        """Recompute and overwrite only this folder's partition, even if it no longer has files."""
        folder_files = files.filter(F.col("folder") == folder).select(
            "folder", "content"
        )
        sentinel = self._spark.range(0, 1, numPartitions=1).select(
            F.lit(folder).alias("folder")
        )
        self._store(folder_files.unionByName(sentinel, allowMissingColumns=True))

    def _store(self, files: DataFrame) -> None:
        tokens = files.select(
            "folder", F.explode_outer(words(decode_file("content"))).alias("word")
        )
        counts = tokens.groupBy("folder", "word").agg(F.count("word").alias("n"))
        self._table.replace_partitions(counts, _folder_digest())

    def _not_stored(self, files: DataFrame) -> DataFrame:
        stored_digests = [(digest,) for digest in self._table.partitions]
        if not stored_digests:
            return files
        processed = self._spark.createDataFrame(stored_digests, "digest STRING")
        return lookup_join(
            files.withColumn("digest", _folder_digest()), processed, "digest", "anti"
        )


def _folder_digest() -> Column:
    return F.sha2("folder", 256)


def _folder_ranges(files: DataFrame, max_ranges: int) -> list[tuple[str, str]]:
    """Return up to ``max_ranges`` disjoint, inclusive name ranges covering all folders."""
    folders = files.select("folder").distinct().repartitionByRange(max_ranges, "folder")
    ranges = (
        folders.groupBy(F.spark_partition_id())
        .agg(F.min("folder"), F.max("folder"), F.bool_or(F.isnull("folder")))
        .collect()
    )
    if any(has_null for *_, has_null in ranges):
        raise ValueError("every file needs a folder")
    return sorted((first, last) for _, first, last, _ in ranges)
