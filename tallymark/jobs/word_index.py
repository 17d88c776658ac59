"""A persisted inverted index that maps each word to the files and positions where it occurs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import decode_file
from tallymark.operators.counting import tokenize, word_positions
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import top_k_per_group
from tallymark.plans.workspace import materialize
from tallymark.sources.filesystem import Location

_SCHEMA = "word STRING, file_id BIGINT, n BIGINT, positions ARRAY<INT>, n_words INT, bucket INT"
_COLUMNS = ("word", "file_id", "n", "positions")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


class WordIndex:
    """One posting per ``word`` and ``file_id``, with its ``n`` ascending, zero-based ``positions``.

    The table is partitioned by a hash bucket of the word, and each data file covers a range of
    words. A lookup lists one partition and reads about one file; very frequent words span several.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._postings = Location(spark, f"{path}/postings")
        self._layout = Location(spark, f"{path}/layout.json")

    def build(
        self, files: DataFrame, buckets: int | None = None, bucket_bytes: int = 1 << 30
    ) -> None:
        """Index ``(file_id, content)`` at a new path, by default ``bucket_bytes`` per bucket."""
        if buckets is None:
            buckets = (
                files.agg(F.sum(F.length("content"))).first()[0] or 0
            ) // bucket_bytes + 1
        if buckets < 1:
            raise ValueError(f"need at least one bucket, got {buckets}")
        sort_cols = ["bucket", "word", "file_id"]
        postings = (
            word_positions(files, decode_file("content"), ["file_id"])
            .withColumn("bucket", _bucket(F.col("word"), buckets))
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        postings.write.partitionBy("bucket").parquet(self._postings.uri)
        is_first_word = F.col("positions")[0] == 0
        totals = (
            self._read(range(buckets))
            .agg(F.count_if(is_first_word), F.sum("n"))
            .first()
        )
        self._layout.create_json(
            {"buckets": buckets, "files": totals[0], "words": totals[1] or 0}
        )

    def read(self) -> DataFrame:
        """Return all postings in the index."""
        return self._read(range(self._layout.read_json()["buckets"])).select(*_COLUMNS)

    def lookup(self, word: str) -> DataFrame:
        """Return the postings for one word."""
        word_df = self._spark.range(0, 1, numPartitions=1).select(
            F.lit(word).alias("word")
        )
        return self._buckets_of(word_df).filter(F.col("word") == word).select(*_COLUMNS)

    def search(self, terms: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` files by BM25 score for the words of each distinct ``term``.

        The columns are ``term``, ``place``, ``file_id`` and ``score``. Scores are compared to nine
        decimal places, and ties go to the lower id. A term with no matches returns no rows.
        """
        metadata = self._layout.read_json()
        query_words = materialize(
            tokenize(terms, "term", ["term"]).drop("pos").distinct(), "searches"
        )
        postings = self._buckets_of(query_words)
        doc_freqs = (
            lookup_join(postings, query_words, "word", "semi").groupBy("word").count()
        )
        idf = F.log1p(
            (metadata["files"] - F.col("count") + 0.5) / (F.col("count") + 0.5)
        )
        doc_freqs = materialize(doc_freqs.withColumn("rarity", idf), "searched-words")
        weighted = materialize(
            lookup_join(query_words, doc_freqs, "word"), "weighted-searches"
        )

        relative_length = F.col("n_words") * (
            metadata["files"] / max(metadata["words"], 1)
        )
        length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
        word_score = (
            F.col("rarity") * (_BM25_K1 + 1) * F.col("n") / (F.col("n") + length_norm)
        )
        scores = (
            lookup_join(
                postings, weighted, "word", key_counts=doc_freqs.select("word", "count")
            )
            .groupBy("term", "file_id")
            .agg(F.sum(word_score).alias("score"))
        )
        top_files = top_k_per_group(
            scores, ["term"], [F.round("score", 9).desc(), "file_id"], k
        )
        return top_files.select("term", "place", "file_id", "score")

    def _buckets_of(self, words: DataFrame) -> DataFrame:
        bucket = _bucket(F.col("word"), self._layout.read_json()["buckets"])
        buckets = [
            bucket_id for (bucket_id,) in words.select(bucket).distinct().collect()
        ]
        return self._read(buckets).filter(F.col("bucket").isin(buckets))

    def _read(self, buckets: Iterable[int]) -> DataFrame:
        partitions = (self._postings / f"bucket={bucket_id}" for bucket_id in buckets)
        paths = [partition.uri for partition in partitions if partition.exists()]
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self._postings.uri)
        return reader.parquet(*paths)


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(buckets))
