"""Incrementally maintain word counts as files are added, updated and deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import decode_file
from tallymark.operators.counting import tokenize, word_count
from tallymark.plans.joins import lookup_join, prefilter_by_keys
from tallymark.plans.workspace import Scratch, materialize
from tallymark.sources.filesystem import Location, ManagedFolder
from tallymark.sources.stored_table import KeyedTable
from tallymark.sources.tables import read_folders

_JOURNAL_SCHEMA = "file_id BIGINT, version STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>, content BINARY"
_MAX_JOURNAL_ENTRIES = 32


class ChangingFileCounts:
    """A stored ``(word, n)`` table based on ``snapshot``, a static ``(file_id, content)`` table.

    Applied changes are recorded in a journal, which provides each file's previous content and is
    used to detect duplicate or stale changes. A journal entry is valid only once a commit of the
    counts references it, which keeps the journal and the counts consistent.
    """

    def __init__(self, snapshot: DataFrame, path: str) -> None:
        self._spark = snapshot.sparkSession
        self._originals = snapshot.select("file_id", "content")
        self._counts = KeyedTable(
            self._spark,
            path,
            "word STRING, n BIGINT",
            merge={"n": "sum(n)"},
            keep="n != 0",
        )
        self._journal = Location(self._spark, f"{path}/journal")

    def read(self) -> DataFrame:
        """Return the current word counts."""
        return self._counts.read()

    def initialise(self) -> None:
        """Compute the initial counts from the snapshot, unless already initialised."""
        if "journal" not in self._counts.progress:
            self._counts.replace(
                word_count(self._originals, decode_file("content")), journal=[]
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply each file's latest 'put' or 'delete', by ``changed_at`` and then ``change_id``.

        Returns the non-zero count deltas as ``(word, n)``. Only the old and new content of the
        changed files is shuffled and tokenized.
        """
        self.initialise()
        if len(self._entries) >= _MAX_JOURNAL_ENTRIES:
            self.compact_journal()
        history = self._read_journal(self._entries)
        with Scratch(self._spark) as scratch:
            changed_files = scratch.store(
                _find_newer_versions(_to_journal_entries(changes), history)
            )
            if changed_files.isEmpty():
                return self.read().limit(0)
            entry = ManagedFolder(self._journal)
            _fetch_versions(
                _to_journal_entries(changes), changed_files, "version"
            ).distinct().write.parquet(entry.uri)
            prior_versions = self._originals.unionByName(
                history, allowMissingColumns=True
            )
            removed = _fetch_versions(
                prior_versions, changed_files, "known", unique_keys=True
            ).withColumn("n", F.lit(-1))
            added = self._read_journal([entry.name]).withColumn("n", F.lit(1))
            signed_tokens = tokenize(
                added.union(removed), decode_file("content"), ["n"]
            )
            deltas = (
                signed_tokens.groupBy("word")
                .agg(F.sum("n").alias("n"))
                .filter("n != 0")
            )
            deltas = materialize(deltas, "corrections")
        self._counts.upsert(deltas, journal=[*self._entries, entry.name])
        return deltas

    def compact_journal(self) -> None:
        """Compact the journal to each file's latest change. Also run periodically by ``apply``."""
        if len(self._entries) > 1:
            history = self._read_journal(self._entries)
            entry = ManagedFolder(self._journal)
            with Scratch(self._spark) as scratch:
                latest = scratch.store(_get_latest_versions(history, "known"))
                _fetch_versions(
                    history, latest, "known", unique_keys=True
                ).write.parquet(entry.uri)
            self._counts.record(journal=[entry.name])

    def unused_journal_folders(self) -> list[str]:
        """List folders orphaned by compaction or failed runs; safe to delete while no job runs."""
        unused = set(self._journal.names()) - set(self._entries)
        return [f"{self._journal.uri}/{name}" for name in sorted(unused)]

    @property
    def _entries(self) -> list[str]:
        return self._counts.progress.get("journal", [])

    def _read_journal(self, entries: list[str]) -> DataFrame:
        paths = [f"{self._journal.uri}/{entry}" for entry in entries]
        return read_folders(self._spark, paths, _JOURNAL_SCHEMA)


def _to_journal_entries(changes: DataFrame) -> DataFrame:
    """Convert changes to the journal schema, representing deletes as null content."""
    return changes.filter(F.col("change_type").isin("put", "delete")).select(
        "file_id",
        F.struct("changed_at", "change_id").alias("version"),
        F.when(F.col("change_type") == "put", F.col("content")).alias("content"),
    )


def _find_newer_versions(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return each file's latest ``version`` if newer than ``known``, without reading content."""
    latest = _get_latest_versions(changes, "version")
    joined = latest.join(_get_latest_versions(history, "known"), "file_id", "left")
    return joined.filter(F.col("known").isNull() | (F.col("version") > F.col("known")))


def _get_latest_versions(versions: DataFrame, output_col: str) -> DataFrame:
    return versions.groupBy("file_id").agg(F.max("version").alias(output_col))


def _fetch_versions(
    versions: DataFrame, files: DataFrame, version_col: str, unique_keys: bool = False
) -> DataFrame:
    """Return the rows of ``versions`` referenced by the materialized ``files`` table.

    A null version refers to the initial snapshot. The scan is pruned to the requested id range,
    and a Bloom filter drops other files before the join to avoid shuffling them, regardless of
    the number of ids.
    """
    n_files, min_id, max_id = files.agg(
        F.count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    target_versions = files.select("file_id", F.col(version_col).alias("wanted"))
    in_range = versions.filter(F.col("file_id").between(min_id, max_id))
    candidates = prefilter_by_keys(in_range, target_versions, "file_id", n_files)
    matched = lookup_join(
        candidates, target_versions, "file_id", unique_keys=unique_keys
    )
    return matched.filter("version <=> wanted").select("file_id", "version", "content")
