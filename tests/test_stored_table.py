"""Tests for commit-based stored tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymark.sources import stored_table
from tallymark.sources.stored_table import (
    RETENTION_SECONDS,
    KeyedTable,
    PartitionedTable,
    StoredTable,
    overwrite_table,
    read_stored,
    find_unreferenced_folders,
)
from tests.helpers import rows, settings

SCHEMA = "word STRING, n BIGINT"


def make_single_row_df(spark, word, n):
    return spark.range(1, numPartitions=1).select(
        F.lit(word).alias("word"), F.lit(n).alias("n")
    )


def input_folders(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_new_table_is_empty_and_cannot_be_opened_by_path_alone(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert (rows(table.read()), table.progress) == ([], {})
    with pytest.raises(FileNotFoundError):
        read_stored(spark, str(tmp_path))


def test_overwrite_replaces_rows_and_keeps_old_snapshot_readable(spark, tmp_path):
    snapshot_df = overwrite_table(make_single_row_df(spark, "a", 1), str(tmp_path))
    overwrite_table(make_single_row_df(spark, "b", 2), str(tmp_path))
    assert rows(read_stored(spark, str(tmp_path))) == [("b", 2)]
    assert rows(snapshot_df) == [("a", 1)]
    (unreferenced_folder,) = find_unreferenced_folders(spark, str(tmp_path))
    assert rows(spark.read.parquet(unreferenced_folder)) == [("a", 1)]


def test_rows_and_progress_are_committed_atomically(spark, tmp_path, crash_at_commit):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_single_row_df(spark, "a", 1), step=1)
    crash_at_commit(1)
    with pytest.raises(ConnectionError):
        table.replace(make_single_row_df(spark, "b", 2), step=2)
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    assert (rows(reopened.read()), reopened.progress) == ([("a", 1)], {"step": 1})


def test_concurrent_writer_cannot_overwrite_a_commit(spark, tmp_path, monkeypatch):
    slow_writer = StoredTable(spark, str(tmp_path), SCHEMA)
    original_write = slow_writer._write

    def write_after_concurrent_commit(df):
        overwrite_table(make_single_row_df(spark, "fast", 1), str(tmp_path))
        return original_write(df)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.replace(make_single_row_df(spark, "slow", 1))
    assert rows(slow_writer.read()) == [("fast", 1)]


def test_upsert_inserts_updates_deletes_and_compacts_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, {"n": "sum(n)"}, keep="n != 0")
    expected = {}
    updates = [("a", 1), ("b", 2), ("a", -1), ("b", 3), ("a", 4), ("c", 5), ("b", -5)]
    for upsert_count, (word, n) in enumerate(updates, start=1):
        table.upsert(make_single_row_df(spark, word, n))
        expected[word] = expected.get(word, 0) + n
        assert dict(rows(table.read())) == {
            word: n for word, n in expected.items() if n
        }
        assert len(input_folders(table.read())) == upsert_count.bit_count()
    assert rows(read_stored(spark, str(tmp_path))) == [("a", 4), ("c", 5)]


def test_partitions_are_replaced_and_read_separately(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace_partitions(
        make_single_row_df(spark, "a", 1).union(make_single_row_df(spark, "b", 2)),
        F.col("word"),
    )
    original_files = table.read_partition("a").inputFiles()
    table.replace_partitions(make_single_row_df(spark, "b", 3), F.col("word"))
    assert rows(read_stored(spark, str(tmp_path))) == [("a", 1), ("b", 3)]
    assert table.read_partition("a").inputFiles() == original_files
    assert rows(table.read_partition("c")) == []


def test_cleanup_removes_only_expired_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    clock = SimpleNamespace(monotonic=lambda: 0)
    monkeypatch.setattr(stored_table, "time", clock)
    previous_run_df = overwrite_table(
        make_single_row_df(spark, "earlier", 0), str(tmp_path)
    )
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    with settings(spark, {RETENTION_SECONDS: 60}):
        table.replace(make_single_row_df(spark, "a", 0))
        snapshot_df = table.read()
        for n in range(12):
            table.replace(make_single_row_df(spark, "a", n))
        assert rows(snapshot_df) == [("a", 0)]
        clock.monotonic = lambda: 60
        table.replace(make_single_row_df(spark, "a", 99))
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert rows(previous_run_df) == [("earlier", 0)]
    assert rows(table.read()) == [("a", 99)]
