"""Joins, rankings and the checkpoint directory: correctness and handling of skewed keys."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymark.plans.joins import (
    BROADCAST_ROWS,
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
)
from tallymark.plans.ranking import running_totals, top_k, top_k_per_group
from tallymark.plans.workspace import Scratch, materialize, get_checkpoint_dir
from tallymark.sources.filesystem import Location
from tallymark.sources.tables import read_table, stream_table, table_path
from tests.helpers import executed_plan, rows, settings


@pytest.fixture
def many_tasks(spark):
    """Disable AQE so that coalescing small shuffle partitions does not hide skew."""
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    digit = F.col("id") % 10
    key = F.when(digit < 5, 0).when(digit > 5, F.col("id") % 200)
    return spark.range(4000, numPartitions=16).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 100, numPartitions=1).select(
        F.col("id").alias("key"), F.hex("id")
    )


def largest_partition_share(df):
    partition_ids = [
        pid for *_, pid in df.select("*", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_small_lookup_is_broadcast(skewed, lookup):
    plan = executed_plan(lookup_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_matches_plain_join(skewed, lookup, nothing_fits, how):
    assert rows(lookup_join(skewed, lookup, "key", how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_large_lookup_join_salts_duplicate_rows(
    skewed, lookup, nothing_fits, many_tasks
):
    duplicates_df = skewed.select("key")
    assert largest_partition_share(duplicates_df.join(lookup, "key", "left")) >= 0.5
    assert (
        largest_partition_share(lookup_join(duplicates_df, lookup, "key", "left")) < 0.2
    )


@pytest.mark.parametrize("wrap", ["{}", "array(struct({}))", "map(1, {})"])
def test_large_highly_compressed_lookup_is_not_broadcast(spark, skewed, wrap):
    value = F.expr(wrap.format("repeat('x', 50000)")).alias("value")
    large_df = materialize(
        spark.range(20_000).select(F.col("id").alias("key"), value), "bulky"
    )
    sizes = (
        Location.from_uri(spark, uri).file_sizes() for uri in large_df.inputFiles()
    )
    assert sum(map(sum, sizes)) < 1 << 20
    plan = (
        lookup_join(skewed, large_df, "key", unique_keys=True)
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert "Broadcast" not in plan.toString()


def test_lookup_over_row_limit_is_not_broadcast(spark, lookup):
    materialized_df = materialize(lookup, "numbers")
    with settings(spark, {BROADCAST_ROWS: 99}):
        assert not fits_broadcast(materialized_df)
        assert fits_broadcast(materialized_df.filter("key > 0"))


def test_unique_keys_are_not_salted(spark, lookup, nothing_fits):
    joined = lookup_join(
        spark.range(99, 101).toDF("key"), lookup, "key", "left", unique_keys=True
    )
    assert rows(joined) == [(99, "63"), (100, None)]
    assert "_shard" not in executed_plan(joined)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 50), "id", 2000
    )
    assert filtered_df.filter("id % 50 = 0").count() == 2000
    assert filtered_df.count() < 3000


def test_rejects_join_type_that_would_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="join type"):
        lookup_join(skewed, lookup, "key", "full")


def test_top_k_avoids_full_sort(skewed):
    top_df = top_k(skewed.select("id"), [F.desc("id")], 2)
    assert rows(top_df) == [(3998, 2), (3999, 1)]
    assert "TakeOrderedAndProject" in executed_plan(top_df)
    with pytest.raises(ValueError, match="at least 1"):
        top_k(skewed, ["id"], 0)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(skewed, k):
    groups = {}
    for key, row_id in rows(skewed):
        groups.setdefault(key, []).append(row_id)
    expected = [
        (key, n, i + 1) for key, ids in groups.items() for i, n in enumerate(ids[:k])
    ]
    assert rows(top_k_per_group(skewed, ["key"], ["id"], k)) == expected


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_running_totals_across_many_partitions(spark, many_tasks):
    rng = random.Random(5)
    data = [
        (rng.choice([None, 1, 1, 1, i % 40]), i, rng.randrange(9)) for i in range(2000)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "key INT, at INT, value INT"
    )
    expected = set()
    for key in {row[0] for row in data}:
        group = [row for row in reversed(data) if row[0] == key]
        sums = list(accumulate(value for *_, value in group))
        expected |= {
            (*row, i + 1, len(group), sums[i], sums[-1]) for i, row in enumerate(group)
        }

    result = running_totals(df, [F.desc("at")], {"so_far": "value"}, ["key"])
    assert result.columns[3:] == ["place", "group_size", "so_far", "so_far_total"]
    assert set(rows(result)) == expected
    assert largest_partition_share(result) < 0.25


def test_only_tables_with_too_few_files_are_repartitioned(spark, data_dir, tmp_path):
    documents = read_table(spark, data_dir, "documents", spread=True)
    cores = spark.sparkContext.defaultParallelism
    assert ("Exchange" in executed_plan(documents)) == (cores > 1)
    documents.repartition(cores).write.parquet(table_path(str(tmp_path), "documents"))
    multi_file_df = read_table(spark, str(tmp_path), "documents", spread=True)
    assert "Exchange" not in executed_plan(multi_file_df)


def test_materialize_writes_to_checkpoint_dir(spark, lookup):
    materialized_df = materialize(lookup, "numbers")
    assert rows(materialized_df) == rows(lookup)
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_removes_its_own_tables_only(spark, lookup):
    def exists(path):
        return Location.from_uri(spark, path).exists()

    materialized_df = materialize(lookup, "numbers")
    with Scratch(spark) as scratch:
        released_df = scratch.store(lookup)
        retained_df = scratch.store(lookup)
        paths = [
            table.inputFiles()[0]
            for table in (materialized_df, released_df, retained_df)
        ]
        scratch.release(materialized_df, released_df)
        assert list(map(exists, paths)) == [True, False, True]
    assert list(map(exists, paths)) == [True, False, False]


def test_missing_column_raises_unless_it_is_a_partition_column(spark, tmp_path):
    entries = spark.createDataFrame([("stop", "a")], "list_name STRING, term STRING")
    entries.write.partitionBy("list_name").parquet(
        table_path(str(tmp_path), "word_lists")
    )
    entries.write.parquet(table_path(str(tmp_path), "documents"))
    assert read_table(spark, str(tmp_path), "word_lists").first().list_name == "stop"
    for read in (read_table, stream_table):
        with pytest.raises(
            ValueError, match="has no column doc_id, lang, source, text"
        ):
            read(spark, str(tmp_path), "documents")


def test_cluster_requires_configured_checkpoint_dir():
    def make_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_dir(make_session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"}))
        == "hdfs:///a"
    )
    assert get_checkpoint_dir(make_session("local[2]", {}))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(make_session(master, {}))
