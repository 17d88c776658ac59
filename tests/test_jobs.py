"""Batch jobs: quarantined records, crash recovery and idempotent reruns."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymark.jobs.file_changes import ChangingFileCounts
from tallymark.jobs.folder_counts import FolderCounts
from tallymark.jobs.publish import (
    publish_assignment,
    publish_merged_listings,
    publish_run_estimates,
)
from tallymark.jobs.word_index import WordIndex
from tallymark.jobs.word_totals import WordTotals
from tallymark.queries import catalog
from tallymark.queries.counting import WORD_COUNT_INCREMENTAL_SQL
from tallymark.queries.files import (
    WORD_COUNT_BY_FOLDER_SQL,
    WORD_COUNT_FILE_CHANGES_SQL,
)
from tallymark.sources.stored_table import read_stored
from tallymark.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import INF, NAN, DST_START_DAY
from tests.comparison import assert_matches_sql
from tests.helpers import draw, executed_plan, rows


def commits(folder):
    return len(list((folder / "commits").glob("*.json")))


@pytest.mark.parametrize("after", [False, True])
def test_totals_are_correct_after_crash_and_overlapping_loads(
    spark, awkward_dir, tmp_path, crash_at_commit, after
):
    lines = read_table(spark, awkward_dir, "feed_lines")
    one_day = lines.filter(F.col("received_at").cast("date") == date(2025, 3, 8))
    assert WordTotals(spark, str(tmp_path)).apply(one_day) == [date(2025, 3, 8)]
    crash_at_commit(2, after)
    with pytest.raises(ConnectionError):
        WordTotals(spark, str(tmp_path)).apply(lines, loads=4)

    totals = WordTotals(spark, str(tmp_path))
    assert totals.apply(lines)
    assert totals.apply(lines) == []
    assert_matches_sql(totals.read(), WORD_COUNT_INCREMENTAL_SQL, awkward_dir)


@pytest.mark.parametrize("first", [0, 1])
def test_handles_out_of_order_and_replayed_changes(
    spark, awkward_dir, tmp_path, crash_at_commit, first
):
    originals = read_table(spark, awkward_dir, "text_files")
    changes = read_table(spark, awkward_dir, "file_changes")
    in_first_batch = F.col("change_id") % 2 == first
    ChangingFileCounts(originals, str(tmp_path)).apply(changes.filter(in_first_batch))
    crash_at_commit(1)
    with pytest.raises(ConnectionError):
        ChangingFileCounts(originals, str(tmp_path)).apply(changes)

    counts = ChangingFileCounts(originals, str(tmp_path))
    counts.apply(changes.filter(~in_first_batch))
    counts.apply(changes)
    assert commits(tmp_path) == 3
    assert_matches_sql(counts.read(), WORD_COUNT_FILE_CHANGES_SQL, awkward_dir)


def test_unchanged_files_are_not_recounted(spark, tmp_path):
    def make_files_df(*contents):
        return spark.createDataFrame(
            list(enumerate(contents)), "file_id BIGINT, content BINARY"
        )

    ChangingFileCounts(
        make_files_df(b"old both", b"kept both"), str(tmp_path)
    ).initialise()
    counts = ChangingFileCounts(
        make_files_df(b"old both", b"never read"), str(tmp_path)
    )
    counts.apply(
        spark.createDataFrame(
            [(1, 0, DST_START_DAY, "put", b"new")], SCHEMAS["file_changes"]
        )
    )
    assert rows(counts.read()) == [("both", 1), ("kept", 1), ("new", 1)]


def test_resumed_run_skips_completed_folders(
    spark, awkward_dir, tmp_path, crash_at_commit
):
    files = read_table(spark, awkward_dir, "text_files")
    crash_at_commit(2)
    with pytest.raises(ConnectionError):
        FolderCounts(spark, str(tmp_path)).count(files, steps=3)
    counts = FolderCounts(spark, str(tmp_path))
    committed_files = set(counts.read().inputFiles())

    counts.count(files)
    assert committed_files and committed_files < set(counts.read().inputFiles())
    assert_matches_sql(counts.read(), WORD_COUNT_BY_FOLDER_SQL, awkward_dir)
    commits_before = commits(tmp_path)
    counts.count(files)
    assert commits(tmp_path) == commits_before


def test_rejects_null_folder_or_received_at(spark, tmp_path):
    files = spark.createDataFrame([(None, b"a")], "folder STRING, content BINARY")
    with pytest.raises(ValueError, match="needs a folder"):
        FolderCounts(spark, str(tmp_path)).count(files)
    lines = spark.createDataFrame([(1, 1, None, None, "a")], SCHEMAS["feed_lines"])
    with pytest.raises(ValueError, match="needs a received_at"):
        WordTotals(spark, str(tmp_path)).apply(lines)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("word_count_by_folder", "folder"),
        ("word_count_file_changes", "file_id"),
        ("word_count_incremental", "received_at"),
    ],
)
def test_range_filter_is_pushed_down_to_scan(
    spark, awkward_dir, written_plans, query, column
):
    catalog()[query](spark, awkward_dir)
    scans = [
        plan
        for plan in written_plans
        if re.search("(text_files|feed_lines).parquet", plan)
    ]
    assert f"GreaterThanOrEqual({column}," in scans[-1]


def test_unchanged_files_are_filtered_before_shuffle(
    spark, awkward_dir, nothing_fits, written_plans
):
    drift = catalog()["word_count_drift"](spark, awkward_dir)
    _, update_plan = (plan for plan in written_plans if "text_files.parquet" in plan)
    above_scan, _, scan = update_plan.partition("text_files.parquet")
    assert "GreaterThanOrEqual(file_id," in scan.splitlines()[0]
    assert "SortMergeJoin" in above_scan
    assert re.search(
        "BroadcastHashJoin .*_bits", above_scan.rpartition("Exchange hash")[2]
    )
    assert not any(re.search("SortAggregate.*content", plan) for plan in written_plans)
    assert "FullOuter" not in executed_plan(drift)


def test_journal_compaction_keeps_latest_change_per_file(spark, tmp_path):
    def make_change_df(change_id, file_id, content):
        row = (
            change_id,
            file_id,
            DST_START_DAY,
            "put" if content else "delete",
            content,
        )
        return spark.createDataFrame([row], SCHEMAS["file_changes"]).coalesce(1)

    originals = spark.createDataFrame(
        [(1, b"a"), (2, b"b")], "file_id BIGINT, content BINARY"
    )
    counts = ChangingFileCounts(originals.coalesce(1), str(tmp_path))
    counts.apply(make_change_df(1, 1, b"c").union(make_change_df(5, 2, None)))
    counts.apply(make_change_df(2, 1, b"d d"))
    counts.compact_journal()
    assert len(counts.unused_journal_folders()) == 2
    assert rows(
        counts.apply(make_change_df(3, 1, b"d e").union(make_change_df(4, 2, b"stale")))
    ) == [
        ("d", -1),
        ("e", 1),
    ]
    assert rows(counts.read()) == [("d", 1), ("e", 1)]


@pytest.mark.parametrize("later_ids", [[1, 2], [2]])
def test_rejects_late_lines_for_already_applied_day(spark, tmp_path, later_ids):
    def make_batch_df(line_ids):
        lines = [(line_id, 1, None, DST_START_DAY, "a") for line_id in line_ids]
        return spark.createDataFrame(lines, SCHEMAS["feed_lines"])

    totals = WordTotals(spark, str(tmp_path))
    totals.apply(make_batch_df([1]))
    assert totals.apply(make_batch_df([1, 1])) == []
    with pytest.raises(ValueError, match="2025-03-09 was applied with 1 lines"):
        totals.apply(make_batch_df(later_ids))
    assert rows(totals.read().select("word", "n")) == [("a", 1)]


def test_recount_replaces_one_folder_only(spark, tmp_path):
    def make_files_df(*entries):
        return spark.createDataFrame(entries, "folder STRING, content BINARY")

    counts = FolderCounts(spark, str(tmp_path))
    counts.count(make_files_df(("é", b"x"), ("É", b"y"), ("é/b", b"z")))
    unchanged_files = counts.read("É").inputFiles()
    changed_df = make_files_df(("é", b"new new"), ("É", b"not asked for"))
    counts.recount(changed_df, "é")
    counts.recount(changed_df, "é/b")
    assert rows(counts.read()) == [("É", "y", 1), ("é", "new", 2)]
    assert rows(counts.read("é")) == [("é", "new", 2)]
    assert counts.read("É").inputFiles() == unchanged_files


def test_index_lookup_prunes_to_one_bucket(spark, tmp_path):
    files = [(1, b"a b\na"), (2, b"c a"), (3, b"")]
    index = WordIndex(spark, str(tmp_path))
    index.build(
        spark.createDataFrame(files, "file_id BIGINT, content BINARY"), buckets=5
    )
    postings = WordIndex(spark, str(tmp_path)).lookup("a")
    assert rows(postings) == [("a", 1, 2, [0, 2]), ("a", 2, 1, [1])]
    assert "PartitionFilters: [isnotnull(bucket" in executed_plan(postings)
    assert rows(index.lookup("absent")) == []


def test_index_bucket_count_scales_with_input_size(spark, tmp_path):
    def build_and_count_buckets(n_files):
        content = F.format_string("word%06d", "id").cast("binary").alias("content")
        index = WordIndex(spark, str(tmp_path / str(n_files)))
        index.build(
            spark.range(n_files).select(F.col("id").alias("file_id"), content),
            None,
            1000,
        )
        assert len(index.lookup("word000007").inputFiles()) == 1
        return len(list((tmp_path / str(n_files)).glob("postings/bucket=*")))

    assert (build_and_count_buckets(50), build_and_count_buckets(950)) == (1, 10)


def test_search_ranks_by_bm25_using_only_the_index(spark, tmp_path):
    files = [(4, b"a b"), (1, b"b a"), (2, b"a a c c"), (3, b"?")]
    files = spark.createDataFrame(files, "file_id BIGINT, content BINARY")
    WordIndex(spark, str(tmp_path)).build(files)
    terms = spark.createDataFrame(
        [("b, b",), ("c a",), ("...",), ("absent",)], "term STRING"
    )
    results = rows(WordIndex(spark, str(tmp_path)).search(terms, k=2))
    expected_ranks = [("b, b", 1, 1), ("b, b", 2, 4), ("c a", 1, 2), ("c a", 2, 1)]
    assert [row[:3] for row in results] == expected_ranks
    tf_once = 2.2 / (1 + 0.975)
    tf_twice = 4.4 / (2 + 1.65)
    idf_a = math.log(8 / 7)
    idf_b = math.log(1.6)
    idf_c = math.log(8 / 3)
    expected_scores = [
        idf_b * tf_once,
        idf_b * tf_once,
        (idf_a + idf_c) * tf_twice,
        idf_a * tf_once,
    ]
    assert [row[3] for row in results] == pytest.approx(expected_scores)


def test_merged_totals_stay_exact_beyond_64_bits(spark, tmp_path):
    lines = [(1, line_number, "kelo: " + "9" * 18) for line_number in range(10)]
    lines = spark.createDataFrame(lines, SCHEMAS["archived_lines"])
    assert rows(publish_merged_listings(lines, str(tmp_path))) == [
        ("kelo", 10**19 - 10, 1)
    ]


def test_malformed_listing_lines_are_quarantined_once_with_reason(spark, tmp_path):
    # These malformed lines are synthetic.
    texts = ["a: 1", None, "a: 1\n", "a:1", "a: 1.5", "a: 2"]
    lines = [(7, line_number, text) for line_number, text in enumerate(texts)] * 2
    totals = publish_merged_listings(
        spark.createDataFrame(lines, SCHEMAS["archived_lines"]), str(tmp_path)
    )
    assert rows(totals) == [("a", 3, 1)]
    assert rows(read_stored(spark, str(tmp_path / "quarantine"))) == [
        (7, 1, None, "empty"),
        (7, 2, "a: 1\n", "line_break"),
        (7, 3, "a:1", "no_separator"),
        (7, 4, "a: 1.5", "bad_count"),
    ]


def test_invalid_points_are_quarantined_and_rerun_overwrites_output(spark, tmp_path):
    raw_points = [
        (1, -1.0, 0.0),
        (1, 1.0, 0.0),
        (1, None, NAN),
        (1, 0.0, NAN),
        (1, -INF, 0.0),
    ]
    raw_points.append((9, 0.0, 0.0))
    points = spark.createDataFrame(
        [
            (i, run_id, DST_START_DAY, x, y)
            for i, (run_id, x, y) in enumerate(raw_points)
        ]
        * 2,
        SCHEMAS["trial_points"],
    )
    runs = spark.createDataFrame(
        [(1, DST_START_DAY, None, None)], SCHEMAS["trial_runs"]
    )
    for _ in range(2):
        publish_run_estimates(points, runs, str(tmp_path))
    assert rows(read_stored(spark, str(tmp_path / "estimates"))) == [
        (1, 1, 4, 1, 4.0, 0.0)
    ]
    assert rows(
        read_stored(spark, str(tmp_path / "quarantine")).select("point_id", "reason")
    ) == [
        (1, "outside_square"),
        (2, "missing_coordinate"),
        (3, "not_finite"),
        (4, "not_finite"),
        (5, "unknown_run"),
    ]


def test_each_user_is_stored_with_one_arm(spark, tmp_path):
    events = spark.range(60).select((F.col("id") % 20).alias("user_id"))
    publish_assignment(events, F.lit(True), {"a": 1, "b": 1}, str(tmp_path))
    arms = read_stored(spark, str(tmp_path / "arms")).select("user_id", "arm")
    assert rows(arms) == [
        (user, "a" if draw("arm", user) < 0.5 else "b") for user in range(20)
    ]
