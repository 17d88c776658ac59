"""Tests that streaming results match batch results despite batching, duplicates and crashes."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymark.operators.sampling import fixed_size_sample
from tallymark.queries import streams
from tallymark.queries.inputs import read_word_list
from tallymark.sources.stored_table import StoredTable
from tallymark.sources.tables import read_table, stream_table, table_path
from tallymark.sources.text_files import stream_lines
from tallymark.streaming.estimates import RunningEstimates, RunningSample
from tallymark.streaming.word_counts import (
    HourlyWordCounts,
    RunningWordCounts,
    WatchAlerts,
)
from tests.awkward_tables import DST_START_DAY, make_edge_case_tables, write_table
from tests.comparison import assert_matches_sql
from tests.helpers import draw, rows


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a file to a table and streams the table one file per batch."""

    def add_file(table_name, new_rows):
        folder = Path(table_path(str(tmp_path), table_name))
        folder.mkdir(exist_ok=True)
        write_table(
            folder / f"{len(list(folder.iterdir()))}.parquet", table_name, new_rows
        )
        return stream_table(spark, str(tmp_path), table_name, batch_bytes=1)

    return add_file


@pytest.fixture
def rough_ride(land, crash_at_commit):
    """Return a function that streams a table in three out-of-order, overlapping batches.

    The job crashes and restarts after each of the first two batches is added.
    """

    def run_with_crashes(table_name, job_factory):
        records = make_edge_case_tables()[table_name]
        random.Random(1).shuffle(records)
        for batch, commit, crash_after in [
            (records[::3], 1, True),
            (records[::2], 1, False),
        ]:
            stream = land(table_name, batch)
            crash_at_commit(commit, crash_after)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job_factory().catch_up(stream)
        final_batch = [
            row for i, row in enumerate(records) if i % 5 == 0 or (i % 2 and i % 3)
        ]
        return job_factory().catch_up(land(table_name, final_batch))

    return run_with_crashes


def test_hourly_counts_match_batch_and_quarantine_bad_rows(
    spark, awkward_dir, store, rough_ride
):
    assert rows(HourlyWordCounts(spark, store).quarantined()) == []
    counts = rough_ride("feed_lines", lambda: HourlyWordCounts(spark, store))
    assert_matches_sql(counts, streams.STREAM_HOURLY_WORD_COUNT_SQL, awkward_dir)

    expected = {
        (line_id, "undated" if written_at is None else "late")
        for line_id, _, written_at, received_at, _ in make_edge_case_tables()[
            "feed_lines"
        ]
        if written_at is None or received_at - written_at > timedelta(hours=2)
    }
    quarantined_df = HourlyWordCounts(spark, store).quarantined()
    assert rows(quarantined_df.select("line_id", "reason")) == sorted(expected)


def test_alerts_match_batch(spark, awkward_dir, store, rough_ride):
    watch_words = read_word_list(spark, awkward_dir, "watch")
    alerts = rough_ride("feed_lines", lambda: WatchAlerts(watch_words, store))
    assert_matches_sql(alerts, streams.STREAM_WATCH_WORD_WINDOWS_SQL, awkward_dir)


def test_estimates_match_batch(spark, awkward_dir, store, rough_ride):
    runs = read_table(spark, awkward_dir, "trial_runs")
    estimates = rough_ride("trial_points", lambda: RunningEstimates(runs, store))
    assert_matches_sql(
        estimates.drop("half_width"), streams.STREAM_HIT_RATIO_SQL, awkward_dir
    )


def test_sample_matches_batch(spark, awkward_dir, store, rough_ride):
    sample = rough_ride("feed_lines", lambda: RunningSample(spark, store))
    assert_matches_sql(sample, streams.STREAM_SAMPLE_SQL, awkward_dir)


def test_sample_is_updated_after_every_batch(spark, store, land):
    job = RunningSample(spark, store, size=5)
    for end in (3, 40, 80):
        stream = land(
            "feed_lines", [(i, None, None, DST_START_DAY, None) for i in range(end)]
        )
        expected_ids = sorted(range(end), key=lambda key: draw("sample", key))[:5]
        assert [line_id for line_id, *_ in rows(job.catch_up(stream))] == sorted(
            expected_ids
        )


def test_full_sample_prefilters_candidates_by_threshold(
    spark, store, land, monkeypatch
):
    candidate_ids = []

    def sample_spy(candidates, *args):
        candidate_ids.append({row.line_id for row in candidates.collect()})
        return fixed_size_sample(candidates, *args)

    monkeypatch.setattr("tallymark.streaming.estimates.fixed_size_sample", sample_spy)
    job = RunningSample(spark, store, size=5)
    for keys in (range(200), range(200, 400)):
        job.catch_up(
            land("feed_lines", [(key, None, None, DST_START_DAY, None) for key in keys])
        )
    threshold = sorted(draw("sample", key) for key in range(200))[4]
    assert candidate_ids[1] == {
        key for key in range(400) if draw("sample", key) <= threshold
    }


def test_late_lines_trigger_and_update_an_alert(spark, awkward_dir, store, land):
    job = WatchAlerts(
        read_word_list(spark, awkward_dir, "watch"), store, slide="60 minutes"
    )
    next_year = DST_START_DAY + timedelta(days=365)
    batches = [
        (
            [
                (1, 1, DST_START_DAY, DST_START_DAY, "ki ki"),
                (2, 1, next_year, next_year, "ki"),
            ],
            [],
        ),
        ([(3, 1, DST_START_DAY, next_year, "ki")], [(DST_START_DAY, "ki", 3, 2)]),
        ([(4, 1, DST_START_DAY, next_year, "ki")], [(DST_START_DAY, "ki", 4, 3)]),
    ]
    for lines, expected_alerts in batches:
        assert rows(job.catch_up(land("feed_lines", lines))) == expected_alerts


def test_estimates_stream_handles_empty_runs_table(spark, empty_dir, store, land):
    job = RunningEstimates(read_table(spark, empty_dir, "trial_runs"), store)
    for point_id in (1, 2):
        assert (
            rows(
                job.catch_up(
                    land("trial_points", [(point_id, 1, DST_START_DAY, 0.0, 0.0)])
                )
            )
            == []
        )


def test_rejects_table_with_missing_checkpoint(spark, store, land):
    job = RunningSample(spark, store)
    StoredTable(spark, store, job.read().schema).replace(job.read(), batch_id=5)
    with pytest.raises(StreamingQueryException, match="restored together"):
        job.catch_up(land("feed_lines", [(1, None, None, DST_START_DAY, None)]))


def test_counts_old_and_new_files_exactly_once_after_crash(
    spark, tmp_path, store, crash_at_commit
):
    input_dir = tmp_path / "incoming"
    (input_dir / "deeper").mkdir(parents=True)
    stream = stream_lines(spark, str(input_dir))
    original_conf = spark.conf.getAll

    (input_dir / "1.txt").write_text("a b\na")
    crash_at_commit(1, after=True)
    with pytest.raises(StreamingQueryException):
        RunningWordCounts(spark, store).catch_up(stream)

    job = RunningWordCounts(spark, store)
    query = job.follow(stream, "100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.read()) == [("a", 2), ("b", 1)]
        (tmp_path / "copy.txt").write_text("a b\na")
        os.utime(tmp_path / "copy.txt", (0, 0))
        (input_dir / "deeper" / "1.txt").hardlink_to(tmp_path / "copy.txt")
        # Wait twice: the first call may return after a poll that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read()) == [("a", 4), ("b", 2)]
    assert spark.conf.getAll == original_conf
