"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import read_word_list
from tallymark.sources.tables import read_table, stream_table
from tallymark.sources.text_files import stream_lines, unpack_files
from tallymark.streaming.estimates import RunningEstimates, RunningSample
from tallymark.streaming.word_counts import (
    HourlyWordCounts,
    RunningWordCounts,
    WatchAlerts,
)


def stream_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts over files unpacked into a watched folder in two batches.

    The job stops after the first batch and resumes from its checkpoint for the second.
    """
    files = read_table(spark, data_dir, "text_files", spread=True)
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).fillna(0).first()
    in_first_batch = F.col("file_id") <= (min_id + max_id) // 2
    folder = new_work_folder(spark, "watched-folder")
    for batch_filter in (in_first_batch, ~in_first_batch):
        unpack_files(files.filter(batch_filter), f"{folder}/incoming")
        job = RunningWordCounts(spark, f"{folder}/counts")
        counts = job.catch_up(stream_lines(spark, f"{folder}/incoming"))
    return counts


STREAM_WORD_COUNT_FILES_SQL = f"SELECT word, n FROM {sql.FILE_COUNTS}"


def stream_hourly_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time hour, dropping duplicate, late and null-timestamp lines."""
    job = HourlyWordCounts(spark, new_work_folder(spark, "hourly-counts"))
    return job.catch_up(stream_table(spark, data_dir, "feed_lines"))


STREAM_HOURLY_WORD_COUNT_SQL = f"""
SELECT date_trunc('hour', written_at) AS window_start, word, count(*) AS n
FROM {sql.occurrences(sql.DISTINCT_FEED)}
WHERE received_at <= written_at + INTERVAL 2 HOUR GROUP BY ALL
"""


def stream_watch_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each one-hour sliding window where a watchlist word occurs at least three times."""
    job = WatchAlerts(
        read_word_list(spark, data_dir, "watch"), new_work_folder(spark, "watch-alerts")
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_lines"))


STREAM_WATCH_WORD_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, written_at) - to_minutes(back) AS window_start,
       word AS term, count(*) AS n, count(DISTINCT line_id) AS n_lines
FROM (SELECT line_id, written_at, word, unnest([0, 15, 30, 45]) AS back
      FROM {sql.occurrences(sql.DISTINCT_FEED)}
      WHERE written_at NOTNULL AND word IN {sql.terms("watch")})
GROUP BY ALL HAVING n >= 3
"""


def stream_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each run's area estimate from the stream of points."""
    runs = read_table(spark, data_dir, "trial_runs")
    job = RunningEstimates(runs, new_work_folder(spark, "running-estimates"))
    return job.catch_up(stream_table(spark, data_dir, "trial_points")).drop(
        "half_width"
    )


STREAM_HIT_RATIO_SQL = f"""
SELECT run_id, count(*) AS n, count(*) FILTER (hit) AS hits, 4 * h * h * hits / n AS estimate,
       max(drawn_at) AS last_drawn_at
FROM {sql.VALIDATED_POINTS} WHERE valid GROUP BY run_id, h
"""


def stream_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a uniform sample of 500 lines over the entire feed stream."""
    job = RunningSample(spark, new_work_folder(spark, "running-sample"))
    return job.catch_up(stream_table(spark, data_dir, "feed_lines"))


STREAM_SAMPLE_SQL = f"""
SELECT line_id, source_id, line, u FROM {sql.FEED_WITH_DRAWS} ORDER BY u, line_id LIMIT 500
"""
