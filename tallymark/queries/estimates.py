"""Ratio estimates based on deterministic random draws over ``events`` and ``feed_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions import geometry
from tallymark.jobs.pi import estimate_pi
from tallymark.jobs.publish import source_rate
from tallymark.operators import estimates
from tallymark.operators.bootstrap import bootstrap_ratio
from tallymark.operators.sampling import sample_at_rate
from tallymark.operators.terms import count_term_matches
from tallymark.queries import sql
from tallymark.queries.inputs import read_feed_text, with_source_columns, read_word_list
from tallymark.queries.sampling import uniform_draws
from tallymark.sources.tables import table_path

_FEED_WITH_WATCH_HITS = f"""(
    SELECT *, line_id IN (SELECT line_id FROM {sql.occurrences("feed_lines")}
                          WHERE word IN {sql.terms("watch")}) AS hit
    FROM {sql.FEED_WITH_DRAWS} WHERE line NOTNULL)"""


def pi_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pi from one deterministic Monte Carlo trial per feed line."""
    return estimate_pi(spark, table_path(data_dir, "feed_lines"), "line_id")


PI_ESTIMATE_SQL = sql.circle_ratio(sql.points(sql.DISTINCT_FEED, "line_id"))


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each event's random point lies in the unit circle."""
    inside = geometry.within_radius("x", "y")
    return uniform_draws(spark, data_dir).select("event_id", inside.alias("inside"))


WITHIN_RADIUS_SQL = f"""
SELECT event_id, x * x + y * y <= 1 AS inside FROM {sql.points("events", "event_id")}
"""


def hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four times the fraction of events whose random point lies in the unit circle."""
    points = uniform_draws(spark, data_dir)
    return estimates.hit_ratio(points, geometry.within_radius("x", "y"), scale=4.0)


HIT_RATIO_SQL = sql.circle_ratio(sql.points("events", "event_id"))


def stratified_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of lines containing a watchlist word, per language.

    Lines are sampled at their source's sample rate.
    """
    lines = with_source_columns(
        _read_non_null_lines(spark, data_dir), data_dir, "lang", "sample_rate"
    )
    sample = sample_at_rate(lines, "line_id", source_rate())
    flagged = _flag_watch_hits(sample, data_dir, "lang", "weight")
    return estimates.weighted_hit_ratio(flagged, "hit", by=["lang"])


STRATIFIED_HIT_RATIO_SQL = f"""
SELECT lang, count(*) AS sample_n, count(*) FILTER (hit) AS sample_hits,
       sum(1 / rate) AS estimated_n, coalesce(sum(1 / rate) FILTER (hit), 0) AS estimated_hits,
       estimated_hits / estimated_n AS share
FROM {_FEED_WITH_WATCH_HITS} WHERE u < rate GROUP BY lang
"""


def estimate_to_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of lines containing a watchlist word to a 2% margin of error.

    Each language uses the smallest sample that reaches that margin.
    """
    lines = with_source_columns(_read_non_null_lines(spark, data_dir), data_dir, "lang")
    hit_ratios = estimates.estimate_to_precision(
        lines,
        "line_id",
        ["lang"],
        lambda sample: _flag_watch_hits(sample, data_dir, "lang"),
    )
    return hit_ratios.withColumnRenamed("doublings", "last_round")


ESTIMATE_TO_PRECISION_SQL = f"""
WITH samples AS (
    SELECT lang, CAST(k AS INTEGER) AS last_round, count(*) AS n, count(*) FILTER (hit) AS hits,
           hits / n AS share, 1.96e0 * sqrt(share * (1 - share) / n) AS margin,
           n >= 100 AND margin <= 0.02e0 AS reached
    FROM (SELECT lang, hit, u, unnest(range(11)) AS k FROM {_FEED_WITH_WATCH_HITS})
    WHERE u < pow(2, k - 10) GROUP BY lang, k)
SELECT * FROM samples WHERE reached OR last_round = 10
QUALIFY row_number() OVER (PARTITION BY lang ORDER BY last_round) = 1
"""


def bootstrap_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop word ratio in each of 100 bootstrap resamples of the feed lines."""
    stop_words = read_word_list(spark, data_dir, "stop")
    match_counts = count_term_matches(
        read_feed_text(spark, data_dir), "line_id", "line", stop_words
    )
    return bootstrap_ratio(match_counts, "n_words", "n_listed")


def _read_non_null_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_text(spark, data_dir).filter(F.col("line").isNotNull())


def _flag_watch_hits(lines: DataFrame, data_dir: str, *keep_columns: str) -> DataFrame:
    watch_words = read_word_list(lines.sparkSession, data_dir, "watch")
    match_counts = count_term_matches(
        lines, "line_id", "line", watch_words, keep_columns
    )
    return match_counts.withColumn("hit", F.col("n_listed") > 0)
