"""Deterministic random draws and samples from ``events`` and ``feed_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import words
from tallymark.jobs.publish import publish_assignment, publish_line_sample
from tallymark.operators import randomization, sampling
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import count_feed_words, read_feed_text
from tallymark.sources.tables import read_table


def uniform_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform point in [-1, 1) x [-1, 1) for each event."""
    events = read_table(spark, data_dir, "events").select("event_id")
    return sampling.uniform_draws(events, "event_id")


UNIFORM_DRAWS_SQL = f"SELECT event_id, x, y FROM {sql.points('events', 'event_id')}"


def random_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign users to two A/B test arms and compare the fraction of purchase events."""
    return publish_assignment(
        read_table(spark, data_dir, "events"),
        F.col("event_type") == "purchase",
        {"a": 0.5, "b": 0.5},
        new_work_folder(spark, "assignment"),
    )


RANDOM_ASSIGNMENT_SQL = f"""
SELECT CASE WHEN user_id ISNULL THEN 'unassigned'
            WHEN {sql.unit_draw("arm", "user_id")} < 0.5 THEN 'a' ELSE 'b' END AS arm,
       count(DISTINCT user_id) AS users, count(event_type) AS n,
       count(*) FILTER (event_type = 'purchase') AS hits, hits / nullif(n, 0) AS share
FROM events GROUP BY arm
"""


def randomization_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the difference between the two arms per event type, using 1,000 random assignments."""
    events = read_table(spark, data_dir, "events")
    return randomization.randomization_test(
        events, "user_id", "event_type", assignments=1000
    )


RANDOMIZATION_TEST_SQL = """
WITH counts AS (
        SELECT user_id, event_type, count(*) AS n FROM events
        WHERE user_id NOTNULL AND event_type NOTNULL GROUP BY ALL),
     arms AS (
        SELECT seed, event_type, sum(n) AS n,
               sum(CASE WHEN md5(seed || ':arm:' || user_id) < '8' THEN n ELSE 0 END) AS a
        FROM counts, range(42, 1042) AS seeds(seed) GROUP BY ALL),
     shares AS (
        SELECT seed, event_type, a / nullif(sum(a) OVER (PARTITION BY seed), 0) AS share_a,
               (n - a) / nullif(sum(n - a) OVER (PARTITION BY seed), 0) AS share_b,
               coalesce(abs(share_a - share_b), 0) AS gap
        FROM arms)
SELECT event_type, actual.share_a, actual.share_b,
       count(*) FILTER (other.gap >= actual.gap) AS as_large, as_large / 1000 AS p_value
FROM shares AS actual JOIN shares AS other USING (event_type) WHERE actual.seed = 42
GROUP BY event_type, actual.share_a, actual.share_b
"""


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bernoulli sample of the feed at per-source rates, with sampling weights."""
    return publish_line_sample(
        read_table(spark, data_dir, "feed_lines"),
        read_table(spark, data_dir, "text_sources"),
        new_work_folder(spark, "line-sample"),
    )


BERNOULLI_SAMPLE_SQL = f"""
SELECT line_id, source_id, line, 1 / rate AS weight FROM {sql.FEED_WITH_DRAWS} WHERE u < rate
"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 lines per source, regardless of source size."""
    lines = read_table(spark, data_dir, "feed_lines").select(
        "line_id", "source_id", "line"
    )
    return sampling.stratified_sample(lines, "line_id", ["source_id"], 20)


STRATIFIED_SAMPLE_SQL = f"""
SELECT line_id, source_id, line,
       CAST(row_number() OVER (stratum ORDER BY u, line_id) AS INTEGER) AS place,
       count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM {sql.FEED_WITH_DRAWS} WINDOW stratum AS (PARTITION BY source_id) QUALIFY place <= 20
"""


def weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 lines, weighted by word count."""
    lines = read_feed_text(spark, data_dir).withColumn(
        "n_words", F.size(words("line")).cast("bigint")
    )
    return sampling.weighted_sample(lines, "line_id", "n_words", 200)


WEIGHTED_SAMPLE_SQL = f"""
SELECT line_id, n_words, u / n_words AS priority,
       CAST(row_number() OVER (ORDER BY u / n_words, line_id) AS INTEGER) AS place
FROM (SELECT *, len({sql.words("line")}) AS n_words FROM {sql.FEED_WITH_DRAWS})
WHERE n_words > 0 QUALIFY place <= 200
"""


def vocabulary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of the feed's vocabulary regardless of word frequency, with exact counts."""
    return sampling.vocabulary_sample(count_feed_words(spark, data_dir), 0.05)


VOCABULARY_SAMPLE_SQL = f"""
SELECT word, {sql.unit_draw("sample", "word")} AS u, n FROM {sql.FEED_COUNTS} WHERE u < 0.05e0
"""


def sampled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word counts and their standard errors from a 10% sample of the feed lines."""
    lines = read_table(spark, data_dir, "feed_lines")
    return sampling.sampled_word_count(lines, "line_id", "line", 0.1)


SAMPLED_WORD_COUNT_SQL = f"""
SELECT word, CAST(sum(n) AS BIGINT) AS sample_n, 10 * sample_n AS estimate,
       sqrt(90 * sum(n * n)) AS std_error
FROM {sql.word_counts(f"(FROM {sql.FEED_WITH_DRAWS} WHERE u < 0.1e0)", by="line_id")} GROUP BY word
"""
