"""Vocabulary reports over the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.columns import to_calendar_date
from tallymark.operators import vocabulary
from tallymark.operators.counting import deduplicate_by_key, word_count
from tallymark.queries import sql
from tallymark.queries.inputs import (
    count_feed_words,
    read_feed_text,
    with_source_columns,
    read_word_list,
)
from tallymark.sources.tables import read_table

_FEED_WITH_SOURCES = (
    "(SELECT * FROM feed_lines LEFT JOIN text_sources USING (source_id))"
)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words, excluding stop words."""
    stop_words = read_word_list(spark, data_dir, "stop")
    return vocabulary.top_words(count_feed_words(spark, data_dir), 100, stop_words)


TOP_WORDS_SQL = f"""
SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS place, n, share
FROM (SELECT *, n / sum(n) OVER () AS share FROM {sql.FEED_COUNTS})
WHERE word NOT IN {sql.terms("stop")} QUALIFY place <= 100
"""


def top_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words for each source."""
    counts = count_feed_words(spark, data_dir, "source_id")
    top_df = vocabulary.top_words_per_group(counts, ["source_id"], 10)
    enriched_df = with_source_columns(top_df, data_dir, "source_name")
    return enriched_df.select("source_id", "source_name", "place", "word", "n")


TOP_WORDS_BY_SOURCE_SQL = f"""
SELECT source_id, source_name,
       CAST(row_number() OVER (PARTITION BY source_id ORDER BY n DESC, word) AS INTEGER) AS place,
       word, n
FROM {sql.word_counts(_FEED_WITH_SOURCES, by="source_id, source_name")} QUALIFY place <= 10
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative text coverage at each rank."""
    return vocabulary.rank_coverage(count_feed_words(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, n, row_number() OVER ranking AS place,
       CAST(sum(n) OVER ranking AS BIGINT) AS cumulative_n,
       sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM {sql.FEED_COUNTS} WINDOW ranking AS (ORDER BY n DESC, word)
"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many words occur once, twice and so on."""
    return vocabulary.frequency_spectrum(count_feed_words(spark, data_dir))


FREQUENCY_SPECTRUM_SQL = f"""
SELECT n, words, words / sum(words) OVER () AS vocabulary_share,
       n * words / sum(n * words) OVER () AS text_share
FROM (SELECT n, count(*) AS words FROM {sql.FEED_COUNTS} GROUP BY n)
"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to word rank and frequency for each language."""
    lines = with_source_columns(read_feed_text(spark, data_dir), data_dir, "lang")
    return vocabulary.zipf_fit(word_count(lines, "line", by=["lang"]), ["lang"])


ZIPF_FIT_SQL = f"""
SELECT lang, count(*) AS words,
       CASE WHEN min(n) < max(n) THEN regr_intercept(ln(n), ln(rank)) END AS intercept,
       CASE WHEN min(n) < max(n) THEN -regr_slope(ln(n), ln(rank)) END AS exponent,
       CASE WHEN min(n) < max(n) THEN regr_r2(ln(n), ln(rank)) END AS r_squared
FROM (SELECT lang, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC) AS rank
      FROM {sql.word_counts(_FEED_WITH_SOURCES, by="lang")} WHERE n >= 5)
GROUP BY lang
"""


def word_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, word and exact distinct word counts per source, per language and overall."""
    lines = read_feed_text(spark, data_dir)
    sources = read_table(spark, data_dir, "text_sources")
    totals = vocabulary.totals_rollup(lines, "line", sources, "source_id", "lang")
    level = F.get(F.lit(["all", "lang", "source"]), "depth").alias("level")
    return totals.select(level, "lang", "source_id", "n_lines", "n_words", "n_distinct")


WORD_TOTALS_ROLLUP_SQL = f"""
SELECT ['source', 'lang', NULL, 'all'][grouping(lang, source_id) + 1] AS level, lang, source_id,
       count(*) - count(word) AS n_lines, count(word) AS n_words, count(DISTINCT word) AS n_distinct
FROM (SELECT lang, source_id, NULL AS word FROM {_FEED_WITH_SOURCES}
      UNION ALL
      SELECT lang, source_id, word FROM {sql.occurrences(_FEED_WITH_SOURCES)})
GROUP BY ROLLUP (lang, source_id)
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new word count and cumulative vocabulary size for each ``written_at`` date."""
    lines = read_feed_text(spark, data_dir).withColumn(
        "day", to_calendar_date("written_at")
    )
    return vocabulary.vocabulary_growth(lines, "line", "day")


VOCABULARY_GROWTH_SQL = f"""
WITH dated AS (SELECT CAST(written_at AS DATE) AS day, line FROM feed_lines WHERE day NOTNULL),
     found AS (SELECT day, word FROM {sql.occurrences("dated")}),
     first_seen AS (SELECT min(day) AS day FROM found GROUP BY word)
SELECT day,
       (SELECT count(*) FROM found WHERE found.day = days.day) AS n_words,
       (SELECT count(DISTINCT word) FROM found WHERE found.day = days.day) AS n_distinct,
       (SELECT count(*) FROM first_seen WHERE first_seen.day = days.day) AS new_words,
       (SELECT count(*) FROM first_seen WHERE first_seen.day <= days.day) AS vocabulary
FROM (SELECT DISTINCT day FROM dated) AS days
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose daily relative frequency at least tripled from the previous day."""
    dated_df = read_table(spark, data_dir, "feed_lines").filter(
        F.col("written_at").isNotNull()
    )
    lines = deduplicate_by_key(
        dated_df, "line_id", to_calendar_date("written_at").alias("day"), "line"
    )
    return vocabulary.trending_words(word_count(lines, "line", by=["day"]))


TRENDING_WORDS_SQL = f"""
WITH daily AS {sql.word_counts(sql.DISTINCT_FEED, by="CAST(written_at AS DATE) AS day")},
     totals AS (SELECT day, sum(n) AS total FROM daily GROUP BY day)
SELECT today.day, today.word, today.n, coalesce(before.n, 0) AS previous_n,
       (today.n / t.total) / ((previous_n + 1) / p.total) AS growth
FROM daily AS today
JOIN totals AS t ON t.day = today.day
JOIN totals AS p ON p.day = today.day - 1
LEFT JOIN daily AS before ON before.day = today.day - 1 AND before.word = today.word
WHERE today.n >= 5 AND today.n * p.total >= 3 * (previous_n + 1) * t.total
"""
