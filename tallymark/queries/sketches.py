"""Sketch-based approximate queries over the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import words
from tallymark.jobs.summaries import FrequencySummary, VocabularySummary
from tallymark.operators.sketches import find_frequent_words, histogram_quantiles
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import read_feed_text, read_word_list


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per day and trailing week from stored daily sketches."""
    summary = VocabularySummary(spark, new_work_folder(spark, "vocabulary-summary"))
    summary.add(read_feed_text(spark, data_dir))
    return summary.sizes(days=7).withColumnRenamed("period_words", "week_words")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the text) without a full word count."""
    return find_frequent_words(read_feed_text(spark, data_dir), "line", min_share=0.001)


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watchlist word's count from a stored sketch built without the watchlist."""
    summary = FrequencySummary(spark, new_work_folder(spark, "frequency-summary"))
    summary.add(read_feed_text(spark, data_dir), load="feed_lines")
    return summary.lookup(read_word_list(spark, data_dir, "watch"))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of words per line for each source."""
    lines = read_feed_text(spark, data_dir)
    n_words = F.array_size(words("line")).cast("bigint")
    quantiles = histogram_quantiles(lines, n_words, ["source_id"], [50, 90, 99])
    return quantiles.withColumnRenamed("value", "n_words")


APPROX_LINE_LENGTH_QUANTILES_SQL = f"""
SELECT source_id, share AS "percent", n, lengths[(n * share + 99) // 100] AS n_words
FROM (SELECT source_id, count(*) AS n, list_sort(list(len({sql.words("line")}))) AS lengths,
             unnest([50, 90, 99]) AS share
      FROM feed_lines WHERE line NOTNULL GROUP BY source_id)
"""
