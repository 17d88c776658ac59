"""Views of the input tables shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.counting import word_count
from tallymark.operators.terms import get_distinct_terms
from tallymark.plans.joins import lookup_join
from tallymark.sources.tables import read_table


def read_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed, spread across tasks for queries that tokenize every line."""
    return read_table(spark, data_dir, "feed_lines", spread=True)


def count_feed_words(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Count the words in the feed without deduplicating rows."""
    return word_count(read_feed_text(spark, data_dir), "line", by=by)


def read_word_list(spark: SparkSession, data_dir: str, *list_names: str) -> DataFrame:
    """Read the distinct terms of the given lists ('stop', 'watch' or 'phrase')."""
    return get_distinct_terms(read_table(spark, data_dir, "word_lists"), *list_names)


def with_source_columns(df: DataFrame, data_dir: str, *columns: str) -> DataFrame:
    """Left join columns from the ``text_sources`` table; they are null for unknown sources."""
    sources = read_table(df.sparkSession, data_dir, "text_sources")
    return lookup_join(df, sources.select("source_id", *columns), "source_id", "left")
