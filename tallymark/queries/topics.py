"""Topic classification, topic modelling and next-word prediction based on word counts."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.jobs.topics import classify_lines, find_file_themes, learn_next_words
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import read_feed_text, read_word_list
from tallymark.sources.tables import read_table


def line_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each unlabelled or held-out line."""
    lines = read_feed_text(spark, data_dir)
    sources = read_table(spark, data_dir, "text_sources")
    return classify_lines(lines, sources, new_work_folder(spark, "line-topics"))


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's topic distribution, with the top words for each topic."""
    files = read_table(spark, data_dir, "text_files", spread=True)
    stop_words = read_word_list(spark, data_dir, "stop")
    return find_file_themes(files, stop_words, new_work_folder(spark, "file-themes"))


def next_word_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each word of the held-out lines from the preceding words."""
    lines = read_table(spark, data_dir, "feed_lines")
    return learn_next_words(lines, new_work_folder(spark, "next-words"))


NEXT_WORD_PREDICTION_SQL = f"""
WITH seen AS (
        SELECT line_id, pos, word, CAST(size AS INTEGER) AS size,
               tokens[pos - size + 1 : pos][:size] AS context,
               {sql.unit_draw("holdout", "line_id")} >= 0.2e0 AS trains
        FROM {sql.occurrences(sql.DISTINCT_FEED)}, range(3) AS sizes(size) WHERE size <= pos),
     model AS (
        SELECT context, size AS context_words, word AS predicted, count(*) AS n
        FROM seen WHERE trains GROUP BY context, size, word
        QUALIFY row_number() OVER (PARTITION BY context ORDER BY count(*) DESC, word) = 1)
SELECT line_id, pos, word, context_words, predicted, n
FROM seen LEFT JOIN model USING (context) WHERE NOT trains
QUALIFY row_number() OVER (PARTITION BY line_id, pos ORDER BY context_words DESC NULLS LAST) = 1
"""
