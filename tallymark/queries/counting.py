"""Tokenization and word count queries over the ``documents`` and ``feed_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.jobs.word_totals import WordTotals
from tallymark.operators import counting
from tallymark.operators.weights import compute_tf_idf
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import count_feed_words
from tallymark.sources.tables import read_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into words with their positions."""
    return counting.tokenize(_read_documents(spark, data_dir), "text", keep=["doc_id"])


TOKENIZE_SQL = f"SELECT doc_id, pos, word FROM {sql.occurrences('documents', 'text')}"


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed row losslessly on single spaces into tokens with their positions."""
    lines = read_table(spark, data_dir, "feed_lines")
    return counting.tokenize(lines, "line", keep=["line_id"], mode="space")


TOKENIZE_SPACE_SQL = (
    f"SELECT line_id, pos, word FROM {sql.space_occurrences('feed_lines')}"
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return counting.word_count(_read_documents(spark, data_dir), "text")


WORD_COUNT_SQL = f"SELECT word, n FROM {sql.word_counts('documents', 'text')}"


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each space-separated token in the documents, including empty tokens."""
    return counting.word_count(_read_documents(spark, data_dir), "text", mode="space")


WORD_COUNT_SPACE_SQL = f"""
SELECT word, count(*) AS n FROM {sql.space_occurrences("documents", "text")} GROUP BY word
"""


def word_count_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's words case-insensitively, with the most frequent spelling of each."""
    return counting.fold_case(count_feed_words(spark, data_dir))


WORD_COUNT_IGNORE_CASE_SQL = f"""
SELECT folded AS word, CAST(sum(n) AS BIGINT) AS n, count(*) AS spellings,
       first(spelling ORDER BY n DESC, spelling) AS usual_spelling
FROM (SELECT word AS spelling, {sql.lower_case("word")} AS folded, n FROM {sql.FEED_COUNTS})
GROUP BY folded
"""


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stored word totals in two incremental loads: earlier feed days, then later ones."""
    totals = WordTotals(spark, new_work_folder(spark, "word-totals"))
    totals.apply(read_table(spark, data_dir, "feed_lines"), loads=2)
    return totals.read()


WORD_COUNT_INCREMENTAL_SQL = f"""
SELECT word, count(*) AS n,
       CAST(min(received_at) AS DATE) AS first_day, CAST(max(received_at) AS DATE) AS last_day
FROM {sql.occurrences(sql.DISTINCT_FEED)} GROUP BY word
"""


def document_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each document."""
    return compute_tf_idf(_read_documents(spark, data_dir), "doc_id", "text")


DOCUMENT_WORD_WEIGHTS_SQL = f"""
WITH counts AS {sql.word_counts("documents", "text", by="doc_id")}
SELECT doc_id, word, n, count(*) OVER (PARTITION BY word) AS n_documents,
       n * ln((SELECT count(DISTINCT doc_id) FROM counts) / n_documents) AS weight
FROM counts
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
