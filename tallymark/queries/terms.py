"""Queries that match words and phrases from ``word_lists`` against the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.columns import to_calendar_date
from tallymark.operators import terms
from tallymark.queries import sql
from tallymark.queries.inputs import count_feed_words, read_feed_text, read_word_list
from tallymark.sources.tables import read_table


def phrase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each listed phrase as consecutive words."""
    phrases = read_word_list(spark, data_dir, "phrase")
    return terms.phrase_count(
        read_feed_text(spark, data_dir), "line_id", "line", phrases
    )


PHRASE_COUNT_SQL = f"""
WITH phrases AS (SELECT term, {sql.words("term")} AS phrase FROM {sql.terms("phrase")}),
     numbered AS (SELECT row_number() OVER () AS row_no, line FROM feed_lines)
SELECT term, count(row_no) AS n, count(DISTINCT row_no) AS n_lines
FROM phrases LEFT JOIN (
    SELECT term, row_no FROM {sql.occurrences("numbered")} JOIN phrases ON word = phrase[1]
    WHERE tokens[pos + 1 : pos + len(phrase)] = phrase) USING (term)
GROUP BY term
"""


def word_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence of a watchlist word with up to three words on either side."""
    watch_words = read_word_list(spark, data_dir, "watch")
    return terms.word_in_context(
        read_feed_text(spark, data_dir), "line_id", "line", watch_words
    )


WORD_IN_CONTEXT_SQL = f"""
SELECT line_id, pos, word,
       coalesce(array_to_string(tokens[greatest(pos - 2, 1) : pos], ' '), '') AS left_context,
       coalesce(array_to_string(tokens[pos + 2 : pos + 4], ' '), '') AS right_context
FROM {sql.occurrences(sql.DISTINCT_FEED)} WHERE word IN {sql.terms("watch")}
"""


def watch_word_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of lines containing each watchlist word, per ``written_at`` date."""
    lines = read_feed_text(spark, data_dir).withColumn(
        "day", to_calendar_date("written_at")
    )
    watch_words = read_word_list(spark, data_dir, "watch")
    return terms.daily_term_share(lines, "line_id", "line", "day", watch_words)


WATCH_WORD_HIT_RATIO_SQL = f"""
SELECT term, day, count(*) AS n, count(*) FILTER (list_contains(tokens, term)) AS hits,
       hits / n AS share
FROM (SELECT CAST(written_at AS DATE) AS day, tokens,
             unnest((SELECT list(term) FROM {sql.terms("watch")})) AS term
      FROM (SELECT written_at, {sql.words("line")} AS tokens FROM {sql.DISTINCT_FEED}
            WHERE line NOTNULL AND written_at NOTNULL))
GROUP BY term, day
"""


def word_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stop words and watchlist words that never match, with a reason and a suggested fix."""
    entries = read_table(spark, data_dir, "word_lists")
    single_words = entries.filter(F.col("list_name").isin("stop", "watch"))
    return terms.audit_terms(single_words, count_feed_words(spark, data_dir))


WORD_LIST_AUDIT_SQL = f"""
WITH counts AS (SELECT *, {sql.lower_case("word")} AS folded FROM {sql.FEED_COUNTS}),
     usual AS (SELECT folded, first(word ORDER BY n DESC, word) AS usual FROM counts GROUP BY ALL),
     entries AS (
        SELECT list_name, term, {sql.words("term")} AS tokens, count(*) AS copies
        FROM word_lists WHERE list_name IN ('stop', 'watch') GROUP BY ALL)
SELECT list_name, term, copies, coalesce(counts.n, 0) AS n,
       CASE WHEN term ISNULL OR len(tokens) = 0 THEN 'no_word'
            WHEN len(tokens) > 1 THEN 'several_words'
            WHEN tokens[1] <> term THEN 'stray_characters'
            WHEN word ISNULL THEN 'unseen' END AS problem,
       CASE WHEN problem IN ('stray_characters', 'unseen') THEN usual END AS suggested
FROM entries LEFT JOIN counts ON word = term
LEFT JOIN usual ON usual.folded = {sql.lower_case("tokens[1]")}
"""
