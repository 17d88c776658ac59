"""Word co-occurrence and source similarity queries over the feed."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.neighbours import (
    adjacent_pairs,
    weighted_pagerank,
    pair_lift,
    build_word_graph,
)
from tallymark.operators.similarity import cosine_similarity
from tallymark.operators.terms import exclude_terms
from tallymark.operators.word_sets import mine_closed_word_sets
from tallymark.queries import sql
from tallymark.queries.inputs import count_feed_words, read_feed_text, read_word_list

_PAIRS = f"""(
    SELECT tokens[pos] AS first_word, word AS second_word
    FROM {sql.occurrences("feed_lines")} WHERE pos > 0)"""


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adjacent word pairs (bigrams) and compute their lift."""
    return pair_lift(adjacent_pairs(read_feed_text(spark, data_dir), "line"))


WORD_PAIR_COUNT_SQL = f"""
SELECT first_word, second_word, n, n * sum(n) OVER ()
       / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS n FROM {_PAIRS} GROUP BY ALL)
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by weighted PageRank over the word adjacency graph."""
    pairs = adjacent_pairs(read_feed_text(spark, data_dir), "line")
    return weighted_pagerank(
        build_word_graph(pairs, read_word_list(spark, data_dir, "stop"))
    )


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE
    pairs AS (
        SELECT * FROM {_PAIRS} WHERE first_word <> second_word
        AND first_word NOT IN {sql.terms("stop")} AND second_word NOT IN {sql.terms("stop")}),
    links AS MATERIALIZED (
        SELECT word, neighbour, count(*) AS weight
        FROM (SELECT first_word AS word, second_word AS neighbour FROM pairs
              UNION ALL
              SELECT second_word, first_word FROM pairs)
        GROUP BY ALL),
    scores AS (
        SELECT 0 AS iteration, word, sum(weight) AS strength, 1e0 AS score FROM links GROUP BY word
        UNION ALL
        SELECT iteration + 1, neighbour, sum(weight), 0.15 + 0.85 * sum(score * weight / strength)
        FROM scores JOIN links USING (word) WHERE iteration < 20 GROUP BY iteration, neighbour)
SELECT word, CAST(strength AS BIGINT) AS strength, score FROM scores WHERE iteration = 20
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed frequent word sets of any size, excluding stop words.

    The minimum support is 1 in 5,000 lines, with a floor of five lines.
    """
    lines = read_feed_text(spark, data_dir)
    stop_words = read_word_list(spark, data_dir, "stop")
    return mine_closed_word_sets(
        lines, "line_id", "line", stop_words, min_count=5, one_in=5000
    )


def source_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity of the sources' word counts, excluding stop words.

    Pairs with no word in common are omitted.
    """
    counts = count_feed_words(spark, data_dir, "source_id")
    counts = exclude_terms(counts, read_word_list(spark, data_dir, "stop"))
    pairs = cosine_similarity(counts, "source_id")
    return pairs.withColumnsRenamed({"group_a": "source_a", "group_b": "source_b"})


SOURCE_SIMILARITY_SQL = f"""
WITH vectors AS (
    SELECT source_id, word, n / sqrt(sum(n * n) OVER (PARTITION BY source_id)) AS part
    FROM {sql.word_counts("feed_lines", by="source_id")} WHERE word NOT IN {sql.terms("stop")})
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared_words,
       sum(a.part * b.part) AS cosine
FROM vectors AS a JOIN vectors AS b ON a.word = b.word AND a.source_id < b.source_id
GROUP BY ALL
"""
