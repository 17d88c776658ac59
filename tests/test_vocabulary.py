"""Tests for vocabulary reports and similarity on large inputs and boundary cases."""

import math
import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymark.operators.neighbours import (
    adjacent_pairs,
    weighted_pagerank,
    build_word_graph,
)
from tallymark.operators.similarity import cosine_similarity
from tallymark.operators.terms import audit_terms, phrase_count, word_in_context
from tallymark.operators.vocabulary import top_words, trending_words, zipf_fit
from tallymark.plans.joins import BROADCAST_ROWS, ROWS_PER_SHARD
from tallymark.plans.workspace import new_work_folder
from tallymark.sources.filesystem import Location
from tests.helpers import rows, settings


def terms(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "term STRING")


def test_ties_are_broken_in_code_point_order(spark):
    counts = spark.createDataFrame(
        [("𐐀", 1), ("Ａ", 1), ("a", 1), ("B", 1)], ["word", "n"]
    )
    assert rows(top_words(counts, 3).select("place", "word")) == [
        (1, "B"),
        (2, "a"),
        (3, "Ａ"),
    ]


def test_growth_threshold_is_exact_for_large_counts(spark):
    large_count = 10**17
    yesterday = date(2025, 1, 1)
    today = date(2025, 1, 2)
    daily_counts = [
        (yesterday, "on", large_count - 1),
        (yesterday, "below", large_count - 1),
        (yesterday, "rest", 4 * large_count + 1),
        (today, "on", 3 * large_count),
        (today, "below", 3 * large_count - 1),
    ]
    trending = trending_words(spark.createDataFrame(daily_counts, ["day", "word", "n"]))
    assert rows(trending.select("word")) == [("on",)]


def test_zipf_fit_when_tail_exceeds_chunk_size(spark):
    size = 150_000
    n = F.greatest(F.floor(1e6 / (F.col("id") + 1) ** 1.3), F.lit(5)).alias("n")
    counts = spark.range(size).select(F.col("id").alias("word"), n)
    log_counts = np.log(np.sort(counts.toArrow()["n"])[::-1])
    log_ranks = np.log(np.arange(1, size + 1))
    slope, intercept = np.polyfit(log_ranks, log_counts, 1)
    expected = (size, intercept, -slope, np.corrcoef(log_ranks, log_counts)[0, 1] ** 2)
    assert tuple(zipf_fit(counts, []).first()) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("groups_per_block", [3, 256])
def test_similarity_is_independent_of_block_size(spark, groups_per_block):
    rng = random.Random(11)
    vectors = {
        f"g{i:02}": {f"w{rng.randrange(60)}": rng.randint(1, 9) for _ in range(i + 1)}
        for i in range(14)
    }
    expected = []
    for (a, left), (b, right) in combinations(vectors.items(), 2):
        if shared := left.keys() & right.keys():
            dot = sum(left[word] * right[word] for word in shared)
            cosine = dot / math.hypot(*left.values()) / math.hypot(*right.values())
            expected.append((a, b, len(shared), pytest.approx(cosine)))
    counts = [
        (name, word, n)
        for name, vector in vectors.items()
        for word, n in vector.items()
    ]
    df = spark.createDataFrame([*counts, (None, "w1", 1)], ["name", "word", "n"])
    assert rows(cosine_similarity(df, "name", groups_per_block)) == expected


def test_similarity_when_vocabulary_spans_multiple_matrix_products(spark):
    size = 5000 * spark.sparkContext.defaultParallelism
    counts = spark.range(size).withColumns(
        {"word": F.hex("id"), "n": F.explode(F.lit([1, 2]))}
    )
    result = cosine_similarity(counts.withColumn("name", F.col("n")), "name")
    assert rows(result) == [(1, 2, size, pytest.approx(1))]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_pagerank_ranks_star_graph_hub_highest(spark, broadcast_rows):
    text = F.concat(
        F.lit("hub hub leaf"), F.col("id").cast("string"), F.lit(" stop alone")
    )
    pairs = adjacent_pairs(spark.range(50).select(text.alias("text")), "text")
    with settings(spark, {BROADCAST_ROWS: broadcast_rows, ROWS_PER_SHARD: 10}):
        ranked = weighted_pagerank(
            build_word_graph(pairs, terms(spark, "stop")), iterations=1, damping=0.5
        )
    leaves = sorted((f"leaf{i}", 1, pytest.approx(0.51)) for i in range(50))
    assert rows(ranked) == [("hub", 50, pytest.approx(25.5)), *leaves]


def test_pagerank_removes_unreferenced_intermediate_tables(spark):
    workspace = Location(spark, new_work_folder(spark, "any")).sibling("")
    before = set(workspace.names())
    ranked = weighted_pagerank(
        spark.createDataFrame([("x", "y", 1)], ["a", "b", "weight"]), iterations=11
    )
    assert set(workspace.names()) - before == {
        path.split("/")[-2] for path in ranked.inputFiles()
    }


def test_phrase_count_includes_overlapping_matches_and_duplicate_lines(spark):
    lines = spark.createDataFrame(
        [(1, "a a, a"), (1, "a a, a"), (2, "b a")], ["id", "text"]
    )
    result = phrase_count(lines, "id", "text", terms(spark, "a", "a-a", "a a a a", "?"))
    assert rows(result) == [("?", 0, 0), ("a", 7, 3), ("a a a a", 0, 0), ("a-a", 4, 2)]


def test_audit_reports_reasons_for_unmatched_terms(spark):
    counts = spark.createDataFrame([("kelo", 5), ("Kelo", 1)], ["word", "n"])
    terms_df = terms(spark, None, "KELO", "Kelo", "Kelo", "a b", "kelo ", "nowhere")
    audit = audit_terms(terms_df.withColumn("list_name", F.lit("watch")), counts)
    assert rows(audit.drop("list_name")) == [
        (None, 1, 0, "no_word", None),
        ("KELO", 1, 0, "unseen", "kelo"),
        ("Kelo", 2, 1, None, None),
        ("a b", 1, 0, "several_words", None),
        ("kelo ", 1, 0, "stray_characters", "kelo"),
        ("nowhere", 1, 0, "unseen", None),
    ]


def test_context_is_truncated_at_line_boundaries(spark):
    lines = spark.createDataFrame([(1, "x a, b c x")] * 2, ["id", "text"])
    result = word_in_context(lines, "id", "text", terms(spark, "x"), width=2)
    assert rows(result) == [(1, 0, "x", "", "a b"), (1, 4, "x", "b c", "")]
