"""Tests for substring deduplication, checked against a brute-force set of all word windows."""

import random

import pytest

from tallymark.llm.parcels import BUCKET_RECORDS_CONF, FAN_OUT_CONF
from tallymark.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_intervals,
)
from tests.helpers import rows, settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, docs, window):
    expected = brute_force.deduplicate_substrings(docs, window)
    result = remove_repeated_passages(documents(spark, docs), window).collect()
    assert {row.doc_id: brute_force.words(row.text) for row in result} == expected
    for row in result:
        assert row.n_words == len(brute_force.words(docs[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed or row.text == docs[row.doc_id]


def test_frequent_duplicates_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randrange(40), vocabulary=8) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    ids = rng.sample(range(-(2**62), 2**62 - 1), len(texts))
    assert_matches_brute_force(spark, dict(zip(ids, texts)), window=4)


def test_common_passage_and_long_text_without_broadcasts(spark, nothing_fits):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 100_000)
    docs = {
        n: f"{random_text(rng, 9)} {passage if n % 3 else ''} {random_text(rng, 9)}"
        for n in range(300)
    }
    docs |= {
        400: long_text,
        401: f"{long_text[1000:300_000]} {passage}",
        402: " ".join(passage.split()[:49]),
    }
    with settings(spark, {BUCKET_RECORDS_CONF: 10_000, FAN_OUT_CONF: 5}):
        assert_matches_brute_force(spark, docs, window=50)


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    docs = documents(
        spark, {1: "a b - c d", 2: " x\ta b c\nd  y\n\nz c d\n", 3: "q r q r"}
    )
    assert rows(find_repeated_intervals(docs, window=2)) == [(2, [(1, 5), (7, 9)])]
    texts = dict(
        rows(remove_repeated_passages(docs, window=2).select("doc_id", "text"))
    )
    assert texts == {1: "a b - c d", 2: " x\ty\n\nz", 3: "q r q r"}


def test_null_ids_duplicate_rows_and_conflicting_columns(spark, nothing_fits):
    records = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c a b"),
        (2, "c a b"),
        (2, None),
        (2, "x y"),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, records)), window=2
    )
    assert rows(result.select("doc_id", "text")) == [
        *records[:3],
        *[(2, None), (2, "c"), (2, "c"), (2, "x")],
    ]
    assert preserves_conflicting_columns(result)


def test_empty_table_and_invalid_window(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least one word"):
        find_repeated_intervals(documents(spark, []), window=0)
