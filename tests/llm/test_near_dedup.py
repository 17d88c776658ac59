"""Test near-duplicate grouping against exact all-pairs Jaccard similarity."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from tallymark.llm.components import connected_components
from tallymark.llm.minhash import build_candidate_pairs, half_keys_needed, sketch
from tallymark.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tallymark.llm.set_links import possible_meetings
from tallymark.plans.joins import BROADCAST_BYTES, ROWS_PER_SHARD
from tallymark.plans.workspace import Scratch
from tests.helpers import rows, settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def make_near_threshold_texts(rng):
    """Build clusters with similarities on both sides of the threshold, and a sliding-window chain."""
    texts = []
    for _ in range(12):
        base = random_text(rng, 120)
        texts += [
            apply_random_edits(rng, base, rng.choice([1, 2, 2, 3])) for _ in range(20)
        ]
    chain = random_text(rng, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    shared_prefix = random_text(rng, 60)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(8, 40))}" for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É a", "é a", texts[0].upper()]
    return dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


def test_near_threshold_groups_match_brute_force(spark):
    docs = make_near_threshold_texts(random.Random(1))
    result = near_duplicate_groups(documents(spark, docs))
    assert rows(result) == brute_force.near_duplicate_rows(docs)


def test_near_threshold_groups_with_small_shards_and_no_broadcast(spark):
    docs = make_near_threshold_texts(random.Random(2))
    with settings(spark, {BROADCAST_BYTES: 0, ROWS_PER_SHARD: 100}):
        result = near_duplicate_groups(documents(spark, docs))
    assert rows(result) == brute_force.near_duplicate_rows(docs)


def test_threshold_is_inclusive(spark):
    docs = {1: "a b c", 2: "a b c d", 3: "p q r s t", 4: "p q r s t u v"}
    result = near_duplicate_groups(documents(spark, docs), shingle_words=1)
    assert rows(result) == [
        (1, 3, 1, True),
        (2, 4, 1, False),
        (3, 5, 3, True),
        (4, 7, 4, True),
    ]


def test_large_groups_generate_few_candidates_per_document(spark, monkeypatch):
    rng = random.Random(3)
    base = random_text(rng, 150)
    shared_prefix = random_text(rng, 80)
    texts = [apply_random_edits(rng, base, 1) for _ in range(1500)]
    texts += [f"{shared_prefix} {random_text(rng, 40)}" for _ in range(1500)]
    docs = documents(spark, enumerate(texts))
    candidate_counts = []

    def spy_candidates(*args):
        candidates = possible_meetings(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr("tallymark.llm.near_dedup.possible_meetings", spy_candidates)
    deduplicated = drop_near_duplicates(docs).select("doc_id")
    assert rows(deduplicated) == [(doc_id,) for doc_id in (0, *range(1500, 3000))]
    assert build_candidate_pairs(sketch(docs, 5, 20), 20).count() < 20 * len(texts)
    assert candidate_counts == [0]


def test_half_key_collision_rate_matches_theory(spark):
    rng = random.Random(4)
    word_lists = [random_text(rng, 40, 10**9).split() for _ in range(1000)]
    texts = [" ".join(part) for words in word_lists for part in (words[:35], words[5:])]
    sketches = sorted(sketch(documents(spark, enumerate(texts)), 1, 20).collect())
    keys = np.array([np.frombuffer(row.half_keys, np.uint32) for row in sketches])
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(20 * 0.75**2, abs=0.25)
    assert collision_counts.std() == pytest.approx(
        math.sqrt(20 * 0.5625 * 0.4375), abs=0.2
    )
    assert half_keys_needed(0.75, miss_rate=2e-6) == 20


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    records = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    components = near_duplicate_groups(docs).select("component_id")
    assert [component for (component,) in rows(components)] == [
        None,
        1,
        1,
        1,
        1,
        1,
        4,
        5,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert rows(deduplicated.select("doc_id", "text")) == records[:3] + records[-2:]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_table(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (800, 801),
    ] * 2
    expected = brute_force.smallest_reachable(edges)
    with settings(spark, {ROWS_PER_SHARD: 200}), Scratch(spark) as scratch:
        result = connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT"), scratch
        )
        assert rows(result) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )
