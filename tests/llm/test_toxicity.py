"""Toxicity by nearest examples. The insults and the texts around them are made up for the tests."""

import math
import random

import numpy as np
import pytest

from tallymark.llm.arrays import lengths_to_offsets
from tallymark.llm.block_max import BlockMaxIndex, SparseRows
from tallymark.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["zog", "vek", "quü"]


def to_sparse_rows(matrix):
    mask = matrix > 0
    return SparseRows(
        lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1], matrix[mask]
    )


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    insults = (" ".join(rng.choices(INSULTS, k=2 * (n % 5 == 0))) for n in range(900))
    return {
        n: f"{random_text(rng, 60)} {words} {random_text(rng, 60)}"
        for n, words in enumerate(insults)
    }


@pytest.fixture(scope="module")
def model(spark, texts):
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)), labels(spark, label_rows)
    )


@pytest.mark.parametrize("k", [1, 7, 400])
def test_index_returns_exact_top_k(k):
    rng = np.random.default_rng(k)
    weights = rng.integers(1, 4, (390, 40)) * (rng.random((390, 40)) < 0.06)
    indexed = weights[:300]
    queries = np.vstack([weights[300:], weights[350:], 2 * weights[350:]])
    row_ids, scores = BlockMaxIndex(
        to_sparse_rows(indexed / 4), 40, block_rows=16
    ).top_k(to_sparse_rows(queries), k)
    for query, top_ids, top_scores in zip(queries, row_ids, scores):
        products = indexed / 4 @ query
        expected_ids = [
            row for row in np.argsort(-products, kind="stable")[:k] if products[row] > 0
        ]
        assert top_ids.tolist() == expected_ids + [-1] * (k - len(expected_ids))
        assert (
            top_scores[: len(expected_ids)].tolist() == products[expected_ids].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.arange(1.0, 641)[:, None]), 1)
    calls = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index, "_score_blocks", lambda *args: calls.append(1) or score_blocks(*args)
    )
    assert index.top_k(to_sparse_rows(np.ones((1, 1))), 2)[0].tolist() == [[639, 638]]
    assert len(calls) == 1


def test_held_out_texts_get_calibrated_scores_and_evidence(spark, texts, model):
    scored = score_toxicity(
        documents(spark, texts).filter("doc_id >= 600"), model
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored)
    assert np.mean([row.score for row in scored]) == pytest.approx(0.2, abs=0.01)
    evidence = [
        example for row in scored if row.score >= 0.7 for example in row.evidence
    ]
    assert len(evidence) == 3 * 60
    assert all(
        example.toxic and example.doc_id in range(0, 600, 5) for example in evidence
    )


def test_cosine_similarity_uses_idf_from_all_documents(spark):
    texts = {
        n: f"n{n} " + ("zog zog vek" if n < 12 else "zog" * (n >= 80))
        for n in range(100)
    }
    labels_df = labels(spark, ((n, int(n < 12)) for n in range(80)))
    model = fit_toxicity(documents(spark, texts), labels_df)
    zog_idf, vek_idf = (1 + math.log(101 / (1 + doc_freq)) for doc_freq in (32, 12))
    example_vec = ((1 + math.log(2)) * zog_idf, vek_idf, 10)
    query_vec = (0, vek_idf, 10)
    cosine = (
        np.dot(example_vec, query_vec)
        / math.hypot(*example_vec)
        / math.hypot(*query_vec)
    )
    evidence = score_toxicity(documents(spark, {1: "Vek!"}), model).first().evidence
    assert [example.similarity for example in evidence] == pytest.approx([cosine] * 3)


def test_learns_rare_insult_among_thousands_of_frequent_ones(spark):
    rng = random.Random(2)
    common_terms = [f"{n:04}" for n in range(3000)]
    toxic_texts = [
        " ".join(rng.sample(common_terms, len(common_terms))) for _ in range(30)
    ]
    texts = dict(
        enumerate([*toxic_texts, *(f"n{n} {'zog' * (n < 12)}" for n in range(300))])
    )
    labels_df = labels(spark, ((n, int(n < 42)) for n in texts))
    model = fit_toxicity(documents(spark, texts), labels_df)
    assert len(model.vocabulary) == len(common_terms) + 1
    assert score_toxicity(documents(spark, {1: "you zog"}), model).first().score >= 0.7


def test_max_postings_drops_examples_and_keeps_all_terms(spark, texts, model):
    docs = documents(spark, texts)
    labels_df = labels(spark, ((n, int(n % 5 == 0)) for n in range(600)))
    capped_model = fit_toxicity(docs, labels_df, max_postings=60)
    assert capped_model.vocabulary.tolist() == model.vocabulary.tolist()
    n_postings = sum(
        len(set(texts[n].split()) & set(INSULTS)) for n in capped_model.example_ids
    )
    assert 30 < n_postings <= 60 and len(capped_model.example_ids) < len(
        model.example_ids
    )


def test_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = "harmless " * 300_000 + "«QUÜ», zog!"
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    scored = score_toxicity(with_conflicting_columns(docs), model)
    first, second, *non_toxic = rows(scored.select("doc_id", "score", "evidence"))
    assert first == second and first[1] > 0.9
    assert len(non_toxic) == len(EDGE_CASE_TEXTS)
    assert all(0 < score < 0.05 and evidence == [] for _, score, evidence in non_toxic)
    assert preserves_conflicting_columns(scored)


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 0)], 0.25), ([(1, 1)], 0.75)]
)
def test_score_is_smoothed_prior_with_at_most_one_class(spark, known, score):
    docs = documents(spark, {1: "a"})
    scored = score_toxicity(docs, fit_toxicity(docs, labels(spark, known)))
    assert scored.first().score == pytest.approx(score)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        rows(score_toxicity(empty_df, fit_toxicity(empty_df, labels(spark, [(1, 1)]))))
        == []
    )
