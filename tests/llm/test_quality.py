"""The ordinal quality model, by held-out accuracy. The junk texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymark.llm import quality
from tallymark.llm.ordinal import fit_cumulative_link
from tallymark.llm.quality import fit_quality, score_quality, select_by_quality
from tallymark.llm.tables import read_table
from tests.helpers import executed_plan, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

GRADES = (1, 2, 4, 5)


def make_graded_text(rng, grade, n_words=120):
    words = (f"w{rng.randrange(50)}x" for _ in range(n_words))
    return " ".join(
        word if rng.random() < grade / 5 else f"{word.upper()}!!" for word in words
    )


def make_ratings_df(spark, ratings):
    return spark.createDataFrame(list(ratings), "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(1)
    return documents(
        spark, [(n, make_graded_text(rng, GRADES[n % 4])) for n in range(600)]
    )


@pytest.fixture(scope="module")
def model(spark, graded):
    ratings = [(n, GRADES[n % 4]) for n in range(400)] + [
        (None, 1),
        (0, None),
        (3, 5),
        (999, 9),
    ]
    return fit_quality(
        with_conflicting_columns(graded), make_ratings_df(spark, ratings)
    )


def test_solver_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20_000, 2))
    levels = np.searchsorted([-1, 0.5, 3], values @ [2, -1] + rng.logistic(size=20_000))
    offsets = np.arange(0, 40_001, 2)
    features = np.tile([0, 1], 20_000)
    weights, thresholds = fit_cumulative_link(
        offsets, features, values.ravel(), levels, 2, l2=0.1
    )
    assert [*weights, *thresholds] == pytest.approx([2, -1, -1, 0.5, 3], abs=0.08)


def test_predicts_grades_of_held_out_texts(graded, model):
    assert model.grades == GRADES
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = graded.filter("doc_id >= 400")
    scored = score_quality(held_out, model, min_grade=4).collect()
    assert (
        np.mean([abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in scored])
        < 0.2
    )
    selected = select_by_quality(held_out, model, min_grade=3)
    assert rows(selected) == rows(held_out.filter("doc_id % 4 >= 2"))
    assert executed_plan(selected).count("ArrowEvalPython") == 1


def test_held_out_accuracy_on_sample_dataset(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels.filter("doc_id % 3 != 0"))
    scored = score_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model, 1
    ).collect()
    assert (
        np.mean([(row.tail_probability >= 0.5) == row.quality for row in scored])
        >= 0.97
    )


def test_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = make_graded_text(random.Random(2), 5, n_words=200_000)
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    scored = score_quality(with_conflicting_columns(docs), model, min_grade=2)
    grades = rows(scored.select("doc_id", "expected_grade", "tail_probability"))
    assert grades[0] == grades[1] and grades[0][1] > 4.5
    assert grades[2:5] == [(doc_id, 1.0, 0.0) for doc_id in range(3)]
    assert all(
        1 <= grade <= 5 and 0 <= tail_prob <= 1 for _, grade, tail_prob in grades
    )
    assert preserves_conflicting_columns(scored)


def test_solver_input_respects_size_limits(spark, graded, monkeypatch):
    sizes = []

    def spy_fit(offsets, *args):
        sizes.append((len(offsets) - 1, offsets[-1]))
        return fit_cumulative_link(offsets, *args)

    monkeypatch.setattr(quality, "fit_cumulative_link", spy_fit)
    ratings = make_ratings_df(spark, ((n, GRADES[n % 4]) for n in range(600)))
    fit_quality(graded, ratings, max_examples=50)
    fit_quality(graded, ratings, max_entries=2000)
    assert sizes[0][0] == 50 and 1800 < sizes[1][1] <= 2000


def test_keeps_all_documents_when_ratings_are_insufficient(spark):
    docs = documents(spark, {1: "a", 2: None})
    unrated, single_grade = (
        fit_quality(docs, make_ratings_df(spark, ratings)) for ratings in ([], [(1, 3)])
    )
    assert rows(score_quality(docs, unrated, 1).drop("text")) == [
        (1, None, None),
        (2, None, None),
    ]
    assert rows(score_quality(docs, single_grade, 1).drop("text")) == [
        (1, 3.0, 1.0),
        (2, 3.0, 1.0),
    ]
    assert rows(select_by_quality(docs, unrated, 1)) == rows(docs)


def test_empty_table(spark, model):
    empty = documents(spark, [])
    assert fit_quality(empty, make_ratings_df(spark, [(1, 1)])).grades == ()
    assert (
        rows(
            score_quality(empty.withColumn("expected_grade", F.lit("stale")), model, 1)
        )
        == []
    )
