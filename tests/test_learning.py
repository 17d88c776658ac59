"""Check the classifier against pure-Python naive Bayes, and topic modelling on synthetic themes."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallymark.jobs.naive_bayes import NaiveBayesModel
from tallymark.jobs.next_word import NextWordModel
from tallymark.jobs.topics import classify_lines
from tallymark.operators.themes import discover_themes
from tallymark.plans.joins import BROADCAST_ROWS, ROWS_PER_SHARD
from tallymark.queries.topics import file_topics
from tallymark.sources.stored_table import read_stored
from tallymark.sources.tables import read_table
from tests.helpers import (
    draw,
    executed_plan,
    read_terms,
    read_records,
    rows,
    settings,
    split_words,
)

LABELLED_SCHEMA = "id INT, text STRING, label STRING"


def fit_reference_naive_bayes(examples):
    """Fit naive Bayes and return a function that maps a text's words to a log score per label."""
    priors, counts = Counter(), defaultdict(Counter)
    for words, label in examples:
        priors[label] += 1
        counts[label].update(words)
    vocabulary = set().union(*counts.values())
    smoothed_totals = {
        label: counts[label].total() + len(vocabulary) for label in priors
    }

    def compute_log_scores(words):
        known_words = [word for word in words if word in vocabulary]
        return {
            label: math.log(prior)
            + sum(
                math.log((counts[label][word] + 1) / smoothed_totals[label])
                for word in known_words
            )
            for label, prior in priors.items()
        }

    return compute_log_scores


@pytest.mark.parametrize("broadcast_rows", [500_000, 130])
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_holdout_predictions_match_reference_naive_bayes(
    spark, request, tmp_path, tables, broadcast_rows
):
    folder = request.getfixturevalue(tables)
    topics = {
        row["source_id"]: row["topic"] for row in read_records(folder, "text_sources")
    }
    training_set, prediction_set = {}, {}
    for row in read_records(folder, "feed_lines"):
        if words := split_words(row["line"]):
            topic = topics.get(row["source_id"])
            is_training = topic is not None and draw("holdout", row["line_id"]) >= 0.2
            (training_set if is_training else prediction_set)[row["line_id"]] = (
                words,
                topic,
            )
    score = fit_reference_naive_bayes(training_set.values())

    lines, sources = (
        read_table(spark, folder, name) for name in ("feed_lines", "text_sources")
    )
    with settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        predictions = rows(classify_lines(lines, sources, str(tmp_path)))
    assert [(key, topic) for key, topic, _ in predictions] == [
        (key, prediction_set[key][1]) for key in sorted(prediction_set)
    ]
    for key, _, predicted in predictions:
        scores = score(prediction_set[key][0])
        assert scores[predicted] == pytest.approx(max(scores.values()), abs=1e-5)

    is_correct = [
        topic == predicted for _, topic, predicted in predictions if topic is not None
    ]
    expected_report = (
        len(is_correct),
        sum(is_correct),
        sum(is_correct) / len(is_correct),
    )
    assert rows(read_stored(spark, str(tmp_path / "accuracy"))) == [expected_report]


def test_large_saved_model_classifies_texts_in_one_pass(
    spark, tmp_path, nothing_fits, written_plans
):
    examples = [
        (1, "x x", "a"),
        (2, "y", "b"),
        (3, "y", "b"),
        (4, "?", "c"),
        (5, "z", None),
    ]
    NaiveBayesModel(spark, str(tmp_path)).train(
        spark.createDataFrame(examples + examples[:1] * 9, LABELLED_SCHEMA),
        "id",
        "text",
        "label",
    )
    unlabelled_rows = [
        (1, "x " * 50),
        (1, "x " * 50),
        (2, "unknown z"),
        (3, "..."),
        (4, None),
    ]
    texts = spark.createDataFrame(unlabelled_rows, "id INT, text STRING")
    written_plans.clear()
    predictions = NaiveBayesModel(spark, str(tmp_path)).predict(texts, "id", "text")
    assert rows(predictions) == [(1, "a"), (2, "b")]
    plans = [*written_plans, executed_plan(predictions)]
    (tokenize_plan,) = (plan for plan in plans if "regexp_extract_all" in plan)
    below_shuffle = tokenize_plan.partition("regexp_extract_all")[0].rpartition(
        "Exchange hash"
    )[2]
    assert "HashAggregate" in below_shuffle


def test_model_must_be_trained_and_predicts_null_without_examples(spark, tmp_path):
    texts = spark.createDataFrame([(1, "x", None)], LABELLED_SCHEMA)
    model = NaiveBayesModel(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        model.predict(texts, "id", "text")
    model.train(texts, "id", "text", "label")
    assert rows(model.predict(texts, "id", "text")) == [(1, None)]


def test_recovers_synthetic_themes_and_mixtures(spark):
    rng = random.Random(2)

    def make_text(*subjects):
        return " ".join(
            f"the {subject}{rng.randrange(12)}" for subject in subjects * 30
        )

    texts = [make_text("abc"[i % 3]) for i in range(60)] + [
        make_text("a", "b"),
        "the",
        "unique",
        "",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    stop_words = spark.createDataFrame([("the",)], "term STRING")
    themes = discover_themes(df, "id", "text", stop_words, n_themes=3)

    subjects = {(row.theme, row.word[0]) for row in themes.words.collect()}
    assert sorted(subject for _, subject in subjects) == ["a", "b", "c"]
    mixtures = defaultdict(dict)
    for key, theme, share in rows(themes.mixes):
        mixtures[key][dict(subjects)[theme]] = share
    assert sorted(mixtures) == [*range(61), 62]
    assert all(mixtures[i]["abc"[i % 3]] > 0.9 for i in range(60))
    assert (mixtures[60]["a"], mixtures[60]["b"]) == pytest.approx((0.5, 0.5), abs=0.1)


def test_finds_minority_theme_outside_top_ten_thousand_words(spark):
    common = " ".join(f"a{n}" for n in range(10_000))
    rare = " ".join(f"я{n}" for n in range(50))
    df = spark.createDataFrame(
        list(enumerate([common] * 6 + [rare] * 5)), "id INT, text STRING"
    )
    with settings(spark, {ROWS_PER_SHARD: 1500}):
        themes = discover_themes(
            df, "id", "text", spark.createDataFrame([], "term STRING"), 2
        )
    subjects = {row.theme: row.word[0] for row in themes.words.collect()}
    dominant_subjects = [
        (key, subjects[theme])
        for key, theme, share in rows(themes.mixes)
        if share > 0.99
    ]
    assert dominant_subjects == list(enumerate("a" * 6 + "я" * 5))


def test_file_theme_mixtures_sum_to_one_and_exclude_stop_words(spark, data_dir):
    result = file_topics(spark, data_dir)
    stop_words = read_terms(data_dir, "stop")
    file_words = {
        file["file_id"]: set(split_words(file["content"].decode(errors="replace")))
        - stop_words
        for file in read_records(data_dir, "text_files")
    }
    assert {row.file_id for row in result.collect()} == file_words.keys()

    totals, theme_words = Counter(), set()
    for file_id, _, share, words in result.dropna().collect():
        totals[file_id] += share
        theme_words.update(words)
    assert totals == pytest.approx(
        {file_id: 1 for file_id, words in file_words.items() if words}
    )
    assert not theme_words & stop_words


def test_saved_model_completes_texts_from_longest_known_context(spark, tmp_path):
    def make_texts_df(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")

    NextWordModel(spark, str(tmp_path)).train(
        make_texts_df("a b d", "a b c", "b e", "b e"), "text"
    )
    prompts = make_texts_df("x a b", "x b", "e", None)
    assert rows(
        NextWordModel(spark, str(tmp_path)).complete(prompts, "text", ["id"])
    ) == [
        (0, 2, "c", 1),
        (1, 1, "e", 2),
        (2, 0, "b", 4),
        (3, 0, "b", 4),
    ]
