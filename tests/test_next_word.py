"""Next-word prediction: shuffle sizes, join counts and edge-case input."""

import pytest

from tallymark.jobs.next_word import NextWordModel
from tallymark.jobs.topics import learn_next_words
from tallymark.sources.stored_table import read_stored
from tests.helpers import draw, executed_plan, rows

TRAINING_KEYS = [key for key in range(50) if draw("holdout", key) >= 0.2]
HOLDOUT_KEYS = [key for key in range(50) if draw("holdout", key) < 0.2]


def make_feed_df(spark, lines):
    return spark.createDataFrame(list(lines), "line_id BIGINT, line STRING").coalesce(2)


def test_each_stage_shuffles_at_most_one_row_per_word(
    spark, tmp_path, written_shuffles
):
    texts = [" ".join(f"w{line}x{pos}" for pos in range(10)) for line in range(30)]
    NextWordModel(spark, str(tmp_path)).train(
        make_feed_df(spark, enumerate(texts)), "line"
    )
    assert max(written_shuffles) == 300


def test_predict_joins_once_per_context_length(
    spark, tmp_path, nothing_fits, written_plans
):
    lines = make_feed_df(spark, [(1, "a b c d")])
    model = NextWordModel(spark, str(tmp_path))
    model.train(lines, "line")
    final_plan = executed_plan(
        model.predict(make_feed_df(spark, enumerate(["a b c"] * 30)), "line")
    )
    assert (
        sum(plan.count("SortMergeJoin") for plan in [*written_plans, final_plan]) == 2
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_null_empty_and_duplicate_lines(spark, tmp_path, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_fits")
    lines = [
        *zip(TRAINING_KEYS, ["a b c", "b", None, "", "..."]),
        (TRAINING_KEYS[0], "b a"),
        (None, "z z z"),
    ]
    lines += zip(HOLDOUT_KEYS, ["a b c b x", None, ""])
    predictions = learn_next_words(make_feed_df(spark, lines * 2), str(tmp_path))
    assert rows(read_stored(spark, f"{tmp_path}/model")) == [
        (0, "", "b", 3),
        (1, "a", "b", 1),
        (1, "b", "a", 1),
        (2, "a b", "c", 1),
    ]
    assert rows(predictions) == [
        (HOLDOUT_KEYS[0], 0, "a", 0, "b", 3),
        (HOLDOUT_KEYS[0], 1, "b", 1, "b", 1),
        (HOLDOUT_KEYS[0], 2, "c", 2, "c", 1),
        (HOLDOUT_KEYS[0], 3, "b", 0, "b", 3),
        (HOLDOUT_KEYS[0], 4, "x", 1, "a", 1),
    ]


def test_empty_model_predicts_nulls(spark, tmp_path):
    lines = make_feed_df(spark, [(TRAINING_KEYS[0], "..."), (HOLDOUT_KEYS[0], "a")])
    assert rows(learn_next_words(lines, str(tmp_path))) == [
        (HOLDOUT_KEYS[0], 0, "a", None, None, None)
    ]
    assert rows(read_stored(spark, f"{tmp_path}/model")) == []


@pytest.mark.parametrize("longest, expected", [(0, (0, "b", 3)), (3, (3, "d", 1))])
def test_max_context_length_is_configurable(spark, tmp_path, longest, expected):
    model = NextWordModel(spark, str(tmp_path))
    model.train(
        make_feed_df(spark, enumerate(["a b c d", "b c e", "b c e"])), "line", longest
    )
    assert rows(model.complete(make_feed_df(spark, [(1, "a b c")]), "line")) == [
        expected
    ]
