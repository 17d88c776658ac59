"""Deterministic random draws and sampling."""

import pytest
from pyspark.sql import functions as F

from tallymark import uniform_draws, word_count
from tallymark.operators.sampling import (
    assign_arms,
    bernoulli_sample,
    fixed_size_sample,
    sampled_word_count,
    stratified_sample,
    vocabulary_sample,
    weighted_sample,
)
from tests.helpers import draw, executed_plan, rows


@pytest.fixture
def twice(spark):
    """Return a DataFrame in which each id from 0 to 499 appears twice."""
    return spark.range(1000).select((F.col("id") % 500).alias("id"))


def test_draws_match_known_values(spark):
    keys = spark.createDataFrame([(0,), (1,), (2,), (None,)], "id BIGINT")
    assert rows(uniform_draws(keys, "id")) == [
        (None, None, None),
        (0, -0.9222538145259023, 0.09707705304026604),
        (1, 0.7751926383934915, 0.5284794145263731),
        (2, -0.2861113199032843, 0.5098900687880814),
    ]


def test_draws_respect_name_range_and_seed(spark):
    keys = spark.createDataFrame([("",), ("слово",)], "key STRING")
    draws = uniform_draws(keys, "key", names=["z"], low=10, high=14, seed=-7)
    assert rows(draws) == [(key, draw("z", key, -7) * 4 + 10) for key in ("", "слово")]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"key_col": "missing"}, "no key column"),
        ({"key_col": "real"}, "integer or a string"),
        ({"key_col": "id", "low": 1, "high": 1}, "low < high"),
        ({"key_col": "id", "high": float("inf")}, "finite"),
    ],
)
def test_rejects_invalid_arguments(spark, arguments, message):
    with pytest.raises(ValueError, match=message):
        uniform_draws(spark.range(1).withColumn("real", F.lit(0.5)), **arguments)


@pytest.mark.parametrize("rate", [0, 0.1, 0.5, 1])
def test_bernoulli_sample_selects_distinct_keys_at_given_rate(twice, rate):
    expected = [(key, 1 / rate) for key in range(500) if draw("sample", key) < rate]
    assert rows(bernoulli_sample(twice.repartition(7), "id", rate)) == expected


def test_fixed_size_sample_takes_the_smallest_draws(twice):
    expected_keys = sorted(range(500), key=lambda key: draw("sample", key, 1))[:20]
    sample = fixed_size_sample(twice, "id", 20, seed=1)
    assert rows(sample) == [
        (key, draw("sample", key, 1)) for key in sorted(expected_keys)
    ]


def test_stratified_weights_sum_to_stratum_size(twice):
    stratum = F.when(F.col("id") < 3, "small").when(F.col("id") < 400, "large")
    sample = stratified_sample(
        twice.withColumn("stratum", stratum), "id", ["stratum"], 8
    )
    totals = sample.groupBy("stratum").agg(
        F.max("place"), F.count("*"), F.sum("weight")
    )
    assert rows(totals) == [(None, 8, 8, 100), ("large", 8, 8, 397), ("small", 3, 3, 3)]


def test_weighted_sample_excludes_null_and_non_positive_weights(spark):
    weights = [(1, None), (2, 0), (3, -1), (4, 1), (5, 1000), (5, 1000)]
    sample = weighted_sample(
        spark.createDataFrame(weights, "id INT, w INT"), "id", "w", 4
    )
    assert rows(sample.select("place", "id")) == [(1, 5), (2, 4)]


def test_fixed_size_samples_select_keys_without_shuffle(twice, written_plans):
    sample = weighted_sample(twice.withColumn("w", F.col("id") % 7), "id", "w", 20)
    fixed_size_sample(twice, "id", 20)
    assert len(written_plans) == 2
    assert not any(
        "Exchange" in plan for plan in [*written_plans, executed_plan(sample)]
    )
    priorities = {key: draw("sample", key) / (key % 7) for key in range(500) if key % 7}
    expected_keys = sorted(priorities, key=priorities.get)[:20]
    assert rows(sample.select("place", "id")) == list(enumerate(expected_keys, 1))


def test_hot_key_does_not_displace_other_sampled_keys(spark, twice):
    expected_keys = sorted(range(500), key=lambda key: draw("sample", key))[:20]
    skewed_df = twice.union(
        spark.range(500).select(F.lit(expected_keys[0]))
    ).withColumn("w", F.lit(1))
    for sample in (
        fixed_size_sample(skewed_df, "id", 20),
        weighted_sample(skewed_df, "id", "w", 20),
    ):
        assert rows(sample.select("id")) == [(key,) for key in sorted(expected_keys)]


def test_vocabulary_is_sampled_before_shuffle(twice):
    sample = vocabulary_sample(word_count(twice, F.col("id").cast("string")), 0.1)
    assert "md5" in executed_plan(sample).partition("Exchange")[2]
    candidates = ((str(key), draw("sample", key), 2) for key in range(500))
    assert rows(sample) == sorted(row for row in candidates if row[1] < 0.1)


def test_arms_are_assigned_in_proportion_to_weights(twice):
    def get_expected_arm(key):
        return (
            "a" if draw("arm", key) < 0.25 else "b" if draw("arm", key) < 0.5 else "c"
        )

    assigned = assign_arms(twice, "id", {"a": 1, "b": 1, "c": 2})
    assert rows(assigned.distinct()) == [
        (key, get_expected_arm(key)) for key in range(500)
    ]


def test_sampled_count_is_within_four_standard_errors(spark):
    lines = spark.range(20_000).withColumn(
        "text", F.repeat(F.lit("a "), F.col("id") % 5)
    )
    (row,) = sampled_word_count(lines, "id", "text", 0.05).collect()
    assert row.std_error == pytest.approx(
        (19 * 4000 * (1 + 4 + 9 + 16)) ** 0.5, rel=0.1
    )
    assert abs(row.estimate - 40_000) < 4 * row.std_error
