"""Tests for hit ratios, uncertainty estimates and recorded Monte Carlo trials."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tallymark import hit_ratio, uniform_draws, within_radius
from tallymark.operators.bootstrap import bootstrap_ratio
from tallymark.operators.estimates import estimate_to_precision, estimate_pi_from_keys
from tallymark.operators.trials import pooled_pi_estimate, radius_sweep, run_accuracy
from tallymark.queries.estimates import bootstrap_word_share
from tests.awkward_tables import INF, NAN
from tests.helpers import (
    draw,
    executed_plan,
    read_terms,
    read_records,
    rows,
    split_words,
)

POINTS = [
    (0.0, 0.0, True),
    (1.0, 0.0, True),
    (0.5, -0.5, True),
    (1.0, 1.0, False),
    (NAN, 0.0, False),
    (None, 0.0, None),
    (NAN, None, None),
]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, "x DOUBLE, y DOUBLE, inside BOOLEAN")


def test_within_radius(points):
    assert points.filter(~within_radius("x", "y").eqNullSafe(F.col("inside"))).isEmpty()
    assert points.filter(within_radius("x", "y", radius=1.5)).count() == 4
    for radius in (-1, INF, NAN):
        with pytest.raises(ValueError, match="radius"):
            within_radius("x", "y", radius)


def test_hit_ratio_skips_null_predicates(points):
    assert rows(hit_ratio(points, within_radius("x", "y"), scale=4.0)) == [(5, 3, 2.4)]
    assert rows(hit_ratio(points.limit(0), "inside")) == [(0, 0, None)]


def test_hit_ratio_supports_nondeterministic_predicate_with_one_shuffle(spark):
    ratio = hit_ratio(spark.range(10_000, numPartitions=4), F.rand(1) < 0.3)
    assert ratio.first().estimate == pytest.approx(0.3, abs=0.03)
    assert executed_plan(ratio).count("Exchange") == 1


@pytest.mark.parametrize("seed", [1, 42])
def test_pi_is_within_four_standard_errors_under_any_partitioning(spark, seed):
    n = 200_000
    estimate = estimate_pi_from_keys(
        spark.range(n, numPartitions=2), "id", seed
    ).first()
    assert abs(estimate.estimate - math.pi) <= 4 * math.sqrt(
        math.pi * (4 - math.pi) / n
    )
    keys_with_duplicates = spark.range(n, numPartitions=7).union(spark.range(100))
    assert estimate_pi_from_keys(keys_with_duplicates, "id", seed).first() == estimate


def test_large_groups_reach_target_precision_without_evaluating_all_rows(spark):
    def get_group(key):
        return "tiny" if key < 20 else "medium" if key < 1500 else None

    expected = []
    for group in (None, "medium", "tiny"):
        draws = {
            key: draw("sample", key) for key in range(20_000) if get_group(key) == group
        }
        for doublings in range(7):
            sample = [
                key % 3 == 0 for key, u in draws.items() if u < 2.0 ** (doublings - 6)
            ]
            n, hits = len(sample), sum(sample)
            converged = (
                n >= 30 and 1.96 * math.sqrt(hits / n * (1 - hits / n) / n) <= 0.08
            )
            if converged:
                break
        expected.append((group, doublings, n, hits, converged))
    assert [doublings for _, doublings, *_ in expected] == [0, 3, 6]

    sample_sizes = []

    def evaluate_sample(sample):
        sample_sizes.append(sample.count())
        return sample.withColumn("hit", F.col("id") % 3 == 0)

    group = F.when(F.col("id") < 20, "tiny").when(F.col("id") < 1500, "medium")
    keys = spark.range(20_000).withColumn("group", group)
    result = estimate_to_precision(
        keys, "id", ["group"], evaluate_sample, 0.08, min_n=30, doublings=6
    )
    assert rows(result.drop("share", "margin")) == expected
    assert sum(sample_sizes) < 2000


def test_bootstrap_stddev_matches_ratio_standard_error(spark, data_dir):
    stop_words = read_terms(data_dir, "stop")
    lines = {
        row["line_id"]: split_words(row["line"])
        for row in read_records(data_dir, "feed_lines")
    }
    line_stats = [
        (len(line), sum(word in stop_words for word in line)) for line in lines.values()
    ]
    total = sum(size for size, _ in line_stats)
    ratio = sum(hits for _, hits in line_stats) / total
    std_error = (
        math.sqrt(sum((hits - ratio * size) ** 2 for size, hits in line_stats)) / total
    )

    replicate_ids, sizes, _, ratios = zip(*rows(bootstrap_word_share(spark, data_dir)))
    assert replicate_ids == tuple(range(1, 101))
    assert statistics.mean(ratios) == pytest.approx(ratio, abs=std_error / 2)
    assert statistics.stdev(ratios) == pytest.approx(std_error, rel=0.25)
    assert statistics.mean(sizes) == pytest.approx(total, rel=0.02)


def test_bootstrap_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(500).select(
        (F.col("id") % 7).alias("w"), (F.col("id") % 2).alias("h")
    )
    baseline = rows(bootstrap_ratio(df, "w", "h", 5))
    assert rows(bootstrap_ratio(df.repartition(3), "w", "h", 5)) == baseline
    assert rows(bootstrap_ratio(df, "w", "h", 5, seed=1)) != baseline
    assert rows(bootstrap_ratio(df.limit(0), "w", "h", 2)) == [
        (1, 0, 0, None),
        (2, 0, 0, None),
    ]


def test_unbiased_runs_are_accurate_and_pooled_estimate_excludes_biased_run(spark):
    radii = [0.5, 1.0, 1.2, 2.0, 1.0]
    runs = spark.createDataFrame(
        [(run_id, 1.0, radius) for run_id, radius in enumerate(radii)],
        ["run_id", "half_width", "radius"],
    )
    points_df = uniform_draws(spark.range(50_000).toDF("point_id"), "point_id")
    points_df = points_df.withColumn("run_id", F.col("point_id") % 5)
    points_df = points_df.withColumn(
        "x", F.col("x") * F.when(F.col("run_id") == 4, 0.5).otherwise(1)
    )

    *unbiased_z, full_coverage_z, biased_z = [
        z_score for *_, z_score in rows(run_accuracy(points_df, runs))
    ]
    assert max(map(abs, unbiased_z)) < 4 and full_coverage_z is None and biased_z > 10
    pooled = pooled_pi_estimate(points_df, runs).first()
    assert (pooled.runs, pooled.n) == (2, 20_000)
    assert abs(pooled.estimate - math.pi) < 4 * pooled.std_error < 0.1


def test_radius_sweep_is_exact_at_floating_point_boundaries(spark):
    radii = [step * 0.1 for step in range(1, 21)]
    xs = [x for r in radii for x in (math.nextafter(r, 0), r, math.nextafter(r, 9))]
    boundary_df = spark.createDataFrame(
        [(i, x, 0.0) for i, x in enumerate(xs)], ["point_id", "x", "y"]
    )
    sweep = radius_sweep(boundary_df, steps=20, step_width=0.1).select("radius", "hits")
    assert rows(sweep) == [(r, sum(x * x <= r * r for x in xs)) for r in radii]
