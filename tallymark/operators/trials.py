"""Evaluate recorded Monte Carlo trials that estimate a circle's area from points in a square.

``points`` has ``point_id``, ``run_id``, ``drawn_at``, ``x`` and ``y``, and is deduplicated by
``point_id``. ``runs`` has one row per ``run_id`` with the square's ``half_width`` and the circle's
``radius``, each of which defaults to 1 if null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.geometry import squared_distance, within_radius, within_square
from tallymark.operators.counting import deduplicate_by_key
from tallymark.operators.estimates import hit_ratio
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import running_totals

# Bin edges as multiples of the half width. Applied to both axes, they form a 16-cell grid.
_BIN_EDGES = (-0.5, 0.0, 0.5)
_NUM_CELLS = (len(_BIN_EDGES) + 1) ** 2
# Critical value for 15 degrees of freedom at the 0.1% level. Assumes at least 5 points per cell.
_CHI_SQUARE_CRITICAL_VALUE = 37.697
_MIN_POINTS = 5 * _NUM_CELLS


def resolve_run_settings(runs: DataFrame) -> DataFrame:
    """Return each run's ``half_width`` and ``radius``, filling nulls with the defaults."""
    return runs.select("run_id", "half_width", "radius").fillna(
        1.0, ["half_width", "radius"]
    )


def validate_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Validate points against their runs in one pass, counting valid and retaining invalid ones.

    Valid points are aggregated to one row per run and ``hit`` value, with the count in ``points``.
    Each invalid point keeps its own row, with its columns and ``reason`` in the ``invalid`` struct.
    """
    x, y = F.col("x"), F.col("y")
    is_valid = within_square(x, y, F.col("half_width"))
    # Spark orders NaN above infinity, so this comparison is false for both.
    is_finite = F.greatest(F.abs(x), F.abs(y)) < float("inf")
    reason = (
        F.when(F.col("half_width").isNull(), "unknown_run")
        .when(x.isNull() | y.isNull(), "missing_coordinate")
        .when(~is_finite, "not_finite")
        .when(~is_valid, "outside_square")
    )
    hit = F.when(is_valid, within_radius(x, y, F.col("radius"))).alias("hit")
    invalid = F.when(
        ~is_valid, F.struct(*points.columns, reason.alias("reason"))
    ).alias("invalid")
    with_settings = lookup_join(points, resolve_run_settings(runs), "run_id", "left")
    return (
        deduplicate_by_key(with_settings, "point_id", "run_id", hit, invalid)
        .groupBy("run_id", "hit", "invalid")
        .agg(F.count("*").alias("points"))
    )


def filter_valid_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the points inside a known run's square, with the run's settings and a ``hit`` flag."""
    with_settings = lookup_join(points, resolve_run_settings(runs), "run_id")
    valid_points = with_settings.filter(within_square("x", "y", F.col("half_width")))
    return valid_points.withColumn("hit", within_radius("x", "y", F.col("radius")))


def run_estimates(validated_points: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate the output of ``validate_points`` to one row for every run.

    Returns the valid (``n``) and ``rejected`` counts, ``hits``, ``estimate`` and ``std_error``.
    """
    hit, point_count = F.col("hit"), F.col("points")
    run_counts = validated_points.groupBy("run_id").agg(
        F.sum(F.when(hit.isNotNull(), point_count)).alias("n"),
        F.sum(F.when(hit.isNull(), point_count)).alias("rejected"),
        F.sum(F.when(hit, point_count)).alias("hits"),
    )
    count_cols = ["n", "rejected", "hits"]
    hit_rate = F.try_divide("hits", "n")
    std_error = _square_area() * F.sqrt(F.try_divide(hit_rate * (1 - hit_rate), "n"))
    return (
        resolve_run_settings(runs)
        .join(run_counts, "run_id", "left")
        .fillna(0, count_cols)
        .select(
            "run_id",
            *count_cols,
            _area_estimate().alias("estimate"),
            std_error.alias("std_error")
        )
    )


def estimate_convergence(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's ``hits`` and ``estimate`` at ``n`` = 1, 2, 4, ... and at its last point."""
    hit = F.col("hit").cast("int").alias("hit")
    trials = deduplicate_by_key(
        filter_valid_points(points, runs),
        "point_id",
        "run_id",
        "drawn_at",
        "half_width",
        hit,
    )
    cumulative = running_totals(
        trials, ["drawn_at", "point_id"], {"hits": "hit"}, ["run_id"]
    )
    n = F.col("n")
    return (
        cumulative.withColumnRenamed("place", "n")
        .filter((F.bit_count(n) == 1) | (n == F.col("group_size")))
        .select("run_id", n, "hits", _area_estimate().alias("estimate"))
    )


def point_uniformity(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Test whether each run's ``n`` valid points are uniformly distributed over its square.

    Returns Pearson's ``chi_square`` over 16 cells and a ``suspect`` flag at the 0.1% significance
    level. The flag is null if the sample is too small for the test.
    """
    return _compute_uniformity_stats(points, runs).select(
        "run_id", "n", "chi_square", "suspect"
    )


def run_accuracy(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run's ``estimate`` with the ``true_area`` of its circle clipped to its square.

    ``z_score`` is the error divided by the standard error for ``n`` uniform points. It is null if
    the run has no points, or if the circle covers the square and the estimate is always exact.
    """
    h, r = F.col("half_width"), F.col("radius")
    segment_area = r * r * F.acos(h / r) - h * F.sqrt(r * r - h * h)
    true_area = (
        F.when(r <= h, F.pi() * r * r)
        .when(
            r * r < 2 * h * h,
            F.least(F.pi() * r * r - 4 * segment_area, _square_area()),
        )
        .otherwise(_square_area())
    )
    area = F.col("true_area")
    std_error = F.sqrt(F.try_divide(area * (_square_area() - area), "n"))
    z_score = F.try_divide(F.col("estimate") - area, std_error)
    return (
        _compute_uniformity_stats(points, runs)
        .withColumns({"estimate": _area_estimate(), "true_area": true_area})
        .select("run_id", "n", "estimate", "true_area", z_score.alias("z_score"))
    )


def pooled_pi_estimate(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a pooled estimate of pi: ``runs``, ``n``, ``hits``, ``estimate`` and ``std_error``.

    A run is included if it has enough points for the uniformity test, passes that test, and its
    circle fits inside its square. Each of its points then has a hit probability of pi times
    ``radius^2 / square area``. The variance uses those probabilities at the pooled estimate,
    clamped half an observation away from 0 and 1 so that a finite sample never reports zero error.
    """
    n = F.col("n")
    hits = F.col("hits")
    radius = F.col("radius")
    hit_prob_per_pi = radius * radius / _square_area()
    hits_per_pi = F.sum(n * hit_prob_per_pi)
    clamped_pi = F.least(
        F.try_divide(F.greatest(F.sum(hits), F.lit(0.5)), hits_per_pi),
        F.try_divide(1 - 0.5 / F.sum(n), F.max(hit_prob_per_pi)),
    )
    variance = clamped_pi * (hits_per_pi - clamped_pi * F.sum(n * hit_prob_per_pi**2))
    return (
        _compute_uniformity_stats(points, runs)
        .filter(~F.col("suspect") & (radius <= F.col("half_width")))
        .agg(
            F.count("*").alias("runs"),
            coalesce_zero(F.sum(n)).alias("n"),
            coalesce_zero(F.sum(hits)).alias("hits"),
            F.try_divide(F.sum(hits), hits_per_pi).alias("estimate"),
            F.try_divide(F.sqrt(variance), hits_per_pi).alias("std_error"),
        )
    )


def radius_sweep(
    points: DataFrame, steps: int = 48, step_width: float = 1 / 32
) -> DataFrame:
    """Return the point count ``n``, ``hits`` and hit ``share`` for each ``step`` and ``radius``.

    Points with a null coordinate are excluded. Each point is counted once, in the first step whose
    radius contains it, and ``hits`` is the cumulative sum of the per-step counts.
    """
    if steps < 1 or not step_width > 0:
        raise ValueError("need at least one step and a positive step width")
    # The square root may have a rounding error, so the neighbouring steps are tested exactly.
    approx_step = F.ceil(F.sqrt(squared_distance("x", "y")) / step_width)
    first_step = (
        F.when(~within_radius("x", "y", steps * step_width), steps + 1)
        .when(within_radius("x", "y", (approx_step - 1) * step_width), approx_step - 1)
        .when(within_radius("x", "y", approx_step * step_width), approx_step)
        .otherwise(approx_step + 1)
    )
    step = F.greatest(first_step, F.lit(1)).alias("step")
    binned_points = deduplicate_by_key(
        points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()), "point_id", step
    )
    all_steps = points.sparkSession.range(1, steps + 1, numPartitions=1).toDF("step")
    counts = (
        binned_points.unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(F.count("point_id").alias("added"))
    )
    sweep = counts.select(
        F.col("step").cast("int"),
        (F.col("step") * step_width).alias("radius"),
        F.sum("added").over(Window.partitionBy()).alias("n"),
        F.sum("added").over(Window.orderBy("step")).alias("hits"),
    )
    return sweep.filter(F.col("step") <= steps).withColumn(
        "share", F.try_divide("hits", "n")
    )


def _compute_uniformity_stats(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's settings, ``n``, ``hits``, ``chi_square`` and ``suspect`` in one pass."""

    def bin_index(axis: str) -> Column:
        return sum(
            (F.col(axis) >= F.col("half_width") * edge).cast("int")
            for edge in _BIN_EDGES
        )

    cell = (bin_index("x") * (len(_BIN_EDGES) + 1) + bin_index("y")).alias("cell")
    trials = deduplicate_by_key(
        filter_valid_points(points, runs), "point_id", "run_id", cell, "hit"
    )
    n = F.col("n")
    # Use decimals to preserve precision: the statistic is a small difference of two large sums.
    n_squared = n.cast("decimal(18)") * n.cast("decimal(18)")
    run_counts = (
        hit_ratio(trials, "hit", by=["run_id", "cell"])
        .groupBy("run_id")
        .agg(
            F.sum(n).alias("n"),
            F.sum("hits").alias("hits"),
            F.sum(n_squared).alias("squares"),
        )
    )
    chi_square = F.try_divide(
        (_NUM_CELLS * F.col("squares") - n_squared).cast("double"), n
    )
    is_suspect = F.when(n >= _MIN_POINTS, chi_square > _CHI_SQUARE_CRITICAL_VALUE)
    return (
        resolve_run_settings(runs)
        .join(run_counts, "run_id", "left")
        .fillna(0, ["n", "hits"])
        .withColumns({"chi_square": chi_square, "suspect": is_suspect})
    )


def _area_estimate() -> Column:
    return F.try_divide(_square_area() * F.col("hits"), "n")


def _square_area() -> Column:
    return 4 * F.col("half_width") * F.col("half_width")
