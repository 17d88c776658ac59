"""Queries over the recorded Monte Carlo runs in ``trial_runs`` and ``trial_points``."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.geometry import within_radius
from tallymark.jobs.publish import publish_point_spacing, publish_run_estimates
from tallymark.operators import trials
from tallymark.operators.estimates import hit_ratio
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.sources.tables import read_table


def points_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the point in each ``trial_points`` row lies in the unit circle."""
    return _read_points(spark, data_dir).select(
        "point_id", within_radius("x", "y").alias("inside")
    )


POINTS_WITHIN_RADIUS_SQL = (
    "SELECT point_id, x * x + y * y <= 1 AS inside FROM trial_points"
)


def points_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four times the fraction of ``trial_points`` rows that lie in the unit circle."""
    return hit_ratio(_read_points(spark, data_dir), within_radius("x", "y"), scale=4.0)


POINTS_HIT_RATIO_SQL = sql.circle_ratio("trial_points")


def run_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's area estimate and standard error, quarantining invalid points."""
    output_path = new_work_folder(spark, "run-estimates")
    return publish_run_estimates(
        _read_points(spark, data_dir), _runs(spark, data_dir), output_path
    )


RUN_ESTIMATES_SQL = f"""
SELECT run_id, count(*) FILTER (valid) AS n, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (hit) AS hits, 4 * h * h * hits / nullif(n, 0) AS estimate,
       4 * h * h * sqrt(hits / nullif(n, 0) * (1 - hits / n) / n) AS std_error
FROM {sql.RUN_SETTINGS} LEFT JOIN {sql.VALIDATED_POINTS} USING (run_id, h) GROUP BY run_id, h
"""


def estimate_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the convergence of each run's estimate as its sample size grows."""
    return trials.estimate_convergence(
        _read_points(spark, data_dir), _runs(spark, data_dir)
    )


ESTIMATE_CONVERGENCE_SQL = f"""
SELECT run_id, row_number() OVER drawn AS n,
       CAST(sum(CAST(hit AS INTEGER)) OVER drawn AS BIGINT) AS hits,
       4 * h * h * hits / n AS estimate
FROM {sql.VALIDATED_POINTS} WHERE valid
WINDOW drawn AS (PARTITION BY run_id ORDER BY drawn_at, point_id)
QUALIFY n & (n - 1) = 0 OR n = count(*) OVER (PARTITION BY run_id)
"""


def point_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's points are uniform over its square, using a chi-square test."""
    return trials.point_uniformity(
        _read_points(spark, data_dir), _runs(spark, data_dir)
    )


POINT_UNIFORMITY_SQL = f"""
WITH cells AS (
    SELECT run_id, count(*) AS found, sum(count(*)) OVER (PARTITION BY run_id) / 16 AS expected
    FROM {sql.VALIDATED_POINTS} WHERE valid
    GROUP BY run_id, x >= -h / 2, x >= 0, x >= h / 2, y >= -h / 2, y >= 0, y >= h / 2)
SELECT run_id, CAST(coalesce(sum(found), 0) AS BIGINT) AS n,
       sum(pow(found - expected, 2) / expected) + (16 - count(found)) * max(expected) AS chi_square,
       CASE WHEN n >= 80 THEN chi_square > 37.697 END AS suspect
FROM trial_runs LEFT JOIN cells USING (run_id) GROUP BY run_id
"""


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each run's estimate against the true area."""
    return trials.run_accuracy(_read_points(spark, data_dir), _runs(spark, data_dir))


# Each octant of the true area is a triangle, ending where the circle intersects the square's edge,
# plus a circular sector.
RUN_ACCURACY_SQL = f"""
SELECT run_id, n, estimate, true_area,
       (estimate - true_area) / nullif(sqrt(true_area * (4 * h * h - true_area) / n), 0) AS z_score
FROM (SELECT *, least(sqrt(greatest(r * r - h * h, 0)), h) AS edge,
             4 * h * edge + 4 * r * r * (pi() / 4 - atan(edge / h)) AS true_area
      FROM ({RUN_ESTIMATES_SQL}) JOIN {sql.RUN_SETTINGS} USING (run_id))
"""


def pooled_pi_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pooled estimate of pi from the runs that pass the uniformity test."""
    return trials.pooled_pi_estimate(
        _read_points(spark, data_dir), _runs(spark, data_dir)
    )


POOLED_PI_ESTIMATE_SQL = f"""
WITH passed AS (
        SELECT n, hits, pow(r / h / 2, 2) AS chance
        FROM ({RUN_ESTIMATES_SQL}) JOIN {sql.RUN_SETTINGS} USING (run_id)
        WHERE r <= h AND run_id IN (SELECT run_id FROM ({POINT_UNIFORMITY_SQL}) WHERE NOT suspect)),
     run AS (
        SELECT *, chance * least(greatest(sum(hits) OVER (), 0.5e0) / sum(n * chance) OVER (),
                                 (1 - 0.5e0 / sum(n) OVER ()) / max(chance) OVER ()) AS p
        FROM passed)
SELECT count(*) AS runs, CAST(coalesce(sum(run.n), 0) AS BIGINT) AS n,
       CAST(coalesce(sum(run.hits), 0) AS BIGINT) AS hits,
       sum(run.hits) / sum(run.n * chance) AS estimate,
       sqrt(sum(run.n * p * (1 - p))) / sum(run.n * chance) AS std_error
FROM run
"""


def nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each valid point's nearest neighbour in its run to detect rounded or duplicate draws."""
    output_path = new_work_folder(spark, "point-spacing")
    return publish_point_spacing(
        _read_points(spark, data_dir), _runs(spark, data_dir), output_path
    )


NEAREST_POINTS_SQL = f"""
WITH used AS (SELECT point_id, run_id, x, y FROM {sql.VALIDATED_POINTS} WHERE valid),
     pairs AS (
        SELECT a.point_id, a.run_id, b.point_id AS other,
               (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS squared
        FROM used AS a LEFT JOIN used AS b ON a.run_id = b.run_id AND a.point_id <> b.point_id)
SELECT point_id, run_id, first(other ORDER BY squared, other) AS neighbour_id,
       sqrt(min(squared)) AS distance
FROM pairs GROUP BY ALL
"""


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of all points within each of 48 radii, from 1/32 to 1.5."""
    return trials.radius_sweep(_read_points(spark, data_dir))


RADIUS_SWEEP_SQL = """
WITH points AS (SELECT DISTINCT point_id, x * x + y * y AS squared FROM trial_points)
SELECT CAST(step AS INTEGER) AS step, radius, n, hits, hits / nullif(n, 0) AS share
FROM (SELECT step, radius, (SELECT count(squared) FROM points) AS n,
             (SELECT count(*) FROM points WHERE squared <= radius * radius) AS hits
      FROM (SELECT range AS step, range / 32 AS radius FROM range(1, 49)))
"""


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_points")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_runs")
