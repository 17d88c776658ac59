"""Batch jobs that fully recompute tables and publish them under an output directory.

Each table is a ``StoredTable``: a rerun overwrites it atomically, and a failed run leaves the
previous version in place. Use ``read_stored`` to read them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.draws import DEFAULT_SEED
from tallymark.operators.listings import find_malformed_lines, merge_listings
from tallymark.operators.sampling import assign_arms, bernoulli_sample
from tallymark.operators.spacing import find_nearest_neighbours
from tallymark.operators.trials import (
    validate_points,
    run_estimates,
    filter_valid_points,
)
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import materialize
from tallymark.sources.stored_table import overwrite_table

DEFAULT_SAMPLE_RATE = 0.1


def publish_merged_listings(lines: DataFrame, output_path: str) -> DataFrame:
    """Write malformed listing lines to ``quarantine`` and sum the valid ones into ``totals``."""
    overwrite_table(find_malformed_lines(lines), f"{output_path}/quarantine")
    return overwrite_table(merge_listings(lines), f"{output_path}/totals")


def publish_run_estimates(
    points: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Write per-run ``estimates``, and send invalid points to ``quarantine`` with a reason."""
    validated = materialize(validate_points(points, runs), "checked-points")
    invalid = validated.filter(F.col("invalid").isNotNull()).select("invalid.*")
    overwrite_table(invalid, f"{output_path}/quarantine")
    return overwrite_table(run_estimates(validated, runs), f"{output_path}/estimates")


def publish_point_spacing(
    points: DataFrame, runs: DataFrame, output_path: str
) -> DataFrame:
    """Write and return the nearest ``neighbours`` of valid points, and write per-run ``spacing``.

    ``spacing`` has the point count ``n``, the ``mean_distance`` to the nearest neighbour and the
    number of points ``coinciding`` with another.
    """
    neighbours = find_nearest_neighbours(filter_valid_points(points, runs))
    neighbours = overwrite_table(neighbours, f"{output_path}/neighbours")
    spacing = neighbours.groupBy("run_id").agg(
        F.count("*").alias("n"),
        F.avg("distance").alias("mean_distance"),
        F.count_if(F.col("distance") == 0).alias("coinciding"),
    )
    overwrite_table(spacing, f"{output_path}/spacing")
    return neighbours


def source_rate(default_rate: float = DEFAULT_SAMPLE_RATE) -> Column:
    """Return the ``sample_rate`` of a line joined with its source, or ``default_rate`` if null."""
    return F.coalesce("sample_rate", F.lit(default_rate))


def publish_line_sample(
    lines: DataFrame,
    sources: DataFrame,
    output_path: str,
    default_rate: float = DEFAULT_SAMPLE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a feed at per-source rates and write the lines and their weights to ``sample``."""
    columns = ["line_id", "source_id", "line"]
    rates = sources.select("source_id", "sample_rate")
    lines_with_rates = lookup_join(lines.select(columns), rates, "source_id", "left")
    sample = bernoulli_sample(
        lines_with_rates, "line_id", source_rate(default_rate), seed
    )
    return overwrite_table(sample.select(*columns, "weight"), f"{output_path}/sample")


def publish_assignment(
    events: DataFrame,
    condition: Column,
    arms: Mapping[str, float],
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign each ``user_id`` to an experiment arm and write the result to ``arms``.

    Returns one row per ``arm`` with its number of ``users``, the ``n`` events where ``condition``
    is not null, the ``hits`` where it is true and their ``share``. Events are pre-aggregated by
    user, so they are scanned once and a very active user causes no skew.
    """
    per_user = events.groupBy("user_id").agg(
        F.count(condition).alias("n"), F.count_if(condition).alias("hits")
    )
    assigned = overwrite_table(
        assign_arms(per_user, "user_id", arms, seed), f"{output_path}/arms"
    )
    per_arm = assigned.groupBy("arm").agg(
        F.count("user_id").alias("users"),
        F.sum("n").alias("n"),
        F.sum("hits").alias("hits"),
    )
    return per_arm.withColumn("share", F.try_divide("hits", "n"))
