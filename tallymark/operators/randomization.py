"""Test the significance of a difference between two experiment arms by re-randomizing them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.draws import DEFAULT_SEED, uniform_draw
from tallymark.operators.sampling import validate_key_column
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import materialize

_DRAWS_PER_TASK = 100_000_000


def randomization_test(
    df: DataFrame,
    unit_col: str,
    label_col: str,
    assignments: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare each label's proportion of rows across a 50/50 split of units, such as users.

    ``share_a`` and ``share_b`` come from the observed assignment, given by ``seed``. Of the
    ``assignments`` seeds starting at ``seed``, ``as_large`` counts those whose absolute difference
    is at least the observed one, and ``p_value`` is their fraction. Rows with a null unit or label
    are dropped. An empty arm has a null proportion and gives a difference of 0.

    Rows are pre-aggregated per unit, so the input is scanned once and highly active units cause
    no skew. Each task then emits only one partial sum per seed and label.
    """
    validate_key_column(df, unit_col)
    if assignments < 1:
        raise ValueError(f"need at least one assignment, got {assignments}")
    counts = (
        df.select(unit_col, label_col)
        .toDF("unit", "kind")
        .dropna()
        .groupBy("unit", "kind")
    )
    counts = materialize(counts.agg(F.count("*").alias("n")), "rows-per-unit")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, counts.count() * assignments // _DRAWS_PER_TASK)
    by_seed = materialize(
        counts.repartition(n_partitions, "unit")
        .groupBy("unit")
        .agg(F.collect_list(F.struct("kind", "n")).alias("kinds"))
        .withColumn(
            "seed", F.explode(F.sequence(F.lit(seed), F.lit(seed + assignments - 1)))
        )
        .withColumn("in_a", uniform_draw("unit", "arm", F.col("seed")) < 0.5)
        .select("seed", "in_a", F.inline("kinds"))
        .groupBy("seed", "kind")
        .agg(
            F.sum(F.when(F.col("in_a"), F.col("n")).otherwise(0)).alias("a"),
            F.sum(F.when(F.col("in_a"), 0).otherwise(F.col("n"))).alias("b"),
        ),
        "rows-per-arm",
    )
    arm_sizes = by_seed.groupBy("seed").agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b")
    )
    proportions = lookup_join(
        by_seed, materialize(arm_sizes, "arm-sizes"), "seed"
    ).withColumns(
        {"share_a": F.try_divide("a", "all_a"), "share_b": F.try_divide("b", "all_b")}
    )
    abs_diff = coalesce_zero(F.abs(F.col("share_a") - F.col("share_b")))
    # Each window partition has one row per assignment.
    n_as_extreme = F.count("*").over(
        Window.partitionBy("kind").orderBy(abs_diff.desc())
    )
    actual = proportions.withColumn("as_large", n_as_extreme).filter(
        F.col("seed") == seed
    )
    p_value = (F.col("as_large") / assignments).alias("p_value")
    return actual.select(
        F.col("kind").alias(label_col), "share_a", "share_b", "as_large", p_value
    )
