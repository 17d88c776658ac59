"""Estimate the proportion of rows that match a predicate, and its margin of error."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, as_column, coalesce_zero
from tallymark.functions.draws import DEFAULT_SEED, sample_draw
from tallymark.functions.geometry import within_radius
from tallymark.operators.counting import deduplicate_by_key
from tallymark.operators.sampling import validate_key_column, uniform_draws
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import materialize

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def hit_ratio(
    df: DataFrame, predicate: ColumnOrName, scale: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) and predicate matches (``hits``); ``estimate = scale * hits / n``.

    Rows with a null predicate are excluded from both counts. Without ``by`` there is exactly one
    result row, which is ``(0, 0, null)`` for empty input.
    """
    # Project first, because Spark rejects a nondeterministic predicate inside an aggregate.
    trials = df.select(*by, as_column(predicate).alias("_hit"))
    counts = trials.groupBy(*by).agg(
        F.count("_hit").alias("n"), F.count_if("_hit").alias("hits")
    )
    return counts.withColumn(
        "estimate", F.try_divide(float(scale) * F.col("hits"), "n")
    )


def estimate_pi_from_keys(
    df: DataFrame, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a Monte Carlo estimate of pi from one random point per distinct key.

    A result far from pi indicates that the draws for these keys are unsuitable for sampling.
    """
    validate_key_column(df, key_col)
    keys = deduplicate_by_key(df, key_col)
    return hit_ratio(
        uniform_draws(keys, key_col, seed=seed), within_radius("x", "y"), scale=4.0
    )


def weighted_hit_ratio(
    sample: DataFrame, predicate: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate a proportion from a sample in which each row represents ``weight`` rows.

    Returns ``sample_n``, ``sample_hits``, ``estimated_n``, ``estimated_hits`` and ``share``.
    """
    is_hit = as_column(predicate)
    totals = sample.groupBy(*by).agg(
        F.count("*").alias("sample_n"),
        F.count_if(is_hit).alias("sample_hits"),
        coalesce_zero(F.sum("weight")).alias("estimated_n"),
        coalesce_zero(F.sum(F.when(is_hit, F.col("weight")))).alias("estimated_hits"),
    )
    return totals.withColumn("share", F.try_divide("estimated_hits", "estimated_n"))


def estimate_to_precision(
    df: DataFrame,
    key_col: str,
    by: Sequence[str],
    evaluate: Callable[[DataFrame], DataFrame],
    max_margin: float = 0.02,
    min_n: int = 100,
    doublings: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Double each group's sample until its hit ratio is within ``max_margin`` at 95% confidence.

    ``evaluate`` is the expensive step: it maps rows of ``df`` to one row per key with the key, the
    ``by`` columns and a boolean ``hit``. The sampling rate grows from ``2^-doublings`` to 1. Each
    group reports the first sample that satisfies ``min_n`` and ``max_margin``, or else the last:
    ``doublings`` performed, ``n``, ``hits``, ``share``, ``margin`` and ``reached``.

    The samples are nested, so two passes suffice. The first evaluates the smallest sample, on
    which every large group converges. The remaining groups must therefore be small, so the second
    pass evaluates them in full and computes all their samples at once.
    """
    validate_key_column(df, key_col)
    df = df.filter(F.col(key_col).isNotNull())
    # The bit length of a key's scaled draw is the number of doublings before it enters the sample.
    scaled_draw = F.floor(sample_draw(key_col, seed) * 2.0**doublings)
    level = F.length(F.bin(2 * scaled_draw + 1)) - 1

    def estimate(subset: DataFrame, max_level: int) -> DataFrame:
        stats = _nested_sample_counts(
            evaluate(subset).withColumn("entry", level), by, max_level
        )
        return stats.withColumn(
            "reached", (F.col("n") >= min_n) & (F.col("margin") <= max_margin)
        )

    converged = materialize(
        estimate(df.filter(scaled_draw == 0), 0).filter("reached"), "settled-groups"
    )
    # Use a struct as the join key so that null group values still match.
    group_key = (F.struct(*by) if by else F.lit(0)).alias("_group")
    pending = lookup_join(
        df.select("*", group_key), converged.select(group_key), "_group", "anti"
    )
    candidates = estimate(pending.drop("_group"), doublings).filter(
        F.col("reached") | (F.col("doublings") == doublings)
    )
    earliest = F.min(F.struct(*(name for name in candidates.columns if name not in by)))
    remaining = (
        candidates.groupBy(*by)
        .agg(earliest.alias("stop"))
        .filter(F.col("stop").isNotNull())
    )
    return converged.unionByName(remaining.select(*by, "stop.*"))


def _nested_sample_counts(
    evaluated: DataFrame, by: Sequence[str], max_level: int
) -> DataFrame:
    """Return each group's cumulative counts for each number of doublings up to ``max_level``."""
    ratio = F.col("hits") / F.col("n")
    return (
        hit_ratio(evaluated, "hit", by=[*by, "entry"])
        .withColumn("doublings", F.explode(F.sequence("entry", F.lit(max_level))))
        .groupBy(*by, "doublings")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .withColumns(
            {"share": ratio, "margin": _Z_95 * F.sqrt(ratio * (1 - ratio) / F.col("n"))}
        )
    )
