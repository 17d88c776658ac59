"""Deterministic random draws and sampling.

Row selection depends only on the key and the seed, so a sample is unaffected by reruns, duplicate
rows or partitioning. Rows with equal keys are assumed to be duplicates.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tallymark.functions.columns import ColumnOrName, as_column
from tallymark.functions.draws import DEFAULT_SEED, sample_draw, uniform_draw
from tallymark.operators.counting import deduplicate_by_key, word_count_per_row
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import top_k_distinct, top_k_per_group
from tallymark.plans.workspace import materialize

_MAX_BROADCAST_KEYS = 500_000


def validate_key_column(df: DataFrame, key_col: str) -> None:
    """Fail unless the column exists and is an integer or a string, whose text form is stable."""
    if key_col not in df.columns:
        raise ValueError(f"no key column {key_col!r} among {', '.join(df.columns)}")
    key_type = df.schema[key_col].dataType
    if not isinstance(key_type, IntegralType | StringType):
        raise ValueError(
            f"key column {key_col!r} must be an integer or a string, not {key_type.simpleString()}"
        )


def uniform_draws(
    df: DataFrame,
    key_col: str,
    names: Sequence[str] = ("x", "y"),
    low: float = -1.0,
    high: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one independent column per name, uniform in [low, high). Null keys produce nulls."""
    validate_key_column(df, key_col)
    if not 0 < high - low < float("inf"):
        raise ValueError(f"need a finite range with low < high, got [{low}, {high})")
    return df.withColumns(
        {name: uniform_draw(key_col, name, seed) * (high - low) + low for name in names}
    )


def assign_arms(
    df: DataFrame, key_col: str, arms: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each key an ``arm`` in proportion to the arm sizes. Null keys get 'unassigned'."""
    validate_key_column(df, key_col)
    if not arms or min(arms.values()) <= 0:
        raise ValueError("need at least one arm, and a positive size for each")
    draw = uniform_draw(key_col, "arm", seed)
    bounds = list(accumulate(arms.values()))
    arm = F.when(F.col(key_col).isNull(), "unassigned")
    for name, bound in zip(arms, bounds[:-1]):
        arm = arm.when(draw < bound / bounds[-1], name)
    return df.withColumn("arm", arm.otherwise(list(arms)[-1]))


def sample_at_rate(
    df: DataFrame, key_col: str, rate: Column | float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample keys with probability ``rate``, keeping duplicates, and add ``weight = 1 / rate``."""
    validate_key_column(df, key_col)
    if not isinstance(rate, Column) and not 0 <= rate <= 1:
        raise ValueError(f"rate must be from 0 to 1, got {rate}")
    sampled = df.filter(sample_draw(key_col, seed) < rate)
    return sampled.withColumn("weight", F.try_divide(F.lit(1.0), F.lit(rate)))


def bernoulli_sample(
    df: DataFrame, key_col: str, rate: Column | float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like ``sample_at_rate``, but deduplicated to one row per key. Only the sample is shuffled."""
    return sample_at_rate(df, key_col, rate, seed).distinct()


def fixed_size_sample(
    df: DataFrame, key_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` keys uniformly without replacement by taking the smallest draws ``u``.

    Sampling the union of per-batch samples equals sampling all the data, so the sample can be
    maintained incrementally. Keys are selected first, then broadcast to join back to their rows.
    """
    validate_key_column(df, key_col)
    keys = df.filter(F.col(key_col).isNotNull()).select(key_col)
    top_k = top_k_distinct(
        keys.withColumn("u", sample_draw(key_col, seed)), ["u", key_col], size
    )
    top_k = F.broadcast(top_k) if size <= _MAX_BROADCAST_KEYS else top_k
    return df.join(top_k, key_col).select(*df.columns, "u").distinct()


def stratified_sample(
    df: DataFrame,
    key_col: str,
    strata: Sequence[str],
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` keys uniformly from each stratum, or all keys if it has fewer.

    Adds ``place`` and ``weight``, the number of keys that each sampled key represents. Keys are
    selected first, then joined back to the input to fetch the remaining columns.
    """
    validate_key_column(df, key_col)
    df = df.filter(F.col(key_col).isNotNull())
    candidates = deduplicate_by_key(df, key_col, *strata)
    draws = candidates.withColumn("_u", sample_draw(key_col, seed))
    # Use a struct as the join key so that null stratum values still match.
    stratum = F.struct(*strata).alias("_stratum")
    top_k = top_k_per_group(draws, strata, ["_u", key_col], size).select(
        stratum, key_col, "place"
    )
    stratum_sizes = candidates.groupBy(*strata).count().select(stratum, "count")
    weight = F.col("count") / F.least("count", F.lit(size))
    top_k = top_k.join(stratum_sizes, "_stratum").select(
        key_col, "place", weight.alias("weight")
    )
    sampled = lookup_join(df, materialize(top_k, "chosen-keys"), key_col)
    return sampled.select(*df.columns, "place", "weight").distinct()


def weighted_sample(
    df: DataFrame, key_col: str, weight_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select ``size`` keys by priority sampling, which favours keys with higher weights.

    Returns the key, its weight, ``priority = u / weight`` and ``place``. Keys with a null or
    non-positive weight are never sampled.
    """
    validate_key_column(df, key_col)
    weight = F.col(weight_col)
    priority = F.when(weight > 0, sample_draw(key_col, seed) / weight)
    candidates = df.select(key_col, weight_col, priority.alias("priority"))
    # Filter last so that Spark does not evaluate an expensive weight expression twice.
    top_k = top_k_distinct(candidates, [F.asc_nulls_last("priority"), key_col], size)
    return top_k.filter(F.col("priority").isNotNull())


def vocabulary_sample(
    counts: DataFrame, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each ``(word, n)`` row with probability ``rate``, and add the word's draw ``u``.

    If ``counts`` is not yet computed, Spark pushes the filter down and shuffles only sampled words.
    """
    return counts.select("word", sample_draw("word", seed).alias("u"), "n").filter(
        F.col("u") < rate
    )


def sampled_word_count(
    df: DataFrame,
    key_col: str,
    text_col: ColumnOrName,
    rate: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate word counts from a Bernoulli sample of rows; only sampled rows are tokenized.

    Returns ``word``, ``sample_n``, the Horvitz-Thompson ``estimate`` rounded to an integer and its
    ``std_error``, which accounts for occurrences in the same row being sampled together.
    """
    if rate <= 0:
        raise ValueError(f"rate must be positive, got {rate}")
    texts = df.select(key_col, as_column(text_col).alias("_text"))
    counts = word_count_per_row(bernoulli_sample(texts, key_col, rate, seed), "_text")
    weight = 1 / rate
    return counts.groupBy("word").agg(
        F.sum("n").alias("sample_n"),
        F.rint(F.sum("n") * weight).cast("bigint").alias("estimate"),
        F.sqrt(weight * (weight - 1) * F.sum(F.pow("n", 2))).alias("std_error"),
    )
