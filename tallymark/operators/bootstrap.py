"""Estimate the uncertainty of a ratio by bootstrap resampling of its units."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.draws import DEFAULT_SEED
from tallymark.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def bootstrap_ratio(
    df: DataFrame,
    size_col: str,
    hits_col: str,
    replicates: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample rows with replacement and sum two integer columns per ``replicate``.

    Returns the sums as ``n`` and ``hits``, and their ratio as ``share``.

    Uses the Poisson bootstrap, in which each row is drawn Poisson(1) times. Rows with equal values
    are interchangeable, so a group of m such rows is drawn Poisson(m) times. Rows are therefore
    grouped by value first, and the cost of a replicate depends only on the number of groups.
    """
    if replicates < 1:
        raise ValueError(f"need at least one replicate, got {replicates}")
    groups = (
        df.groupBy(
            coalesce_zero(size_col).alias("size"), coalesce_zero(hits_col).alias("hits")
        )
        .agg(F.count("*").alias("units"))
        .withColumn(
            "seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "size", "hits"), 1)
        )
    )
    sums = groups.mapInArrow(
        partial(_resample, replicates), "replicate INT, n BIGINT, hits BIGINT"
    )
    # Ensure one output row per replicate, even for empty input.
    replicate_ids = df.sparkSession.range(1, replicates + 1, numPartitions=1)
    replicate_ids = replicate_ids.select(F.col("id").cast("int").alias("replicate"))
    return (
        sums.unionByName(replicate_ids, allowMissingColumns=True)
        .groupBy("replicate")
        .agg(
            coalesce_zero(F.sum("n")).alias("n"),
            coalesce_zero(F.sum("hits")).alias("hits"),
        )
        .withColumn("share", F.try_divide("hits", "n"))
    )


def _resample(
    replicates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums for each replicate.

    Each group has its own seed, so the draws are independent of partitioning.
    """
    n, hits = np.zeros((2, replicates), np.int64)
    for batch in batches:
        for group in batch.to_pylist():
            weights = np.random.default_rng(group["seed"]).poisson(
                group["units"], replicates
            )
            n += weights * group["size"]
            hits += weights * group["hits"]
    replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
    yield pa.record_batch({"replicate": replicate_ids, "n": n, "hits": hits})
