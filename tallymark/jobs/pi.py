"""Monte Carlo estimate of pi from a table's keys, to check that key-based draws are uniform."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.draws import DEFAULT_SEED
from tallymark.operators.estimates import estimate_pi_from_keys
from tallymark.plans.workspace import materialize

_log = logging.getLogger(__name__)


def estimate_pi(
    spark: SparkSession,
    table_path: str,
    key_col: str,
    seed: int = DEFAULT_SEED,
    report: Callable[[str], None] = _log.info,
) -> DataFrame:
    """Run one trial per distinct key in a Parquet table and return ``(n, hits, estimate)``.

    A one-line summary is also passed to ``report``. The key column must exist and have an integer
    or string type.
    """
    estimate = materialize(
        estimate_pi_from_keys(spark.read.parquet(table_path), key_col, seed), "pi"
    )
    report(describe_estimate(*estimate.first()))
    return estimate


def describe_estimate(n: int, hits: int, estimate: float | None) -> str:
    """Format a one-line summary of the estimate and its deviation from pi in standard errors."""
    if estimate is None:
        return "No estimate of pi: there were no trials"
    std_error = math.sqrt(math.pi * (4 - math.pi) / n)
    return (
        f"Pi is roughly {estimate:.6f} ({hits} hits in {n} trials,"
        f" off by {abs(estimate - math.pi) / std_error:.1f} standard errors)"
    )
