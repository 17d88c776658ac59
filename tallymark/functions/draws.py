"""Deterministic pseudorandom numbers derived from a row's key.

Spark's ``rand(seed)`` depends on partitioning and row order, so a rerun or task retry may produce
different values. Hashing the key gives each row the same value across runs and clusters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42

_DRAW_BITS = 32


def uniform_draw(
    key: ColumnOrName, salt: str, seed: int | Column = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1): the first 32 bits of ``md5('<seed>:<salt>:<key>')`` / 2^32.

    Different salts give independent draws for the same key. A null key returns null.
    """
    prefix = F.concat_ws(":", F.lit(seed).cast("string"), F.lit(f"{salt}:"))
    digest = F.md5(F.concat(prefix, as_column(key).cast("string")))
    return (
        F.conv(F.substring(digest, 1, _DRAW_BITS // 4), 16, 10).cast("bigint")
        / 2.0**_DRAW_BITS
    )


def sample_draw(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Return the draw shared by all samples, so smaller samples are subsets of larger ones."""
    return uniform_draw(key, "sample", seed)
