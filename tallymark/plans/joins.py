"""Lookup joins that handle large lookup tables and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallymark.functions.columns import coalesce_zero
from tallymark.plans.workspace import materialize
from tallymark.sources.filesystem import Location

# Session settings: the maximum decoded size and row count of a broadcast lookup, and the maximum
# number of rows per key to send to a single task.
BROADCAST_BYTES = "spark.tallymark.broadcastBytes"
BROADCAST_ROWS = "spark.tallymark.broadcastRows"
ROWS_PER_SHARD = "spark.tallymark.rowsPerShard"
_DEFAULTS = {
    BROADCAST_BYTES: 24 << 20,
    BROADCAST_ROWS: 500_000,
    ROWS_PER_SHARD: 100_000,
}

# Any key outside the top 100,000 accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_MAX_SHARDS = 10_000
_STREAM_SHARDS = 32

# The Bloom filter packs a few keys into each 64-bit slot, capped at 64 MB including slot indexes.
_KEYS_PER_SLOT = 4
_MAX_SLOTS = 4 << 20

_SHORT_KEY_BYTES = 32


def get_setting(df: DataFrame, name: str) -> int:
    """Read one of this module's settings from the session of ``df``, or return its default."""
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Join ``left`` with ``lookup`` on ``key``; ``how`` is inner, left, semi or anti.

    ``lookup`` is read twice, so it should be file-backed, optionally filtered or projected. If it
    has no input files, it is materialized first. If it ``fits_broadcast``, ``left`` is not
    shuffled. Otherwise a shuffle join is used, with each hot key of ``left`` salted into shards.
    Detecting hot keys takes an extra pass over ``left``, unless the caller passes ``key_counts``
    as ``(key, n)`` or sets ``unique_keys`` to declare that its keys are unique.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not lookup.inputFiles():
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return left.join(F.broadcast(lookup), key, how)
    # Without the hints, Spark would still broadcast a lookup whose compressed files look small.
    if unique_keys:
        return left.join(lookup.hint("merge"), key, how)

    if left.isStreaming:
        # A stream's keys cannot be counted in advance, so salt every key.
        left, lookup = (
            df.withColumn("_shards", F.lit(_STREAM_SHARDS)) for df in (left, lookup)
        )
    else:
        hot_keys = _find_hot_keys(
            left.select(key, F.lit(1)) if key_counts is None else key_counts, key
        )
        left, lookup = (_with_shard_count(df, key, hot_keys) for df in (left, lookup))
    # Salt by partition ID: it spreads even identical rows and is stable across task retries.
    left = left.withColumn("_shard", F.pmod(F.spark_partition_id(), "_shards"))
    lookup = lookup.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    lookup = lookup.drop("_shards").hint("merge")
    return left.drop("_shards").join(lookup, [key, "_shard"], how).drop("_shard")


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Drop nearly all rows whose key is not in ``keys``, without shuffling ``df``.

    Use this before a selective join on many wide rows, when even the keys are too large to
    broadcast. A bounded Bloom filter sized for about ``n_keys`` keys is broadcast instead. It has
    no false negatives; the false positive rate is 0.5% up to 16 million keys and rises beyond that.
    """
    n_slots = min(_MAX_SLOTS, n_keys // _KEYS_PER_SLOT + 1)
    hash_cols = {"_hash": F.xxhash64(F.col(key).cast("string"))}
    slot = F.pmod(F.shiftright("_hash", 24), F.lit(n_slots)).alias("_slot")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(_hash >> {6 * i} & 63))" for i in range(4))
    )
    bloom_filter = (
        keys.withColumns(hash_cols).groupBy(slot).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = (
        df.withColumns(hash_cols)
        .select("*", slot)
        .join(F.broadcast(bloom_filter), "_slot")
    )
    return joined.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).select(
        df.columns
    )


def materialize_frequent_rows(
    lookup: DataFrame, key: str, frequency: Column
) -> DataFrame:
    """Materialize a lookup's most frequent rows, up to the broadcast limits.

    The key must be a string and the other columns numeric. In natural language text these rows
    cover most lookups, leaving only the long tail for a shuffle join.
    """
    row_bytes = 8 * (len(lookup.columns) + 1) + _SHORT_KEY_BYTES
    max_rows = min(
        get_setting(lookup, BROADCAST_ROWS),
        get_setting(lookup, BROADCAST_BYTES) // row_bytes,
    )
    short_keys = lookup.filter(F.octet_length(key) <= _SHORT_KEY_BYTES)
    return materialize(
        short_keys.orderBy(frequency.desc(), key).limit(max_rows), "frequent-keys"
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a file-backed table is within the session's row and decoded size limits.

    Tables with large files are rejected without a scan. Small files may be highly compressed, so
    their rows are scanned to estimate the decoded size.
    """
    remaining_bytes = max_bytes = get_setting(table, BROADCAST_BYTES)
    for uri in table.inputFiles():
        remaining_bytes -= sum(Location.from_uri(table.sparkSession, uri).file_sizes())
        if remaining_bytes < 0:
            return False
    row_bytes = _estimate_decoded_bytes(F.struct("*"), table.schema)
    n_rows, n_bytes = table.coalesce(1).agg(F.count("*"), F.sum(row_bytes)).collect()[0]
    return n_rows <= get_setting(table, BROADCAST_ROWS) and (n_bytes or 0) <= max_bytes


def _estimate_decoded_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size: eight bytes plus any variable-length content."""
    size = F.lit(0)
    if isinstance(dtype, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(dtype, StructType):
        size = sum(
            (_estimate_decoded_bytes(value[f.name], f.dataType) for f in dtype), size
        )
    elif isinstance(dtype, MapType):
        size = _estimate_decoded_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        size += _estimate_decoded_bytes(F.map_values(value), ArrayType(dtype.valueType))
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size = F.array_size(value).cast("long") * 8
    elif isinstance(dtype, ArrayType):
        zero = F.lit(0).cast("long")
        size = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_decoded_bytes(x, dtype.elementType),
        )
    return coalesce_zero(size).cast("long") + 8


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return the shard count for each hot key. Keys are hashed, so the result is at most 2 MB."""
    counts = key_counts.toDF(key, "_rows")
    n_shards = F.ceil(F.sum("_rows") / get_setting(counts, ROWS_PER_SHARD))
    hot_keys = (
        counts.groupBy(F.xxhash64(F.col(key).cast("string")).alias("_key_hash"))
        .agg(F.least(n_shards, F.lit(_MAX_SHARDS)).cast("int").alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )
    return materialize(hot_keys, "hot-keys")


def _with_shard_count(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    hashed = df.withColumn("_key_hash", F.xxhash64(F.col(key).cast("string")))
    return hashed.join(F.broadcast(hot_keys), "_key_hash", "left").select(
        *df.columns, F.coalesce("_shards", F.lit(1)).alias("_shards")
    )
