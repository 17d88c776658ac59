"""Group billions of small records by hash, packing many records into each Spark row.

Per-row shuffle overhead outweighs a record that holds only a hash and a position. Each task
therefore packs all its records for a bucket into one compressed row, and Spark groups the packed
rows. With very many buckets each packed row would be nearly empty, so the records are instead
shuffled in several passes, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymark.llm.arrays import mix64, runs

# Spark config keys: target records per bucket, and maximum fan-out per shuffle pass.
BUCKET_RECORDS_CONF = "spark.tallymark.bucketRecords"
FAN_OUT_CONF = "spark.tallymark.fanOut"

_PACKED_SCHEMA = (
    "step INT, address INT, n_columns INT, n_records BIGINT, payload BINARY"
)
_PACKED_ARROW_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "address": pa.int32(),
        "n_columns": pa.int32(),
        "n_records": pa.int64(),
        "payload": pa.binary(),
    }
)


class Records(NamedTuple):
    """Columns of 64-bit integers to be processed by ``step``, with ``route`` as partition key."""

    step: int
    route: np.ndarray
    columns: Sequence[np.ndarray]


def group_records(
    df: DataFrame,
    emit: Callable[[Iterator[pa.RecordBatch]], Iterable[Records]],
    steps: Sequence[Callable],
    schema: str,
    n_records: int,
) -> DataFrame:
    """Apply ``steps``, bucket by bucket, to the records that ``emit`` produces from ``df``.

    Each step receives its bucket's columns as int64 arrays and returns ``Records`` for a later
    step; the last step returns an Arrow table matching ``schema``. ``n_records`` is an estimate
    used to choose the number of buckets. Routes must be well-mixed hashes, and ``emit`` must reduce
    hot keys to avoid skew. If its output depends on row order, ``df`` must be materialized or
    sorted, so that a task retried after an executor failure produces the same packed rows.
    """
    spark = df.sparkSession
    records_per_bucket = int(spark.conf.get(BUCKET_RECORDS_CONF, "1500000"))
    fan_out = int(spark.conf.get(FAN_OUT_CONF, "1024"))
    n_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_records / records_per_bucket)
    )
    # Each shuffle pass narrows a record's destination to a range of this many partitions.
    spans = [1]
    while spans[0] * fan_out < n_buckets:
        spans.insert(0, spans[0] * fan_out)

    def emit_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in emit(batches):
            yield from _pack_records(records, n_buckets, spans[0]).to_batches()

    def shuffle_and_apply(
        packed: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        grouped = packed.repartitionById(n_buckets, "address").groupBy("address")
        return grouped.applyInArrow(func, output_schema)

    packed = df.mapInArrow(emit_packed, _PACKED_SCHEMA)
    for step_index, step in enumerate(steps):
        for span in spans[1:]:
            packed = shuffle_and_apply(
                packed,
                _make_shuffle_stage(step_index, None, n_buckets, span),
                _PACKED_SCHEMA,
            )
        if step_index < len(steps) - 1:
            packed = shuffle_and_apply(
                packed,
                _make_shuffle_stage(step_index, step, n_buckets, spans[0]),
                _PACKED_SCHEMA,
            )
    return shuffle_and_apply(
        packed, lambda group: steps[-1](*_unpack_records(group)[1:]), schema
    )


def _make_shuffle_stage(
    step_index: int, step: Callable | None, n_buckets: int, span: int
) -> Callable:
    """Build a function that unpacks one step's records, applies ``step`` if given, and repacks.

    Rows for other steps pass through without being unpacked.
    """

    def process_group(packed: pa.Table) -> pa.Table:
        is_current_step = pc.field("step") == step_index
        current = packed.filter(is_current_step)
        passthrough = packed.filter(~is_current_step).cast(_PACKED_ARROW_SCHEMA)
        if not len(current):
            return passthrough
        bucket, *columns = _unpack_records(current)
        records = step(*columns) if step else Records(step_index, bucket, columns)
        return pa.concat_tables([passthrough, _pack_records(records, n_buckets, span)])

    return process_group


def _pack_records(records: Records, n_buckets: int, span: int) -> pa.Table:
    bucket = records.route.view(np.uint64) % np.uint64(n_buckets)
    target = (bucket // np.uint64(span)).astype(np.min_scalar_type(n_buckets // span))
    order = np.argsort(target, kind="stable")
    columns = [bucket, *records.columns]
    # Group bytes by significance so that small and repeated values compress well.
    byte_planes = np.empty((len(columns), 8, len(order)), np.uint8)
    for plane, column in zip(byte_planes, columns):
        plane[:] = column[order].view(np.uint8).reshape(-1, 8).T
    starts, lengths = runs(target[order])
    # An order-independent checksum spreads packed rows deterministically across their span.
    checksums = mix64(
        np.add.reduceat(sum(c.view(np.uint64) for c in columns)[order], starts)
    )
    packed_rows = []
    for start, length, checksum in zip(starts, lengths, checksums.tolist()):
        raw_bytes = byte_planes[:, :, start : start + length].tobytes()
        payload = pa.compress(raw_bytes, "zstd", asbytes=True)
        span_start = int(target[order[start]]) * span
        partition_id = span_start + checksum % min(span, n_buckets - span_start)
        values = (records.step, partition_id, len(columns), length, payload)
        packed_rows.append(dict(zip(_PACKED_ARROW_SCHEMA.names, values)))
    return pa.Table.from_pylist(packed_rows, _PACKED_ARROW_SCHEMA)


def _unpack_records(packed: pa.Table) -> np.ndarray:
    n_columns = packed["n_columns"][0].as_py()
    lengths = packed["n_records"].to_pylist()
    columns = np.empty((n_columns, sum(lengths), 8), np.uint8)
    start = 0
    for payload, length in zip(packed["payload"], lengths):
        raw_bytes = pa.decompress(payload.as_buffer(), 8 * n_columns * length, "zstd")
        byte_planes = np.frombuffer(raw_bytes, np.uint8).reshape(n_columns, 8, length)
        for byte in range(8):
            columns[:, start : start + length, byte] = byte_planes[:, byte]
        start += length
    return columns.view(np.int64)[:, :, 0]
