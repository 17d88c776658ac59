"""Pack tokenized documents into as few fixed-length training sequences as possible.

A sequence fits at most two pieces longer than a third of its capacity. These large pieces are
paired first: the longest unpaired piece is matched with the longest one that still fits. The
remaining pieces are placed by best-fit decreasing. Pieces are hash-partitioned into shards, which
all have the same length distribution and are packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    binary_array,
    iter_blocks,
    unpack_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from tallymark.llm.corpus import select_id_and_text, unwrap_rows
from tallymark.llm.tokenization import Encoder
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import materialize


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. The first piece of a long document holds the
    remainder; all later pieces fill a whole sequence. ``ids`` holds little-endian unsigned 32-bit
    integers, readable with ``numpy.frombuffer(ids, "<u4")``.

    A null or empty text yields only ``end_id``. Rows with a null or duplicate id are split
    independently, other columns are ignored, and empty input returns no rows.
    """
    _validate_capacity(capacity)
    emit_pieces = partial(_emit_pieces, Encoder(tokenizer_file), end_id, capacity)
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_id_and_text(docs, id_col, text_col).mapInArrow(emit_pieces, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = 100_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Every row, including duplicates, is placed exactly once, and each sequence is filled
    contiguously from offset 0. Sequence ids are unique but otherwise arbitrary. Existing columns
    with those two names are overwritten; other columns are preserved and excluded from the packing
    shuffle. Rows with a null or out-of-range length are not placed and get nulls.
    """
    _validate_capacity(capacity)
    # Materialize so that the row ids are stable when the placements are joined back.
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
        ),
        "pieces",
    )
    length = F.col("row.length").cast("long")
    short_pieces = indexed_pieces.filter(length.between(1, capacity - 1)).select(
        "number", length.alias("length")
    )
    n_shards = max(1, math.ceil(short_pieces.count() / pieces_per_shard))
    placements = short_pieces.groupBy(
        F.pmod(F.xxhash64("number"), F.lit(n_shards))
    ).applyInArrow(
        lambda shard: _pack_shard(capacity, shard),
        "number BIGINT, opener BIGINT, offset BIGINT",
    )
    placements = materialize(placements, "placements")
    rows = lookup_join(indexed_pieces, placements, "number", "left", unique_keys=True)
    is_full = length == capacity
    placement_columns = {
        "sequence_id": F.when(is_full, F.col("number")).otherwise(F.col("opener")),
        "offset": F.when(is_full, 0).otherwise(F.col("offset")),
    }
    return unwrap_rows(rows, placement_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, lengths)``; ``lengths`` gives attention boundaries."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id", "length")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        pieces.doc_id.alias("doc_ids"),
        pieces.length.alias("lengths"),
    )


def fill_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's indices. ``lengths`` must be sorted descending."""
    n_large = sum(3 * length > capacity for length in lengths)
    bins = _pair_large_items(lengths[:n_large], capacity)
    bins_by_gap = defaultdict(list)
    for items in bins:
        bins_by_gap[capacity - sum(lengths[item] for item in items)].append(items)
    gaps = sorted(bins_by_gap)
    for item in range(n_large, len(lengths)):
        gap_index = bisect_left(gaps, lengths[item])
        if gap_index == len(gaps):
            gap, items = capacity, []
            bins.append(items)
        else:
            gap = gaps[gap_index]
            items = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        items.append(item)
        gap -= lengths[item]
        if not bins_by_gap[gap]:
            insort(gaps, gap)
        bins_by_gap[gap].append(items)
    return bins


def _pair_large_items(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pair each item, longest first, with the longest remaining item that fits.

    A candidate that fits with one item also fits with all shorter ones, so a stack is enough.
    """
    bins, candidates = [], []
    longest, shortest = 0, len(lengths) - 1
    while longest <= shortest:
        while shortest > longest and lengths[longest] + lengths[shortest] <= capacity:
            candidates.append(shortest)
            shortest -= 1
        bins.append([longest, candidates.pop()] if candidates else [longest])
        longest += 1
    candidates.reverse()
    return bins + [candidates[i : i + 2] for i in range(0, len(candidates), 2)]


def _pack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
    bins = fill_bins(shard["length"].to_pylist(), capacity)
    order = np.concatenate(bins)
    counts = np.array([len(items) for items in bins])
    row_ids = shard["number"].to_numpy()[order]
    starts = lengths_to_offsets(shard["length"].take(order))
    first_in_bin = np.repeat(lengths_to_offsets(counts)[:-1], counts)
    return pa.table(
        {
            "number": row_ids,
            "opener": row_ids[first_in_bin],
            "offset": starts[:-1] - starts[first_in_bin],
        }
    )


def _emit_pieces(
    encoder: Encoder, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        offsets, ids = unpack_list_array(encoder.encode(block["text"]))
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        n_ids = np.diff(offsets) + 1
        n_pieces = -(-n_ids // capacity)
        row = row_indices(n_pieces)
        piece = concat_ranges(0, n_pieces)
        end = n_ids[row] - capacity * (n_pieces[row] - 1 - piece)
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": binary_array(lengths_to_offsets(length), ids),
            }
        )


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, got {capacity}")
