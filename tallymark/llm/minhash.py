"""MinHash sketches and LSH candidate pair generation with tensored banding.

Standard banding computes four independent minhashes per hash table. Here each document gets a few
half-keys of two minhashes each, and every pair of half-keys is the key of one table: 20 half-keys
give 190 tables from 40 minhashes instead of 760. Two sets share a bucket if any two of their
half-keys match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymark.llm.arrays import (
    binary_array,
    unpack_binary_array,
    iter_blocks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tallymark.llm.parcels import Records, group_records
from tallymark.llm.words import Words, rabin_karp

_ELECT, _DEDUPLICATE = range(2)
_KEYS_PER_BLOCK = 600_000


def half_keys_needed(threshold: float, miss_rate: float) -> int:
    """Return the fewest half-keys with a false negative rate <= ``miss_rate`` at ``threshold``."""
    p_match = threshold**2
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1) <= miss_rate
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """
    words = Words.split(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = rabin_karp(words.hashes(), starts, np.repeat(widths, counts)).view(
        np.int64
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_idx, _ = runs(shingles, np.repeat(offsets[:-1], counts))
    return np.searchsorted(distinct_idx, offsets), shingles[distinct_idx]


def sketch(texts: DataFrame, width: int, n_half_keys: int) -> DataFrame:
    """Compute a MinHash sketch ``(doc_id, n_shingles, fingerprint, half_keys)`` per document.

    Identical shingle sets have the same fingerprint.
    """
    schema = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, half_keys BINARY"
    return texts.mapInArrow(
        lambda batches: map(
            partial(_sketch_block, width, n_half_keys), iter_blocks(batches)
        ),
        schema,
    )


def build_candidate_pairs(sketches: DataFrame, n_half_keys: int) -> DataFrame:
    """Return distinct candidates ``(guest, guest_size, host, host_size)`` spanning each bucket.

    A bucket of n sets yields n - 1 pairs rather than all pairs. Each set (``guest``) is paired with
    the bucket's smallest set in the same block (``host``), and those per-block minimums are paired
    with the bucket's smallest set overall.
    """
    n_tables = math.comb(n_half_keys, 2)
    return group_records(
        sketches.select("doc_id", "n_shingles", "half_keys"),
        partial(_emit_bucket_keys, n_half_keys),
        [_emit_bucket_candidates, _distinct_candidates],
        "guest BIGINT, guest_size BIGINT, host BIGINT, host_size BIGINT",
        n_records=sketches.count() * n_tables,
    )


def _sketch_block(
    width: int, n_half_keys: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    offsets, shingles = shingle_sets(block["text"], width)
    shingles = shingles.view(np.uint64)
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    starts = offsets[:-1][sizes > 0]
    fingerprints = np.zeros((len(block), 2), np.uint64)
    fingerprints[non_empty] = np.add.reduceat(
        [shingles, mix64(shingles)], starts, axis=1
    ).T
    minhashes = np.zeros((len(block), 2 * n_half_keys), np.uint64)
    for column, multiplier in enumerate(
        mix64(np.arange(2 * n_half_keys)) | np.uint64(1)
    ):
        minhashes[non_empty, column] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    half_keys = mix64(mix64(minhashes[:, ::2]) + minhashes[:, 1::2]).astype(np.uint32)
    row_offsets = np.arange(len(block) + 1)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "fingerprint": binary_array(2 * row_offsets, fingerprints.ravel()),
            "half_keys": binary_array(n_half_keys * row_offsets, half_keys.ravel()),
        }
    )


def _emit_bucket_keys(
    n_half_keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    left, right = np.triu_indices(n_half_keys, 1)
    for block in iter_blocks(
        batches, "half_keys", 4 * n_half_keys * _KEYS_PER_BLOCK // len(left)
    ):
        half_keys = unpack_binary_array(block["half_keys"], np.uint32)[1].reshape(
            -1, n_half_keys
        )
        half_keys = half_keys.astype(np.uint64)
        keys = mix64(
            (half_keys[:, left] << np.uint64(32) | half_keys[:, right]).ravel()
        )
        doc_id, size = (
            np.repeat(block[c].to_numpy(), len(left)) for c in ("doc_id", "n_shingles")
        )
        member_idx, min_idx = _pair_with_bucket_minimum(keys, doc_id, size)
        yield _route_candidates(doc_id, size, member_idx, min_idx)
        keys, doc_id, size = (
            np.delete(column, member_idx) for column in (keys, doc_id, size)
        )
        # 48 bits are enough to distinguish keys within a bucket: a collision only adds a candidate.
        yield Records(_ELECT, keys, [keys >> np.uint64(16), doc_id, size])


def _emit_bucket_candidates(
    keys: np.ndarray, doc_id: np.ndarray, size: np.ndarray
) -> Records:
    return _route_candidates(
        doc_id, size, *_pair_with_bucket_minimum(keys, doc_id, size)
    )


def _pair_with_bucket_minimum(
    keys: np.ndarray, doc_id: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned indices of each non-minimum entry and the smallest set with the same key."""
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    colliding = order[concat_ranges(starts[counts > 1], counts[counts > 1])]
    colliding = colliding[
        np.lexsort((doc_id[colliding], size[colliding], keys[colliding]))
    ]
    starts, counts = runs(keys[colliding])
    min_idx = np.repeat(colliding[starts], counts)
    return colliding[colliding != min_idx], min_idx[colliding != min_idx]


def _route_candidates(
    doc_id: np.ndarray, size: np.ndarray, member_idx: np.ndarray, min_idx: np.ndarray
) -> Records:
    columns = _distinct_pairs(
        doc_id[member_idx], size[member_idx], doc_id[min_idx], size[min_idx]
    )
    return Records(_DEDUPLICATE, mix64(columns[0]), columns)


def _distinct_candidates(*columns: np.ndarray) -> pa.Table:
    return pa.table(
        _distinct_pairs(*columns), ["guest", "guest_size", "host", "host_size"]
    )


def _distinct_pairs(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns)
    distinct_idx = order[runs(*(column[order] for column in columns))[0]]
    return [column[distinct_idx] for column in columns]
