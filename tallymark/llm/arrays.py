"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored as values and offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in blocks of this size to bound memory usage per task.
BLOCK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def first_per_group(group_ids: np.ndarray, k: int, *order_by: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``k`` entries per group, sorted by group and ``order_by``."""
    order = np.lexsort((*reversed(order_by), group_ids))
    return order[concat_ranges(0, runs(group_ids[order])[1]) < k]


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``keys`` and return the matches' indices in ``keys`` and ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    found = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return found, positions[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric list column."""
    lengths = pc.list_value_length(lists).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy()


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_binary_array(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``limit``."""
    starts, lengths = runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(int(start), int(start + length)) for start, length in zip(starts, lengths)
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``size`` bytes of ``column``."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slices_by_weight(byte_lengths, size))
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
