"""Remove passages that already occur in an earlier document.

Each fixed-length window of words gets two Rabin-Karp hashes: one selects its bucket and the other
is its key within that bucket. The bucket count scales with the corpus, so a window's collision
probability stays near 1e-13 at any size. Identical windows are aggregated within each block of
documents before the global pass, so even a passage shared by a third of all documents is shuffled
to its bucket only once per block. Duplicate windows are then regrouped by document and merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    iter_blocks,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tallymark.llm.corpus import select_id_and_text, unwrap_rows, wrap_and_join
from tallymark.llm.parcels import Records, group_records
from tallymark.llm.words import Words, rabin_karp
from tallymark.plans.workspace import materialize

_BYTES_PER_WORD = 6
# Larger than the default block size, since each block is split across many shuffle batches.
_HASH_BLOCK_BYTES = 2 << 20
_COUNT, _MERGE = range(2)


def find_repeated_intervals(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, intervals)`` for each document sharing a window with a lower-id document.

    ``intervals`` lists the maximal word ranges ``(start, end)`` covered by such windows, sorted,
    zero-based and end-exclusive. Words are split on ASCII whitespace and compared without
    normalization. Repeats within a single document are ignored.
    """
    if window < 1:
        raise ValueError(f"a window must hold at least one word, got {window}")
    texts_df = select_id_and_text(docs, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return group_records(
        texts_df.sortWithinPartitions("doc_id", "text"),
        partial(_hash_windows, window),
        [_find_duplicate_windows, partial(_merge_windows, window)],
        "doc_id BIGINT, intervals ARRAY<STRUCT<start: BIGINT, end: BIGINT>>",
        n_records=n_bytes // _BYTES_PER_WORD,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return every row of ``docs`` with the passages from ``find_repeated_intervals`` removed.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed`` (the intervals), overwriting
    any columns with those names. Whitespace in the remaining text is preserved. Null, empty and
    short texts and rows with a null id pass through unchanged; a full duplicate becomes empty.
    Rows sharing an id are treated as one document: they are not deduplicated against each other,
    and the same word positions are removed from all of them.
    """
    intervals_df = materialize(
        find_repeated_intervals(docs, window, id_col, text_col), "repeats"
    )
    remove_udf = F.arrow_udf(
        _remove_intervals_from_batch, "text STRING, n_words BIGINT, n_removed BIGINT"
    )
    text = F.col("row")[text_col]
    wrapped_df = (
        wrap_and_join(docs, F.col(id_col).cast("long"), intervals_df)
        .withColumn("intervals", F.coalesce("intervals", F.array()))
        .withColumn("cut", remove_udf(text, "intervals"))
    )
    output_columns = {
        text_col: F.coalesce("cut.text", text),
        "n_words": F.col("cut.n_words"),
        "n_removed": F.col("cut.n_removed"),
        "removed": F.col("intervals"),
    }
    return unwrap_rows(wrapped_df, output_columns)


def _hash_windows(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for block in map(
        _drop_consecutive_duplicates, iter_blocks(batches, size=_HASH_BLOCK_BYTES)
    ):
        words = Words.split(block["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        hashes, starts = words.hashes(), concat_ranges(words.offsets[:-1], n_windows)
        key, bucket_hash = (rabin_karp(hashes, starts, window, seed) for seed in (0, 1))
        doc_id = np.repeat(block["doc_id"].to_numpy(), n_windows)
        position = concat_ranges(0, n_windows)
        is_duplicate = _occurs_in_earlier_document(doc_id, key, bucket_hash)
        yield _route_by_document(doc_id[is_duplicate], position[is_duplicate])
        is_first = ~is_duplicate
        yield Records(
            _COUNT,
            bucket_hash[is_first],
            [key[is_first], doc_id[is_first], position[is_first]],
        )


def _drop_consecutive_duplicates(block: pa.RecordBatch) -> pa.RecordBatch:
    differs_from_previous = pc.or_(
        *(pc.not_equal(column[1:], column[:-1]) for column in block.columns)
    )
    return block.filter(np.append(True, differs_from_previous))


def _find_duplicate_windows(
    key: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> Records:
    is_duplicate = _occurs_in_earlier_document(doc_id, key)
    return _route_by_document(doc_id[is_duplicate], position[is_duplicate])


def _occurs_in_earlier_document(doc_id: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes[0])
    starts, counts = runs(*(column[order] for column in hashes))
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    repeated_idx = order[concat_ranges(starts, counts)]
    min_doc_id = np.minimum.reduceat(
        doc_id[repeated_idx], lengths_to_offsets(counts)[:-1]
    )
    is_duplicate = np.zeros(len(doc_id), bool)
    is_duplicate[repeated_idx] = doc_id[repeated_idx] > np.repeat(min_doc_id, counts)
    return is_duplicate


def _route_by_document(doc_id: np.ndarray, position: np.ndarray) -> Records:
    return Records(_MERGE, mix64(doc_id), [doc_id, position])


def _merge_windows(window: int, doc_id: np.ndarray, position: np.ndarray) -> pa.Table:
    order = np.lexsort((position, doc_id))
    doc_id, position = doc_id[order], position[order]
    interval_id = np.cumsum(np.diff(position, prepend=0) > window)
    first_idx, n_windows = runs(doc_id, interval_id)
    bounds = [position[first_idx], position[first_idx + n_windows - 1] + window]
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    starts, counts = runs(doc_id[first_idx])
    return pa.table(
        {
            "doc_id": doc_id[first_idx[starts]],
            "intervals": list_array(lengths_to_offsets(counts), intervals),
        }
    )


def _remove_intervals_from_batch(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    """Return each cleaned text (null if nothing is removed) with total and removed word counts."""
    cleaned_texts, n_words = [None] * len(texts), []
    n_removed = np.zeros(len(texts), np.int64)
    for block in iter_blocks(
        [pa.record_batch({"text": texts, "intervals": intervals})]
    ):
        words = Words.split(block["text"])
        offset = len(n_words)
        n_intervals = pc.list_value_length(block["intervals"]).to_numpy()
        for row in np.flatnonzero((n_intervals > 0) & (words.counts > 0)):
            row_intervals = block["intervals"][row].as_py()
            cleaned_texts[offset + row], n_removed[offset + row] = (
                _remove_intervals_from_text(words, row, row_intervals)
            )
        n_words += words.counts.tolist()
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words,
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_intervals_from_text(
    words: Words, row: int, intervals: list[dict]
) -> tuple[bytes, int]:
    """Remove each interval and its trailing whitespace (leading, if it ends the text)."""
    word_start, word_end = words.offsets[row : row + 2]
    cursor, text_end = words.text_offsets[row : row + 2]
    segments, n_removed = [], 0
    for interval in intervals:
        start = word_start + interval["start"]
        end = min(word_start + interval["end"], word_end)
        if start >= end:
            break
        n_removed += end - start
        if end < word_end:
            segments.append(words.data[cursor : words.starts[start]])
            cursor = words.starts[end]
        else:
            text_end = words.ends[start - 1] if start > word_start else cursor
    return b"".join([*segments, words.data[cursor:text_end]]), n_removed
