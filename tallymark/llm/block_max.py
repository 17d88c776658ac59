"""An inverted index with block-max pruning, based on Mallia, Suel and Tonellotto (2024)."""

from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    runs,
    slices_by_weight,
)

_TERM_BATCH_SIZE = 4096


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights, in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def first_equal(self) -> np.ndarray:
        """Map each row to the index of the first row with identical terms and weights."""
        first_seen = {}
        spans = map(slice, self.offsets[:-1], self.offsets[1:])
        keys = (
            (self.terms[span].tobytes(), self.weights[span].tobytes()) for span in spans
        )
        return np.array(
            [first_seen.setdefault(key, row) for row, key in enumerate(keys)], int
        )


class BlockMaxIndex:
    """Posting lists keyed by term and block of consecutive rows, each with its maximum weight.

    Empty lists are not stored, so the size scales with the number of postings rather than terms.
    """

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = 64) -> None:
        self._block_rows = block_rows
        self._n_blocks = (len(rows.offsets) - 1) // block_rows + 1
        blocks, row_in_block = np.divmod(row_indices(np.diff(rows.offsets)), block_rows)
        list_keys = rows.terms.astype(np.int64) * self._n_blocks + blocks
        order = np.argsort(list_keys, kind="stable")
        self._places = row_in_block[order].astype(np.int32)
        self._weights = rows.weights[order]
        starts, lengths = runs(list_keys[order])
        self._lists = list_keys[order[starts]]
        self._list_offsets = lengths_to_offsets(lengths)
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._term_offsets = np.searchsorted(
            self._lists, np.arange(n_terms + 1) * self._n_blocks
        )

    def top_k(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top ``k`` rows by inner product for each query, and their scores.

        Ties go to the earlier row. Rows sharing no term with the query are excluded, and results
        are padded with row -1 and score 0. Duplicate queries are searched only once.
        """
        counts = np.diff(queries.offsets)
        rows = np.full((len(counts), k), -1)
        scores = np.zeros((len(counts), k))
        canonical_ids = queries.first_equal()
        query_ids = np.unique(canonical_ids[counts > 0])
        for batch in slices_by_weight(counts[query_ids], _TERM_BATCH_SIZE):
            rows[query_ids[batch]], scores[query_ids[batch]] = self._search(
                queries, query_ids[batch], k
            )
        return rows[canonical_ids], scores[canonical_ids]

    def _search(
        self, queries: SparseRows, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Score each query's blocks by descending upper bound until none can change its top k."""
        starts = queries.offsets[query_ids]
        counts = np.diff(queries.offsets)[query_ids]
        bounds = self._bounds(queries, starts, counts)
        rows = np.full((len(query_ids), k), -1)
        scores = np.zeros((len(query_ids), k))
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[np.arange(len(query_ids)), blocks]
            active = np.flatnonzero((bound > 0) & (bound >= scores[:, -1]))
            if not len(active):
                break
            new_scores = self._score_blocks(
                queries, starts[active], counts[active], blocks[active]
            )
            has_candidate = new_scores.max(axis=1) >= scores[active, -1]
            if not has_candidate.any():
                continue
            active = active[has_candidate]
            new_scores = new_scores[has_candidate]
            new_rows = blocks[active, None] * self._block_rows + np.arange(
                self._block_rows
            )
            all_rows = np.hstack([rows[active], new_rows])
            all_scores = np.hstack([scores[active], new_scores])
            top_indices = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[active] = np.take_along_axis(all_rows, top_indices, axis=1)
            scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)
        return rows, scores

    def _bounds(
        self, queries: SparseRows, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the score upper bound per query and block, with a margin for rounding error."""
        entries = concat_ranges(starts, counts)
        terms = queries.terms[entries]
        n_lists = self._term_offsets[terms + 1] - self._term_offsets[terms]
        list_ids = concat_ranges(self._term_offsets[terms], n_lists)
        bins = ((row_indices(counts) - terms) * self._n_blocks).repeat(
            n_lists
        ) + self._lists[list_ids]
        max_products = queries.weights[entries].repeat(n_lists) * self._maxima[list_ids]
        bounds = np.bincount(bins, max_products, len(starts) * self._n_blocks)
        return bounds.reshape(len(starts), -1) * (1 + 1e-12)

    def _score_blocks(
        self,
        queries: SparseRows,
        starts: np.ndarray,
        counts: np.ndarray,
        blocks: np.ndarray,
    ) -> np.ndarray:
        entries = concat_ranges(starts, counts)
        query_indices = row_indices(counts)
        list_keys = (
            queries.terms[entries].astype(np.int64) * self._n_blocks
            + blocks[query_indices]
        )
        found, list_ids = lookup_sorted(self._lists, list_keys)
        entries = entries[found]
        query_indices = query_indices[found]
        lengths = self._list_offsets[list_ids + 1] - self._list_offsets[list_ids]
        postings = concat_ranges(self._list_offsets[list_ids], lengths)
        bins = query_indices.repeat(lengths) * self._block_rows + self._places[postings]
        products = queries.weights[entries].repeat(lengths) * self._weights[postings]
        return np.bincount(bins, products, len(blocks) * self._block_rows).reshape(
            len(blocks), -1
        )
