"""Exact top-k inner product search with Cauchy-Schwarz pruning, as in FEXIPRO (Li et al., 2017).

Each shard stores its vectors in descending norm order, along with its SVD rotation. A query's scan
stops at the first vector whose norm is too small to reach its k-th best score. Until then, it sums
only the leading rotated components, which account for most of the norm, and bounds the rest by the
product of the two residual norms. Only unpruned vectors are scored exactly, in their own data type.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallymark.functions.columns import ColumnOrName
from tallymark.llm.arrays import first_per_group, runs
from tallymark.llm.vector_shards import (
    Shard,
    build_shards,
    search_shards,
    select_valid_vectors,
)

# Check bounds once the leading components cover these fractions of a shard's total squared norm.
_CHECKPOINTS = (0.5, 0.9)
# Tolerance relative to the product of two norms. Rounding error from the rotation is far smaller.
_SLACK = 1e-9
_LONGEST_RUN = 1024
_COMPONENTS_AT_ONCE = 1 << 20


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(
            F.abs(x.cast("double")) < math.inf, F.floor(scale * x.cast("double"))
        )

    return F.transform(vector, quantize_component)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` largest inner products.

    Scores are 64-bit integers if both inputs hold integers, and doubles otherwise. Integer vectors
    whose scores could overflow raise an error. Ties go to the smaller id, and a query never matches
    its own id. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Rows are deduplicated by id, keeping the greatest vector. Vectors with fewer dimensions are
    zero-padded. Other columns are ignored, and an empty input gives an empty result.
    """
    inputs = (vectors, queries)
    types = [df.select(vector_col).schema[0].dataType.elementType for df in inputs]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in types)
        else "double"
    )
    vectors, queries = (
        select_valid_vectors(df, id_col, vector_col, element_type) for df in inputs
    )
    arrays_schema = "rotation ARRAY<DOUBLE>, checkpoints ARRAY<BIGINT>"
    index = build_shards(vectors, shard_rows, _sort_and_rotate, arrays_schema)
    return search_shards(index, queries, k, block_rows, _scan)


def _sort_and_rotate(shard: Shard) -> tuple[Shard, dict[str, np.ndarray]]:
    vectors = shard.vectors / (np.abs(shard.vectors.astype(float)).max() or 1)
    rotation, energy, _ = np.linalg.svd(vectors.T @ vectors, hermitian=True)
    checkpoints = (
        np.searchsorted(np.cumsum(energy), energy.sum() * np.array(_CHECKPOINTS)) + 1
    )
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    return shard.reordered(order), {
        "rotation": rotation,
        "checkpoints": np.unique(checkpoints),
    }


def _scan(
    shard: Shard, arrays: dict[str, np.ndarray], queries: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    rotation = arrays["rotation"].reshape(queries.shape[1], -1)
    points = shard.vectors @ rotation
    query_points = queries @ rotation
    norms = np.linalg.norm(points, axis=1)
    query_norms = np.linalg.norm(query_points, axis=1)
    if (
        queries.dtype.kind == "i"
        and norms[0] * query_norms.max() * (1 + _SLACK) >= 2**63
    ):
        raise OverflowError("inner products of these vectors may not fit into 64 bits")
    tolerance = _SLACK * norms[0] * query_norms

    query_idx = np.zeros(0, int)
    vec_idx = np.zeros(0, int)
    scores = np.zeros(0, queries.dtype)
    thresholds = np.full(len(queries), -np.inf)
    first_ids = shard.first_ids
    start = 0
    while start < len(points):
        active = np.flatnonzero(query_norms * norms[start] >= thresholds)
        if not len(active):
            break
        end = start + min(max(start, k), _LONGEST_RUN)
        rows, columns = _prune_candidates(
            query_points[active],
            points[start:end],
            thresholds[active],
            arrays["checkpoints"],
        )
        exact_scores = _products(queries, active[rows], shard.vectors, start + columns)
        query_idx = np.append(query_idx, active[rows])
        vec_idx = np.append(vec_idx, start + columns)
        scores = np.append(scores, exact_scores)
        top_k = first_per_group(query_idx, k, -scores, first_ids[vec_idx])
        query_idx = query_idx[top_k]
        vec_idx = vec_idx[top_k]
        scores = scores[top_k]
        group_starts, counts = runs(query_idx)
        kth = group_starts[counts == k] + k - 1
        thresholds[query_idx[kth]] = scores[kth] - tolerance[query_idx[kth]]
        start = end
    return query_idx, vec_idx, scores


def _prune_candidates(
    queries: np.ndarray,
    points: np.ndarray,
    thresholds: np.ndarray,
    checkpoints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of the pairs that cannot be pruned.

    A pair is kept if its partial sum plus residual bound meets the threshold at every checkpoint.
    """
    columns, start = np.arange(len(points)), 0
    partial_sums = np.zeros((len(queries), len(points)))
    is_candidate = np.ones(partial_sums.shape, bool)
    for end in checkpoints:
        partial_sums += queries[:, start:end] @ points[columns, start:end].T
        residual_norms = (
            np.linalg.norm(x, axis=1) for x in (queries[:, end:], points[columns, end:])
        )
        is_candidate &= partial_sums + np.outer(*residual_norms) >= thresholds[:, None]
        mask = is_candidate.any(axis=0)
        columns, partial_sums, is_candidate, start = (
            columns[mask],
            partial_sums[:, mask],
            is_candidate[:, mask],
            end,
        )
    rows, positions = np.nonzero(is_candidate)
    return rows, columns[positions]


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(rows) * left.shape[1] // _COMPONENTS_AT_ONCE
    chunks = zip(np.array_split(rows, n_chunks), np.array_split(columns, n_chunks))
    return np.concatenate(
        [(left[l_idx] * right[r_idx]).sum(axis=1) for l_idx, r_idx in chunks]
    )
