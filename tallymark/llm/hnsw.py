"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

The graph follows Malkov and Yashunin (2018). Nodes are numbered from the top layer down, so each
layer is a prefix of the nodes and its adjacency lists form one fixed-width array, padded with -1.
Searches and insertions are vectorized over batches.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    first_per_group,
    mix64,
    row_indices,
    concat_ranges,
    runs,
)
from tallymark.llm.vector_shards import (
    Shard,
    build_shards,
    search_shards,
    select_valid_vectors,
)

_INSERT_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
_DESCENT_WIDTH = 4


def build_graph_index(
    vectors: DataFrame,
    degree: int = 32,
    ef_construction: int = 64,
    shard_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build an HNSW index as a DataFrame that can be saved and searched later.

    Each node has at most ``degree`` neighbours per layer, selected from ``ef_construction``
    candidates. Rows are dropped if the id is null, or if the vector is null, empty, all zeros or
    has a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    Vectors with fewer dimensions are zero-padded. Other columns are ignored.
    """
    if degree < 4 or ef_construction < degree:
        raise ValueError("need 4 <= degree <= ef_construction")
    return build_shards(
        _filter_nonzero_vectors(vectors, id_col, vector_col),
        shard_rows,
        partial(_build_graph, degree, ef_construction),
        "layer_sizes ARRAY<BIGINT>, neighbours ARRAY<INT>",
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ef_search: int = 128,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` matches.

    Scores are exact inner products in double precision, and ties go to the smaller id. A query
    never matches its own id. Queries are filtered like the indexed vectors, and the result is empty
    if either input is. A larger ``ef_search`` improves recall at the cost of search time.
    """
    valid_queries = _filter_nonzero_vectors(queries, id_col, vector_col)
    return search_shards(
        index, valid_queries, k, block_rows, partial(_search_graph, ef_search)
    )


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    nonzero = df.filter(F.exists(vector_col, lambda x: x != 0))
    return select_valid_vectors(nonzero, id_col, vector_col, "double")


def _build_graph(
    degree: int, ef: int, shard: Shard
) -> tuple[Shard, dict[str, np.ndarray]]:
    shard = shard.reordered(np.argsort(mix64(shard.first_ids)))
    points = _scale_to_float32(shard.vectors)
    sizes = [len(points)]
    while sizes[0] > 1:
        sizes.insert(0, max(1, sizes[0] // (degree // 2)))
    layers = [np.full((1, degree), -1, np.int32)]
    for size in sizes[1:]:
        offset = len(layers[-1])
        layers.append(
            np.concatenate([layers[-1], np.full((size - offset, degree), -1, np.int32)])
        )
        while offset < size:
            batch = np.arange(
                offset, min(size, 2 * offset, offset + _INSERT_BATCH_SIZE)
            )
            _insert_nodes(points, layers, batch, ef)
            offset += len(batch)
    return shard, {"layer_sizes": np.array(sizes), "neighbours": np.concatenate(layers)}


def _search_graph(
    ef: int, shard: Shard, graph: dict[str, np.ndarray], queries: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    layer_ends = np.cumsum(graph["layer_sizes"])
    layers = np.split(graph["neighbours"].reshape(layer_ends[-1], -1), layer_ends[:-1])
    points = _scale_to_float32(shard.vectors)
    query_points = _scale_to_float32(queries, axis=1)
    candidates = _search_layers(points, layers, query_points, max(ef, 2 * k))[
        :, : 2 * k
    ]
    query_idx = np.nonzero(candidates >= 0)[0]
    vec_idx = candidates[candidates >= 0]
    return query_idx, vec_idx, (queries[query_idx] * shard.vectors[vec_idx]).sum(axis=1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to float32 in [-1, 1], which prevents overflow and preserves inner product order."""
    scale = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(scale > 0, scale, 1)).astype(np.float32)


def _search_layers(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, ef: int
) -> np.ndarray:
    """Return each query's top ``ef`` nodes in the last layer, best first and padded with -1."""
    beam = np.zeros((len(queries), 1), np.int32)
    for links in layers[1:]:
        beam_width = ef if links is layers[-1] else _DESCENT_WIDTH
        beam = _search_layer(points, links, queries, beam, beam_width)
    return beam


def _search_layer(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    beam: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first search on one layer until every node in each beam has been expanded."""
    rows = np.arange(len(queries))[:, None]
    # The extra column is a sentinel for the padding index, -1.
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, -1] = visited[rows, beam] = True
    scores = _scores(points, queries, beam)
    is_open = beam >= 0
    while is_open.any():
        neighbours = []
        for _ in range(_EXPANSION_BATCH_SIZE):
            best = is_open.argmax(axis=1)[:, None]
            nodes = links[beam[rows, best][:, 0]]
            nodes = np.where(is_open[rows, best] & ~visited[rows, nodes], nodes, -1)
            visited[rows, nodes], is_open[rows, best] = True, False
            neighbours.append(nodes)
        scores = np.hstack(
            [scores, *(_scores(points, queries, nodes) for nodes in neighbours)]
        )
        top_idx = np.argsort(-scores, axis=1)[:, :beam_width]
        is_open = np.hstack([is_open, np.hstack(neighbours) >= 0])[rows, top_idx]
        beam = np.hstack([beam, *neighbours])[rows, top_idx]
        scores = scores[rows, top_idx]
    return beam


def _scores(points: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    products = np.matmul(points.take(nodes, axis=0), queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, products, -np.inf)


def _insert_nodes(
    points: np.ndarray, layers: list[np.ndarray], batch: np.ndarray, ef: int
) -> None:
    """Insert a batch of nodes into the last layer, adding forward and reverse links.

    Neighbour candidates include other nodes in the same batch.
    """
    links, queries = layers[-1], points[batch]
    degree = links.shape[1]
    batch_scores = queries @ queries.T
    np.fill_diagonal(batch_scores, -np.inf)
    batch_peers = batch[
        np.argsort(-batch_scores, axis=1)[:, : min(len(batch) - 1, degree // 4)]
    ]
    candidates = np.hstack([_search_layers(points, layers, queries, ef), batch_peers])
    links[batch] = _select_neighbours(points, batch, candidates, degree // 2, degree)

    rows, columns = np.nonzero((links[batch] >= 0) & (links[batch] < batch[0]))
    src = batch[rows]
    dst = links[batch[rows], columns]
    nearest = first_per_group(
        dst, degree // 2, -(points[src] * points[dst]).sum(axis=1)
    )
    starts, counts = runs(dst[nearest])
    linked = dst[nearest][starts]
    incoming = np.full((len(linked), counts.max(initial=0)), -1, np.int32)
    incoming[row_indices(counts), concat_ranges(0, counts)] = src[nearest]
    merged = -np.sort(-np.hstack([links[linked], incoming]), axis=1)
    links[linked] = merged[:, :degree]
    # Prune overfull nodes to below the degree limit, so the next link does not trigger pruning.
    overfull = np.flatnonzero((merged[:, degree:] >= 0).any(axis=1))
    for offset in range(0, len(overfull), _INSERT_BATCH_SIZE):
        chunk = overfull[offset : offset + _INSERT_BATCH_SIZE]
        pruned = _select_neighbours(
            points, linked[chunk], merged[chunk], 3 * degree // 4, degree
        )
        links[linked[chunk]] = pruned


def _select_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n: int, degree: int
) -> np.ndarray:
    """Select ``n`` candidates, preferring those closer to the node than to any already selected."""
    rows = np.arange(len(nodes))[:, None]
    scores = _scores(points, points[nodes], candidates)
    order = np.argsort(-scores, axis=1)
    candidates = candidates[rows, order]
    scores = scores[rows, order]
    vectors = points[candidates]
    dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1]):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    selected = candidates[rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :n]]
    return np.pad(
        selected, [(0, 0), (0, degree - selected.shape[1])], constant_values=-1
    )
