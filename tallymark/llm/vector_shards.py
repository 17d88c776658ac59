"""Shared vector search utilities: shard a table and merge the per-shard results.

An index has one row per shard. A task searches one shard for one block of queries, so its memory
is bounded regardless of the number of vectors and queries, and nothing is broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    first_per_group,
    unpack_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from tallymark.plans.ranking import top_k_per_group
from tallymark.plans.workspace import materialize

_MAX_COMPONENTS = 4 << 20
_MAX_TASKS = 100_000
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Shard:
    """Distinct vectors (nodes), each with the ids of its source rows in ascending order."""

    vectors: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> "Shard":
        """Build a shard from ``(vec_id, vector)`` rows, storing duplicate vectors only once."""
        table = table.sort_by("vec_id")
        vectors, node_idx = np.unique(
            _to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        ids = table["vec_id"].to_numpy()[np.argsort(node_idx, kind="stable")]
        return Shard(vectors, lengths_to_offsets(np.bincount(node_idx)), ids)

    @property
    def first_ids(self) -> np.ndarray:
        """The smallest id of each node."""
        return self.ids[self.id_offsets[:-1]]

    def reordered(self, order: np.ndarray) -> "Shard":
        """Return a copy of the shard with its nodes permuted by ``order``."""
        counts = np.diff(self.id_offsets)[order]
        ids = self.ids[concat_ranges(self.id_offsets[order], counts)]
        return Shard(self.vectors[order], lengths_to_offsets(counts), ids)


# Returns the shard in the order required by the search, plus extra flat arrays to store with it.
Prepare = Callable[[Shard], tuple[Shard, dict[str, np.ndarray]]]
# Returns (query, node, exact score), with at least the requested number of top nodes per query.
Search = Callable[
    [Shard, dict[str, np.ndarray], np.ndarray, int], tuple[np.ndarray, ...]
]


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    """Return one ``(vec_id, vector)`` row per id, dropping rows with null or non-finite values."""
    vector = F.col(vector_col).cast(f"array<{dtype}>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.filter(is_finite & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )


def build_shards(
    df: DataFrame, shard_rows: int, prepare: Prepare, extra_schema: str
) -> DataFrame:
    """Build and materialize an index with about ``shard_rows`` vectors per shard.

    ``extra_schema`` is the DDL for the arrays added by ``prepare``.
    """
    n_shards = _n_groups(df, shard_rows)

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        shard, extra_arrays = prepare(Shard.of(table))
        columns = {
            name: [values.ravel()]
            for name, values in (vars(shard) | extra_arrays).items()
        }
        return pa.table({"shard": pa.repeat(key[0], 1), **columns})

    vector_type = df.schema["vector"].dataType.simpleString()
    schema = (
        f"shard INT, vectors {vector_type}, id_offsets ARRAY<BIGINT>, ids ARRAY<BIGINT>"
    )
    sharded = df.withColumn("shard", _hash_bucket(n_shards))
    groups = sharded.repartitionById(min(n_shards, _MAX_TASKS), "shard").groupBy(
        "shard"
    )
    return materialize(
        groups.applyInArrow(build_shard, f"{schema}, {extra_schema}"), "vector-index"
    )


def search_shards(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int, search: Search
) -> DataFrame:
    """Return each query's top ``k`` matches across all shards, excluding its own id.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = _n_groups(queries, block_rows)
    n_tasks = min(n_shards * n_blocks, _MAX_TASKS)
    task_id = (
        (F.col("shard").cast("long") * n_blocks + F.col("block")) % n_tasks
    ).cast("int")

    def replicate_and_group(df: DataFrame, replica_col: str, n: int) -> GroupedData:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        )
        partitioned = replicated.withColumn("task", task_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned.groupBy("task", "shard", "block")

    query_blocks = queries.withColumn("block", _hash_bucket(n_blocks))
    score_type = index.schema["vectors"].dataType.elementType.simpleString()
    candidates = (
        replicate_and_group(index, "block", n_blocks)
        .cogroup(replicate_and_group(query_blocks, "shard", n_shards))
        .applyInArrow(
            lambda shard_table, query_block: _search_tile(
                search, k, shard_table, query_block
            ),
            f"query_id BIGINT, vec_id BIGINT, score {score_type}",
        )
    )
    top_k = top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact search results that the approximate search also found."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


def _n_groups(vectors: DataFrame, group_size: int) -> int:
    if group_size < 1:
        raise ValueError(
            f"a shard or block must hold at least one row, got {group_size}"
        )
    n_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        1,
        math.ceil(n_rows / group_size),
        math.ceil(n_rows * (dim or 0) / _MAX_COMPONENTS),
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_buckets))


def _to_matrix(vectors: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, with exactly ``dim`` columns if given.

    Missing components count as zero, so those beyond ``dim`` add nothing to an inner product.
    """
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), dim or 1)), values.dtype)
    matrix[row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :dim]


def _search_tile(
    search: Search, k: int, shard_table: pa.Table, query_block: pa.Table
) -> pa.Table:
    if not len(shard_table) or not len(query_block):
        return pa.table({})
    shard_data = shard_table.drop_columns(["task", "shard", "block"])
    arrays = {
        name: unpack_list_array(shard_data[name])[1] for name in shard_data.column_names
    }
    vectors = arrays.pop("vectors").reshape(len(arrays["id_offsets"]) - 1, -1)
    shard = Shard(vectors, arrays.pop("id_offsets"), arrays.pop("ids"))
    results = []
    for offset in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block.slice(offset, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(batch["vector"], vectors.shape[1])
        # Request k + 1 results because a query may match itself.
        query_idx, node_idx, score = search(shard, arrays, query_vectors, k + 1)
        n_ids = np.minimum(np.diff(shard.id_offsets)[node_idx], k + 1)
        vec_id = shard.ids[concat_ranges(shard.id_offsets[node_idx], n_ids)]
        query_id = batch["vec_id"].to_numpy()[query_idx].repeat(n_ids)
        score = score.repeat(n_ids)
        non_self = np.flatnonzero(query_id != vec_id)
        top_k = non_self[
            first_per_group(query_id[non_self], k, -score[non_self], vec_id[non_self])
        ]
        candidates = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
        results.append(candidates.take(top_k))
    return pa.concat_tables(results)
