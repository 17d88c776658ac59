"""Cosine similarity between the word counts of groups, such as the sources of a feed.

A self-join on word would emit, for every word, every pair of groups that use it. Instead, the
group-by-word matrix is partitioned into tiles of bounded size, and each tile is multiplied in one
task. A tile emits one partial sum per pair of groups, however many words it covers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.plans.workspace import materialize
from tallymark.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_GROUPS_PER_BLOCK = 256
_COUNTS_PER_TILE = 500_000
_WORDS_PER_PRODUCT = 4096


def cosine_similarity(
    counts: DataFrame, group_col: str, groups_per_block: int = _GROUPS_PER_BLOCK
) -> DataFrame:
    """Compute pairwise cosine similarity from ``(group_col, word, n)``, ignoring null groups.

    Returns one row for each pair with a word in common: ``group_a`` < ``group_b``, the number of
    ``shared_words`` and the ``cosine`` of their count vectors.
    """
    counts = counts.select(
        F.col(group_col).alias("group"), "word", F.col("n").cast("double")
    )
    counts = materialize(counts.filter(F.col("group").isNotNull()), "group-counts")
    n_counts, n_groups = counts.agg(
        F.count("*"), F.approx_count_distinct("group")
    ).first()
    n_blocks = max(1, math.ceil(n_groups / groups_per_block))
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    n_word_shards = max(parallelism, math.ceil(n_counts / _COUNTS_PER_TILE))

    block_id = F.pmod(F.xxhash64("group"), F.lit(n_blocks))
    tiles = (
        counts.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        .withColumns(
            {
                "left_block": F.least(block_id, "other_block"),
                "right_block": F.greatest(block_id, "other_block"),
                "word_shard": F.pmod(F.xxhash64("word"), F.lit(n_word_shards)),
                "is_left": block_id <= F.col("other_block"),
                "is_right": block_id >= F.col("other_block"),
            }
        )
        .groupBy("left_block", "right_block", "word_shard")
    )
    group_type = counts.schema["group"].dataType.simpleString()
    schema = f"a {group_type}, b {group_type}, shared_words BIGINT, dot DOUBLE"
    pairs = (
        tiles.applyInArrow(_multiply_tile, schema)
        .groupBy(
            F.least("a", "b").alias("group_a"), F.greatest("a", "b").alias("group_b")
        )
        .agg(F.sum("shared_words").alias("shared_words"), F.sum("dot").alias("dot"))
    )
    norms = counts.groupBy("group").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))))
    cosine = F.col("dot") / (F.col("length_a") * F.col("length_b"))
    return (
        pairs.join(norms.toDF("group_a", "length_a"), "group_a")
        .join(norms.toDF("group_b", "length_b"), "group_b")
        .select("group_a", "group_b", "shared_words", cosine.alias("cosine"))
    )


def _multiply_tile(tile: pa.Table) -> pa.Table:
    """Compute dot products and shared word counts between the tile's left and right groups."""
    groups, group_idx = _dictionary_encode(tile["group"])
    _, word_idx = _dictionary_encode(tile["word"])
    left = np.unique(group_idx[tile["is_left"].to_numpy()])
    right = np.unique(group_idx[tile["is_right"].to_numpy()])

    # Most words occur in only one group and contribute nothing to any pair, so skip them.
    rows = np.flatnonzero(np.bincount(word_idx)[word_idx] > 1)
    rows = rows[np.argsort(word_idx[rows])]
    shared_words, word_idx = np.unique(word_idx[rows], return_inverse=True)
    group_idx = group_idx[rows]
    counts = tile["n"].to_numpy()[rows]

    dot, n_shared = np.zeros((2, len(left), len(right)))
    for start in range(0, len(shared_words), _WORDS_PER_PRODUCT):
        batch = slice(*np.searchsorted(word_idx, [start, start + _WORDS_PER_PRODUCT]))
        dense = np.zeros((len(groups), _WORDS_PER_PRODUCT))
        dense[group_idx[batch], word_idx[batch] - start] = counts[batch]
        dot += dense[left] @ dense[right].T
        indicator = np.sign(dense)
        n_shared += indicator[left] @ indicator[right].T

    a, b = np.nonzero(np.triu(n_shared, 1) if np.array_equal(left, right) else n_shared)
    return pa.table(
        {
            "a": groups.take(left[a]),
            "b": groups.take(right[b]),
            "shared_words": n_shared[a, b].astype(np.int64),
            "dot": dot[a, b],
        }
    )


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
