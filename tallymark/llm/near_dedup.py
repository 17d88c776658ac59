"""Cluster near-duplicate documents by word shingle similarity and keep one per cluster.

1. Identical shingle sets are deduplicated by fingerprint.
2. Tensored MinHash LSH tables hash similar sets into the same buckets. Each bucket yields a
   spanning tree of candidate pairs, which are verified on their full sets and merged into
   connected components.
3. A bucket whose sets all fall in one component needs no more work, regardless of size. If a
   bucket still spans several components, an exact prefix filter resolves its remaining pairs.

No step enumerates all pairs in a bucket, and no bucket or candidate is dropped for being too large.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import binary_array, iter_blocks
from tallymark.llm.components import connected_components, with_component
from tallymark.llm.corpus import select_id_and_text, wrap_and_join
from tallymark.llm.minhash import (
    build_candidate_pairs,
    half_keys_needed,
    shingle_sets,
    sketch,
)
from tallymark.llm.set_links import verify_candidate_links, possible_meetings, weight
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import Scratch, materialize


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 2e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is marked ``kept``. Every edge is verified. LSH misses a pair exactly at the threshold with
    probability at most ``miss_rate``, and misses more similar pairs far less often.

    Texts are not truncated. Null texts and texts with no words have no edges. Rows with a null id
    are kept and have no component. Rows with the same id are treated as one document with the edges
    of all their texts. Other columns are ignored, and empty input returns no rows.
    """
    if not (0.1 <= threshold <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "need 0.1 <= threshold <= 1, 0 < miss_rate < 1 and shingle_words >= 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    n_half_keys = half_keys_needed(threshold, miss_rate)
    texts = select_id_and_text(docs, id_col, text_col)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(sketch(texts, shingle_words, n_half_keys))
        distinct_sketches, duplicate_edges = _split_exact_duplicates(sketches, scratch)
        candidates = scratch.store(
            build_candidate_pairs(distinct_sketches, n_half_keys)
        )
        sets = _build_candidate_shingle_sets(texts, candidates, shingle_words, scratch)
        edges = _verify_candidates(sets, candidates, min_jaccard, scratch)
        components = connected_components(edges.union(duplicate_edges), scratch)
        components = _resolve_multi_component_buckets(
            sets, candidates, components, min_jaccard, scratch
        )
        sizes = sketches.select("doc_id", "n_shingles")
        groups = with_component(sizes, "doc_id", components, "component_id")
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(groups.withColumn("kept", is_canonical), "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all columns unchanged."""
    groups = near_duplicate_groups(docs, id_col=id_col, **options)
    duplicate_ids = groups.filter(~F.col("kept")).select("doc_id")
    return wrap_and_join(
        docs, F.col(id_col).cast("long"), duplicate_ids, "anti"
    ).select("row.*")


def _split_exact_duplicates(
    sketches: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and an edge to it from each duplicate."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = scratch.store(
        valid_sketches.groupBy("fingerprint", "n_shingles", "half_keys").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
    )
    canonical_ids = distinct_sketches.filter("holders > 1").select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    edges = lookup_join(valid_sketches, canonical_ids, "fingerprint").select(
        "doc_id", "original"
    )
    return distinct_sketches, scratch.store(edges.filter("doc_id != original"))


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Store shingle sets for candidate documents only, since a set is larger than its text."""
    ids = candidates.select(
        F.explode(F.array("host", "guest")).alias("doc_id")
    ).distinct()
    candidate_texts = lookup_join(texts, scratch.store(ids), "doc_id", "semi")
    schema = "doc_id BIGINT, block BIGINT, size BIGINT, shingles BINARY"
    return scratch.store(
        candidate_texts.mapInArrow(partial(_emit_shingle_sets, width), schema)
    )


def _emit_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(
        iter_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        offsets, shingles = shingle_sets(block["text"], width)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "block": np.full(len(block), block_id),
                "size": np.diff(offsets),
                "shingles": binary_array(offsets, shingles),
            }
        )


def _verify_candidates(
    sets: DataFrame, candidates: DataFrame, min_jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    size_filter = (
        F.col("host_size") * min_jaccard.denominator
        >= F.col("guest_size") * min_jaccard.numerator
    )
    pairs = candidates.filter(size_filter).withColumns(
        {"host_weight": weight("host_size"), "guest_weight": weight("guest_size")}
    )
    return verify_candidate_links(
        sets.withColumn("component", F.col("doc_id")), pairs, min_jaccard, scratch
    )


def _resolve_multi_component_buckets(
    sets: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    min_jaccard: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Find the remaining edges between components that share a bucket, and merge along them.

    A bucket spans several components if and only if one of its candidate pairs connects two.
    """
    pairs = candidates.select("host", "guest")
    for side in ("host", "guest"):
        pairs = with_component(pairs, side, components, side)
    endpoints = pairs.filter("host != guest").select(
        F.explode(F.array("host", "guest"))
    )
    labelled_sets = with_component(sets, "doc_id", components, "component")
    weights = labelled_sets.groupBy("component").agg(
        F.sum(weight("size")).alias("weight")
    )
    unresolved = scratch.store(
        weights.join(endpoints.toDF("component").distinct(), "component", "semi")
    )
    if unresolved.isEmpty():
        return components
    members = scratch.store(
        lookup_join(labelled_sets, unresolved, "component")
        .repartition("block")
        .sortWithinPartitions("block")
    )
    component_pairs = possible_meetings(members, min_jaccard, scratch)
    if component_pairs.isEmpty():
        return components
    edges = verify_candidate_links(members, component_pairs, min_jaccard, scratch)
    return (
        components
        if edges.isEmpty()
        else connected_components(edges.union(components), scratch)
    )
