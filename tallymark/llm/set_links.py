"""Find edges between groups of shingle sets using exact Jaccard similarity.

Candidate generation and verification both take ``members_df``, with one row
``(component, doc_id, block, size, shingles)`` per set. ``shingles`` holds sorted 64-bit hashes and
``block`` identifies a bounded range of adjacent rows. Only sets in different components are
compared, so sets that are already connected are skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    unpack_binary_array,
    iter_blocks,
    lookup_sorted,
    row_indices,
    concat_ranges,
    runs,
)
from tallymark.llm.components import LINKS_SCHEMA
from tallymark.llm.parcels import Records, group_records
from tallymark.plans.joins import ROWS_PER_SHARD, lookup_join, get_setting
from tallymark.plans.workspace import Scratch

# Fixed overhead added to each set's shingle count, which bounds the number of tiny sets in a tile.
_SET_WEIGHT = 100


def weight(size_col: str) -> Column:
    """Return a set's weight for tile sizing: its shingle count plus a fixed overhead."""
    return F.col(size_col) + _SET_WEIGHT


def verify_candidate_links(
    members_df: DataFrame,
    candidates_df: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Materialize the candidates in which at least one pair of full sets meets the threshold.

    ``candidates_df`` holds component pairs ``(host, host_weight, guest, guest_weight)``. A host's
    sets and those of all its guests are split into chunks, and each task compares one pair of
    chunks (a tile). This avoids skew from hosts that are large or have many candidates.
    """
    chunk_weight = max(get_setting(members_df, ROWS_PER_SHARD), 10 * _SET_WEIGHT)
    chunk_counts_df = scratch.store(
        candidates_df.groupBy("host").agg(
            F.ceil(F.max("host_weight") / chunk_weight).alias("host_chunks"),
            F.ceil(F.sum("guest_weight") / chunk_weight).alias("guest_chunks"),
        )
    )
    host_side_df = chunk_counts_df.select("host", "host", "host_chunks", "guest_chunks")
    guest_side_df = lookup_join(candidates_df, chunk_counts_df, "host").select(
        "guest", "host", "guest_chunks", "host_chunks"
    )
    assignments_df = scratch.store(
        host_side_df.union(guest_side_df).toDF(
            "component", "host", "own_chunks", "other_chunks"
        )
    )
    own_chunk = F.pmod(F.xxhash64("doc_id", "block"), "own_chunks")
    other_chunk = F.col("other")
    is_host = F.col("component") == F.col("host")
    tiles_df = (
        lookup_join(members_df, assignments_df, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_chunks") - 1)))
        .select(
            "host",
            F.when(is_host, own_chunk).otherwise(other_chunk).alias("host_chunk"),
            F.when(is_host, other_chunk).otherwise(own_chunk).alias("guest_chunk"),
            "component",
            "shingles",
        )
    )
    tile_keys = ["host", "host_chunk", "guest_chunk"]
    sorted_df = tiles_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return scratch.store(
        sorted_df.mapInArrow(partial(_compare_tiles, threshold), LINKS_SCHEMA)
    )


def possible_meetings(
    members_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Materialize all candidate component pairs, as input for ``verify_candidate_links``.

    Uses prefix filtering with the positional bound of PPJoin (Xiao et al., 2008), which has no
    false negatives. Shingles are ordered by ascending frequency. If a set has ``r`` shingles left,
    counting from the first it shares with another set, their overlap is at most ``r``. This gives
    an upper bound on the other set's size, stored as ``reach``. Boilerplate sorts last, so it
    generates no candidates. ``members_df`` must also include each component's total ``weight``.
    """
    shared_shingles_df = group_records(
        members_df.select("block", "component", "shingles"),
        _shingles_by_block,
        [_find_shared_shingles],
        "block BIGINT, shingle BIGINT, holders BIGINT",
        n_records=members_df.agg(F.sum("size")).first()[0] or 0,
    )
    postings_df = (
        members_df.groupBy("block")
        .cogroup(scratch.store(shared_shingles_df).groupBy("block"))
        .applyInArrow(
            lambda sets, counts: _build_prefixes(threshold, sets, counts),
            "shingle BIGINT, component BIGINT, weight BIGINT, size BIGINT, reach BIGINT",
        )
    )
    postings_df = scratch.store(
        postings_df.groupBy(
            "shingle", F.struct("weight", "component").alias("group")
        ).agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    # The smaller set of a matching pair always satisfies size <= reach.
    smaller_df = postings_df.filter("size <= reach").toDF(
        "shingle", "other", "other_size", "other_reach"
    )
    pairs_df = lookup_join(postings_df, smaller_df, "shingle").filter(
        "group != other AND size <= other_reach AND other_size <= reach"
    )
    host = F.greatest("group", "other")
    guest = F.least("group", "other")
    candidates_df = pairs_df.select(
        host.component, host.weight, guest.component, guest.weight
    ).distinct()
    return scratch.store(
        candidates_df.toDF("host", "host_weight", "guest", "guest_weight")
    )


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for block in iter_blocks(batches, "shingles") for row in block.to_pylist()
    )
    links = []
    for (host, _, _), tile in groupby(
        rows, itemgetter("host", "host_chunk", "guest_chunk")
    ):
        sets = [
            (row["component"], np.frombuffer(row["shingles"], np.int64)) for row in tile
        ]
        host_sets = [shingles for component, shingles in sets if component == host]
        guest_entries = [entry for entry in sets if entry[0] != host]
        if host_sets and guest_entries:
            is_similar = _are_similar(
                host_sets, [shingles for _, shingles in guest_entries], threshold
            )
            links += {
                (guest_entries[i][0], host)
                for i in np.flatnonzero(is_similar.any(axis=0))
            }
    yield pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "component"]
    )


def _are_similar(
    left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Test all pairs against the Jaccard threshold by multiplying incidence matrices in chunks."""
    sizes = np.array([len(shingles) for shingles in left + right])
    shingles = np.concatenate(left + right)
    right_offset = sizes[: len(left)].sum()
    left_shingles = np.sort(shingles[:right_offset])
    common = left_shingles[
        np.flatnonzero(
            np.bincount(lookup_sorted(left_shingles, shingles[right_offset:])[1])
        )
    ]
    found, columns = lookup_sorted(common, shingles)
    rows = row_indices(sizes)[found]
    overlap = np.zeros((len(left), len(right)), np.int64)
    chunk_size = (4 << 20) // len(sizes)
    for start in range(0, len(common), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, len(common) - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    union = sizes[: len(left), None] + sizes[len(left) :] - overlap
    return threshold.denominator * overlap >= threshold.numerator * union


def _shingles_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Yield the distinct component count and one representative component per shingle and block."""
    for rows in iter_blocks(batches, "shingles"):
        offsets, shingles = unpack_binary_array(rows["shingles"], np.int64)
        row_idx = row_indices(np.diff(offsets))
        block, component = (
            rows[name].to_numpy()[row_idx] for name in ("block", "component")
        )
        order = np.lexsort((component, block, shingles))
        distinct_idx = order[runs(shingles[order], block[order], component[order])[0]]
        starts, component_counts = runs(shingles[distinct_idx], block[distinct_idx])
        first_idx = distinct_idx[starts]
        columns = [
            shingles[first_idx],
            block[first_idx],
            component[first_idx],
            component_counts,
        ]
        yield Records(0, shingles[first_idx], columns)


def _find_shared_shingles(*columns: np.ndarray) -> pa.Table:
    """Return each block's shingles that occur in multiple components, with their frequencies."""
    order = np.argsort(columns[0])
    shingles, block, component, component_counts = (column[order] for column in columns)
    starts, counts = runs(shingles)
    has_other_component = (component_counts > 1) | (
        component != np.repeat(component[starts], counts)
    )
    is_shared = np.repeat(np.logical_or.reduceat(has_other_component, starts), counts)
    frequency = np.repeat(np.add.reduceat(component_counts, starts), counts)
    return pa.table(
        {
            "block": block[is_shared],
            "shingle": shingles[is_shared],
            "holders": frequency[is_shared],
        }
    )


def _build_prefixes(threshold: Fraction, sets: pa.Table, shared: pa.Table) -> pa.Table:
    """Build the inverted index postings for each set's prefix.

    Shingles unique to one component sort first. They cannot produce a link, so they are omitted.
    """
    shared = shared.sort_by("shingle")
    offsets, shingles = unpack_binary_array(sets["shingles"].combine_chunks(), np.int64)
    found, shared_idx = lookup_sorted(shared["shingle"].to_numpy(), shingles)
    row_idx = row_indices(np.diff(offsets))[found]
    shingles = shingles[found]
    shingles = shingles[
        np.lexsort((shingles, shared["holders"].to_numpy()[shared_idx], row_idx))
    ]
    counts = runs(row_idx)[1]
    remaining = np.repeat(counts, counts) - concat_ranges(0, counts)
    size = np.diff(offsets)[row_idx]
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = {
        "shingle": shingles,
        "component": sets["component"].to_numpy()[row_idx],
        "weight": sets["weight"].to_numpy()[row_idx],
        "size": size,
        "reach": remaining * (numerator + denominator) // numerator - size,
    }
    return pa.table(postings).filter(denominator * remaining >= numerator * size)
