"""Test that sequence packing places every token exactly once and uses few sequences."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymark.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    fill_bins,
    pack_pieces,
)
from tallymark.llm.queries import BYTE_TOKENIZER
from tallymark.llm.tokenization import tokenizer_path
from tests.helpers import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def reference_packing(lengths, capacity):
    large = [length for length in lengths if 3 * length > capacity]
    bins = []
    while large:
        bins.append([large.pop(0)])
        if candidates := [
            length for length in large if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(candidates[0])
            large.remove(candidates[0])
    for length in (length for length in lengths if 3 * length <= capacity):
        if feasible_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(feasible_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def assert_gapless(placements, capacity):
    loads = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity
    return len(loads)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=40).map(
        lambda sizes: sorted(sizes, reverse=True)
    )
)
def test_fill_bins_matches_reference_packing(lengths):
    bins = fill_bins(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert loads == sorted(map(sum, reference_packing(lengths, 30)))


def test_edge_case_and_long_documents_round_trip(spark):
    rng = random.Random(1)
    path = tokenizer_path(BYTE_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(random_text(rng, n) for n in [9000] + [9] * 50),
    ]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, enumerate(texts)), path, 2, 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    placements = packed.collect()
    restored = defaultdict(list)
    for row in sorted(placements):
        assert row.start == len(restored[row.doc_id])
        assert row.piece == 0 or row.length == 64
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]
    assert_gapless(placements, 64)


def test_sharded_packing_is_near_optimal(spark, nothing_fits):
    length = F.pmod(F.hash("id"), F.lit(700)) + 1
    placements = pack_pieces(
        spark.range(8000).select(length.alias("length")), 1024, 2000
    ).collect()
    assert len(placements) == 8000
    assert (
        assert_gapless(placements, 1024)
        < 1.005 * sum(row.length for row in placements) / 1024
    )


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, [(None, "a"), (1, "a"), (1, "a")]))
    pieces = tokenize_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), 2)
    packed = pack_pieces(
        with_conflicting_columns(pieces).withColumn("offset", F.lit("stale"))
    )
    assert rows(packed.select("offset")) == [(0,), (2,), (4,)]
    assert preserves_conflicting_columns(packed)


def test_pieces_with_invalid_lengths_are_not_packed(spark):
    pieces = spark.createDataFrame([(None,), (0,), (8,), (9,)], "length INT")
    packed = pack_pieces(pieces, capacity=8).select("length", "offset")
    assert rows(packed) == [(None, None), (0, None), (8, 0), (9, None)]


def test_empty_table(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert rows(pack_pieces(pieces)) == []
