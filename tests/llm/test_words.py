"""Tests for splitting and hashing text blocks and grouping records by hash."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm.arrays import iter_blocks, mix64
from tallymark.llm.parcels import (
    BUCKET_RECORDS_CONF,
    FAN_OUT_CONF,
    Records,
    group_records,
)
from tallymark.llm.words import Words, rabin_karp
from tests import helpers
from tests.llm import brute_force


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \n\x0b\xa0", max_size=40), max_size=8))
def test_words_and_hashes_match_regex_reference(texts):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert actual == [word for text in texts for word in brute_force.words(text)]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=4, max_size=60))
def test_rolling_hashes_match_iff_windows_are_equal(tokens):
    starts = np.arange(len(tokens) - 3)
    windows = [tuple(tokens[start : start + 4]) for start in starts]
    hashes = rabin_karp(mix64(np.array(tokens)), starts, 4)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_iter_blocks_does_not_split_rows():
    batch = pa.record_batch({"text": ["aaa", None, "b" * 20, "c", "d"]})
    blocks = [
        block["text"].to_pylist() for block in iter_blocks([batch, batch[:0]], size=8)
    ]
    assert blocks == [["aaa", None, "b" * 20], ["c"], ["d"]]


@pytest.mark.parametrize(("fan_out", "hops"), [(1024, 1), (4, 3)])
def test_records_are_colocated_by_key_for_any_shuffle_count(spark, fan_out, hops):
    def emit_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield Records(0, mix64(ids % 500), [ids % 500, -ids])

    def sum_by_key(keys, values):
        groups = pa.table({"key": keys, "value": values}).group_by("key")
        return groups.aggregate([("value", "sum")]).select(["key", "value_sum"])

    with helpers.settings(spark, {BUCKET_RECORDS_CONF: 40, FAN_OUT_CONF: fan_out}):
        df = spark.range(2000, numPartitions=3)
        sums = group_records(
            df, emit_records, [sum_by_key], "key BIGINT, value_sum BIGINT", 2000
        )
    assert helpers.rows(sums) == [(key, -4 * key - 3000) for key in range(500)]
    assert helpers.executed_plan(sums).count("Exchange ") == hops
