"""Check sketch estimates against exact counts computed in Python."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallymark.jobs.summaries import FrequencySummary, VocabularySummary
from tallymark.operators import sketches
from tallymark.queries.sketches import (
    approx_frequent_words,
    approx_vocabulary_size,
    approx_word_lookup,
)
from tallymark.sources.stored_table import read_stored
from tallymark.sources.tables import read_table
from tests.helpers import count_words, read_terms, read_records, rows, split_words


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def long_tail(spark):
    """Return a corpus with 300,000 words that occur once and 100 that each make up exactly 0.1%."""
    row_id = F.col("id")
    word = F.when(row_id % 10 == 0, row_id % 1000).otherwise(
        F.greatest(row_id, F.lit(66_667))
    )
    return spark.range(400_000, numPartitions=9).select(
        word.cast("string").alias("line")
    )


def exact_feed_counts(folder):
    return count_words(row["line"] for row in read_records(folder, "feed_lines"))


def test_vocabulary_sizes_are_within_three_percent(spark, folder):
    words_by_day = defaultdict(set)
    for row in read_records(folder, "feed_lines"):
        words_by_day[row["received_at"].date()].update(split_words(row["line"]))

    def approx_size(day, window_days):
        vocabulary = set().union(
            *(words_by_day.get(day - timedelta(lag), ()) for lag in range(window_days))
        )
        return pytest.approx(len(vocabulary), rel=0.03)

    expected = [
        (day, approx_size(day, 1), approx_size(day, 7)) for day in sorted(words_by_day)
    ]
    assert rows(approx_vocabulary_size(spark, folder)) == expected


def test_vocabulary_summary_handles_overlapping_loads(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "feed_lines")
    summary = VocabularySummary(spark, str(tmp_path))
    for predicate in ("line_id < 1000", "line_id > 500", "line_id > 500"):
        summary.add(lines.filter(predicate))
    assert rows(summary.sizes()) == rows(approx_vocabulary_size(spark, awkward_dir))


def test_frequent_words_are_all_found_and_never_underestimated(spark, folder):
    counts = exact_feed_counts(folder)
    total = counts.total()
    results = rows(approx_frequent_words(spark, folder))
    assert {word for word, *_ in results} >= {
        word for word, n in counts.items() if 1000 * n >= total
    }
    for word, estimate, reported_total in results:
        assert 0 <= estimate - counts[word] <= total / 3000
        assert 2000 * counts[word] >= reported_total == total


def test_sketch_merge_keeps_words_exactly_at_threshold(long_tail, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)
    frequent_words = {
        row.word for row in sketches.find_frequent_words(long_tail, "line").collect()
    }
    assert frequent_words == {"66667", *map(str, range(0, 1000, 10))}


def test_lookups_never_underestimate_and_rarely_exceed_error_bound(spark, folder):
    counts = exact_feed_counts(folder)
    results = rows(approx_word_lookup(spark, folder))
    assert [term for term, *_ in results] == sorted(read_terms(folder, "watch"))
    assert {total for *_, total in results} == {counts.total()}
    errors = [estimate - counts[term] for term, estimate, _ in results]
    assert min(errors) >= 0
    n_over_bound = sum(error > counts.total() / 10_000 for error in errors)
    assert n_over_bound <= math.ceil(len(results) / 100)


def test_frequency_summary_has_bounded_size_and_idempotent_loads(
    spark, long_tail, tmp_path
):
    summary = FrequencySummary(spark, str(tmp_path))
    term = spark.createDataFrame([("10",)], "term STRING")
    assert rows(summary.lookup(term)) == [("10", 0, 0)]
    for load_id in ("monday", "tuesday", "monday"):
        summary.add(long_tail, load_id)
    assert rows(summary.lookup(term)) == [("10", pytest.approx(840, abs=40), 800_000)]
    assert read_stored(spark, str(tmp_path)).count() <= 4 * 65_536
