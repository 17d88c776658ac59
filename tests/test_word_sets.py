"""Tests for closed frequent word set mining against a brute-force line intersection reference."""

import random

from tallymark.operators.word_sets import mine_closed_word_sets
from tests.helpers import rows, settings, split_words


def brute_force_closed_sets(lines, min_support):
    """Return the closed frequent sets of at least two words by intersecting lines.

    A set is closed if and only if it is the intersection of one or more lines.
    """
    closed_sets = set()
    for line in lines:
        closed_sets |= {line & other for other in closed_sets} | {line}

    def support(words):
        return sum(words <= line for line in lines)

    return sorted(
        (
            " ".join(sorted(words)),
            len(words),
            n,
            n / max(support({word}) for word in words),
        )
        for words in closed_sets
        if len(words) > 1 and (n := support(words)) >= min_support
    )


def word_sets(spark, texts, min_count, support_divisor):
    lines = spark.createDataFrame(
        [*enumerate(texts)] * 2, "id INT, text STRING"
    ).coalesce(2)
    stop_words = spark.createDataFrame([("the",)], "term STRING")
    return rows(
        mine_closed_word_sets(
            lines, "id", "text", stop_words, min_count, support_divisor
        )
    )


def test_closed_sets_match_brute_force(spark):
    rng = random.Random(1)
    footer = " ".join(f"footer{n}" for n in range(40))
    texts = [" ".join(rng.choices("abcdefgÉя", k=5)) + " the all" for _ in range(90)]
    texts += [f"{footer} all {word}" for word in "aaabbc"]
    lines = [frozenset(split_words(text)) - {"the"} for text in texts]
    assert word_sets(spark, [*texts, None, "the"], 3, 5000) == brute_force_closed_sets(
        lines, 3
    )


def test_min_support_is_inclusive_and_ignores_stop_word_only_lines(spark, nothing_fits):
    texts = ["a b"] * 3 + ["c d"] * 2 + ["e"] * 7 + ["the"] * 5
    assert word_sets(spark, texts, 1, 4) == [("a b", 2, 3, 1.0)]


def test_word_pairs_are_partitioned_across_tasks(spark, written_shuffles):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(100)]
    texts = [" ".join(rng.sample(vocabulary, 20)) for _ in range(200)] + ["a b"] * 25
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.minPartitionNum": 8,
    }
    with settings(spark, partition_conf):
        assert word_sets(spark, texts, 25, 5000) == [("a b", 2, 25, 1.0)]
    assert max(written_shuffles) < 1.2 * len(vocabulary) ** 2


def test_branch_split_across_tasks_is_fully_counted(spark):
    texts = [f"hot {'warm' * (n % 2)} w{n % 15} v{n % 4}" for n in range(120)] + [
        "warm"
    ]
    expected = brute_force_closed_sets(
        [frozenset(split_words(text)) for text in texts], 3
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert word_sets(spark, texts, 3, 5000) == expected


def test_rows_are_merged_by_key_including_null_keys(spark):
    texts = [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (1, "b c"),
        (2, "b a"),
        (2, "b a"),
        (3, "a"),
    ]
    lines = spark.createDataFrame(
        [*texts, (4, None), (5, ""), (6, "the")], "id INT, text STRING"
    )
    stop_words = spark.createDataFrame([("the",)], "term STRING")
    assert rows(mine_closed_word_sets(lines, "id", "text", stop_words, 2, 5000)) == [
        ("a b", 2, 3, 0.75)
    ]
    assert (
        rows(mine_closed_word_sets(lines.limit(0), "id", "text", stop_words, 2, 5000))
        == []
    )
