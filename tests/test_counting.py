"""Tests for tokenization and word counts."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymark import tokenize, word_count
from tallymark.operators.counting import (
    file_stats,
    fold_case,
    word_count_per_row,
    word_positions,
)
from tallymark.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import count_words, executed_plan, rows, split_words


def make_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")


@pytest.mark.parametrize(
    ("text", "as_words", "at_spaces"),
    [
        (None, [], []),
        ("", [], [""]),
        ("a  b", ["a", "b"], ["a", "", "b"]),
        ("a\tb\nc", ["a", "b", "c"], ["a\tb\nc"]),
        ("Spark spark", ["Spark", "spark"], ["Spark", "spark"]),
        (
            "don't re-run 3.14",
            ["don", "t", "re", "run", "3", "14"],
            ["don't", "re-run", "3.14"],
        ),
        ("caf\xe9 cafe\u0301", ["caf\xe9", "cafe\u0301"], ["caf\xe9", "cafe\u0301"]),
        ("数据表 单词", ["数据表", "单词"], ["数据表", "单词"]),
        ("...", [], ["..."]),
    ],
)
def test_tokenize_returns_tokens_and_positions(spark, text, as_words, at_spaces):
    df = make_texts_df(spark, [text])
    assert rows(tokenize(df, "text")) == list(enumerate(as_words))
    assert rows(tokenize(df, "text", mode="space")) == list(enumerate(at_spaces))


def test_token_modes_differ_on_quotes_and_trailing_space(spark):
    df = make_texts_df(spark, ['"hello spark hello kubernetes" '])
    assert dict(rows(word_count(df, "text"))) == {
        "hello": 2,
        "spark": 1,
        "kubernetes": 1,
    }
    space_mode_counts = dict(rows(word_count(df, "text", mode="space")))
    assert space_mode_counts == {
        '"hello': 1,
        "spark": 1,
        "hello": 1,
        'kubernetes"': 1,
        "": 1,
    }


def test_rejects_unknown_token_mode(spark):
    with pytest.raises(ValueError, match="unknown token mode"):
        word_count(make_texts_df(spark, ["a"]), "text", mode="letters")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAé\u0301я中7 \t\n.'_😀", max_size=30), max_size=20)
)
def test_counts_match_brute_force_after_repartition(spark, texts):
    df = make_texts_df(spark, texts).repartition(3)
    assert dict(rows(word_count(df, "text"))) == count_words(texts)
    space_mode_counts = Counter(
        token for text in texts if text is not None for token in text.split(" ")
    )
    assert dict(rows(word_count(df, "text", mode="space"))) == space_mode_counts


def test_word_count_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, data_dir
):
    german_docs = read_table(spark, data_dir, "documents").filter(F.col("lang") == "de")
    plan = executed_plan(word_count(german_docs, "text"))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "EqualTo(lang,de)" in plan
    assert "ReadSchema: struct<text:string,lang:string>" in plan


def test_word_count_per_row_tokenizes_once_without_shuffle(spark):
    counts = word_count_per_row(make_texts_df(spark, EDGE_CASE_TEXTS), "text", ["id"])
    expected = [
        (i, word, n)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for word, n in count_words([text]).items()
    ]
    assert rows(counts) == sorted(expected)
    plan = executed_plan(counts)
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("operator", [word_count_per_row, word_positions])
def test_join_on_word_does_not_retokenize(spark, operator):
    lookup_df = spark.range(3).select(F.hex("id").alias("word"))
    joined_df = operator(make_texts_df(spark, ["1 b 1"]), "text").join(
        lookup_df, "word"
    )
    assert executed_plan(joined_df).count("regexp_extract_all") == 1


def test_fold_case_uses_full_unicode_mapping(spark):
    spellings = ["İz", "ΟΔΟΣ", "Σ", "Straße", "STRASSE", "ẞ", "ǅ", "𐐀", "É", "E\u0301"]
    folded = fold_case(word_count(make_texts_df(spark, spellings), "text"))
    assert rows(folded) == sorted((word.lower(), 1, 1, word) for word in spellings)


def test_fold_case_picks_most_frequent_spelling_with_lexicographic_tiebreak(spark):
    folded = fold_case(word_count(make_texts_df(spark, ["ab ab AB xy Xy XY"]), "text"))
    assert rows(folded) == [("ab", 3, 2, "ab"), ("xy", 3, 3, "XY")]


def test_file_stats(spark):
    # The last file deliberately contains an invalid UTF-8 byte.
    contents = [b"", b"\xef\xbb\xbf", b"a b a\r\n\r" + "𐐀𐐀 𐐀𐐀𐐀".encode(), b"a\xffb\n"]
    files = spark.createDataFrame(list(enumerate(contents)), "id INT, content BINARY")
    assert rows(file_stats(files, "content", ["id"])) == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 3, 0, 0, 0, 0, True),
        (2, 29, 3, 5, 4, 6, True),
        (3, 4, 1, 2, 2, 3, False),
    ]


def test_tokenize_matches_brute_force_on_edge_case_texts(spark):
    expected = [
        (i, pos, word)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for pos, word in enumerate(split_words(text))
    ]
    assert (
        rows(tokenize(make_texts_df(spark, EDGE_CASE_TEXTS), "text", ["id"]))
        == expected
    )
