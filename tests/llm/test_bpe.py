"""Test BPE encoding and decoding against the tokenizers library run on unsplit texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tallymark.llm.bpe import merge_encodings, decode_ids, encode_texts, bisect_text
from tallymark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallymark.llm.tokenization import Encoder, tokenizer_path
from tests.helpers import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *[
        "a",
        "the",
        "Ing",
        "é",
        "Я",
        "\u0301",
        "\u0323",
        "Σ",
        "İ",
        "云",
        "😀",
        "\u1100",
        "\u1161",
    ],
    *[
        " ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x85",
        "\x1c",
        "'",
        "'s",
        "'ll",
        ",",
        ".",
        "!",
        "7",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|", "|>"],
]
runs_of_fragments = st.lists(
    st.builds(
        str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 3, 75])
    ),
    max_size=120,
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_by_tree(encode, text, leaf_chars):
    leaves = [
        (leaf, np.array(encode(leaf), np.int32))
        for leaf in bisect_text(text, leaf_chars)
    ]
    return merge_encodings(encode, leaves)[1].tolist()


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(runs_of_fragments, max_size=3))
def test_per_word_encoding_preserves_ids_and_offsets(library, encoder, texts):
    column = pa.array(texts, pa.string())
    assert encoder.encode(column).to_pylist() == [
        whole(library, text) for text in texts
    ]
    for text, (ids, *spans) in zip(
        texts, encoder.encode_with_offsets(column), strict=True
    ):
        assert ids.tolist() == whole(library, text)
        assert list(zip(*spans)) == library.encode(text).offsets


@pytest.mark.parametrize("seed", range(4))
def test_merged_leaf_encodings_match_full_text_encoding(library, encoder, seed):
    rng = random.Random(seed)
    for _ in range(25):
        fragments = rng.sample(FRAGMENTS, rng.choice([2, 4, len(FRAGMENTS)]))
        text = "".join(
            rng.choice(fragments) * rng.choice([1] * 40 + [2, 99]) for _ in range(300)
        )
        assert encode_by_tree(
            encoder.encode_one, text, rng.choice([20, 150, 400])
        ) == whole(library, text)


def test_merging_text_without_separators_reencodes_only_small_windows(library, encoder):
    text = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    lengths = []

    def spy_encode(chunk):
        lengths.append(len(chunk))
        return encoder.encode_one(chunk)

    assert encode_by_tree(spy_encode, text, 4000) == whole(library, text)
    assert max(lengths) <= 4000
    assert sum(lengths) < 1.2 * len(text)


def test_unrecognized_tokenizer_bypasses_fast_path(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    digit_splitter = pre_tokenizers.Split(Regex(r"\d{1,3}"), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([digit_splitter, byte_level])
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    encoder = Encoder(str(tmp_path / "tokenizer.json"))
    text = f"a ... b {7**900} c"
    assert encoder.encode(pa.array([text])).to_pylist() == [whole(tokenizer, text)]
    assert encode_by_tree(encoder.encode_one, text, 100) == whole(tokenizer, text)


def test_edge_case_long_and_duplicate_rows_round_trip(spark, path, library):
    long_text = random_text(random.Random(2), 20_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, long_text[::-1]),
        (None, long_text),
    ]
    encoded = encode_texts(
        with_conflicting_columns(documents(spark, records)), path, leaf_chars=500
    )
    result = encoded.withColumn("decoded", decode_ids("ids", path)).collect()
    ids = [(doc_id, whole(library, text)) for doc_id, text in records]
    expected = [
        (*row, library.decode(row[1], skip_special_tokens=False)) for row in ids
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)
    if library.decoder:
        assert sorted(row.decoded for row in result) == sorted(
            text or "" for _, text in records
        )


def test_null_and_unknown_ids_are_skipped(spark, path, library):
    ids = spark.createDataFrame(
        [([5, None, -1, 99_999, 6],), (None,)], "ids ARRAY<INT>"
    )
    assert rows(ids.select(decode_ids("ids", path))) == [
        (None,),
        (library.decode([5, 6]),),
    ]


def test_empty_table(spark, path):
    assert rows(encode_texts(documents(spark, []), path)) == []
