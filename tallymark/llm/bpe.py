"""Distributed BPE encoding of arbitrarily long texts using a tree merge, and decoding.

A long text is recursively bisected, ignoring word boundaries, and the leaves are encoded in
parallel tasks. The encodings are then merged pairwise up the tree. Tokens near a split can be
wrong, so each merge re-encodes a window around the split, doubling it until it matches the left
encoding at one end and the right encoding at the other. A token sequence is the BPE encoding of its
text if and only if every adjacent pair is, so splicing at matching tokens gives the exact encoding.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName
from tallymark.llm.arrays import iter_blocks
from tallymark.llm.corpus import select_id_and_text
from tallymark.llm.tokenization import Encoder

_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
_LEAVES_SCHEMA = "doc_id BIGINT, digest STRING, leaf INT, text STRING"

_INITIAL_WINDOW_SIZE = 64
_MIN_MATCHING_TOKENS = 8
# Unicode normalisation may reorder a run of combining marks, so never split inside one.
_MARKS = regex.compile(r"\p{M}*")

Encoded = tuple[str, np.ndarray]


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = 32_768,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, matching the tokenizer's output for the full text.

    No special tokens are added, and nothing is truncated or padded. Null and empty texts have no
    ids. Rows with a null or duplicate id are encoded independently, like any other row. Other
    columns are ignored, and empty input returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError(f"a leaf must hold at least one character, got {leaf_chars}")
    encoder = Encoder(tokenizer_file)
    texts = select_id_and_text(docs, id_col, text_col)
    is_long = F.octet_length("text") > leaf_chars
    short_df = texts.filter(~is_long).mapInArrow(
        partial(_append_token_ids, encoder, ["doc_id"]), _ENCODED_SCHEMA
    )

    key_cols = ["doc_id", "digest"]
    leaf_cols = ["doc_id", "digest", "leaf", "text"]
    encode_leaves = partial(_append_token_ids, encoder, [*leaf_cols, "copies"])
    long_df = (
        texts.filter(is_long)
        .withColumn("digest", F.sha2("text", 256))
        .mapInArrow(partial(_split_into_leaves, leaf_chars), _LEAVES_SCHEMA)
        .groupBy(leaf_cols)
        .agg(F.count("*").alias("copies"))
        .mapInArrow(encode_leaves, f"{_LEAVES_SCHEMA}, copies BIGINT, ids ARRAY<INT>")
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "leaf")
        .mapInArrow(
            partial(_merge_leaves, encoder), f"{_ENCODED_SCHEMA}, copies BIGINT"
        )
        .select("doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return short_df.union(long_df.select("doc_id", "ids"))


def decode_ids(ids: ColumnOrName, tokenizer_file: str) -> Column:
    """Decode an array of token ids as the tokenizer would, including special tokens.

    Null and unknown ids are skipped, and a null array returns null. A tokenizer without a decoder
    just joins tokens with spaces, which needs no Python UDF.
    """
    tokenizer = Encoder(tokenizer_file).tokenizer
    tokens = [
        tokenizer.id_to_token(token_id)
        for token_id in range(tokenizer.get_vocab_size())
    ]
    if tokenizer.decoder is None and all(
        token and " " not in token for token in tokens
    ):
        vocabulary = F.split(F.lit(" ".join(tokens)), " ")
        return F.array_join(
            F.transform(ids, lambda token_id: F.get(vocabulary, token_id)), " "
        )
    encoder = Encoder(tokenizer_file)

    def decode(rows: pa.Array) -> pa.Array:
        decode_one = partial(encoder.tokenizer.decode, skip_special_tokens=False)
        return pa.array(
            (decode_one(r.as_py()) if r.is_valid else None for r in rows), pa.string()
        )

    return F.arrow_udf(decode, "string")(F.filter(ids, lambda token_id: token_id >= 0))


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half until no chunk is longer than ``leaf_chars``."""
    middle = _MARKS.match(text, len(text) // 2).end()
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return bisect_text(text[:middle], leaf_chars) + bisect_text(
        text[middle:], leaf_chars
    )


def merge_encodings(
    encode: Callable[[str], list[int]], leaves: list[Encoded]
) -> Encoded:
    """Merge consecutive leaves and return their combined text and encoding."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left_text, left = merge_encodings(encode, leaves[:middle])
    right_text, right = merge_encodings(encode, leaves[middle:])
    text = left_text + right_text
    split = len(left_text)
    width = _INITIAL_WINDOW_SIZE
    while True:
        start = _MARKS.match(text, split - width, split).end() if width < split else 0
        end = _MARKS.match(text, min(split + width, len(text))).end()
        before, after, window = map(
            encode, (text[start:split], text[split:end], text[start:end])
        )
        # When encodings start or end at the same character, matching tokens cover the same text.
        head = _common_prefix_length(before, window)
        tail = _common_prefix_length(after[::-1], window[::-1])
        stale_left = len(before) - head
        stale_right = len(after) - tail
        left_margin = (
            _common_prefix_length(before[::-1], left[::-1][: len(before)].tolist())
            - stale_left
        )
        right_margin = (
            _common_prefix_length(after, right[: len(after)].tolist()) - stale_right
        )
        if start == 0 and end == len(text):
            return text, np.array(window, np.int32)
        if (
            (start == 0 or left_margin >= _MIN_MATCHING_TOKENS)
            and (end == len(text) or right_margin >= _MIN_MATCHING_TOKENS)
            and head + tail <= len(window)
        ):
            reencoded = np.array(window[head : len(window) - tail], np.int32)
            parts = [left[: len(left) - stale_left], reencoded, right[stale_right:]]
            return text, np.concatenate(parts)
        width *= 2


def _common_prefix_length(first: list[int], second: list[int]) -> int:
    return len(commonprefix([first, second]))


def _append_token_ids(
    encoder: Encoder, keep: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        yield block.select(keep).append_column("ids", encoder.encode(block["text"]))


def _split_into_leaves(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        leaves = [
            (row, leaf_id, leaf)
            for row, text in enumerate(block["text"].to_pylist())
            for leaf_id, leaf in enumerate(bisect_text(text, size))
        ]
        rows, leaf_ids, texts = map(list, zip(*leaves))
        keys = block.select(["doc_id", "digest"]).take(rows)
        yield keys.append_column("leaf", pa.array(leaf_ids, pa.int32())).append_column(
            "text", texts
        )


def _merge_leaves(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "copies": pa.int64()}
    )
    rows = (row for block in iter_blocks(batches) for row in block.to_pylist())
    for (doc_id, _, copies), group in groupby(
        rows, itemgetter("doc_id", "digest", "copies")
    ):
        leaves = [(leaf["text"], np.array(leaf["ids"], np.int32)) for leaf in group]
        _, ids = merge_encodings(encoder.encode_one, leaves)
        yield pa.record_batch([[doc_id], [ids], [copies]], schema)
