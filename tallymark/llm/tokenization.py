"""Encode blocks of text with a ``tokenizers`` file, encoding each distinct word only once."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymark.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
)

_MAX_CACHE_BYTES = 32 << 20

# The two common BPE pipelines, which are known to tokenize each word independently.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_PIPELINE = [_BYTE_LEVEL | {"use_regex": True}]
_LOWER_CASE_WORD_PIPELINE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
_IS_NON_SPACE_START_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# For per-word encoding, added tokens must not contain a split point or depend on adjacent text.
_UNSPLITTABLE_PATTERN = re.compile(r"[<>|/\[\]\w]+", re.ASCII)
_CONTEXT_OPTIONS = ("lstrip", "rstrip", "single_word")
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")

# Byte-level vocabularies map space and non-printable Latin-1 bytes to code points from U+0100 up.
_BLANK_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_BLANK_BYTES)}


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class Encoder:
    """A tokenizer that is serialized with each task, so executors do not need access to its file.

    Produces the same token ids as ``tokenizers``, without inserting special tokens, truncating or
    padding. ``special_tokens`` are registered under the next free ids unless already defined.
    """

    def __init__(self, tokenizer_file: str, special_tokens: Sequence[str] = ()) -> None:
        self._markers = list(special_tokens)
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        steps = [
            *_flatten_steps(config["normalizer"]),
            *_flatten_steps(config["pre_tokenizer"]),
        ]
        self._lower_case = steps == _LOWER_CASE_WORD_PIPELINE
        added_tokens = config["added_tokens"]
        self._by_word = (
            steps in (_BYTE_LEVEL_PIPELINE, _LOWER_CASE_WORD_PIPELINE)
            and all(
                map(
                    _UNSPLITTABLE_PATTERN.fullmatch,
                    [*special_tokens, *(token["content"] for token in added_tokens)],
                )
            )
            and not any(
                token[option] for token in added_tokens for option in _CONTEXT_OPTIONS
            )
        )
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with parallelism disabled because each task has one core."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(self._markers)
        return tokenizer

    def encode_one(self, text: str) -> list[int]:
        """Encode one text with the underlying tokenizer, bypassing the word cache."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if not self._by_word:
            ids = [self.encode_one(text or "") for text in texts.to_pylist()]
            return pa.array(ids, pa.list_(pa.int32()))
        text_offsets, data = unpack_binary_array(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = binary_array(split_points, data).dictionary_encode()
        offsets, ids = unpack_list_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return list_array(offsets[np.searchsorted(split_points, text_offsets)], ids)

    def encode_with_offsets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each text's token ids and their start and end character offsets."""
        if self._by_word and not self._lower_case:
            for row in self.encode(texts):
                ids = row.values.to_numpy()
                chars_started, chars_spanned = self._characters[ids].T
                ends = np.cumsum(chars_started)
                yield ids, ends - chars_spanned, ends
        else:
            for text in texts.to_pylist():
                encoding = self.tokenizer.encode(text or "", add_special_tokens=False)
                yield np.int32(encoding.ids), *np.int64(encoding.offsets).reshape(
                    -1, 2
                ).T

    @cached_property
    def _characters(self) -> np.ndarray:
        """The number of characters that start in, and that overlap, each byte-level token."""
        continuation_bytes = set(
            "".join(map(chr, range(0x80, 0xC0))).translate(_BYTE_SYMBOLS)
        )
        deletion_table = dict.fromkeys(map(ord, continuation_bytes))
        vocabulary = self.tokenizer.get_vocab()
        counts = np.zeros((max(vocabulary.values()) + 1, 2), np.int64)
        counts[list(vocabulary.values())] = [
            (len(token.translate(deletion_table)), token[0] in continuation_bytes)
            for token in vocabulary
        ]
        return counts.cumsum(axis=1)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table from the block's words, since they are the smaller side.
        word_idx = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[word_idx] = np.arange(len(word_idx))
        cache_misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[cache_misses] = len(word_idx) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = (
            self._encode_word(word.decode(errors="replace"))
            for word in new_words.to_pylist()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, self._ids.type)])
        return self._ids.take(cache_idx[:-1])

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word, calling the BPE model directly (3x faster) if it has only common letters."""
        if not _PLAIN_WORD.fullmatch(word):
            return self.encode_one(word)
        normalized = word.lstrip().lower() if self._lower_case else word
        symbols = normalized.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return [token.id for token in self.tokenizer.model.tokenize(symbols)]


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _flatten_steps(child)
    elif step:
        yield step


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets no token spans: before a word's leading space and after an ASCII word."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[text_offsets] = True
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_split_point[space_idx[_IS_NON_SPACE_START_BYTE[data[space_idx + 1]]]] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_split_point[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_split_point)
