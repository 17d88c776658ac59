"""Tokenize and hash a batch of texts without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    unpack_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Words are delimited by the six ASCII whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in a concatenated UTF-8 buffer."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(texts: pa.Array, separators: str = WHITE_SPACE) -> "Words":
        """Split texts on ASCII ``separators``. Null texts produce no words."""
        text_offsets, data = unpack_binary_array(texts)
        lookup_table = bytes(chr(byte) not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(lookup_table) + b"\0", bool
        )
        before, after = in_word[:-1], in_word[1:]
        mid_word = before & after
        mid_word[text_offsets] = False
        starts = np.flatnonzero(after ^ mid_word)
        ends = np.flatnonzero(before ^ mid_word)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return Words(
            padded, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.lengths
        hashes = mix64(self._read(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        offset = 8 * concat_ranges(1, n_tail_chunks)
        word = np.repeat(long_words, n_tail_chunks)
        tail = mix64(
            self._read(self.starts[word] + offset, lengths[word] - offset)
            ^ mix64(offset)
        )
        hashes[long_words] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes)

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` bytes (at most eight) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[positions] & _BYTE_MASKS[np.minimum(lengths, 8)]


def rabin_karp(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Return the polynomial hash modulo 2**64 of each window ``hashes[start : start + width]``.

    Each window takes constant time: its hash is the difference of two prefix sums, normalized by
    a power of the base's modular inverse. The base is derived from ``seed``.
    """
    base = int(mix64(np.array([seed]))[0]) & ~7 | 5
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(hashes))
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
