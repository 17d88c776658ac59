"""Decode files and split text into lines and tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, as_column

# A word is a maximal run of Unicode letters, marks and numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TOKEN_MODES = ("words", "space")

_UTF8_BOM = b"\xef\xbb\xbf"
# Match a line and its terminator. The lookahead avoids an extra line after a trailing newline.
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n?|\n)?"


def words(text: ColumnOrName) -> Column:
    """Extract words in order, preserving case and applying no normalisation.

    Tokenization is not language-aware: ``don't`` and ``3.14`` are two words each, and unspaced Han
    text is one word.
    """
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: ColumnOrName) -> Column:
    """Check whether text contains a word. Cheaper than tokenizing: it stops at the first match."""
    return as_column(text).rlike(WORD_PATTERN)


def validate_token_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is one of ``TOKEN_MODES``."""
    if mode not in TOKEN_MODES:
        raise ValueError(
            f"unknown token mode {mode!r}; expected one of {', '.join(TOKEN_MODES)}"
        )


def tokens(text: ColumnOrName, mode: str = "words") -> Column:
    """Split text into tokens, preserving order.

    Mode ``words`` extracts words. Mode ``space`` splits on every U+0020 and keeps empty tokens, so
    joining the tokens with spaces restores the text.
    """
    validate_token_mode(mode)
    return words(text) if mode == "words" else F.split(text, " ", -1)


def lower_case(word: ColumnOrName) -> Column:
    """Apply Unicode's full lowercase mapping, regardless of the system locale."""
    return F.collate(F.lower(F.collate(word, "UNICODE")), "UTF8_BINARY")


def decode_file(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, stripping one leading BOM and replacing invalid bytes with U+FFFD."""
    content = as_column(content)
    after_bom = F.substr(content, F.lit(len(_UTF8_BOM) + 1))
    body = F.when(F.startswith(content, F.lit(_UTF8_BOM)), after_bom).otherwise(content)
    return F.make_valid_utf8(body.cast("string"))


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF, CRLF and CR only. Empty text yields an empty array."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)
