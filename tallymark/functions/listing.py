"""Format, parse and validate the ``word: n`` lines of word count listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, as_column

# The word may be empty or contain colons and spaces. Eighteen digits always fit in a BIGINT.
_ENTRY_PATTERN = r"\A([^\r\n]*): ([0-9]{1,18})\z"


def is_writable(word: ColumnOrName) -> Column:
    """Check whether a word can be written on a single line: non-null, with no CR or LF."""
    word = as_column(word)
    return word.isNotNull() & ~word.contains("\n") & ~word.contains("\r")


def format_entry(word: ColumnOrName, n: ColumnOrName) -> Column:
    """Format a word and its count as ``word: n``. Fails the query if either is invalid."""
    word, n = as_column(word), as_column(n)
    return (
        F.when(
            ~is_writable(word),
            F.raise_error("cannot list a null word or one with CR or LF"),
        )
        .when(
            n.isNull() | (n < 0), F.raise_error("cannot list a null or negative count")
        )
        .otherwise(F.concat(word, F.lit(": "), n.cast("string")))
    )


def is_entry(line: ColumnOrName) -> Column:
    """Check whether a line is well-formed; false for null."""
    return F.coalesce(as_column(line).rlike(_ENTRY_PATTERN), F.lit(False))


def entry_word(line: ColumnOrName) -> Column:
    """Extract the word verbatim, or return null if the line is malformed."""
    return F.when(is_entry(line), F.regexp_extract(line, _ENTRY_PATTERN, 1))


def entry_count(line: ColumnOrName) -> Column:
    """Extract the count, or return null if the line is malformed."""
    return F.when(is_entry(line), F.substring_index(line, " ", -1).cast("bigint"))


def entry_error_reason(line: ColumnOrName) -> Column:
    """Return the reason a line fails validation, or null if it is well-formed."""
    line = as_column(line)
    return (
        F.when(line.isNull() | (F.trim(line) == ""), "empty")
        .when(~is_writable(line), "line_break")
        .when(~line.contains(": "), "no_separator")
        .when(~is_entry(line), "bad_count")
    )
