"""Parse, audit and merge ``word: n`` listings.

The input has one row per line: ``listing_id``, ``line_no`` and ``line``. Rows with the same
``listing_id`` and ``line_no`` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.listing import (
    entry_error_reason,
    entry_count,
    entry_word,
    is_entry,
)

_COLUMNS = ("listing_id", "line_no", "line")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines that do not match ``word: n``, each with a ``reason``."""
    malformed = lines.filter(~is_entry("line")).select(*_COLUMNS).distinct()
    return malformed.withColumn("reason", entry_error_reason("line"))


def merge_listings(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines into ``word``, its total ``n`` and its number of ``listings``.

    Totals are 38-digit decimals, so they stay exact beyond 64 bits.
    """
    entries = lines.filter(is_entry("line")).select(*_COLUMNS).distinct()
    return entries.groupBy(entry_word("line").alias("word")).agg(
        F.sum(entry_count("line").cast("decimal(38, 0)")).alias("n"),
        F.count_distinct("listing_id").alias("listings"),
    )


def audit_listings(lines: DataFrame) -> DataFrame:
    """Compute data quality metrics for each listing.

    Returns counts of ``lines``, duplicate rows (``repeated_rows``), malformed lines (``damaged``),
    distinct ``words`` and words on multiple lines (``doubled_words``), plus a ``clean`` flag.
    Every step uses partial aggregation, so a very large listing causes no skew.
    """
    per_word = (
        lines.groupBy(*_COLUMNS)
        .agg(F.count("*").alias("rows"))
        .groupBy("listing_id", entry_word("line").alias("word"))
        .agg(F.count("*").alias("lines"), F.sum("rows").alias("rows"))
    )
    is_valid = F.col("word").isNotNull()
    report = per_word.groupBy("listing_id").agg(
        F.sum("lines").alias("lines"),
        (F.sum("rows") - F.sum("lines")).alias("repeated_rows"),
        coalesce_zero(F.sum(F.when(~is_valid, F.col("lines")))).alias("damaged"),
        F.count("word").alias("words"),
        F.count_if(is_valid & (F.col("lines") > 1)).alias("doubled_words"),
    )
    return report.withColumn(
        "clean", (F.col("damaged") == 0) & (F.col("doubled_words") == 0)
    )
