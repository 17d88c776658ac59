"""Sketches and histograms that summarise large text datasets in little memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, as_column, coalesce_zero
from tallymark.functions.text import words
from tallymark.operators.counting import tokenize

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
_HLL_LG_REGISTERS = 14
# A count-min row overestimates by more than 1/10,000 of the total word count with probability at
# most 0.15, and all four rows do so with probability 0.0006.
_COUNT_MIN_DEPTH = 4
_COUNT_MIN_WIDTH = 1 << 16
# Fan-in of the two-stage merge: per-task sketches merge in groups of this size, then across groups.
_SKETCHES_PER_MERGE = 256
# Spark's frequent-items sketch has an error of at most 2.625 * total / items tracked, and tracks
# up to a million items.
_TRACKED_PER_SHARE = 10
_MIN_SHARE = 1e-5


def daily_vocabulary_sketches(
    lines: DataFrame, text_col: str, day_col: str
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the words for each ``day`` in the input."""
    return (
        lines.select(
            F.col(day_col).alias("day"), F.explode_outer(words(text_col)).alias("word")
        )
        .withColumn("merge_group", _merge_group_id())
        .groupBy("day", "merge_group")
        .agg(F.hll_sketch_agg("word", _HLL_LG_REGISTERS).alias("sketch"))
        .groupBy("day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_rolling_vocabulary_size(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct word counts per day and over the trailing ``days``, from daily sketches.

    Returns ``day``, ``day_words`` and ``period_words``.
    """
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    periods = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "day_words"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("period_words"),
    )
    return periods.filter(F.col("day_words").isNotNull()).withColumn(
        "period_words", F.greatest("day_words", "period_words")
    )


def find_frequent_words(
    lines: DataFrame, text_col: str, min_share: float = 0.001
) -> DataFrame:
    """Find the words that make up at least ``min_share`` of the text, in bounded memory.

    Returns ``word``, an ``estimate`` of its count and the exact ``total`` of all words. Counts are
    never underestimated, so there are no false negatives, and are overestimated by less than a
    third of ``min_share * total``. Only frequent-items sketches are shuffled, not the vocabulary.
    """
    if not _MIN_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must be from {_MIN_SHARE} to 1, got {min_share}")
    max_tracked = F.lit(math.floor(_TRACKED_PER_SHARE / min_share))
    sketches = (
        tokenize(lines, text_col)
        .withColumn("merge_group", _merge_group_id())
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    # Group by a constant so that input without words yields no rows instead of an empty sketch.
    summary = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_estimate", merged, max_tracked).alias("items"),
        F.sum("n").alias("total"),
    )
    estimates = summary.select(F.inline("items").alias("word", "estimate"), "total")
    return estimates.filter(F.col("estimate") / F.col("total") >= min_share)


def build_count_min_sketch(lines: DataFrame, text_col: str) -> DataFrame:
    """Summarise word counts as a count-min sketch: at most 262,144 rows of ``(cell, n)``.

    Sketches of different texts can be merged by summing the counts per cell.
    """
    cells = tokenize(lines, text_col).select(_count_min_cells("word"))
    return cells.groupBy("cell").agg(F.count("*").alias("n"))


def count_min_lookup(sketch: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each ``term``, an upper-bound ``estimate`` of its count and the ``total`` of words."""
    total = (
        sketch.filter(F.col("cell") < _COUNT_MIN_WIDTH)
        .agg(coalesce_zero(F.sum("n")))
        .scalar()
    )
    return (
        terms.select("term", _count_min_cells("term"))
        .join(sketch, "cell", "left")
        .groupBy("term")
        .agg(F.min(coalesce_zero("n")).alias("estimate"))
        .withColumn("total", total)
    )


def histogram_quantiles(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute exact quantiles of a size, such as words per line, for each group.

    Returns ``percent``, the group's ``n`` and ``value``. Null sizes are ignored. Sizes that sum to
    T take at most sqrt(2T) + 1 distinct values, so their histogram is as compact as a quantile
    sketch, with no approximation error.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must be from 1 to 100, got {list(percents)}")
    sizes = df.select(*by, as_column(value).alias("value"))
    histogram = sizes.groupBy(*by, "value").agg(F.count("value").alias("rows"))
    window = Window.partitionBy(*by)
    cumulative = histogram.filter(F.col("rows") > 0).withColumns(
        {
            "up_to": F.sum("rows").over(window.orderBy("value")),
            "n": F.sum("rows").over(window),
        }
    )
    return (
        cumulative.withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(100 * F.col("up_to") >= F.col("percent") * F.col("n"))
        .groupBy(*by, "percent", "n")
        .agg(F.min("value").alias("value"))
    )


def _merge_group_id() -> Column:
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)


def _count_min_cells(word_col: str) -> Column:
    """Explode a word into one ``cell`` per count-min row, using disjoint bits of a single hash."""
    bits = _COUNT_MIN_WIDTH.bit_length() - 1
    cells = [
        F.shiftrightunsigned(F.xxhash64(word_col), row * bits).bitwiseAND(
            _COUNT_MIN_WIDTH - 1
        )
        + row * _COUNT_MIN_WIDTH
        for row in range(_COUNT_MIN_DEPTH)
    ]
    return F.explode(F.array(*cells)).alias("cell")
