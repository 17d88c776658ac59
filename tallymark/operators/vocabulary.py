"""Vocabulary statistics: top words, frequency distributions and daily trends."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.text import words
from tallymark.operators.terms import exclude_terms
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import running_totals, top_k, top_k_per_group

_RANKS_PER_CHUNK = 65_536


def top_words(
    counts: DataFrame, k: int, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` most frequent words in ``(word, n)``, excluding stop words.

    Returns ``word``, ``place``, ``n`` and its ``share`` of all words, stop words included.
    """
    candidates = counts if stop_words is None else exclude_terms(counts, stop_words)
    share = F.col("n") / counts.agg(F.sum("n")).scalar()
    return top_k(candidates, _frequency_order(), k).select(
        "word", "place", "n", share.alias("share")
    )


def top_words_per_group(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` words per group of ``(by..., word, n)``, with the rank in ``place``."""
    return top_k_per_group(counts, by, _frequency_order(), k)


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank ``(word, n)`` by frequency and compute the cumulative text coverage at each rank.

    Adds ``place``, ``cumulative_n`` and ``coverage``.
    """
    ranked = running_totals(counts, _frequency_order(), {"cumulative_n": "n"})
    coverage = F.col("cumulative_n") / F.col("cumulative_n_total")
    return ranked.select(
        "word", "n", "place", "cumulative_n", coverage.alias("coverage")
    )


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Count the ``words`` per frequency ``n``, with ``vocabulary_share`` and ``text_share``."""
    spectrum = _count_words_by_frequency(counts)
    occurrences = F.col("n") * F.col("words")
    totals = spectrum.agg(F.array(F.sum("words"), F.sum(occurrences))).scalar()
    return spectrum.withColumns(
        {
            "vocabulary_share": F.col("words") / totals[0],
            "text_share": occurrences / totals[1],
        }
    )


def zipf_fit(counts: DataFrame, by: Sequence[str], min_count: int = 5) -> DataFrame:
    """Fit ``ln(n) = intercept - exponent * ln(rank)`` to each group of ``(by..., word, n)``.

    Only words that occur at least ``min_count`` times are included. Returns their number as
    ``words``, plus ``intercept``, ``exponent`` and ``r_squared`` (null if all counts are equal).

    Avoids sorting the words: those with equal counts occupy a known rank range, in any order.
    Long ranges are split into chunks and repartitioned across the cluster.
    """
    frequency_window = Window.partitionBy(*by).orderBy(F.desc("n"))
    ranges = _count_words_by_frequency(
        counts.filter(F.col("n") >= min_count), by
    ).withColumn("last", F.sum("words").over(frequency_window))
    first = F.col("last") - F.col("words") + 1
    last = F.col("last")
    chunks = ranges.withColumn(
        "start", F.explode(F.sequence(first, last, F.lit(_RANKS_PER_CHUNK)))
    )
    end = F.least(F.col("start") + _RANKS_PER_CHUNK - 1, last)
    ranks = chunks.repartition(*by, "start").withColumn(
        "rank", F.explode(F.sequence("start", end))
    )

    y, x = F.log("n"), F.log("rank")
    has_variance = F.min("n") < F.max("n")
    return ranks.groupBy(*by).agg(
        F.count("*").alias("words"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance, -F.regr_slope(y, x)).alias("exponent"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r_squared"),
    )


def totals_rollup(
    lines: DataFrame, text_col: str, parents: DataFrame, child_col: str, parent_col: str
) -> DataFrame:
    """Count rows, words and distinct words per child, per parent and overall.

    ``parents`` maps each ``child_col`` value to its ``parent_col``. The result has ``depth`` (2 for
    a child, 1 for a parent, 0 for the grand total), both columns, ``n_lines``, ``n_words`` and
    ``n_distinct``. The text is tokenized once; all three levels roll up from the per-child counts.
    """
    is_line_start = coalesce_zero("pos") == 0
    child_counts = (
        lines.select(
            child_col, F.posexplode_outer(words(text_col)).alias("pos", "word")
        )
        .groupBy(child_col, "word")
        .agg(
            F.count_if(is_line_start).alias("n_lines"), F.count("word").alias("n_words")
        )
    )
    rolled_up = (
        lookup_join(
            child_counts, parents.select(child_col, parent_col), child_col, "left"
        )
        .rollup(parent_col, child_col)
        .agg(
            (2 - F.grouping(parent_col) - F.grouping(child_col)).alias("depth"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_words").alias("n_words"),
            F.count_distinct("word").alias("n_distinct"),
        )
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    grand_total = lines.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(0).alias("depth")
    )
    return (
        rolled_up.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("depth", parent_col, child_col)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("n_lines", "n_words", "n_distinct")
            )
        )
    )


def vocabulary_growth(lines: DataFrame, text_col: str, day_col: str) -> DataFrame:
    """Return daily ``n_words``, ``n_distinct``, ``new_words`` and cumulative ``vocabulary`` size.

    Both windows have at most one row per calendar day in each partition.
    """
    daily_counts = (
        lines.filter(F.col(day_col).isNotNull())
        .select(day_col, F.explode_outer(words(text_col)).alias("word"))
        .groupBy("word", day_col)
        .agg(F.count("word").alias("n"))
        .withColumn("first_day", F.min(day_col).over(Window.partitionBy("word")))
    )
    is_new = F.col("word").isNotNull() & (F.col("first_day") == F.col(day_col))
    daily_totals = daily_counts.groupBy(day_col).agg(
        F.sum("n").alias("n_words"),
        F.count("word").alias("n_distinct"),
        F.count_if(is_new).alias("new_words"),
    )
    return daily_totals.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy(day_col))
    )


def trending_words(
    daily: DataFrame, min_count: int = 5, min_growth: float = 3
) -> DataFrame:
    """Return the rows of ``(day, word, n)`` whose relative frequency spiked day over day.

    Adds ``previous_n`` and ``growth``, the ratio of the two relative frequencies. The previous
    count uses add-one smoothing so that the ratio is defined for new words. The threshold is
    compared in integer arithmetic, so rounding never drops a word that is exactly on it.
    """
    daily = daily.filter(F.col("day").isNotNull())
    totals = daily.groupBy("day").agg(F.sum("n").alias("total"))
    totals = totals.withColumn(
        "previous_total", _previous_day_value("total", Window.partitionBy())
    )
    candidates = (
        daily.withColumn(
            "previous_n",
            coalesce_zero(_previous_day_value("n", Window.partitionBy("word"))),
        ).filter(F.col("n") >= min_count)
        # Safe to broadcast: like both windows, the totals have at most one row per calendar day.
        .join(F.broadcast(totals), "day")
    )
    current = F.col("n").cast("decimal(19)") * F.col("previous_total")
    baseline = (F.col("previous_n") + 1).cast("decimal(19)") * F.col("total")
    growth = current.cast("double") / baseline.cast("double")
    threshold = Fraction(str(min_growth))
    return candidates.filter(
        current * threshold.denominator >= baseline * threshold.numerator
    ).select("day", "word", "n", "previous_n", growth.alias("growth"))


def _frequency_order() -> list[Column]:
    return [F.desc("n"), F.asc("word")]


def _previous_day_value(column: str, window: WindowSpec) -> Column:
    by_day = window.orderBy("day")
    return F.when(
        F.datediff("day", F.lag("day").over(by_day)) == 1, F.lag(column).over(by_day)
    )


def _count_words_by_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count words per frequency. The result is small: at most sqrt(2T) rows for T occurrences."""
    return counts.groupBy(*by, "n").agg(F.count("*").alias("words"))
