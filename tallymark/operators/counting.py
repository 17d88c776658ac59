"""Split text into tokens and count them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, coalesce_zero
from tallymark.functions.text import decode_file, lower_case, split_lines, tokens, words
from tallymark.plans.joins import prefilter_by_keys


def deduplicate_by_key(
    df: DataFrame, key_col: str, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per key with the given columns, assuming rows with equal keys are identical.

    Each task drops duplicates before the shuffle, so heavily duplicated rows cause no skew.
    """
    return df.select(key_col, *columns).distinct()


def tokenize(
    df: DataFrame, text_col: ColumnOrName, keep: Sequence[str] = (), mode: str = "words"
) -> DataFrame:
    """Explode text into one row per token. Null text produces no rows.

    Returns the ``keep`` columns, the zero-based ``pos`` and ``word``.
    """
    return df.select(*keep, F.posexplode(tokens(text_col, mode)).alias("pos", "word"))


def word_count(
    df: DataFrame, text_col: ColumnOrName, mode: str = "words", by: Sequence[str] = ()
) -> DataFrame:
    """Return exact token counts as the ``by`` columns, ``word`` and ``n``.

    With partial aggregation, a frequent word is shuffled only once per task.
    """
    return (
        tokenize(df, text_col, by, mode)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("n"))
    )


def word_count_per_row(
    df: DataFrame, text_col: ColumnOrName, keep: Sequence[str] = ()
) -> DataFrame:
    """Count words within each row, without a shuffle. Returns ``keep``, ``word`` and ``n``."""
    sorted_words = df.select(*keep, F.sort_array(words(text_col)).alias("_ordered"))
    starts = F.slice(F.array_prepend("_ends", 0), 1, F.size("_ends"))
    runs = F.arrays_zip(F.array_distinct("_ordered"), starts, "_ends")
    return (
        sorted_words.withColumn("_ends", _run_ends(lambda word: word))
        .select(*keep, F.inline(runs).alias("word", "_start", "_end"))
        .select(
            *keep, "word", (F.col("_end") - F.col("_start")).cast("bigint").alias("n")
        )
    )


def word_positions(
    df: DataFrame, text_col: ColumnOrName, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``word_count_per_row``, plus sorted word ``positions`` and the row's ``n_words``."""
    sorted_words = F.col("_ordered")

    def build_posting(end: Column, run_idx: Column) -> Column:
        start = coalesce_zero(F.get("_ends", run_idx - 1))
        return F.struct(
            sorted_words[start]["word"].alias("word"),
            (end - start).cast("bigint").alias("n"),
            F.slice(sorted_words, start + 1, end - start)["pos"].alias("positions"),
            F.size(sorted_words).alias("n_words"),
        )

    indexed_words = F.transform(
        words(text_col),
        lambda word, pos: F.struct(word.alias("word"), pos.alias("pos")),
    )
    tokenized = df.select(*keep, F.sort_array(indexed_words).alias("_ordered"))
    tokenized = tokenized.withColumn("_ends", _run_ends(lambda item: item["word"]))
    return tokenized.select(*keep, F.inline(F.transform("_ends", build_posting)))


def count_drift(baseline: DataFrame, corrections: DataFrame) -> DataFrame:
    """Report how materialized, non-zero ``corrections`` change a ``(word, n)`` table.

    Returns ``word``, ``n_before``, ``n_after`` and the ``change``: added, removed, rose or fell.
    Words without a correction are filtered out while scanning ``baseline``.
    """
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    change_type = (
        F.when(n_before == 0, "added")
        .when(n_after == 0, "removed")
        .when(n_after > n_before, "rose")
        .otherwise("fell")
    )
    affected = prefilter_by_keys(baseline, corrections, "word", corrections.count())
    return (
        corrections.join(affected.withColumnRenamed("n", "n_before"), "word", "left")
        .fillna(0, ["n_before"])
        .select("word", n_before, (n_before + F.col("n")).alias("n_after"))
        .withColumn("change", change_type)
    )


def fold_case(counts: DataFrame) -> DataFrame:
    """Merge ``(word, n)`` rows that differ only in case.

    Returns the lowercase ``word``, ``n``, the number of ``spellings`` and the most frequent one as
    ``usual_spelling``, with ties broken by ascending code point order.
    """
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "word"))
    return counts.groupBy(lower_case("word").alias("word")).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("spellings"),
        most_frequent["word"].alias("usual_spelling"),
    )


def file_stats(
    files: DataFrame, content_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute per-file statistics without a shuffle.

    Returns the ``keep`` columns, ``n_bytes``, ``n_lines``, ``n_words``, ``n_distinct``,
    ``longest_line`` in code points and ``valid_utf8``.
    """
    text = decode_file(content_col)
    tokenized = files.select(
        *keep,
        content_col,
        split_lines(text).alias("_lines"),
        words(text).alias("_words"),
    )
    metrics = {
        "n_bytes": F.octet_length(content_col),
        "n_lines": F.size("_lines"),
        "n_words": F.size("_words"),
        "n_distinct": F.size(F.array_distinct("_words")),
        "longest_line": coalesce_zero(
            F.array_max(F.transform("_lines", lambda line: F.length(line)))
        ),
    }
    return tokenized.select(
        *keep,
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        F.is_valid_utf8(F.col(content_col).cast("string")).alias("valid_utf8"),
    )


def _run_ends(get_word: Callable[[Column], Column]) -> Column:
    """Return the exclusive end index of each run of equal words in the ``_ordered`` array."""

    def is_run_end(i: Column) -> Column:
        return ~get_word(F.get("_ordered", i - 1)).eqNullSafe(
            get_word(F.get("_ordered", i))
        )

    return F.filter(F.sequence(F.lit(1), F.size("_ordered")), is_run_end)
