"""Find the terms of a word list in text.

A list is a DataFrame with one ``term`` column, as returned by ``get_distinct_terms``. Lists are
joined rather than collected, so they may be of any length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.text import lower_case, words
from tallymark.operators.counting import fold_case, deduplicate_by_key
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import materialize


def get_distinct_terms(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return the distinct non-null terms of the named lists in ``(list_name, term)``, verbatim."""
    is_selected = F.col("list_name").isin(*list_names) & F.col("term").isNotNull()
    return word_lists.filter(is_selected).select("term").distinct()


def audit_terms(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Validate manually maintained ``(list_name, term)`` entries against word counts.

    Each term should be a single word. Returns each distinct entry with its number of ``copies``,
    its ``n`` occurrences and the ``problem`` that prevents a match: 'no_word', 'several_words',
    'stray_characters', 'unseen' or null. If the text contains the word in another case or without
    the stray characters, that spelling is returned as ``suggested``.
    """
    term_words = words("term")
    single_word = F.when(F.size(term_words) == 1, F.get(term_words, 0))
    problem = (
        F.when(coalesce_zero(F.array_size(term_words)) == 0, "no_word")
        .when(single_word.isNull(), "several_words")
        .when(single_word != F.col("term"), "stray_characters")
        .when(F.col("n").isNull(), "unseen")
    )
    entries = (
        entries.groupBy("list_name", "term")
        .agg(F.count("*").alias("copies"))
        .withColumn("folded", lower_case(single_word))
    )
    folded_counts = counts.withColumn("folded", lower_case("word"))
    spellings = materialize(
        lookup_join(folded_counts, entries.select("folded").distinct(), "folded"),
        "spellings",
    )
    suggestions = fold_case(spellings).select(
        F.col("word").alias("folded"), "usual_spelling"
    )
    return (
        entries.join(spellings.select(F.col("word").alias("term"), "n"), "term", "left")
        .join(suggestions, "folded", "left")
        .select(
            "list_name",
            "term",
            "copies",
            coalesce_zero("n").alias("n"),
            problem.alias("problem"),
            F.when(problem.isNotNull(), F.col("usual_spelling")).alias("suggested"),
        )
    )


def exclude_terms(df: DataFrame, terms: DataFrame, word_col: str = "word") -> DataFrame:
    """Return the rows whose word is not in ``terms``.

    Spark would push an anti join below a count aggregation, costing a lookup per occurrence and
    preventing reuse of that aggregation elsewhere in the query. An outer join is not pushed down.
    """
    return (
        _flag_term_matches(df, terms, word_col)
        .filter(F.col("_listed").isNull())
        .drop("_listed")
    )


def count_term_matches(
    lines: DataFrame,
    key_col: str,
    text_col: str,
    terms: DataFrame,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key with ``keep_cols``, ``n_words`` and the match count ``n_listed``."""
    tokens = lines.select(
        key_col, *keep_cols, F.posexplode_outer(words(text_col)).alias("pos", "word")
    )
    rows_per_key = F.count_if(coalesce_zero("pos") == 0)
    return (
        _flag_term_matches(tokens, terms, "word")
        .groupBy(key_col, *keep_cols)
        .agg(
            (F.count("word") / rows_per_key).cast("bigint").alias("n_words"),
            (F.count("_listed") / rows_per_key).cast("bigint").alias("n_listed"),
        )
    )


def daily_term_share(
    lines: DataFrame, key_col: str, text_col: str, day_col: str, terms: DataFrame
) -> DataFrame:
    """Compute the daily share of lines that contain each term.

    Returns, per term and day, the day's ``n`` lines, the matching ``hits`` and their ``share``.
    Lines with a null text or day are ignored. A term that is absent on a day has zero hits.
    """
    lines = lines.filter(F.col(text_col).isNotNull() & F.col(day_col).isNotNull())
    # Add a null sentinel word per line so that one pass counts both lines and hits.
    term = F.col("term")
    with_sentinel = F.array_prepend(words(text_col), F.lit(None).cast("string"))
    tokens = lines.select(key_col, day_col, F.explode(with_sentinel).alias("term"))
    tokens = _flag_term_matches(tokens, terms, "term").filter(
        term.isNull() | F.col("_listed")
    )
    counts = (
        deduplicate_by_key(tokens, key_col, day_col, "term")
        .groupBy("term", day_col)
        .count()
    )
    counts = materialize(counts, "daily-terms")
    hits = counts.withColumnRenamed("count", "hits")
    # The collected array has one entry per day, regardless of the number of lines.
    day_total = F.struct(day_col, F.col("count").alias("n"))
    calendar = counts.filter(term.isNull()).agg(F.collect_list(day_total)).scalar()
    term_days = terms.withColumn("calendar", calendar).select(
        "term", F.inline("calendar")
    )
    return (
        term_days.join(hits, ["term", day_col], "left")
        .withColumn("hits", coalesce_zero("hits"))
        .withColumn("share", F.col("hits") / F.col("n"))
    )


def word_in_context(
    lines: DataFrame, key_col: str, text_col: str, terms: DataFrame, width: int = 3
) -> DataFrame:
    """Find each term occurrence with up to ``width`` words on either side, deduplicated per key.

    Returns the key, ``pos``, ``word``, ``left_context`` and ``right_context``.
    """
    pos = F.col("pos")
    n_before = F.least(pos, F.lit(width))
    contexts = _explode_words_with_context(lines, key_col, text_col).select(
        key_col,
        "pos",
        "word",
        F.array_join(F.slice("_words", pos - n_before + 1, n_before), " ").alias(
            "left_context"
        ),
        F.array_join(F.slice("_words", pos + 2, width), " ").alias("right_context"),
    )
    matches = lookup_join(contexts, terms.select(F.col("term").alias("word")), "word")
    return matches.select(*contexts.columns).distinct()


def phrase_count(
    lines: DataFrame, key_col: str, text_col: str, phrases: DataFrame
) -> DataFrame:
    """Count occurrences (``n``) and matching rows (``n_lines``) for each phrase in ``term``.

    Overlapping matches and duplicate rows all count. At each word that starts a phrase, n-grams are
    extracted only for the lengths of those phrases and then looked up. The cost therefore does not
    grow with the number of phrases that share a first word.
    """
    term_words = words("term")
    phrases = phrases.select(
        "term",
        F.get(term_words, 0).alias("word"),
        F.size(term_words).alias("length"),
        F.array_join(term_words, " ").alias("phrase"),
    )
    max_length = coalesce_zero(phrases.agg(F.max("length")).scalar())
    tokens = _explode_words_with_context(lines, key_col, text_col).select(
        key_col,
        "pos",
        "word",
        F.slice("_words", F.col("pos") + 1, max_length).alias("ahead"),
    )
    ngrams = (
        lookup_join(tokens, phrases.select("word", "length").distinct(), "word")
        .filter(F.size("ahead") >= F.col("length"))
        .select(
            key_col,
            "pos",
            F.array_join(F.slice("ahead", 1, "length"), " ").alias("phrase"),
        )
    )
    matches = lookup_join(ngrams, phrases.select("phrase").distinct(), "phrase")
    totals = (
        matches.groupBy("phrase", key_col, "pos")
        .agg(F.count("*").alias("copies"))
        .groupBy("phrase", key_col)
        .agg(F.sum("copies").alias("n"), F.max("copies").alias("n_lines"))
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"), F.sum("n_lines").alias("n_lines"))
    )
    return phrases.join(totals, "phrase", "left").select(
        "term", coalesce_zero("n").alias("n"), coalesce_zero("n_lines").alias("n_lines")
    )


def _flag_term_matches(df: DataFrame, terms: DataFrame, word_col: str) -> DataFrame:
    flags = terms.select(F.col("term").alias(word_col), F.lit(True).alias("_listed"))
    return lookup_join(df, flags, word_col, "left").select(*df.columns, "_listed")


def _explode_words_with_context(
    lines: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Explode lines into the key, ``pos``, ``word`` and the line's full ``_words`` array.

    Callers should slice ``_words`` before any shuffle.
    """
    tokenized = lines.select(key_col, words(text_col).alias("_words"))
    # With a non-outer explode, Spark would infer a filter that tokenizes the text two more times.
    return tokenized.select("*", F.posexplode_outer("_words").alias("pos", "word"))
