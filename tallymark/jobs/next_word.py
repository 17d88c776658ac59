"""N-gram next-word prediction with backoff to the longest context seen in training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import words
from tallymark.plans.joins import lookup_join
from tallymark.sources.stored_table import StoredTable

_SCHEMA = "context_words INT, context STRING, predicted STRING, n BIGINT"


class NextWordModel:
    """An n-gram model stored at ``path`` that maps each context to its most frequent next word.

    A prediction contains the context length ``context_words``, the ``predicted`` word and its
    count ``n`` in that context. Ties go to the first word in code point order. An empty model
    predicts nulls.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._table = StoredTable(spark, path, _SCHEMA)

    def train(self, texts: DataFrame, text_col: str, max_context_size: int = 2) -> None:
        """Train on all rows and overwrite the stored model.

        Each context length is aggregated in separate stages, so a task holds at most one count per
        input token, regardless of the context length.
        """
        occurrences = _extract_word_occurrences(texts, text_col, [])
        sizes = range(max_context_size + 1)
        model = reduce(
            DataFrame.union,
            (_most_frequent_next_words(occurrences, size) for size in sizes),
        )
        self._table.replace(model, longest_context=max_context_size)

    def predict(
        self, texts: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols``, ``pos``, ``word`` and the prediction for each word position."""
        return self._look_up(
            _extract_word_occurrences(texts, text_col, keep_cols),
            [*keep_cols, "pos", "word"],
        )

    def complete(
        self, texts: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols`` and the next-word prediction for each row's text."""
        tokenized = texts.select(
            *keep_cols, F.coalesce(words(text_col), F.array()).alias("_words")
        )
        return self._look_up(tokenized.withColumn("pos", F.size("_words")), keep_cols)

    def _look_up(self, positions: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        max_context_size = self._table.progress.get("longest_context")
        if max_context_size is None:
            raise FileNotFoundError(f"no model is stored at {self._path}")

        def read_predictions(size: int) -> DataFrame:
            ngrams = self._table.read().filter(F.col("context_words") == size)
            prediction = F.struct("context_words", "predicted", "n").alias(
                f"_answer_{size}"
            )
            return ngrams.select(F.col("context").alias(f"_context_{size}"), prediction)

        sizes = range(max_context_size, 0, -1)
        df = positions.select(
            *keep_cols, *(_context(size).alias(f"_context_{size}") for size in sizes)
        )
        for size in sizes:
            # Counting the contexts in ``df`` would recompute the earlier joins.
            key_counts = positions.select(_context(size), F.lit(1))
            df = lookup_join(
                df,
                read_predictions(size),
                f"_context_{size}",
                "left",
                key_counts=key_counts,
            )
        fallback = read_predictions(0).drop("_context_0").scalar()
        best_prediction = F.coalesce(*(f"_answer_{size}" for size in sizes), fallback)
        return df.select(*keep_cols, best_prediction.alias("_best")).select(
            *keep_cols, "_best.*"
        )


def _most_frequent_next_words(occurrences: DataFrame, size: int) -> DataFrame:
    """Return the most frequent next word for each context of ``size`` words.

    Both steps use partial aggregation, so even the empty context is distributed across all tasks.
    """
    predicted = F.min(F.struct(-F.col("n"), "word"))["word"]
    return (
        occurrences.filter(F.col("pos") >= size)
        .groupBy(_context(size).alias("context"), "word")
        .agg(F.count("*").alias("n"))
        .groupBy("context")
        .agg(predicted.alias("predicted"), F.max("n").alias("n"))
        .select(F.lit(size).alias("context_words"), "*")
    )


def _extract_word_occurrences(
    texts: DataFrame, text_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    tokenized = texts.select(*keep_cols, words(text_col).alias("_words"))
    # With a non-outer explode, Spark would infer a filter that tokenizes the text two more times.
    exploded = tokenized.select("*", F.posexplode_outer("_words").alias("pos", "word"))
    return exploded.filter(F.col("pos").isNotNull())


def _context(size: int) -> Column:
    """Return the ``size`` words before ``pos`` joined by spaces, or null if there are fewer."""
    preceding_words = (
        F.get("_words", F.col("pos") - offset) for offset in range(size, 0, -1)
    )
    return F.when(F.col("pos") >= size, F.concat_ws(" ", *preceding_words))
