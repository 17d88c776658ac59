"""Multinomial naive Bayes on word counts, with add-one smoothing.

The model is a distributed table rather than an in-memory matrix, so it supports a vocabulary of
any size without truncation or feature hashing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.columns import coalesce_zero
from tallymark.functions.text import has_word
from tallymark.operators.counting import tokenize, deduplicate_by_key
from tallymark.plans.joins import fits_broadcast, materialize_frequent_rows, lookup_join
from tallymark.plans.workspace import materialize
from tallymark.sources.stored_table import StoredTable

_WORDS_SCHEMA = "word STRING, counts ARRAY<BIGINT>"
# Each label adds a column to the aggregations.
_MAX_LABELS = 1000
# Scores are fixed-point integers in units of 2^-24. Unlike floating-point sums, integer sums are
# order-independent, so identical texts always get the same label.
_SCORE_UNIT = 2.0**-24


class NaiveBayesModel:
    """A naive Bayes model stored at ``path`` as per-label word counts and document counts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._table = StoredTable(spark, path, _WORDS_SCHEMA)

    def train(
        self, texts: DataFrame, key_col: str, text_col: str, label_col: str
    ) -> None:
        """Train on labelled rows with words, deduplicated by key; overwrite the stored model."""
        label = F.col(label_col).cast("string")
        texts = texts.filter(label.isNotNull() & has_word(text_col)).withColumn(
            "_label", label
        )
        label_counts = (
            deduplicate_by_key(texts, key_col, "_label").groupBy("_label").count()
        )
        labels = sorted(label_counts.limit(_MAX_LABELS + 1).collect())
        if len(labels) > _MAX_LABELS:
            raise ValueError(f"column {label_col!r} has more than {_MAX_LABELS} labels")
        tokens = tokenize(
            deduplicate_by_key(texts, key_col, "_label", text_col), text_col, ["_label"]
        )
        counts = F.array(*(F.count_if(F.col("_label") == name) for name, _ in labels))
        self._table.replace(
            tokens.groupBy("word").agg(counts.alias("counts")), labels=labels
        )

    def predict(
        self,
        texts: DataFrame,
        key_col: str,
        text_col: str,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``predicted`` label for each key whose text contains a word.

        Rows with the same key are assumed to be duplicates. Out-of-vocabulary words are ignored,
        ties go to the first label, and a model trained on no text predicts null.
        """
        labels = self._table.progress.get("labels")
        if labels is None:
            raise FileNotFoundError(f"no model is stored at {self._path}")
        tokens = tokenize(texts, text_col, [key_col, *keep_cols])
        tokens = tokens.withColumn("copies", (F.col("pos") == 0).cast("bigint")).drop(
            "pos"
        )
        scored = _with_scores(
            tokens, [key_col, *keep_cols], self._log_likelihoods(len(labels))
        )
        n_copies = F.sum("copies")
        scores = [
            n_copies * round(math.log(n_texts) / _SCORE_UNIT)
            + coalesce_zero(F.sum(f"score_{i}"))
            for i, (_, n_texts) in enumerate(labels)
        ]
        label_names = F.array(*(F.lit(name) for name, _ in labels)).cast(
            "array<string>"
        )
        best_pos = F.array_position("scores", F.array_max("scores")).cast("int")
        return (
            scored.groupBy(key_col, *keep_cols)
            .agg(F.array(*scores).cast("array<bigint>").alias("scores"))
            .select(
                key_col, *keep_cols, F.get(label_names, best_pos - 1).alias("predicted")
            )
        )

    def _log_likelihoods(self, n_labels: int) -> DataFrame:
        word_counts = self._table.read()
        smoothed = [F.col("counts")[i] + 1 for i in range(n_labels)]
        totals = word_counts.agg(F.count("*"), *map(F.sum, smoothed)).first()[1:]
        scores = [
            _to_fixed_point(F.log(count / total))
            for count, total in zip(smoothed, totals)
        ]
        frequency = sum(smoothed, F.lit(0)).alias("frequency")
        score_cols = (score.alias(f"score_{i}") for i, score in enumerate(scores))
        return word_counts.select("word", frequency, *score_cols)


def _with_scores(tokens: DataFrame, key_cols: list[str], model: DataFrame) -> DataFrame:
    """Join tokens to model scores. Any pre-aggregation preserves per-key score and ``copies`` sums.

    If the model is too large to broadcast, only its frequent words are broadcast. A single pass
    then aggregates each text into one row for all frequent words and one row per rare word. Only
    the rare words are joined to the full model.
    """
    if fits_broadcast(model):
        return tokens.join(F.broadcast(model), "word", "left")
    score_cols = model.drop("word", "frequency").columns
    frequent_words = materialize_frequent_rows(model, "word", F.col("frequency"))
    rare_word = F.when(F.col("frequency").isNull(), F.col("word")).alias("word")
    aggregated = materialize(
        tokens.join(F.broadcast(frequent_words), "word", "left")
        .groupBy(*key_cols, rare_word)
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in ("copies", *score_cols)),
        ),
        "reduced-texts",
    )
    is_rare = F.col("word").isNotNull()
    rare_scores = lookup_join(
        aggregated.filter(is_rare).drop(*score_cols), model, "word", "left"
    )
    rare_scores = rare_scores.withColumns(
        {name: F.col("n") * F.col(name) for name in score_cols}
    )
    return aggregated.filter(~is_rare).union(rare_scores.select(aggregated.columns))


def _to_fixed_point(score: Column) -> Column:
    return F.rint(score / _SCORE_UNIT).cast("bigint")
