"""Learn graded quality ratings by ordinal regression on hashed text features.

This is the cumulative-link model of McCullagh (1980). A single weight vector maps a text to its
latent quality score ``s``, and ascending thresholds divide that scale into grades:
``P(grade >= g) = sigmoid(s - threshold[g])``. Unlike one classifier per grade, it cannot rank two
texts inconsistently, and ratings of every grade train the same weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName
from tallymark.llm.arrays import (
    iter_blocks,
    list_array,
    unpack_list_array,
    mix64,
    row_indices,
    runs,
)
from tallymark.llm.corpus import (
    limit_examples_by_entries,
    select_id_and_text,
    labelled_sample,
    unwrap_rows,
)
from tallymark.llm.ordinal import fit_cumulative_link
from tallymark.llm.words import Words
from tallymark.plans.workspace import Scratch

_FEATURE_BITS = 18
# Lowercase, uppercase, digit and non-ASCII bytes each form a class; any other byte is its own.
_BYTE_CLASSES = np.array(
    [
        (
            ord("a")
            if c.islower()
            else ord("A") if c.isupper() else ord("0") if c.isdigit() else c[0]
        )
        for c in (bytes([min(byte, 128)]) for byte in range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending grades, a threshold between each two, and shared weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def latent(self, text: ColumnOrName) -> Column:
        """Return the latent quality score of a text, or negative infinity if it has no words."""
        weights = self.weights

        def score(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for block in iter_blocks([pa.record_batch({"text": texts})]):
                row, feature, value = hashed_features(block["text"])
                sums = np.bincount(row, weights[feature] * value, len(block))
                scores.append(
                    np.where(np.bincount(row, minlength=len(block)), sums, -math.inf)
                )
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic so Spark does not inline it into a filter and run it twice.
        return F.arrow_udf(score, "double").asNondeterministic()(text)

    def tail_probability(self, latent: Column, min_grade: float) -> Column:
        """Return the probability that the grade is at least ``min_grade``."""
        if not self.grades:
            return F.lit(None).cast("double")
        n_lower_grades = sum(grade < min_grade for grade in self.grades)
        if n_lower_grades in (0, len(self.grades)):
            return F.lit(float(n_lower_grades == 0))
        return 1 / (1 + F.exp(self.thresholds[n_lower_grades - 1] - latent))

    def expected_grade(self, latent: Column) -> Column:
        """Return the expected grade: the lowest plus each increment times its tail probability."""
        grade_pairs = zip((0, *self.grades), self.grades or (0,))
        return sum(
            (high - low) * self.tail_probability(latent, high)
            for low, high in grade_pairs
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    max_examples: int = 10_000,
    max_entries: int = 4_000_000,
    l2: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on the documents in ``docs`` that have a numeric grade in ``ratings``.

    Features are computed in Spark for a ``labelled_sample`` of ``max_examples``. The solver then
    receives as many complete examples as fit within ``max_entries`` feature entries (8 bytes each).
    With a single grade the model always predicts that grade; with no ratings it predicts null.
    """
    labels = ratings.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(grade_col).cast("double").alias("label"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = labelled_sample(
            select_id_and_text(docs, id_col, text_col), labels, max_examples, scratch
        )
        schema = (
            "example BIGINT, label DOUBLE, features ARRAY<INT>, values ARRAY<FLOAT>"
        )
        vectors = scratch.store(sample.mapInArrow(_emit_features, schema))
        examples = (
            limit_examples_by_entries(vectors, "features", max_entries)
            .toArrow()
            .sort_by("example")
        )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()), (), np.zeros(1 << _FEATURE_BITS, np.float32)
        )
    offsets, features = unpack_list_array(examples["features"])
    weights, thresholds = fit_cumulative_link(
        offsets,
        features,
        unpack_list_array(examples["values"])[1],
        levels,
        1 << _FEATURE_BITS,
        l2,
    )
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), np.float32(weights)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

    Each row is scored only on its full text, so null or duplicate ids have no effect. Null texts
    and texts with no words get the lowest grade. A model with no grades returns nulls. Existing
    columns with those two names are overwritten, and all others are preserved.
    """
    rows = docs.select(
        F.struct("*").alias("row"), model.latent(text_col).alias("latent")
    )
    scores = {
        "expected_grade": model.expected_grade(F.col("latent")),
        "tail_probability": model.tail_probability(F.col("latent"), min_grade),
    }
    return unwrap_rows(rows, scores)


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows where ``P(grade >= min_grade)`` is at least ``min_probability``.

    Columns are unchanged. If the model was fitted with no ratings, all rows are kept.
    """
    probability = model.tail_probability(model.latent(text_col), min_grade)
    return docs.filter(F.coalesce(probability, F.lit(1.0)) >= min_probability)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed features of ``texts`` as ``(row, feature, value)`` arrays, sorted by row.

    Each word contributes four features: the word itself, its shape (the classes of its first and
    last byte), its length, and a shape bigram that also flags whether it repeats the previous word.
    Each value is ``sqrt(feature count / word count)``, which normalises for text length.
    """
    words = Words.split(texts)
    row = row_indices(words.counts)
    word_hash = words.hashes()
    first = _BYTE_CLASSES[words.data[words.starts]]
    last = _BYTE_CLASSES[words.data[words.ends - 1]]
    shape = first << np.uint64(8) | last
    left_context = np.roll(shape, 1) << np.uint64(1) | (
        np.roll(word_hash, 1) == word_hash
    )
    left_context[words.offsets[:-1][words.counts > 0]] = 0
    length = np.minimum(words.lengths, 30).view(np.uint64)
    raw_features = np.stack(
        [word_hash, shape, length, left_context << np.uint64(16) | shape]
    )
    features = mix64(
        raw_features + mix64(np.arange(len(raw_features)))[:, None]
    ) >> np.uint64(64 - _FEATURE_BITS)
    entries = np.sort(row << _FEATURE_BITS | features.view(np.int64), axis=None)
    starts, counts = runs(entries)
    row, feature = np.divmod(entries[starts], 1 << _FEATURE_BITS)
    return row, feature, np.sqrt(counts / words.counts[row])


def _emit_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        row, feature, value = hashed_features(block["text"])
        offsets = np.searchsorted(row, np.arange(len(block) + 1))
        vectors = block.select(["example", "label"])
        vectors = vectors.append_column(
            "features", list_array(offsets, np.int32(feature))
        )
        vectors = vectors.append_column(
            "values", list_array(offsets, np.float32(value))
        )
        yield vectors.filter(np.diff(offsets) > 0)
