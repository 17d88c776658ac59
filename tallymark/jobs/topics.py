"""Text modelling jobs: topic classification, next-word prediction and file theme discovery."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.draws import DEFAULT_SEED, uniform_draw
from tallymark.functions.text import decode_file
from tallymark.jobs.naive_bayes import NaiveBayesModel
from tallymark.jobs.next_word import NextWordModel
from tallymark.operators.counting import deduplicate_by_key
from tallymark.operators.estimates import hit_ratio
from tallymark.operators.themes import discover_themes
from tallymark.plans.joins import lookup_join
from tallymark.sources.stored_table import overwrite_table

_log = logging.getLogger(__name__)


def classify_lines(
    lines: DataFrame,
    sources: DataFrame,
    output_path: str,
    holdout: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a topic classifier on lines from labelled sources and classify the remaining lines.

    A deterministic ``holdout`` fraction of the labelled lines is excluded from training. Writes the
    ``model``, the ``predictions`` (``line_id``, ``topic``, ``predicted``) and the holdout
    ``accuracy`` under ``output_path``, and returns the predictions.
    """
    labelled = lookup_join(
        lines, sources.select("source_id", "topic"), "source_id", "left"
    )
    is_training = F.col("topic").isNotNull() & (
        uniform_draw("line_id", "holdout", seed) >= holdout
    )
    model = NaiveBayesModel(lines.sparkSession, f"{output_path}/model")
    model.train(labelled.filter(is_training), "line_id", "line", "topic")
    predictions = model.predict(
        labelled.filter(~is_training), "line_id", "line", ["topic"]
    )
    predictions = overwrite_table(predictions, f"{output_path}/predictions")

    accuracy = hit_ratio(predictions, F.col("predicted") == F.col("topic"))
    accuracy = overwrite_table(
        accuracy.toDF("held_out", "correct", "accuracy"), f"{output_path}/accuracy"
    )
    _log.info(
        "Of %s held-out lines %s got the right topic (accuracy %s)", *accuracy.first()
    )
    return predictions


def label_lines(lines: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Write ``line_id`` and ``predicted`` for new lines, using a model from ``classify_lines``."""
    model = NaiveBayesModel(lines.sparkSession, model_path)
    return overwrite_table(model.predict(lines, "line_id", "line"), output_path)


def learn_next_words(
    lines: DataFrame, output_path: str, holdout: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a next-word model and evaluate it on a deterministic ``holdout`` fraction of the lines.

    Writes the ``model``, the ``predictions`` and their ``accuracy`` under ``output_path``, and
    returns the predictions.
    """
    lines = deduplicate_by_key(lines, "line_id", "line")
    is_training = uniform_draw("line_id", "holdout", seed) >= holdout
    model = NextWordModel(lines.sparkSession, f"{output_path}/model")
    model.train(lines.filter(is_training), "line")
    predictions = model.predict(lines.filter(~is_training), "line", ["line_id"])
    predictions = overwrite_table(predictions, f"{output_path}/predictions")

    accuracy = hit_ratio(predictions, F.col("predicted").eqNullSafe(F.col("word")))
    accuracy = overwrite_table(
        accuracy.toDF("held_out", "correct", "accuracy"), f"{output_path}/accuracy"
    )
    _log.info("Of %s held-out words %s were predicted (accuracy %s)", *accuracy.first())
    return predictions


def find_file_themes(
    files: DataFrame, stop_words: DataFrame, output_path: str, n_themes: int = 16
) -> DataFrame:
    """Discover themes in a file tree and write the ``theme_words`` and ``file_mixes`` tables.

    Returns the two joined: ``file_id``, ``theme``, ``share`` and the theme's ``words``.
    A file containing only stop words has one row, with nulls in every column but ``file_id``.
    """
    themes = discover_themes(
        files, "file_id", decode_file("content"), stop_words, n_themes
    )
    theme_words = overwrite_table(themes.words, f"{output_path}/theme_words")
    all_file_mixes = files.select("file_id").join(themes.mixes, "file_id", "left")
    mixes = overwrite_table(all_file_mixes, f"{output_path}/file_mixes")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = theme_words.groupBy("theme").agg(ranked_words.alias("words"))
    return lookup_join(mixes, labels, "theme", "left").select(
        "file_id", "theme", "share", "words"
    )
