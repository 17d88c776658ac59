"""Discover the themes of unlabelled texts by non-negative matrix factorisation of their TF-IDF.

Each document is approximated by a non-negative mixture of a few themes (topics), and each theme is
a non-negative weighting of words. Mixtures and themes are fitted by alternating least squares
(Cichocki and Phan, 2009).

Both factors stay distributed. Documents are partitioned into blocks and words into shards, all of
bounded size, and the two sides exchange messages as in blocked ALS. A block fits its mixtures and
sends each shard partial normal equations for its words; the shard fits those words' weights and
sends them back. Even the most frequent word is therefore shuffled only once per block, and no part
of the model leaves the executors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName
from tallymark.functions.draws import DEFAULT_SEED
from tallymark.operators.counting import word_count_per_row
from tallymark.operators.terms import exclude_terms
from tallymark.operators.weights import document_frequencies
from tallymark.plans.joins import ROWS_PER_SHARD, lookup_join, get_setting
from tallymark.plans.ranking import top_k_per_group
from tallymark.plans.workspace import Scratch, materialize
from tallymark.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_THEMES = 500
_SOLVER_ITERATIONS = 10
# Keep weights above zero so a document whose words belong to no theme gets a uniform mixture.
_MIN_WEIGHT = 1e-30
_MIN_SHARE = 1e-6
# A message has one value per word and theme, plus its sender's partial theme-by-theme Gram matrix.
_MESSAGE_SCHEMA = "block INT, shard INT, indexes ARRAY<BIGINT>, values ARRAY<DOUBLE>, gram ARRAY<DOUBLE>"
_ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Themes:
    """The result of ``discover_themes``.

    ``words`` has each ``theme``'s top words, ranked by ``place``, with their ``weight`` as a
    fraction of the theme's total. ``mixes`` has the id, ``theme`` and positive ``share``; a
    document's shares sum to 1.
    """

    words: DataFrame
    mixes: DataFrame


def discover_themes(
    texts: DataFrame,
    id_col: str,
    text_col: ColumnOrName,
    stop_words: DataFrame,
    n_themes: int = 16,
    words_per_theme: int = 10,
    iterations: int = 10,
    seed: int = DEFAULT_SEED,
) -> Themes:
    """Fit up to ``n_themes`` themes and each document's theme mixture.

    All words except stop words are used, and every document with such a word gets a mixture.
    """
    if not 1 <= n_themes <= _MAX_THEMES or iterations < 1:
        raise ValueError(f"need 1 to {_MAX_THEMES} themes and at least one iteration")
    with Scratch(texts.sparkSession) as scratch:
        vocabulary = _build_vocabulary(texts, text_col, stop_words, scratch)
        n_blocks, n_shards = _choose_grid_shape(vocabulary)
        entries = scratch.store(
            _entries(texts, id_col, text_col, vocabulary, n_blocks, seed)
        )
        blocks = entries.repartitionById(n_blocks, "block").groupBy("block")

        def map_shards(messages: DataFrame, func: Callable, schema: str) -> DataFrame:
            shards = messages.repartitionById(n_shards, "shard").groupBy("shard")
            return shards.applyInArrow(func, schema)

        def run_iteration(
            messages: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            replies = map_shards(
                messages, _build_shard_replies, _MESSAGE_SCHEMA
            ).repartitionById(n_blocks, "block")
            return blocks.cogroup(replies.groupBy("block")).applyInArrow(func, schema)

        messages = blocks.applyInArrow(
            lambda block: _start(n_themes, n_shards, block), _MESSAGE_SCHEMA
        )
        checkpoint = None
        for remaining in reversed(range(iterations)):
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                messages = scratch.store(messages)
                scratch.release(checkpoint)
                checkpoint = messages
            if remaining:
                messages = run_iteration(
                    messages, partial(_refit_block, n_shards), _MESSAGE_SCHEMA
                )

        schema = f"id {texts.schema[id_col].dataType.simpleString()}, theme INT, share DOUBLE"
        mixes = run_iteration(
            messages, _compute_theme_shares, schema
        ).withColumnRenamed("id", id_col)
        weights = map_shards(
            messages, _compute_word_weights, "theme INT, index BIGINT, weight DOUBLE"
        )
        top_words = _top_words_per_theme(
            scratch.store(weights), vocabulary, words_per_theme
        )
        return Themes(
            materialize(top_words, "theme-words"), materialize(mixes, "theme-mixes")
        )


def _build_vocabulary(
    texts: DataFrame, text_col: ColumnOrName, stop_words: DataFrame, scratch: Scratch
) -> DataFrame:
    frequencies = scratch.store(document_frequencies(texts, text_col))
    idf = F.log1p(frequencies.agg(F.sum("n_first")).scalar() / F.col("n_documents"))
    derived_cols = {"index": F.monotonically_increasing_id(), "rarity": idf}
    return scratch.store(
        exclude_terms(frequencies, stop_words).withColumns(derived_cols)
    )


def _choose_grid_shape(vocabulary: DataFrame) -> tuple[int, int]:
    """Choose block and shard counts that keep tasks small.

    A matrix entry takes a tenth of the memory of a vocabulary word.
    """
    n_entries, n_words = (
        vocabulary.agg(F.sum("n_documents"), F.count("*")).fillna(0).first()
    )
    per_task = get_setting(vocabulary, ROWS_PER_SHARD)
    min_tasks = vocabulary.sparkSession.sparkContext.defaultParallelism
    return max(min_tasks, n_entries // (10 * per_task) + 1), max(
        min_tasks, n_words // per_task + 1
    )


def _entries(
    texts: DataFrame,
    id_col: str,
    text_col: ColumnOrName,
    vocabulary: DataFrame,
    n_blocks: int,
    seed: int,
) -> DataFrame:
    counts = lookup_join(
        word_count_per_row(texts, text_col, [id_col]),
        vocabulary.select("word", "index", "rarity"),
        "word",
        key_counts=vocabulary.select("word", "n_documents"),
    )
    return counts.select(
        F.pmod(F.hash(id_col), F.lit(n_blocks)).alias("block"),
        F.col(id_col).alias("id"),
        F.xxhash64(id_col, F.lit(seed)).alias("draw"),
        "index",
        ((1 + F.log("n")) * F.col("rarity")).alias("weight"),
    )


def _top_words_per_theme(
    weights: DataFrame, vocabulary: DataFrame, k: int
) -> DataFrame:
    word_weights = lookup_join(weights, vocabulary.select("index", "word"), "index")
    top_words = top_k_per_group(word_weights, ["theme"], [F.desc("weight"), "word"], k)
    # Safe to broadcast: there is only one row per theme.
    totals = F.broadcast(weights.groupBy("theme").agg(F.sum("weight").alias("total")))
    normalised_weight = (F.col("weight") / F.col("total")).alias("weight")
    return top_words.join(totals, "theme").select(
        "theme", "place", "word", normalised_weight
    )


class _DocumentBlock:
    """A sparse document-term matrix, L2-normalised per document so long ones do not dominate."""

    def __init__(self, entries: pa.Table) -> None:
        ids = entries["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        self.ids = ids.dictionary
        self.text = ids.indices.to_numpy()
        self._number = entries["block"][0]
        self._indexes, self._word = np.unique(
            entries["index"].to_numpy(), return_inverse=True
        )
        weight = entries["weight"].to_numpy()
        self._weight = (
            weight / np.sqrt(np.bincount(self.text, weight * weight))[self.text]
        )

    def fit_mixes(self, replies: pa.Table) -> np.ndarray:
        """Fit the theme-by-document matrix. Themes are L2-normalised so shares are comparable."""
        indexes, weights, gram = _unpack_messages(replies)
        norms = np.sqrt(gram.diagonal())
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)[:, None]
        themes = scale * np.maximum(weights[:, np.argsort(indexes)], _MIN_WEIGHT)
        projections = [
            np.bincount(self.text, theme[self._word] * self._weight) for theme in themes
        ]
        return _solve_non_negative(gram * scale * scale.T, np.array(projections))

    def messages(self, mixes: np.ndarray, n_shards: int) -> pa.Table:
        """Build this block's contribution to each shard's normal equations."""
        sums = np.array(
            [np.bincount(self._word, mix[self.text] * self._weight) for mix in mixes]
        )
        order = np.argsort(self._indexes % n_shards)
        counts = np.bincount(self._indexes % n_shards, minlength=n_shards)
        headers = {
            "block": pa.repeat(self._number, n_shards),
            "shard": np.arange(n_shards, dtype=np.int32),
            "indexes": _lists(counts, self._indexes[order]),
        }
        return _pack_messages(pa.table(headers), sums[:, order], mixes @ mixes.T)


def _start(n_themes: int, n_shards: int, entries: pa.Table) -> pa.Table:
    """Build a block's initial messages from random mixtures seeded by each document's id."""
    block = _DocumentBlock(entries)
    seeds = np.zeros(len(block.ids), np.uint64)
    seeds[block.text] = entries["draw"].to_numpy().view(np.uint64)
    mixes = [
        np.random.default_rng(seed).dirichlet(np.full(n_themes, 0.1)) for seed in seeds
    ]
    return block.messages(np.array(mixes).T, n_shards)


def _refit_block(n_shards: int, entries: pa.Table, replies: pa.Table) -> pa.Table:
    block = _DocumentBlock(entries)
    return block.messages(block.fit_mixes(replies), n_shards)


def _compute_theme_shares(entries: pa.Table, replies: pa.Table) -> pa.Table:
    block = _DocumentBlock(entries)
    mixes = block.fit_mixes(replies)
    mixes[mixes < _MIN_SHARE * mixes.sum(axis=0)] = 0
    theme_idx, doc_idx = np.nonzero(mixes)
    share = mixes[theme_idx, doc_idx] / mixes.sum(axis=0)[doc_idx]
    return pa.table(
        {"id": block.ids.take(doc_idx), "theme": np.int32(theme_idx), "share": share}
    )


def _build_shard_replies(messages: pa.Table) -> pa.Table:
    _, word_idx, themes = _fit_word_weights(messages)
    return _pack_messages(
        messages.drop_columns(["values", "gram"]),
        themes[:, word_idx],
        themes @ themes.T,
    )


def _compute_word_weights(messages: pa.Table) -> pa.Table:
    indexes, _, themes = _fit_word_weights(messages)
    theme_idx, word_idx = np.nonzero(themes)
    weight = themes[theme_idx, word_idx]
    return pa.table(
        {"theme": np.int32(theme_idx), "index": indexes[word_idx], "weight": weight}
    )


def _fit_word_weights(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the theme weights of a shard's words.

    Returns the distinct word indexes, each message entry's position among them, and the
    theme-by-word weight matrix.
    """
    indexes, values, gram = _unpack_messages(messages)
    indexes, word_idx = np.unique(indexes, return_inverse=True)
    sums = np.array([np.bincount(word_idx, theme) for theme in values], float)
    return indexes, word_idx, _solve_non_negative(gram, sums)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened word indexes, their values by theme and the summed Gram matrix."""
    indexes, values, grams = (
        pc.list_flatten(column).to_numpy() for column in messages.columns[2:]
    )
    n_themes = math.isqrt(len(grams) // len(messages))
    return (
        indexes,
        values.reshape(-1, n_themes).T,
        grams.reshape(-1, n_themes, n_themes).sum(0),
    )


def _pack_messages(headers: pa.Table, values: np.ndarray, gram: np.ndarray) -> pa.Table:
    counts = pc.list_value_length(headers["indexes"]).to_numpy()
    n = len(headers)
    messages = headers.append_column(
        "values", _lists(counts * len(gram), values.T.ravel())
    )
    return messages.append_column(
        "gram", _lists(np.full(n, gram.size), np.tile(gram.ravel(), n))
    )


def _solve_non_negative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent on ``gram @ x = target``."""
    x = np.zeros_like(target)
    for _ in range(_SOLVER_ITERATIONS):
        for row in np.flatnonzero(gram.diagonal()):
            x[row] = np.maximum(
                0, x[row] + (target[row] - gram[row] @ x) / gram[row, row]
            )
    return x


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
