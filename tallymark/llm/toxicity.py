"""Score toxicity with a weighted k-nearest-neighbours vote and return the neighbours as evidence.

Neighbours are labelled examples ranked by exact cosine similarity of TF-IDF vectors. Using all
words would measure topic similarity, because abuse is only a few words among hundreds. The
vocabulary is therefore limited to words and stems significantly more frequent in toxic examples.
Cosine similarity ignores magnitude and cannot distinguish one offensive word from sustained abuse,
so every non-empty vector also gets a constant anchor term. The angle to it encodes the magnitude.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    iter_blocks,
    lookup_sorted,
    list_array,
    unpack_list_array,
    mix64,
    lengths_to_offsets,
    row_indices,
    runs,
)
from tallymark.llm.block_max import BlockMaxIndex, SparseRows
from tallymark.llm.corpus import (
    limit_examples_by_entries,
    select_id_and_text,
    labelled_sample,
    unwrap_rows,
)
from tallymark.llm.minhash import sketch
from tallymark.llm.ordinal import fit_cumulative_link, sigmoid
from tallymark.llm.words import WHITE_SPACE, Words
from tallymark.plans.workspace import Scratch

_STEM_BYTES = range(4, 9)
_MIN_EXAMPLES_PER_TERM = 3
# About twice the IDF of a term that occurs in 2% of documents.
_ANCHOR_WEIGHT = 10.0
_SCORED_SCHEMA = "score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, similarity: DOUBLE, toxic: BOOLEAN>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, IDF weights, example index and calibration parameters."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    base_rate: float
    k: int
    slope: float = 1.0
    threshold: float = 0.0

    def log_odds(self, neighbours: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the log-odds of toxicity, weighting each vote by its squared cosine similarity.

        The base rate acts as a prior with the weight of one full vote.
        """
        is_toxic = np.append(self.is_toxic, False)[neighbours]
        weights = similarities**2
        toxic_weight = (weights * is_toxic).sum(axis=1) + self.base_rate
        return np.log(
            toxic_weight / ((weights * ~is_toxic).sum(axis=1) + 1 - self.base_rate)
        )

    def score(self, texts: pa.Array, n_evidence: int) -> pa.StructArray:
        """Return each text's calibrated score and its nearest examples."""
        vectors = _tf_idf(*_count_terms(texts, self.vocabulary), self.idf)
        neighbours, similarities = self.index.top_k(vectors, self.k)
        scores = sigmoid(
            self.slope * self.log_odds(neighbours, similarities) - self.threshold
        )
        is_evidence = (neighbours >= 0) & (np.arange(self.k) < n_evidence)
        example_idx = neighbours[is_evidence]
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[example_idx],
                similarities[is_evidence],
                self.is_toxic[example_idx],
            ],
            ["doc_id", "similarity", "toxic"],
        )
        evidence_per_text = list_array(
            lengths_to_offsets(is_evidence.sum(axis=1)), evidence
        )
        return pa.StructArray.from_arrays(
            [scores, evidence_per_text], ["score", "evidence"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    k: int = 15,
    max_examples: int = 20_000,
    max_postings: int = 1_000_000,
    false_discovery_rate: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on a ``labelled_sample`` of ``max_examples``; a label above 0 means toxic.

    Near-duplicate examples count once. The vocabulary consists of all example terms selected by the
    Benjamini-Hochberg procedure, and IDF is computed over all ``docs``. The index holds as many
    whole examples as fit in ``max_postings`` postings, at up to 36 bytes per posting. Both limits
    therefore cap only the labelled examples, never the vocabulary.

    Votes are calibrated by logistic regression on each example's leave-one-out neighbours.
    If either class is missing, every text is scored with the smoothed share of toxic examples.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    texts_df = select_id_and_text(docs, id_col, text_col)
    binary_labels_df = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.col(label_col).cast("double") > 0).alias("label"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sample_df = labelled_sample(texts_df, binary_labels_df, max_examples, scratch)
        sample_df = scratch.store(_deduplicate_examples(sample_df))
        base_rate = sample_df.agg(
            (F.count_if("label") + 0.5) / (F.count("*") + 1)
        ).first()[0]
        vocabulary = _select_significant_terms(
            sample_df, base_rate, false_discovery_rate, scratch
        )
        schema = "example BIGINT, doc_id BIGINT, label BOOLEAN, terms ARRAY<INT>, counts ARRAY<INT>"
        term_counts_df = scratch.store(
            sample_df.mapInArrow(partial(_emit_vectors, vocabulary), schema)
        )
        examples = limit_examples_by_entries(
            term_counts_df, "terms", max_postings
        ).toArrow()
    idf = _idf(texts_df, vocabulary)
    examples = _sort_by_top_term(examples, idf)
    vectors = _vectorize_examples(examples, idf)
    is_toxic = examples["label"].to_numpy()
    index = BlockMaxIndex(vectors, len(vocabulary) + 1)
    ids = examples["doc_id"].to_numpy()
    return _calibrate(
        ToxicityModel(vocabulary, idf, index, ids, is_toxic, base_rate, k), vectors
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, n_evidence: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` (nearest examples as ``(doc_id, similarity, toxic)``).

    A score depends only on the full text, so null or duplicate ids have no effect. A text that is
    null, empty or has no vocabulary terms gets no evidence, and the same score as examples without
    any. Similarity ties are broken deterministically. Existing ``score`` and ``evidence`` columns
    are overwritten; all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [model.score(block["text"], n_evidence) for block in blocks]
        )

    score_struct = F.arrow_udf(score_batch, _SCORED_SCHEMA)(text_col)
    wrapped_df = docs.select(F.struct("*").alias("row"), score_struct.alias("scored"))
    return unwrap_rows(
        wrapped_df, {name: F.col("scored")[name] for name in ("score", "evidence")}
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates, since variants of one toxic text make all its words look significant."""
    sketches_df = sketch(
        sample_df.select(F.col("example").alias("doc_id"), "text"), 5, n_half_keys=4
    )
    keys = F.array(*(F.substring("half_keys", 4 * i + 1, 4) for i in range(4)))
    keyed_df = sketches_df.select(
        F.col("doc_id").alias("example"), F.explode(keys).alias("key")
    )
    # The window and both broadcasts hold no more than a few rows per example.
    first_example = F.min("example").over(Window.partitionBy("key", "label"))
    labelled_df = keyed_df.join(
        F.broadcast(sample_df.select("example", "label")), "example"
    )
    duplicates_df = (
        labelled_df.withColumn("first", first_example)
        .filter("example != first")
        .select("example")
    )
    return sample_df.join(F.broadcast(duplicates_df), "example", "anti")


def _select_significant_terms(
    sample_df: DataFrame,
    base_rate: float,
    false_discovery_rate: float,
    scratch: Scratch,
) -> np.ndarray:
    """Select terms overrepresented in toxic examples using the Benjamini-Hochberg procedure.

    Each term's p-value is taken from the Chernoff bound, exp(-surprise).
    """
    counts_df = scratch.store(
        sample_df.mapInArrow(_emit_term_counts, "term BIGINT, n BIGINT, toxic BIGINT")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(F.col("n") >= _MIN_EXAMPLES_PER_TERM)
    )
    n, n_toxic = F.col("n"), F.col("toxic")
    neg_log_p = sum(
        F.when(
            observed > 0, observed * F.log(observed / (n * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n - n_toxic, 1 - base_rate),
        )
    )
    candidates_df = counts_df.filter(n_toxic > n * base_rate).select(
        "term", neg_log_p.alias("surprise")
    )
    # Terms with the same (n, toxic) counts have the same score, so the histogram is small.
    histogram = (
        candidates_df.groupBy("surprise")
        .count()
        .toArrow()
        .sort_by([("surprise", "descending")])
    )
    scores = histogram["surprise"].to_numpy()
    ranks = np.cumsum(histogram["count"].to_numpy())
    passing_scores = scores[
        scores >= np.log(counts_df.count() / (ranks * false_discovery_rate))
    ]
    significant_df = candidates_df.filter(
        F.col("surprise") >= float(passing_scores.min(initial=math.inf))
    )
    return np.sort(significant_df.select("term").toArrow()["term"].to_numpy())


def _idf(texts_df: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count documents per term. The extra last element holds the total document count."""
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for block in iter_blocks(batches):
            np.add.at(doc_freqs, _count_terms(block["text"], vocabulary)[1], 1)
            doc_freqs[-1] += len(block)
        yield pa.record_batch({"term": np.arange(len(doc_freqs)), "n": doc_freqs})

    doc_freqs = np.zeros(len(vocabulary) + 1)
    counts_df = texts_df.select("text").mapInArrow(
        count_doc_freqs, "term BIGINT, n BIGINT"
    )
    for term, n in counts_df.groupBy("term").sum("n").collect():
        doc_freqs[term] = n
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _sort_by_top_term(examples: pa.Table, idf: np.ndarray) -> pa.Table:
    """Sort examples by their highest-weighted term to keep the block-max bounds tight."""
    (offsets, terms), (_, counts) = (
        unpack_list_array(examples[name]) for name in ("terms", "counts")
    )
    row_idx = row_indices(np.diff(offsets))
    top_idx = np.lexsort((-counts * idf[terms], row_idx))[runs(row_idx)[0]]
    top_terms = np.full(len(examples), len(idf))
    top_terms[row_idx[top_idx]] = terms[top_idx]
    return examples.take(np.lexsort((examples["example"].to_numpy(), top_terms)))


def _calibrate(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    n = len(model.is_toxic)
    if not 0 < model.is_toxic.sum() < n:
        return model
    neighbours, similarities = model.index.top_k(vectors, model.k + 1)
    non_self_idx = np.argsort(
        neighbours == np.arange(n)[:, None], axis=1, kind="stable"
    )[:, :-1]
    logits = model.log_odds(
        *(np.take_along_axis(x, non_self_idx, 1) for x in (neighbours, similarities))
    )
    slope, threshold = fit_cumulative_link(
        np.arange(n + 1),
        np.zeros(n, int),
        logits,
        model.is_toxic.astype(int),
        n_features=1,
        l2=1,
    )
    return replace(model, slope=slope[0], threshold=threshold[0])


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for all lowercased words, then for their stems of each length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    words = Words.split(normalized, WHITE_SPACE + string.punctuation)
    row_idx = row_indices(words.counts)
    lengths = words.lengths
    yield row_idx, words.hashes().view(np.int64)
    for n_bytes in _STEM_BYTES:
        has_stem = lengths > n_bytes
        yield row_idx[has_stem], mix64(words.prefixes(n_bytes)[has_stem]).view(np.int64)


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return per-text term frequencies in CSR form: offsets, vocabulary indices and counts."""
    hash_mask = (1 << 18) - 1
    vocabulary_filter = np.zeros(hash_mask + 1, bool)
    vocabulary_filter[vocabulary & hash_mask] = True
    entries = []
    for row_idx, hashes in _terms(texts):
        candidate_idx = np.flatnonzero(vocabulary_filter[hashes & hash_mask])
        found, terms = lookup_sorted(vocabulary, hashes[candidate_idx])
        entries.append(row_idx[candidate_idx[found]] << 32 | terms)
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    offsets = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))
    return offsets, entries.astype(np.int32), counts.astype(np.int32)


def _tf_idf(
    offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseRows:
    """Return L2-normalized TF-IDF vectors, with the anchor term at index ``len(idf)``."""
    sizes = np.diff(offsets)
    ends = offsets[1:][sizes > 0]
    sizes = sizes + (sizes > 0)
    weights = np.insert((1 + np.log(counts)) * idf[terms], ends, _ANCHOR_WEIGHT)
    norms = np.sqrt(np.bincount(row_indices(sizes), weights**2))[row_indices(sizes)]
    return SparseRows(
        lengths_to_offsets(sizes), np.insert(terms, ends, len(idf)), weights / norms
    )


def _vectorize_examples(examples: pa.Table, idf: np.ndarray) -> SparseRows:
    return _tf_idf(
        *unpack_list_array(examples["terms"]),
        unpack_list_array(examples["counts"])[1],
        idf,
    )


def _emit_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        is_toxic = block["label"].cast(pa.int64()).to_numpy()
        for row_idx, hashes in _terms(block["text"]):
            order = np.argsort(hashes, kind="stable")
            distinct_idx = order[runs(hashes[order], row_idx[order])[0]]
            starts, n = runs(hashes[distinct_idx])
            n_toxic = np.add.reduceat(is_toxic[row_idx[distinct_idx]], starts)
            yield pa.record_batch(
                {"term": hashes[distinct_idx[starts]], "n": n, "toxic": n_toxic}
            )


def _emit_vectors(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        offsets, terms, counts = _count_terms(block["text"], vocabulary)
        vectors = block.select(["example", "doc_id", "label"])
        vectors = vectors.append_column("terms", list_array(offsets, terms))
        yield vectors.append_column("counts", list_array(offsets, counts))
