"""Compute document frequencies and TF-IDF weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName
from tallymark.functions.text import words
from tallymark.operators.counting import word_count_per_row
from tallymark.plans.joins import fits_broadcast, materialize_frequent_rows, lookup_join
from tallymark.plans.workspace import materialize


def document_frequencies(documents: DataFrame, text_col: ColumnOrName) -> DataFrame:
    """Count the documents that contain (``n_documents``) and start with (``n_first``) each word.

    ``n_first`` sums to the number of documents with at least one word, which avoids a separate
    pass to count them.
    """
    distinct_words = F.posexplode(F.array_distinct(words(text_col))).alias(
        "pos", "word"
    )
    return (
        documents.select(distinct_words)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("pos") == 0).alias("n_first"),
        )
    )


def compute_tf_idf(
    documents: DataFrame, id_col: str, text_col: ColumnOrName
) -> DataFrame:
    """Return ``n``, ``n_documents`` and ``weight = n * ln(N / n_documents)`` per document and word.

    N is the number of documents with at least one word. The text is tokenized once. Most words
    occur in a single document and need no lookup. If the remaining lookup is still too large to
    broadcast, the frequent words are broadcast and only the rows for the other words are shuffled.
    """
    counts = materialize(
        word_count_per_row(documents, text_col, [id_col]), "word-counts"
    )
    corpus_size = counts.select(id_col).distinct().agg(F.count("*")).scalar()
    frequencies = counts.groupBy("word").agg(F.count("*").alias("n_documents"))
    shared_words = materialize(frequencies.filter("n_documents > 1"), "shared-words")
    if fits_broadcast(shared_words):
        counts = counts.join(F.broadcast(shared_words), "word", "left")
    else:
        frequent_words = materialize_frequent_rows(
            shared_words, "word", F.col("n_documents")
        )
        rare_rows = counts.join(F.broadcast(frequent_words), "word", "anti")
        rare_rows = lookup_join(
            rare_rows, shared_words, "word", "left", key_counts=shared_words
        )
        counts = counts.join(F.broadcast(frequent_words), "word").unionByName(rare_rows)
    idf = F.log(corpus_size / F.col("n_documents"))
    return counts.fillna(1, ["n_documents"]).select(
        id_col, "word", "n", "n_documents", (F.col("n") * idf).alias("weight")
    )
