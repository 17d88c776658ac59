"""Column and join helpers that avoid collisions between internal and input column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName
from tallymark.llm.words import WHITE_SPACE
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import running_totals
from tallymark.plans.workspace import Scratch


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        coalesce_empty(text_col).alias("text"),
    )


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    normalized = coalesce_empty(text)
    for character in WHITE_SPACE[1:]:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def wrap_and_join(
    docs: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Nest each document in a ``row`` struct and join it to the materialized ``lookup`` table.

    ``key`` is matched against the first column of ``lookup``.
    """
    key_col = lookup.columns[0]
    return lookup_join(
        docs.select(key.alias(key_col), F.struct("*").alias("row")),
        lookup,
        key_col,
        how,
    )


def unwrap_rows(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the given ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def labelled_sample(
    texts: DataFrame, labels: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Materialize ``(example, doc_id, text, label)`` for up to ``max_examples`` labelled documents.

    ``labels`` holds ``(doc_id, label)``. Sampling uses a hash of the id, so it is deterministic.
    Identical texts are deduplicated into one example, keyed by a hash of the text, so duplicates
    cannot dominate the sample. Null labels are ignored, and conflicts resolve to the highest label.
    """
    if max_examples < 1:
        raise ValueError(f"max_examples must be at least 1, got {max_examples}")
    doc_labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "semi")
    sampled = scratch.store(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = (
        lookup_join(texts, sampled, "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .withColumn("example", F.xxhash64("text"))
    )
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return scratch.store(examples.repartition(n_partitions, "example"))


def limit_examples_by_entries(
    examples: DataFrame, array_col: str, max_entries: int
) -> DataFrame:
    """Limit a materialized sample to at most ``max_entries`` array entries in total.

    Whole examples are kept in hash order, so the result is still an unbiased sample.
    """
    sizes = examples.select("example", F.size(array_col).alias("size"))
    if (sizes.agg(F.sum("size")).first()[0] or 0) <= max_entries:
        return examples
    within_limit = running_totals(sizes, ["example"], {"sum": "size"}).filter(
        F.col("sum") <= max_entries
    )
    return examples.filter(
        F.col("example") <= within_limit.agg(F.max("example")).scalar()
    )
