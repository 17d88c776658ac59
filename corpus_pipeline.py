"""Turn a table of raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
materialized to the cluster's shared storage to avoid recomputation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm.near_dedup import drop_near_duplicates
from tallymark.llm.packing import pack_pieces
from tallymark.llm.pii import replace_personal_data
from tallymark.llm.quality import fit_quality, select_by_quality
from tallymark.llm.queries import GOOD_GRADE, checksummed_pieces, surrogate_key
from tallymark.llm.substring_dedup import remove_repeated_passages
from tallymark.llm.tables import read_table
from tallymark.plans.workspace import Scratch
from tallymark.session import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low predicted quality or no words. Keep all if none are labelled."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return select_by_quality(docs, model, GOOD_GRADE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows with no id or no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document. Keep all rows, even if left empty."""
    return _restore_columns_with_new_text(
        remove_repeated_passages(_nest_original_columns(docs))
    )


def replace_entities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and null text remains null."""
    return _restore_columns_with_new_text(
        replace_personal_data(_nest_original_columns(docs), surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its ids and position. Null or empty text yields only EOS."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_entities),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        # Packing materializes its own chunks, so its result remains valid after scratch cleanup.
        return STAGES[-1][1](spark, docs, sf_dir)


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so columns added by an operator cannot overwrite them."""
    columns = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", columns.alias("columns"))


def _restore_columns_with_new_text(rewritten: DataFrame) -> DataFrame:
    columns = F.col("columns").withField("text", F.col("text"))
    schema = rewritten.schema["columns"].dataType
    if "n_chars" in schema.names:
        columns = columns.withField(
            "n_chars", F.length("text").cast(schema["n_chars"].dataType)
        )
    return rewritten.select(columns.alias("columns")).select("columns.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("tallymark corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
