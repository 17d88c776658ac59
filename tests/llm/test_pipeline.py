"""The corpus pipeline on planted cases. All texts and the address are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallymark.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT
from tallymark.llm.tokenization import tokenizer_path
from tallymark.plans.workspace import materialize
from tallymark.sources.tables import table_path
from tests.helpers import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def make_documents_with_metadata(spark, texts):
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, texts).withColumns(metadata_cols)


def write_data_folder(spark, folder, texts, ratings):
    make_documents_with_metadata(spark, texts).write.parquet(
        table_path(str(folder), "documents")
    )
    labels = spark.createDataFrame(ratings, "doc_id BIGINT, quality INT")
    labels.write.parquet(table_path(str(folder), "labels"))
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    high_quality = {n: random_text(rng, 200) for n in range(40)}
    low_quality = {
        n: random_text(rng, 200).upper().replace(" ", "!! ") for n in range(40, 60)
    }
    stage_cases = {
        60: high_quality[0],
        61: apply_random_edits(rng, high_quality[1], 2),
        62: f"{random_text(rng, 100)} {' '.join(high_quality[2].split()[:60])}",
        63: f"{random_text(rng, 100)} jo@example.org",
        64: random_text(rng, 30_000),
    }
    return high_quality | low_quality | stage_cases


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    ratings = [(n, int(n < 40)) for n in range(0, 60, 2)]
    return write_data_folder(spark, tmp_path_factory.mktemp("corpus"), texts, ratings)


def test_packed_tokens_reflect_every_stage(spark, folder, texts):
    ids = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {tokens.pop() for tokens in ids.values()} == {END_OF_DOCUMENT}
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    decoded = {doc_id: tokenizer.decode(tokens) for doc_id, tokens in ids.items()}

    assert decoded.pop(62).split() == texts[62].split()[:100]
    *words, email = decoded.pop(63).split()
    assert (
        words == texts[63].split()[:100] and "@" in email and email != "jo@example.org"
    )
    assert decoded == {doc_id: texts[doc_id] for doc_id in (*range(40), 64)}


def test_stages_preserve_columns_of_edge_case_rows(spark, folder, texts):
    records = [
        *texts.items(),
        (3, texts[3]),
        (None, texts[4]),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs = with_conflicting_columns(
        make_documents_with_metadata(spark, records)
    ).withColumn("n_words", F.lit("own"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = materialize(stage(spark, docs, folder), "stage")
        assert result.dtypes == docs.dtypes
        assert preserves_conflicting_columns(result)
        assert result.filter("doc_id = 3 OR doc_id IS NULL").count() == 3
        assert (
            rows(result.filter("NOT n_chars <=> length(text) OR n_words != 'own'"))
            == []
        )
    assert pack(spark, docs, folder).filter("piece = 0").count() == len(records)


def test_empty_tables(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])))
        == []
    )
