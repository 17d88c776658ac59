"""End-to-end tests for the training-data queries, checked against SQL or brute-force references."""

import subprocess
import sys
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tallymark.llm import (
    bpe,
    hnsw,
    minhash,
    pii,
    queries,
    set_links,
    substring_dedup,
    toxicity,
)
from tallymark.llm.__main__ import main
from tallymark.llm.tables import read_table
from tallymark.llm.tokenization import tokenizer_path
from tallymark.sources.tables import table_path
from tests.helpers import read_records, rows, settings
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}


@pytest.fixture(scope="module")
def labels(data_dir):
    return {row["doc_id"]: row for row in read_records(data_dir, "labels")}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_neighbours, queries.EXACT_NEIGHBOURS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_neighbours", "repeated_passages"],
)
def test_result_matches_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql)
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert rows(result) == sorted(expected.fetchall())


def test_approximate_neighbours(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_records(data_dir, "embeddings")
    }
    exact = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    approx = rows(queries.approximate_neighbours(spark, data_dir))
    assert len(approx) == len(exact)
    assert len(
        {row[::2] for row in approx} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)


def test_near_duplicates(spark, data_dir, texts):
    assert rows(
        queries.near_duplicates(spark, data_dir)
    ) == brute_force.near_duplicate_rows(texts)


def test_packed_documents(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_documents(spark, data_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) < 1.01 * n_tokens / 1024


def test_token_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append((doc_id, len(ids), *map(brute_force.sha256, digest_inputs)))
    assert rows(queries.token_round_trip(spark, data_dir)) == expected


def test_toxicity_of_held_out_documents(spark, data_dir, texts, labels):
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    predictions = defaultdict(list)
    for row in scored:
        if row.held_out and row.doc_id in labels:
            predictions[labels[row.doc_id]["toxic"]].append(row.predicted)
    assert np.mean(predictions[1]) >= 0.7 and np.mean(predictions[0]) <= 0.02


def test_quality_scores(spark, data_dir, texts, labels):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert predictions.keys() == texts.keys()
    assert (
        np.mean(
            [
                predictions[doc_id] == label["quality"]
                for doc_id, label in labels.items()
            ]
        )
        >= 0.99
    )


def test_pseudonymised_documents(spark, data_dir, texts):
    with settings(spark, {queries.SURROGATE_SECRET: "made up for the test"}):
        result = queries.pseudonymised_documents(spark, data_dir).collect()
    assert len(result) == len(texts) and any(row.n_replaced for row in result)
    for row in result:
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
        pii_tokens = {
            w
            for w in texts[row.doc_id].split()
            if "@" in w or sum(map(str.isdigit, w)) > 3
        }
        assert not pii_tokens & set(row.text.split())


def test_chat_format(spark, data_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_records(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    result = rows(
        queries.audit_chat_format(read_table(spark, data_dir, "conversations"))
    )
    assert {row[0]: row[1:5] for row in result} == {
        conv_id: brute_force.chat_digests(turns)
        for conv_id, turns in conversations.items()
    }


def test_cli_writes_result(spark, data_dir, tmp_path):
    main(["chat-examples", data_dir, table_path(str(tmp_path), "examples")])
    examples = read_records(str(tmp_path), "examples")
    turns = read_records(data_dir, "conversations")
    assert sorted(row["conv_id"] for row in examples) == sorted(
        {row["conv_id"] for row in turns}
    )


def test_executor_helpers_unpickle_without_package_installed():
    helpers = [
        bpe._merge_leaves,
        hnsw._build_graph,
        minhash._emit_bucket_keys,
        pii._replace_mentions,
        set_links._build_prefixes,
        substring_dedup._hash_windows,
        toxicity.ToxicityModel,
    ]
    script = "import pickle, sys; sys.modules['tallymark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(helpers), check=True
    )
