"""Tests for approximate and exact vector search, checked against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymark.llm import exact_search
from tallymark.llm.exact_search import exact_top_k, quantize
from tallymark.llm.hnsw import build_graph_index, search_graph_index
from tallymark.llm.vector_shards import Shard, recall
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns

INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [math.inf]),
]


def table(spark, vectors, element_type="DOUBLE"):
    entries = vectors.items() if isinstance(vectors, dict) else vectors
    return spark.createDataFrame(
        list(entries), f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def make_point_cloud(kind, n=3000):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n, 32))
    if kind == "uneven lengths":
        points *= rng.lognormal(size=(n, 1))
    elif kind == "tight cluster":
        points[::3] = points[0] + rng.normal(size=points[::3].shape) / 100
    elif kind == "copies":
        points[::3] = points[0]
    return points


POINT_CLOUD_KINDS = ["even", "uneven lengths", "tight cluster", "copies"]


@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_graph_search_has_high_recall_and_exact_scores(spark, kind):
    vectors = dict(enumerate(make_point_cloud(kind).tolist()))
    index = build_graph_index(table(spark, vectors), shard_rows=1500)
    queries = table(spark, vectors).filter("vec_id % 20 = 0")
    approx = rows(search_graph_index(index, queries, k=20, block_rows=100))
    exact = brute_force.nearest(vectors, range(0, 3000, 20), 20)
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert len(
        {row[::2] for row in approx} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)
    products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in approx
    ]
    assert [row[3] for row in approx] == pytest.approx(products, rel=1e-12)


def test_saved_index_stores_all_rows_in_flattened_layers(spark, tmp_path):
    vectors = table(spark, enumerate(make_point_cloud("even", 900).tolist()))
    build_graph_index(vectors, degree=16, shard_rows=450).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    shards = index.collect()
    assert sorted(vec_id for shard in shards for vec_id in shard.ids) == list(
        range(900)
    )
    for shard in shards:
        assert shard.layer_sizes[0] == 1 and len(shard.layer_sizes) > 2
        assert len(shard.neighbours) == 16 * sum(shard.layer_sizes)
    assert (
        0.95
        <= recall(search_graph_index(index, vectors), exact_top_k(vectors, vectors))
        <= 1
    )


@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_exact_search_matches_brute_force_with_many_ties(spark, kind):
    vectors = dict(
        enumerate(np.floor(make_point_cloud(kind, 2000)).astype(int).tolist())
    ) | {50: [0] * 32}
    indexed = table(spark, vectors, "INT")
    result = exact_top_k(
        indexed, indexed.filter("vec_id % 50 = 0"), 10, 700, block_rows=25
    )
    assert rows(result) == brute_force.nearest(vectors, range(0, 2000, 50), 10)


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    points = make_point_cloud("even", 8000)
    product_counts = []
    original_products = exact_search._products

    def spy_products(left, left_indices, right, right_indices):
        product_counts.append(len(left_indices))
        return original_products(left, left_indices, right, right_indices)

    monkeypatch.setattr(exact_search, "_products", spy_products)
    shard = Shard.of(pa.table({"vec_id": range(8000), "vector": list(points)}))
    exact_search._scan(*exact_search._sort_and_rotate(shard), points[:50], 10)
    assert sum(product_counts) < 0.05 * 50 * 8000


def test_edge_case_vectors_and_conflicting_columns(spark):
    edge_cases = [(1, [1.0, 2.0])] * 2 + [
        (1, [0.5, 9.0]),
        (2, [3.0]),
        (3, [3.0, 0.0]),
        (4, [0.0]),
    ]
    vectors = with_conflicting_columns(table(spark, edge_cases + INVALID_VECTORS))
    expected_first = [(1, 1, 2, 3.0), (1, 2, 3, 3.0)]
    expected_rest = [(2, 1, 3, 9.0), (2, 2, 1, 3.0), (3, 1, 2, 9.0), (3, 2, 1, 3.0)]
    assert (
        rows(search_graph_index(build_graph_index(vectors), vectors))
        == expected_first + expected_rest
    )
    queries = vectors.filter("vec_id NOT BETWEEN 2 AND 4")
    assert rows(exact_top_k(vectors, queries, shard_rows=1)) == [
        *expected_first,
        (1, 3, 4, 0.0),
    ]


def test_quantize_rounds_down_and_search_rejects_overflow(spark):
    vectors = table(spark, [(1, [-0.001, 0.999]), (2, [math.nan, 1.0])])
    assert [row[0] for row in vectors.select(quantize("embedding", 10)).collect()] == [
        [-1, 9],
        [None, 10],
    ]
    overflow_df = table(spark, {1: [2**40], 2: [2**40]}, "BIGINT")
    with pytest.raises(Exception, match="may not fit into 64 bits"):
        exact_top_k(overflow_df, overflow_df).collect()


@pytest.mark.parametrize("n_rows", [0, 1])
def test_empty_or_single_row_input_returns_no_neighbours(spark, n_rows):
    single_row_df = table(spark, {1: [1.0]})
    vectors = single_row_df.filter(F.lit(n_rows == 1))
    assert rows(search_graph_index(build_graph_index(vectors), single_row_df)) == []
    assert rows(exact_top_k(single_row_df, vectors)) == []
