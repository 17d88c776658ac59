"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.plans.joins import ROWS_PER_SHARD, lookup_join, get_setting
from tallymark.plans.workspace import Scratch

LINKS_SCHEMA = "node BIGINT, component BIGINT"


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize ``(node, component)``, where ``component`` is the smallest reachable node id.

    ``links`` is a materialized edge list with two id columns. Each component's root is omitted from
    the result. Every iteration contracts each partition's edges into stars, then merges each star
    into its centre's smallest neighbour if that has a lower id, so paths shrink geometrically.
    Edges are partitioned by their larger endpoint, which avoids skew even for a very large star.
    """
    n_partitions = max(1, math.ceil(links.count() / get_setting(links, ROWS_PER_SHARD)))
    edges = links.toDF("node", "component").mapInArrow(
        lambda batches: map(_contract_to_stars, batches), LINKS_SCHEMA
    )
    superseded = ()
    while True:
        stars = scratch.store(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_partition, LINKS_SCHEMA
            )
        )
        scratch.release(*superseded)
        endpoints = stars.union(stars.select("component", F.lit(None))).toDF(
            "component", "parent"
        )
        parent_updates = scratch.store(
            endpoints.groupBy("component")
            .agg(F.min("parent").alias("parent"), F.count("*").alias("degree"))
            .filter(F.col("parent").isNotNull() & (F.col("degree") > 1))
        )
        if parent_updates.isEmpty():
            return stars
        edges = lookup_join(stars, parent_updates, "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")
        )
        superseded = (stars, parent_updates)


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, out_col: str
) -> DataFrame:
    """Set ``out_col`` to the component id of the node in ``node_col``."""
    joined = lookup_join(df, components.toDF(node_col, "_component"), node_col, "left")
    return joined.withColumn(out_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield _contract_to_stars(pa.concat_batches(edge_batches))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node reachable through ``links``."""
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in links.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_root = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[non_root], "component": nodes[root[non_root]]}
    )
