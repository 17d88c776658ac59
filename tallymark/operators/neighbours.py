"""Bigram counts, lift and the word adjacency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.text import words
from tallymark.operators.terms import exclude_terms
from tallymark.plans.joins import (
    ROWS_PER_SHARD,
    fits_broadcast,
    lookup_join,
    get_setting,
)
from tallymark.plans.workspace import Scratch, held, materialize

_ITERATIONS_PER_CHECKPOINT = 5
_MIN_EDGES_PER_TASK = 1_000_000


def adjacent_pairs(lines: DataFrame, text_col: str) -> DataFrame:
    """Return one ``(first_word, second_word)`` row per pair of adjacent words in a line."""
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("words", 1, n_pairs), F.slice("words", 2, n_pairs))
    tokenized = lines.select(words(text_col).alias("words"))
    return tokenized.select(F.inline(pairs).alias("first_word", "second_word"))


def pair_lift(pairs: DataFrame) -> DataFrame:
    """Return each pair's count ``n`` and ``lift`` (observed / expected under independence)."""
    counts = materialize(
        pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("n")), "pairs"
    )
    sides = ("first_word", "second_word")
    marginals = materialize(
        counts.unpivot("n", list(sides), "side", "word")
        .groupBy("side", "word")
        .agg(F.sum("n").alias("total"), F.count("*").alias("partners")),
        "pair-margins",
    )
    joined = counts
    for side in sides:
        marginal = marginals.filter(F.col("side") == side).withColumnRenamed(
            "word", side
        )
        totals = marginal.select(
            side, F.col("total").cast("double").alias(f"{side}_total")
        )
        joined = lookup_join(
            joined, totals, side, key_counts=marginal.select(side, "partners")
        )
    total_pairs = counts.agg(F.sum("n")).scalar()
    expected_count = (
        F.col("first_word_total") * F.col("second_word_total") / total_pairs
    )
    return joined.select(*sides, "n", (F.col("n") / expected_count).alias("lift"))


def build_word_graph(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build the undirected word adjacency graph, with one ``(a, b, weight)`` row per link.

    Self-loops and stop words are excluded.
    """
    filtered_pairs = pairs.filter(F.col("first_word") != F.col("second_word"))
    for side in pairs.columns:
        filtered_pairs = exclude_terms(filtered_pairs, stop_words, side)
    return filtered_pairs.groupBy(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    ).agg(F.count("*").alias("weight"))


def weighted_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank on the output of ``build_word_graph``.

    Returns ``word``, ``strength`` and ``score``. Scores start at 1 and always average 1. Each
    iteration distributes a word's score to its neighbours in proportion to the link weights.
    """
    if iterations < 1 or not 0 <= damping <= 1:
        raise ValueError("need at least one iteration and a damping factor from 0 to 1")
    with Scratch(links.sparkSession) as scratch:
        links = scratch.store(links)
        nodes = materialize(_assign_node_ids(links), "nodes")
        # Materialize so cached edges can be rebuilt after executor loss without redoing the joins.
        edges = _to_directed_edges(scratch.store(_map_links_to_node_ids(links, nodes)))
        scores = _iterate_pagerank(edges, nodes, iterations, damping, scratch)
    return nodes.join(scores.select("node", "score"), "node").select(
        "word", "strength", "score"
    )


def _assign_node_ids(links: DataFrame) -> DataFrame:
    """Assign each word an integer id, since integers shuffle much faster than strings."""
    endpoints = links.select(F.explode(F.array("a", "b")).alias("word"), "weight")
    nodes = endpoints.groupBy("word").agg(
        F.sum("weight").alias("strength"), F.count("*").alias("degree")
    )
    n_shards = F.ceil(F.col("degree") / get_setting(links, ROWS_PER_SHARD)).cast("int")
    return nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "shards": n_shards}
    )


def _map_links_to_node_ids(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each endpoint's word with its ``(node, strength, shards)`` struct."""
    lookup = nodes.select("word", F.struct("node", "strength", "shards"))
    degrees = nodes.select("word", "degree")
    for endpoint in "ab":
        links = lookup_join(
            links, lookup.toDF(endpoint, "described"), endpoint, key_counts=degrees
        )
        links = links.drop(endpoint).withColumnRenamed("described", endpoint)
    return links


def _to_directed_edges(links: DataFrame) -> DataFrame:
    """Expand each link into two directed edges, salting high-degree nodes across their shards."""
    edges = links.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("origin", "end"), "weight"
    )
    return edges.select(
        "origin.node",
        F.pmod(F.hash("end.node"), "origin.shards").alias("shard"),
        F.col("end.node").alias("target"),
        F.col("end.shards").alias("target_shards"),
        (F.col("weight") / F.col("origin.strength")).alias("portion"),
    )


def _iterate_pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    iterations: int,
    damping: float,
    scratch: Scratch,
) -> DataFrame:
    """Run the PageRank iterations, partitioning the edges once so only scores are exchanged.

    If the scores can be broadcast, edges are partitioned by target and nothing is shuffled unless
    there are hubs (high-degree nodes). Otherwise edges are sorted by source, and each iteration
    sums the scores by target and replicates each sum to that node's shards.
    """
    n_edges, max_shards = nodes.agg(F.sum("degree"), F.max("shards")).fillna(0).first()
    has_hubs = max_shards > 1
    join_keys = ["node", "shard"] if has_hubs else ["node"]
    n_partitions = _edge_partitions(edges.sparkSession, n_edges)
    scores = nodes.select("node", "shards", F.lit(1.0).alias("score"))
    can_broadcast = fits_broadcast(scores)
    if can_broadcast:
        target_shard = [F.pmod(F.hash("node"), "target_shards")] if has_hubs else []
        edges = edges.drop("shard").repartition(n_partitions, "target", *target_shard)
    else:
        edges = edges.repartition(n_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )

    def join_with_edges(scores: DataFrame) -> DataFrame:
        if can_broadcast:
            return edges.join(F.broadcast(scores), "node")
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        replicated = scores.withColumn("shard", shard_ids) if has_hubs else scores
        return edges.join(
            replicated.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )

    new_score = (1 - damping) + damping * F.sum(F.col("score") * F.col("portion"))
    checkpoint = None
    with held(edges):
        for iteration in range(1, iterations + 1):
            scores = (
                join_with_edges(scores)
                .groupBy("target")
                .agg(F.max("target_shards"), new_score)
                .toDF("node", "shards", "score")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = scratch.store(scores)
                scratch.release(checkpoint)
                checkpoint = scores
        return materialize(scores, "scores")


def _edge_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the number of partitions for the edges.

    Spark cannot coalesce cached partitions later, so small graphs start with fewer.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = max(spark.sparkContext.defaultParallelism, n_edges // _MIN_EDGES_PER_TASK)
    return min(configured, needed)
