"""Mine closed frequent itemsets of words: those with no proper superset of equal support.

A 30-word footer has a billion frequent subsets but is one closed itemset, so subsets are never
enumerated. As in LCM (Uno et al., 2004), an itemset is extended by one word and then expanded to
its closure, the words common to all its lines. It is pruned if the closure adds an earlier word,
since another branch finds it. The search is breadth-first, with one Spark iteration per extension.
Words are ordered by ascending frequency, so common words create few branches, and lines with the
same remaining words are merged.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import words
from tallymark.operators.counting import deduplicate_by_key
from tallymark.operators.terms import exclude_terms
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import running_totals
from tallymark.plans.workspace import Scratch, materialize


def mine_closed_word_sets(
    lines: DataFrame,
    key_col: str,
    text_col: str,
    stop_words: DataFrame,
    min_count: int,
    one_in: int,
) -> DataFrame:
    """Return the closed itemsets of two or more words that meet the minimum support.

    An itemset must occur in at least ``min_count`` lines and at least ``1 / one_in`` of all lines.
    Lines are deduplicated by key, and those containing only stop words are ignored. Returns
    ``words`` in code point order, ``n_words``, the support count ``n`` and ``confidence``, which is
    ``n`` divided by the support of the itemset's most frequent word (all-confidence).
    """
    if min(min_count, one_in) < 1:
        raise ValueError("min_count and one_in must be at least 1")
    with Scratch(lines.sparkSession) as scratch:
        line_words = deduplicate_by_key(lines, key_col, text_col).select(
            F.col(key_col).alias("line"),
            F.explode(F.array_distinct(words(text_col))).alias("word"),
        )
        line_words = scratch.store(exclude_terms(line_words, stop_words))
        min_support = max(
            min_count, -(-line_words.select("line").distinct().count() // one_in)
        )
        frequent_words = (
            line_words.groupBy("word").count().filter(F.col("count") >= min_support)
        )
        items = scratch.store(
            running_totals(frequent_words, ["count", "word"], {}).select(
                "word", F.col("place").cast("int").alias("item"), "count"
            )
        )
        itemsets = _mine_closed_itemsets(
            lookup_join(line_words, items, "word"), min_support, scratch
        )
        members = itemsets.select("branch", "n", F.explode("items").alias("item"))
        word_sets = (
            lookup_join(members, items, "item")
            .groupBy("branch", "n")
            .agg(
                F.sort_array(F.collect_list("word")).alias("set"),
                F.max("count").alias("widest"),
            )
            .filter(F.size("set") > 1)
        )
        result = word_sets.select(
            F.array_join("set", " ").alias("words"),
            F.size("set").alias("n_words"),
            "n",
            (F.col("n") / F.col("widest")).alias("confidence"),
        )
        return materialize(result, "word-sets")


def _mine_closed_itemsets(
    line_items: DataFrame, min_support: int, scratch: Scratch
) -> DataFrame:
    """Mine the closed itemsets ``(branch, n, items)`` from ``(line, item)`` rows.

    A ``branch`` lists the items added so far, most recent first. Its projected database holds the
    distinct sets of remaining items in its lines, each with its line count as ``weight``.
    """
    empty_set = F.array().cast("array<int>")
    frontier = line_items.withColumns(
        {"items": empty_set, "newest": F.lit(0), "weight": F.lit(1)}
    )
    levels, projected = [], None
    while True:
        previous = projected
        projected = scratch.store(_expand_branches(frontier))
        scratch.release(previous)
        entries = projected.select(
            "branch", "line", "weight", F.explode("rest").alias("item")
        )
        branches = scratch.store(_compute_closures(entries, min_support))
        levels.append(branches.select("branch", "n", "items"))
        extendable = branches.filter(F.array_max("open") > F.col("newest"))
        if extendable.isEmpty():
            return reduce(DataFrame.union, levels)
        join_key = F.struct("branch", "item").alias("step")
        candidates = extendable.withColumn("item", F.explode("open")).select(
            join_key, "items", "newest"
        )
        frontier = lookup_join(
            entries.select(join_key, "line", "weight", "item"), candidates, "step"
        )


def _expand_branches(frontier: DataFrame) -> DataFrame:
    """Project each line onto a child branch for each of its items greater than ``newest``.

    An item stays in its own branch's ``rest`` to provide the branch's support count. Identical
    lines are merged before they are replicated. The output is partitioned by branch, so each task
    aggregates a few branches instead of every item pair. Range partitioning splits a large branch
    across tasks, and hashing prevents the many small branches from clustering in one task.
    """
    return (
        frontier.groupBy("line", "items", "newest", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .groupBy("items", "newest", "rest")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("item", F.explode("rest"))
        .filter(F.col("item") > F.col("newest"))
        .select(
            F.array_prepend("items", F.col("item")).alias("branch"), "rest", "weight"
        )
        .repartitionByRange(F.xxhash64("branch"), F.xxhash64("rest"))
        .withColumn("line", F.monotonically_increasing_id())
    )


def _compute_closures(entries: DataFrame, min_support: int) -> DataFrame:
    """Return each unpruned branch's support ``n``, closure ``items`` and ``open`` candidate items.

    Only frequent items are collected per branch. Their number is bounded by ``one_in`` times the
    average number of words per line, regardless of the number of lines.
    """
    supports = (
        entries.groupBy("branch", "item")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") >= min_support)
        .groupBy("branch")
        .agg(
            F.max("n").alias("n"),
            F.collect_list(F.struct("item", "n")).alias("tallies"),
        )
    )
    closure_items = F.filter("tallies", lambda x: x["n"] == F.col("n"))["item"]
    newest_item = F.col("branch")[0]
    return supports.filter(F.array_min(closure_items) == newest_item).select(
        "branch",
        "n",
        newest_item.alias("newest"),
        F.array_union("branch", closure_items).alias("items"),
        F.array_except("tallies.item", closure_items).alias("open"),
    )
