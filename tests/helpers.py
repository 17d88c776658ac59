"""Pure Python reference implementations of the library's logic, and test utilities."""

import hashlib
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.tables import table_path


def split_words(text: str | None) -> list[str]:
    """Split text into runs of Unicode letters, marks and numbers."""
    runs = groupby(
        text or "", lambda character: unicodedata.category(character)[0] in "LMN"
    )
    return ["".join(run) for is_word, run in runs if is_word]


def count_words(texts: Iterable[str | None]) -> Counter:
    """Count the occurrences of each word across the texts."""
    return Counter(word for text in texts for word in split_words(text))


def draw(name: str, key: object, seed: int = 42) -> float:
    """Hash a key to a deterministic pseudo-random value in [0, 1)."""
    return int(hashlib.md5(f"{seed}:{name}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_terms(data_dir: str, list_name: str) -> set[str]:
    """Read a word list's non-null terms without Spark."""
    entries = read_records(data_dir, "word_lists")
    return {entry["term"] for entry in entries if entry["list_name"] == list_name} - {
        None
    }


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, omitting the AQE initial plans."""
    df.collect()
    final_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        final_lines.append(line)
    return "\n".join(final_lines)


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows in each of its shuffles."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)
