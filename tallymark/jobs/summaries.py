"""Persisted sketches of a feed that can be queried without retaining the raw text."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.columns import to_calendar_date
from tallymark.operators.sketches import (
    count_min_lookup,
    build_count_min_sketch,
    daily_vocabulary_sketches,
    estimate_rolling_vocabulary_size,
)
from tallymark.sources.stored_table import KeyedTable


class VocabularySummary:
    """One 16 KB HyperLogLog sketch of the words received per day. Adding lines is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            "day DATE, sketch BINARY",
            merge={"sketch": "hll_union_agg(sketch)"},
        )

    def add(self, lines: DataFrame) -> None:
        """Merge ``(received_at, line)`` rows into the sketches of new or existing days."""
        lines_with_day = lines.withColumn("day", to_calendar_date("received_at"))
        self._table.upsert(daily_vocabulary_sketches(lines_with_day, "line", "day"))

    def sizes(self, days: int = 7) -> DataFrame:
        """Estimate distinct words per day (``day_words``) and rolling window (``period_words``)."""
        return estimate_rolling_vocabulary_size(self._table.read(), days)


class FrequencySummary:
    """A fixed-size count-min sketch that estimates word frequencies."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, "cell BIGINT, n BIGINT", merge={"n": "sum(n)"}
        )

    def add(self, lines: DataFrame, load: str) -> None:
        """Merge the ``line`` column into the sketch, unless the named load was already applied."""
        applied_loads = self._table.progress.get("loads", [])
        if load not in applied_loads:
            self._table.upsert(
                build_count_min_sketch(lines, "line"), loads=[*applied_loads, load]
            )

    def lookup(self, terms: DataFrame) -> DataFrame:
        """Return an upper-bound count ``estimate`` per ``term``, with the ``total`` word count."""
        return count_min_lookup(self._table.read(), terms)
