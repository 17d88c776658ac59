"""Maintain a feed's word totals with incremental loads."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.columns import to_calendar_date
from tallymark.operators.counting import tokenize, deduplicate_by_key
from tallymark.sources.stored_table import KeyedTable


class WordTotals:
    """A stored table of each ``word`` with its count ``n``, ``first_day`` and ``last_day``.

    A load must contain complete ``received_at`` days. Applied days are committed atomically with
    their counts, so repeated, overlapping or interrupted loads are counted exactly once.
    Duplicates of a line have the same day, so they are deduplicated within a single load.

    The count and checksum of line ids are stored for each day. A load with different lines for an
    already applied day is rejected, since skipping that day would silently drop them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            "word STRING, n BIGINT, first_day DATE, last_day DATE",
            merge={
                "n": "sum(n)",
                "first_day": "min(first_day)",
                "last_day": "max(last_day)",
            },
        )

    @property
    def applied_days(self) -> set[date]:
        """The days already included in the totals."""
        return {date.fromisoformat(day) for day in self._table.progress.get("days", ())}

    def read(self) -> DataFrame:
        """Return the totals across all applied loads."""
        return self._table.read()

    def apply(self, lines: DataFrame, loads: int = 1) -> list[date]:
        """Merge the days in ``lines`` that have not been applied yet, and return those days.

        A large backlog can be split into ``loads`` of consecutive days, each committed separately.
        """
        if loads < 1:
            raise ValueError(f"need at least one load, got {loads}")
        input_checksums = _collect_daily_id_checksums(lines)
        if None in input_checksums:
            raise ValueError("every line needs a received_at")
        checksums = self._table.progress.get("ids", {})
        for day, id_stats in input_checksums.items():
            if checksums.get(str(day), id_stats) != id_stats:
                raise ValueError(
                    f"{day} was applied with {checksums[str(day)][0]} lines and now has {id_stats[0]},"
                    " or other ones; a load must hold whole days"
                )
        pending_days = sorted(input_checksums.keys() - self.applied_days)
        days_per_load = max(1, math.ceil(len(pending_days) / loads))
        for start in range(0, len(pending_days), days_per_load):
            days = pending_days[start : start + days_per_load]
            checksums = checksums | {str(day): input_checksums[day] for day in days}
            self._apply_days(lines, days, checksums)
        return pending_days

    def _apply_days(
        self, lines: DataFrame, days: list[date], checksums: dict[str, list[int]]
    ) -> None:
        received_at = F.col("received_at")
        # The range predicate enables file skipping; the isin filter excludes gaps within the range.
        in_range = received_at.between(str(days[0]), str(days[-1] + timedelta(days=1)))
        batch = lines.filter(
            in_range & to_calendar_date(received_at).isin([str(day) for day in days])
        )
        batch = deduplicate_by_key(
            batch, "line_id", "line", to_calendar_date(received_at).alias("day")
        )
        occurrences = tokenize(batch, "line", ["day"]).select(
            "word",
            F.lit(1).alias("n"),
            F.col("day").alias("first_day"),
            F.col("day").alias("last_day"),
        )
        applied_days = sorted(day.isoformat() for day in self.applied_days.union(days))
        self._table.upsert(occurrences, days=applied_days, ids=checksums)


def _collect_daily_id_checksums(lines: DataFrame) -> dict[date | None, list[int]]:
    line_ids = deduplicate_by_key(
        lines, "line_id", to_calendar_date("received_at").alias("day")
    )
    daily_stats = line_ids.groupBy("day").agg(
        F.count("*"), F.bit_xor(F.xxhash64("line_id"))
    )
    return {day: [n_ids, checksum] for day, n_ids, checksum in daily_stats.collect()}
