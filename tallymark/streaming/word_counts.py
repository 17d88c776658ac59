"""Word counts over streams of lines.

Counts are upserted into the stored table on each micro-batch rather than kept in streaming state.
Results are therefore visible immediately and, unlike windows closed by a watermark, can still be
updated by arbitrarily late data.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.operators.counting import tokenize
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import held
from tallymark.sources.filesystem import Location
from tallymark.sources.stored_table import KeyedTable
from tallymark.sources.tables import SCHEMAS, read_folders
from tallymark.streaming.job import StreamJob, deduplicate_stream


class RunningWordCounts(StreamJob[KeyedTable]):
    """Maintain running ``(word, n)`` totals over a stream of ``line`` rows, e.g. from new files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            KeyedTable(spark, path, "word STRING, n BIGINT", {"n": "sum(n)"}), path
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(_explode_word_occurrences(batch), batch_id=batch_id)


class HourlyWordCounts(StreamJob[KeyedTable]):
    """Maintain ``(window_start, word, n)`` over hourly tumbling windows of ``written_at``.

    Feed lines are deduplicated. Those with a null ``written_at``, or received more than
    ``max_delay`` after it, are quarantined instead of counted. This depends only on the line's own
    columns, so a replay gives the same result as the live run.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=2)
    ) -> None:
        schema = "window_start TIMESTAMP_NTZ, word STRING, n BIGINT"
        super().__init__(KeyedTable(spark, path, schema, {"n": "sum(n)"}), path)
        self._spark = spark
        self._max_delay = max_delay
        self._quarantine = Location(spark, f"{path}/quarantine")

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their ``reason``: 'undated' or 'late'."""
        paths = [self._quarantine.uri] if self._quarantine.exists() else []
        lines = read_folders(
            self._spark, paths, f"{SCHEMAS['feed_lines']}, reason STRING"
        )
        # Deduplicate because a batch replayed after a crash appends its lines again.
        return lines.distinct()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        written_at = F.col("written_at")
        is_late = F.col("received_at") > written_at + self._max_delay
        reason = F.when(written_at.isNull(), "undated").when(is_late, "late")
        return deduplicate_stream(stream, ["line_id"]).withColumn("reason", reason)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        is_quarantined = F.col("reason").isNotNull()
        window_start = F.window("written_at", "1 hour")["start"]
        with held(batch):
            batch.filter(is_quarantined).write.mode("append").parquet(
                self._quarantine.uri
            )
            valid_df = batch.filter(~is_quarantined).withColumn(
                "window_start", window_start
            )
            self._table.upsert(
                _explode_word_occurrences(valid_df, "window_start"), batch_id=batch_id
            )


class WatchAlerts(StreamJob[KeyedTable]):
    """Alert when a term occurs at least ``min_count`` times in a sliding window of ``written_at``.

    Each alert has ``window_start``, ``term``, the occurrence count ``n`` and the matching line
    count ``n_lines``. Windows below the threshold are stored but hidden from readers, since late
    data may push them over it. Terms are matched before deduplication, so the state store holds
    only the keys of matches.
    """

    def __init__(
        self,
        terms: DataFrame,
        path: str,
        min_count: int = 3,
        window: str = "60 minutes",
        slide: str = "15 minutes",
    ) -> None:
        table = KeyedTable(
            terms.sparkSession,
            path,
            "window_start TIMESTAMP_NTZ, term STRING, n BIGINT, n_lines BIGINT",
            merge={"n": "sum(n)", "n_lines": "sum(n_lines)"},
            visible=f"n >= {min_count:d}",
        )
        super().__init__(table, path)
        self._terms = terms
        self._window_start = F.window("written_at", window, slide)["start"].alias(
            "window_start"
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        dated_df = stream.filter(F.col("written_at").isNotNull())
        words = tokenize(dated_df, "line", ["line_id", "written_at"])
        matched_df = lookup_join(
            words.withColumnRenamed("word", "term"), self._terms, "term"
        )
        return deduplicate_stream(matched_df, ["line_id", "pos"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        term_counts = batch.groupBy("line_id", "written_at", "term").agg(
            F.count("*").alias("n")
        )
        updates = term_counts.select(
            self._window_start, "term", "n", F.lit(1).alias("n_lines")
        )
        self._table.upsert(updates, batch_id=batch_id)


def _explode_word_occurrences(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit each word with ``n = 1``; the upsert sums these and the stored counts in one shuffle."""
    return tokenize(lines, "line", keep_cols).select(
        *keep_cols, "word", F.lit(1).alias("n")
    )
