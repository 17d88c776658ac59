"""Shared streaming job support: checkpointing, exactly-once writes and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymark.sources.stored_table import StoredTable
from tallymark.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Table = TypeVar("Table", bound=StoredTable)

# Deduplication state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC, Generic[Table]):
    """Apply a stream to the stored table at ``path``, which also holds the stream's checkpoint.

    After a crash, Spark replays the last micro-batch with the same batch ID. The table commits that
    ID together with the batch's rows, so each batch is applied exactly once.
    """

    def __init__(self, table: Table, path: str) -> None:
        self._table = table
        self._checkpoint_path = f"{path}/checkpoint"

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self._table.read()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        with _default_stream_settings(stream.sparkSession):
            self._start(stream, availableNow=True).awaitTermination()
        return self.read()

    def follow(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process new input every ``interval`` until the returned query is stopped."""
        with _default_stream_settings(stream.sparkSession):
            return self._start(stream, processingTime=interval)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateful transformations, which must run on the stream before ``foreachBatch``."""
        return stream

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch to the table, recording ``batch_id`` as its progress."""

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        return (
            self._prepare(stream)
            .writeStream.foreachBatch(self._apply_once)
            .option("checkpointLocation", self._checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self._table.progress.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            self._apply(batch, batch_id)
        elif batch_id == last_batch_id:
            # A replayed batch must still be evaluated, or the state store would miss its keys.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the table holds batch {last_batch_id}, but {self._checkpoint_path} goes on with"
                f" batch {batch_id}; the two must be kept, moved and restored together"
            )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    A watermark cannot guarantee this, so the state store retains every key, but no other columns.
    Streaming deduplication shuffles all duplicates of a row to one task, so each task deduplicates
    its Arrow batches locally first.
    """
    keys = list(keys)
    return stream.mapInArrow(
        partial(_deduplicate_batches, keys), stream.schema
    ).dropDuplicates(keys)


def _deduplicate_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_rows["_row_min"].to_numpy())


@contextmanager
def _default_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query keeps the values it starts with."""
    # By default, Spark launches a task for every new file just to look up its size.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    default_conf = _STATE_SETTINGS | {_LISTING_PARALLELISM_KEY: listing_parallelism}
    session_conf = spark.conf.getAll
    missing_conf = {
        key: value for key, value in default_conf.items() if key not in session_conf
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
