"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.filesystem import Location, ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_temp_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet under the checkpoint directory and read it back.

    This truncates the lineage like a checkpoint, and produces files whose size can be checked.
    """
    return _store(df, new_work_folder(df.sparkSession, prefix))


class Scratch:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = Location(spark, _get_application_folder(spark))
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` temporarily. Results used after the block must not depend on it."""
        folder = ManagedFolder(self._parent)
        materialized = _store(df, folder.uri)
        self._folders[materialized] = folder
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete tables early, ignoring any that were not returned by ``store``."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/tallymark/{spark.sparkContext.applicationId}"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallymark-")
