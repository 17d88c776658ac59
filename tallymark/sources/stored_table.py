"""Parquet tables that support incremental updates and recovery after a restart.

Plain Parquet cannot overwrite rows while they are being read, and a partial write corrupts the
table. Here each change is written to a new folder and then published by a small commit file, which
lists the table's current folders and stores the job's ``progress``. Data and progress are thus
committed atomically, so a replayed step can be safely detected and skipped.

A table supports one writer at a time and any number of readers.
"""

import time
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymark.sources.filesystem import Location, ManagedFolder
from tallymark.sources.tables import read_folders

# Session config key: seconds to retain a replaced folder so that in-flight reads can finish.
RETENTION_SECONDS = "spark.tallymark.retentionSeconds"
_DEFAULT_RETENTION = 24 * 60 * 60


class StoredTable:
    """A versioned table at ``path``, empty until its first commit.

    Rows that fail the SQL predicate ``visible`` are internal to the job and hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        visible: str = "true",
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._definition: dict[str, Any] = {
            "schema": self._schema.jsonValue(),
            "visible": visible,
        }
        self._version = 0
        self._commit: dict[str, Any] = {"folders": {}, "progress": {}}
        self._replaced_at: dict[ManagedFolder, float | None] = {}

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata that the job has committed so far."""
        return dict(self._latest()["progress"])

    def read(self) -> DataFrame:
        """Return the committed rows."""
        return self._visible(self._scan(self._latest()["folders"]))

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from its current rows."""
        self._latest()
        self._make_current({self._write(df).name: 1}, progress)

    def record(self, **progress: Any) -> None:
        """Commit progress metadata without changing any rows."""
        self._make_current(self._latest()["folders"], progress)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(self._definition["visible"])

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._root.uri}/data/{folder}" for folder in folders]
        return read_folders(self._spark, paths, self._schema)

    def _write(self, df: DataFrame, *partition_cols: str) -> ManagedFolder:
        folder = ManagedFolder(self._root / "data")
        columns = (F.col(field.name).cast(field.dataType) for field in self._schema)
        df.select(*columns, *partition_cols).write.parquet(
            folder.uri, partitionBy=partition_cols
        )
        self._replaced_at[folder] = None
        return folder

    def _latest(self) -> dict[str, Any]:
        version = _find_latest_version(self._root, self._version)
        if version > self._version:
            self._version, self._commit = (
                version,
                _commit_file(self._root, version).read_json(),
            )
        return self._commit

    def _make_current(self, folders: dict[str, Any], progress: dict[str, Any]) -> None:
        """Commit the table's folders, each mapped to metadata specific to the table type.

        Fails if another writer has committed since this change began.
        """
        progress = self._commit["progress"] | progress
        commit = self._definition | {"folders": folders, "progress": progress}
        _commit_file(self._root, self._version + 1).create_json(commit)
        self._version, self._commit = self._version + 1, commit
        self._remove_replaced_folders()

    def _remove_replaced_folders(self) -> None:
        """Delete replaced folders past retention so long-running jobs do not accumulate them.

        Folders written by earlier runs are not deleted.
        """
        referenced = _get_referenced_folders(self._commit)
        now = time.monotonic()
        retention = float(
            self._spark.conf.get(RETENTION_SECONDS, str(_DEFAULT_RETENTION))
        )
        for folder, replaced_at in list(self._replaced_at.items()):
            if folder.name in referenced:
                continue
            if replaced_at is None:
                self._replaced_at[folder] = now
            elif now - replaced_at >= retention:
                folder.remove()
                del self._replaced_at[folder]


class KeyedTable(StoredTable):
    """A table that has one row per key and supports upserts.

    ``merge`` maps each value column to a SQL aggregate, such as ``sum(n)``, that can be applied
    incrementally. The other columns form the key. Merged rows that fail the ``keep`` predicate are
    deleted.

    To avoid rewriting a large table for every small update, updates are stored in layers and
    compacted by tier: layers holding the same number of upserts are merged. After k upserts, each
    has been rewritten at most log2(k) times, and a read merges at most log2(k) + 1 layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Mapping[str, str],
        keep: str = "true",
        visible: str = "true",
    ) -> None:
        super().__init__(spark, path, schema, visible)
        self._definition |= {"merge": dict(merge), "keep": keep}

    def read(self) -> DataFrame:
        """Return the committed rows, one per key."""
        layers = self._latest()["folders"]
        df = self._scan(layers)
        return self._visible(self._merge(df) if len(layers) > 1 else df)

    def upsert(self, updates: DataFrame, **progress: Any) -> None:
        """Insert new keys and merge existing ones. ``updates`` may contain duplicate keys."""
        layers = dict(self._latest()["folders"])
        layers_to_compact, n_upserts = [], 1
        while layers and min(layers.values()) <= n_upserts:
            latest_layer, n_layer_upserts = layers.popitem()
            layers_to_compact.append(latest_layer)
            n_upserts += n_layer_upserts
        df = self._scan(layers_to_compact).unionByName(
            updates, allowMissingColumns=True
        )
        self._make_current(
            layers | {self._write(self._merge(df)).name: n_upserts}, progress
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        aggs = self._definition["merge"]
        keys = [name for name in self._schema.names if name not in aggs]
        merged_df = df.groupBy(keys).agg(
            *(F.expr(expr).alias(name) for name, expr in aggs.items())
        )
        return merged_df.filter(self._definition["keep"]).select(self._schema.names)


class PartitionedTable(StoredTable):
    """A table whose partitions can be read and overwritten independently."""

    @property
    def partitions(self) -> list[str]:
        """The names of the stored partitions."""
        return list(self._latest()["folders"].values())

    def read_partition(self, name: str) -> DataFrame:
        """Return the committed rows of one partition without opening other partitions' files."""
        paths = [
            path
            for path, partition in self._latest()["folders"].items()
            if partition == name
        ]
        return self._visible(self._scan(paths))

    def replace_partitions(self, df: DataFrame, partition: Column) -> None:
        """Overwrite the partitions present in ``df``. Their names must be valid folder names."""
        paths = {name: path for path, name in self._latest()["folders"].items()}
        # Rebalance to write few files per partition while splitting large partitions across tasks.
        folder = self._write(
            df.withColumn("part", partition).hint("rebalance", "part"), "part"
        )
        subfolders = [name for name in folder.names() if name.startswith("part=")]
        paths |= {
            name.removeprefix("part="): f"{folder.name}/{name}" for name in subfolders
        }
        self._make_current({path: name for name, path in paths.items()}, {})


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, regardless of which job maintains it."""
    commit = _read_latest_commit(Location(spark, path))
    schema = StructType.fromJson(commit["schema"])
    visible = commit["visible"]
    if "merge" in commit:
        return KeyedTable(
            spark, path, schema, commit["merge"], commit["keep"], visible
        ).read()
    return StoredTable(spark, path, schema, visible).read()


def find_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List orphaned folders from earlier or failed runs.

    They are safe to delete while no job is using the table.
    """
    root = Location(spark, path)
    referenced = _get_referenced_folders(_read_latest_commit(root))
    return [
        f"{root.uri}/data/{name}"
        for name in (root / "data").names()
        if name not in referenced
    ]


def _get_referenced_folders(commit: dict[str, Any]) -> set[str]:
    return {path.partition("/")[0] for path in commit["folders"]}


def _read_latest_commit(root: Location) -> dict[str, Any]:
    version = _find_latest_version(root, 0)
    if not version:
        raise FileNotFoundError(f"no table is stored at {root.uri}")
    return _commit_file(root, version).read_json()


def _commit_file(root: Location, version: int) -> Location:
    return root / f"commits/{version:012d}.json"


def _find_latest_version(root: Location, known_version: int) -> int:
    """Find the latest version by exponential search.

    Versions are contiguous, so there is no need to list every commit file.
    """
    step = 1
    while step:
        if _commit_file(root, known_version + step).exists():
            known_version = known_version + step
            step = step * 2
        else:
            step //= 2
    return known_version
