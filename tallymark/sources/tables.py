"""Schemas and batch and streaming readers for the input tables.

Each table is stored in the data folder as ``<name>.parquet``, either a file or a folder of files.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallymark.sources.filesystem import Location

SCHEMAS = {
    "archived_lines": "listing_id BIGINT, line_no BIGINT, line STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "events": "event_id BIGINT, user_id BIGINT, event_type STRING",
    "feed_lines": (
        "line_id BIGINT, source_id BIGINT, written_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,"
        " line STRING"
    ),
    "file_changes": (
        "change_id BIGINT, file_id BIGINT, changed_at TIMESTAMP_NTZ, change_type STRING,"
        " content BINARY"
    ),
    "text_files": (
        "file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, content BINARY"
    ),
    "text_sources": (
        "source_id BIGINT, source_name STRING, lang STRING, topic STRING, sample_rate DOUBLE"
    ),
    "trial_points": "point_id BIGINT, run_id BIGINT, drawn_at TIMESTAMP_NTZ, x DOUBLE, y DOUBLE",
    "trial_runs": "run_id BIGINT, submitted_at TIMESTAMP_NTZ, half_width DOUBLE, radius DOUBLE",
    "word_lists": "list_name STRING, term STRING",
}

DEFAULT_BATCH_BYTES = 64 << 30

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20
# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 256 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema; see ``read_parquet``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None, spread: bool = False
) -> DataFrame:
    """Read the columns in ``schema``, which must all exist, or every column if it is omitted.

    Set ``spread`` before expensive per-row work such as tokenization. It repartitions a table that
    has too few row groups to keep half the cores busy. Larger tables are never shuffled by this
    option.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if schema:
        _validate_columns(df, path)
    n_partitions = _choose_partition_count(spark, path) if spread else None
    return df.repartition(n_partitions) if n_partitions else df


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet folders. If there are none, Spark prunes the scan from the plan."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if paths else df.limit(0)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's existing and new files, reading about ``batch_bytes`` per micro-batch."""
    path = table_path(data_dir, name)
    # The stream reader requires a folder or a glob, so match a single file with a glob.
    source = (
        table_path(data_dir, f"{{{name}}}") if Location(spark, path).is_file() else path
    )
    stream = file_stream(spark, batch_bytes).schema(SCHEMAS[name]).parquet(source)
    _validate_columns(stream, path)
    return stream


def file_stream(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, includes files over a week old."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _validate_columns(df: DataFrame, path: str) -> None:
    """Raise if the files lack a declared column, which Spark would silently read as nulls."""
    file_cols = Location(df.sparkSession, path).parquet_columns() or df.columns
    file_cols = {name.lower() for name in file_cols}
    missing_cols = [name for name in df.columns if name.lower() not in file_cols]
    if missing_cols:
        # These may be partition columns, and partition discovery requires a file listing.
        missing_cols = sorted(
            set(missing_cols) - set(df.sparkSession.read.parquet(path).columns)
        )
    if missing_cols:
        raise ValueError(f"{path} has no column {', '.join(missing_cols)}")


def _choose_partition_count(spark: SparkSession, path: str) -> int | None:
    n_cores = spark.sparkContext.defaultParallelism
    n_row_groups = total_bytes = 0
    for size in Location(spark, path).file_sizes():
        n_row_groups += math.ceil(size / _ROW_GROUP_BYTES)
        total_bytes += size
        if 2 * n_row_groups > n_cores:
            return None
    n_partitions = min(n_cores, total_bytes // _MIN_TASK_BYTES)
    return n_partitions if n_partitions > n_row_groups else None
