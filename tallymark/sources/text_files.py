"""Read plain text files as lines, or unpack them from a table of file contents."""

import logging
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.sources.filesystem import Location
from tallymark.sources.tables import DEFAULT_BATCH_BYTES, file_stream
from tallymark.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Shard unpacked files across subfolders because file systems limit the entries per folder.
_NUM_SUBFOLDERS = 16
_MAX_REPORTED_NAMES = 100

_log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or folder tree as one ``line`` per row, in no guaranteed order.

    LF, CRLF and CR terminate a line. Blank lines are kept, a trailing newline adds no row, one
    leading BOM per file is dropped and invalid UTF-8 is replaced with U+FFFD. As usual in Spark,
    large files are split across tasks, compression is inferred from the file extension, and names
    that start with ``_`` or ``.`` are skipped; ``warn_skipped_paths`` logs them.
    """
    return _decode_lines(spark.read.text(path, recursiveFileLookup=True))


def warn_skipped_paths(spark: SparkSession, path: str) -> None:
    """Log warnings for the hidden files and folders under ``path`` that Spark skips."""
    hidden = (
        entry
        for root in Location(spark, path).matches()
        for entry in root.hidden_entries()
    )
    for entry in islice(hidden, _MAX_REPORTED_NAMES):
        _log.warning("Skipped %s, as its name starts with _ or a dot", entry)
    if next(hidden, None):
        _log.warning("Skipped more such names")


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream lines from files as they arrive in a folder tree; see ``read_lines``."""
    return _decode_lines(
        file_stream(spark, batch_bytes).text(path, recursiveFileLookup=True)
    )


def unpack_files(
    files: DataFrame, folder: str, n_subfolders: int = _NUM_SUBFOLDERS
) -> None:
    """Write each row's ``content``, byte for byte, to a file named after its ``file_id``.

    Spark has no writer for raw bytes, so tasks use the Arrow file system API. Each file is written
    to a hidden temporary path and then renamed, so a stream watching the folder never reads a
    partial file and task retries create no duplicates.
    """
    target = Location(files.sparkSession, folder)
    target.make_folder()
    subfolder = F.pmod(F.xxhash64("file_id"), F.lit(n_subfolders)).alias("subfolder")
    sharded_df = files.select(subfolder, F.col("file_id").cast("bigint"), "content")
    written_df = sharded_df.mapInArrow(
        partial(_write_files, target.uri), "file_id BIGINT"
    )
    written_df.write.format("noop").mode("append").save()


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if folder.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        root = folder.removeprefix("file:")
    else:
        filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    for batch in batches:
        for subfolder in batch["subfolder"].unique():
            filesystem.create_dir(f"{root}/{subfolder}")
        for subfolder, file_id, content in zip(*batch.columns):
            temp_path = f"{root}/{subfolder}/.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_py() or b"")
            filesystem.move(temp_path, f"{root}/{subfolder}/{file_id}.txt")
        yield batch.select(["file_id"])


def _decode_lines(df: DataFrame) -> DataFrame:
    return df.select(F.make_valid_utf8("value").alias("line"))
