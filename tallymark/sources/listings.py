"""Count listings: folders of text files with one ``word: n`` line per word."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.functions.listing import entry_count, entry_word, format_entry
from tallymark.sources.filesystem import Location, ManagedFolder

# Append mode is unsupported because it would create duplicate entries for a word.
WRITE_MODES = ("errorifexists", "overwrite")

_BOM = "\ufeff"
# The low bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1

_log = logging.getLogger(__name__)


def validate_output(spark: SparkSession, path: str, mode: str) -> None:
    """Fail fast on an unknown write mode or existing output that must not be overwritten."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}"
        )
    if mode == "errorifexists" and Location(spark, path).exists():
        raise FileExistsError(
            f"{path} exists already; use write mode 'overwrite' to replace it"
        )


@contextmanager
def new_output(spark: SparkSession, path: str, mode: str) -> Iterator[str]:
    """Yield a staging folder and move it to ``path`` if the block succeeds.

    On failure, ``path`` is unchanged. On success, any previous output is moved to a hidden sibling
    folder, which the owner is responsible for cleaning up.
    """
    validate_output(spark, path, mode)
    target = Location(spark, path)
    staging = ManagedFolder(target.sibling(""), prefix=".draft-")
    try:
        yield staging.uri
        if mode == "overwrite" and target.exists():
            backup = target.sibling(f".replaced-{uuid.uuid4().hex}")
            target.move_to(backup)
            _log.info("The earlier content of %s is now at %s", path, backup.uri)
        staging.move_to(target)
    finally:
        staging.remove()


def write_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(word, n)`` rows as a listing via ``new_output``, with one file per task.

    Nothing is quoted or escaped, so a word that is null or contains CR or LF fails the write.
    Readers treat a leading U+FEFF as a BOM, so a real BOM is prepended to any file whose first
    word starts with that character.
    """
    lines = counts.select(
        format_entry("word", "n").alias("line"),
        (F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0).alias(
            "first"
        ),
    )
    bom = F.when(F.col("first") & F.col("line").startswith(_BOM), _BOM).otherwise("")
    with new_output(counts.sparkSession, path, mode) as staging_path:
        lines.select(F.concat(bom, "line")).write.option("maxRecordsPerFile", 0).text(
            staging_path
        )


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_counts`` as one ``line`` per row. Large files are split."""
    return spark.read.text(path).toDF("line")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``write_counts`` output into ``(word, n)`` rows. Both are null for malformed lines."""
    lines = read_listing(spark, path)
    return lines.select(
        entry_word("line").alias("word"), entry_count("line").alias("n")
    )
