"""Word count jobs that read and write text files."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.listing import is_writable
from tallymark.functions.text import validate_token_mode
from tallymark.operators.counting import word_count
from tallymark.plans.workspace import Scratch
from tallymark.sources.filesystem import Location
from tallymark.sources.listings import validate_output, new_output, write_counts
from tallymark.sources.text_files import read_lines, warn_skipped_paths


def count_text_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    token_mode: str = "words",
    write_mode: str = "errorifexists",
) -> None:
    """Count the tokens in a file, glob or directory tree and write them as ``word: n`` lines.

    An unknown mode, missing input or existing output fails the job before any text is read.
    """
    validate_token_mode(token_mode)
    validate_output(spark, output_path, write_mode)
    sources = Location(spark, input_path).matches()
    target = Location(spark, output_path)
    if not sources:
        raise FileNotFoundError(f"no input at {input_path}")
    if any(target.holds(source) or source.holds(target) for source in sources):
        raise ValueError(
            f"input {input_path} and output {output_path} must not overlap"
        )
    warn_skipped_paths(spark, input_path)
    counts = word_count(read_lines(spark, input_path), "line", token_mode)
    write_counts(counts, output_path, write_mode)


def write_counts_with_quarantine(
    counts: DataFrame,
    output_path: str,
    quarantine_path: str,
    write_mode: str = "errorifexists",
) -> None:
    """Write ``(word, n)`` as a listing, quarantining tokens that would break its line format.

    Quarantined tokens are written unchanged, with their counts, as Parquet to ``quarantine_path``.
    """
    spark = counts.sparkSession
    validate_output(spark, output_path, write_mode)
    with new_output(spark, quarantine_path, write_mode) as quarantine, Scratch(
        spark
    ) as scratch:
        counts = scratch.store(counts)
        counts.filter(~is_writable("word")).write.parquet(quarantine)
        write_counts(counts.filter(is_writable("word")), output_path, write_mode)
