"""Read the input tables for the training-data queries from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.sources.tables import read_parquet, table_path

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its file schema, repartitioning a small ``documents`` table across tasks.

    Spark holds several off-heap copies of each batch it passes to Python, so this also sets the
    session's Arrow batch limit to 8 MB, unless a limit is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")
    return read_parquet(spark, table_path(data_dir, name), spread=name == "documents")
