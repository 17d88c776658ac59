"""SparkSession setup for standalone jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # Let identical stages, such as loop iterations, reuse one compiled, JIT-warmed class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder tuned to reduce fixed overhead. Master, memory, etc. are left unset."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
