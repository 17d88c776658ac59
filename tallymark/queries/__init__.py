"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir``. Where a query has a SQL
equivalent, it is defined alongside as ``<NAME>_SQL`` and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "counting",
    "files",
    "listings",
    "vocabulary",
    "terms",
    "relations",
    "sampling",
    "estimates",
    "trials",
    "sketches",
    "streams",
    "topics",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
