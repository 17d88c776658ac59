"""Let executors run this package's Python helpers without having the package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so Spark ships its functions with their tasks.

    These functions may depend on each other, the standard library, NumPy and Arrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
