"""Entry points for running each of the library's Spark jobs on a directory of input tables.

Each query takes a SparkSession and that directory and returns a DataFrame. Any output is written to
a new directory under ``spark.checkpoint.dir``; to choose the path, call the underlying plan.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    "analysis",
    "collection",
    "storage",
    "quality",
    "migration",
    "cost",
    "operations",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in _TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
