"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that run a job take an `out_dir` for the table store and read their result back from it.
If `out_dir` is omitted, they use a new directory under `spark.checkpoint.dir`.

`sql/` contains DuckDB reference implementations of most queries, which the tests compare against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

QUERY_MODULES = [
    "ingestion",
    "snapshots",
    "history",
    "market",
    "quality",
    "dashboard",
    "trends",
    "catalogue",
]


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
