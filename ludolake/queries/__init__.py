"""Predefined queries. Each takes a SparkSession and a folder and returns a DataFrame.

Queries that run a full job write to a new folder under `spark.checkpoint.dir` and read the result back; call the
job in `ludolake.jobs` directly to choose the output path. Reports and analyses accept either a folder of raw
inputs or a loaded lake.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in all query subpackages, keyed by name."""
    subpackages = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }
