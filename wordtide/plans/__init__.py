"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job on the tables in that directory.

Queries write only to a fresh working directory and never modify the data directory. Where a result can be
specified exactly, a ``*_SQL`` constant next to the query holds the equivalent DuckDB SQL for the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all modules in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
