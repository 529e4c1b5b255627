"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that run a full job write its output to a new directory under ``spark.checkpoint.dir``. To set the output
directory, call the job in :mod:`rentmark.plans` or :mod:`rentmark.streaming` directly.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by query name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__) if not module.ispkg
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
