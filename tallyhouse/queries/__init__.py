"""Predefined queries that run the library's jobs on a dataset folder, each a function of ``(spark, data_dir)``.

Queries that write use a fresh scratch warehouse, so they are safe to rerun. The ``*_sql`` modules define the
equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
