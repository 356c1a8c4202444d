"""Exposes every job and report as a function, ``query(spark, folder)``, that returns a DataFrame.

``folder`` contains the tables as ``<name>.parquet``, or is the target of earlier runs, and is never modified. If a
job writes to tables, its query runs it in full against a new target in the cluster's shared folder and returns
the output written there.

``sql/<query>.sql`` contains the equivalent DuckDB SQL, for queries that can be expressed in SQL.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's public modules, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.startswith("_")
    ]
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the available SQL definitions, keyed by query name."""
    paths = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
        if path.is_file()
    }
