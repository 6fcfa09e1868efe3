"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never written to. Queries that
load or export data write to a new working directory and return the data read back from it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. The tests validate the
query results against that reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sheets",
    "loads",
    "revisions",
    "variation",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``AREAS`` modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
