"""Predefined queries over a folder containing the standard tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Intermediate output is written to
the query's own scratch folder. The ``*_sql`` modules compute the same results in DuckDB SQL, as
an independent reference implementation for tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tonemill.errors import UsageError

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "jobs loading bundles text features labels models experiments predictions quality streams"
).split()


def get_catalogue() -> dict[str, Query]:
    """Return all queries, keyed by qualified name such as ``quality.roc_auc``."""
    queries = {}
    for module in MODULES:
        module_path = f"{__name__}.{module}"
        for name, function in inspect.getmembers(
            import_module(module_path), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]
            if (
                has_query_signature
                and function.__module__ == module_path
                and not name.startswith("_")
            ):
                queries[f"{module}.{name}"] = function
    return queries


def get_query(name: str) -> Query:
    """Return the named query, or raise ``UsageError`` listing the available names."""
    queries = get_catalogue()
    if name not in queries:
        raise UsageError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    return queries[name]
