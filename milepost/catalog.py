"""Registry of named queries, each of which builds a DataFrame from a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "milepost.jobs",
    "milepost.plans",
    "milepost.streaming",
    "milepost.models",
)
_query_registry: dict[str, Query] = {}


def query(query_fn: Query) -> Query:
    """Register a ``(spark, data_dir)`` function by name to expose it in the CLI."""
    _query_registry[query_fn.__name__] = query_fn
    return query_fn


def named_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))


def get_reference_sql(query_fn: Query) -> str | None:
    """Return the unoptimised DuckDB reference SQL stored next to a query's module.

    Returns None for queries without a SQL file, namely approximate queries and ML models.
    """
    sql_path = Path(inspect.getfile(query_fn)).with_name(f"{query_fn.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
