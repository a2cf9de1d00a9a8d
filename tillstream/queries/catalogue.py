"""Registry of built-in queries, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.queries import (
    analysis,
    dashboards,
    ingestion,
    loading,
    monitoring,
    predictions,
    reports,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    loading,
    reports,
    dashboards,
    upkeep,
    monitoring,
    analysis,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def sql_statement(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
