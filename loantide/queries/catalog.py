"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from loantide.queries import (
    alerting,
    history,
    ingest,
    learning,
    models,
    monitoring,
    quality,
    replication,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    replication,
    models,
    quality,
    history,
    monitoring,
    alerting,
    streams,
    learning,
)

_DEPENDENCY_PATTERN = re.compile(r"\{([a-z_]+)\}")


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_sources() -> dict[str, str]:
    """Return each ``.sql`` file's text, keyed by name. ``{other}`` placeholders reference other files as subqueries."""
    files = (
        file for module in QUERY_MODULES for file in resources.files(module).iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }


def get_expected_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which reads from views named after the input tables."""
    return _DEPENDENCY_PATTERN.sub(
        lambda match: f"(\n{get_expected_sql(match[1])})", sql_sources()[name]
    )
