"""Discover predefined queries and their reference SQL definitions.

A predefined query is a public function in a package's ``queries`` module that takes a Spark session and an extract
directory. Queries with an exactly specified result have a ``sql/<query>.sql`` file in the same package. That file is a
DuckDB reference implementation, not optimized for scale, that the tests compare the Spark output against.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "customers",
    "governance",
    "models",
    "plans",
    "quality",
    "risk",
    "screening",
    "sources",
    "streaming",
    "synthetic",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"bankflow.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none (approximate, model-based or random results)."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
