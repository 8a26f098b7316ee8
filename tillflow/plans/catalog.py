"""Discover the built-in queries and their reference SQL definitions."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from tillflow import plans

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    modules = (
        info.name for info in walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and not name.startswith("_")
        and _is_query(function)
    }


def sql_definition(query: Query) -> str | None:
    """Return the query as one DuckDB statement over the input tables, or None if it has no SQL."""
    sql_file = files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (files(plans) / "shared_terms.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')}) AS result"
