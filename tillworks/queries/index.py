"""Look up and run predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.queries import (
    customers,
    loading,
    mining,
    models,
    products,
    rule_files,
    sales,
    steps,
    streams,
)

_MODULES = (
    loading,
    customers,
    sales,
    mining,
    rule_files,
    products,
    models,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise KeyError(
            f"There is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)
