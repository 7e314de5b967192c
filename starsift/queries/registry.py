"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    catalogue,
    estimating,
    loading,
    merging,
    models,
    product_pages,
    rules,
    searching,
    streams,
    tagging,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    rules,
    tagging,
    catalogue,
    timelines,
    product_pages,
    searching,
    merging,
    streams,
    estimating,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL defined in the query's module, if any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
