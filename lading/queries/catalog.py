"""Registry of queries, keyed by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lading.queries import (
    checks,
    cleaning,
    customers,
    delivery,
    landing,
    loads,
    predictions,
    profiles,
    sales,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    landing,
    cleaning,
    star,
    loads,
    streams,
    checks,
    profiles,
    delivery,
    sales,
    customers,
    predictions,
)


def all_queries() -> dict[str, Query]:
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
