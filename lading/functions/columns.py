"""Helpers for quoting column names, combining conditions and building literals."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces aren't parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so the result and its negation cover every row."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in input order."""
    name_arrays = [
        F.when(condition, F.array(F.lit(name)))
        for name, condition in conditions.items()
    ]
    return F.concat(*[F.coalesce(name_array, F.array()) for name_array in name_arrays])


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a constant map. One JSON literal is much faster to plan than two literals per entry."""
    return F.from_json(F.lit(json.dumps(dict(entries))), "map<string,string>")


def string_array(values: Iterable[str]) -> Column:
    """Build a constant array from one JSON literal, as in :func:`string_map`."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def int_array(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<int>")


def long_array(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
