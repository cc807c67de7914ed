"""Comparing a query's result with that of its SQL statement."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view for each table in ``folder``."""
    database = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return database


def assert_matches_sql(result: DataFrame, sql: str, folder: Path | str) -> None:
    """Same columns, types and rows, in any order. Doubles may differ by rounding only."""
    with connect(folder) as database:
        expected = database.sql(sql)
        assert [(name, SQL_TYPES[kind]) for name, kind in result.dtypes] == [
            (name, str(kind)) for name, kind in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    for row, wanted in zip(
        sorted(found, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, row, wanted)
        ), f"found {tuple(row)}, expected {tuple(wanted)}"
    assert len(found) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact, [value is None for value in row], doubles


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
