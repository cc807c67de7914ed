"""Approximate profiling that shuffles compact sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.operators.describe import stack_finite_values, add_empty_column_stats
from lading.operators.frames import union_all
from lading.operators.profiling import (
    column_name,
    group_columns_by_type,
    nan_to_null,
    stack_values,
)

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2**14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
_HLL_REGISTER_BITS = 14


def describe_approx(df: DataFrame, accuracy: int = 2500) -> DataFrame:
    """Return count, min, max and percentiles (rank error <= ``1/accuracy``) per numeric column."""
    names, values = stack_finite_values(df)
    stats = values.groupBy("column_no").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.percentile_approx("value", list(PERCENTILES.values()), accuracy).alias(
            "found"
        ),
        F.max("value").alias("max_value"),
    )
    percentiles = [F.col("found")[i].alias(name) for i, name in enumerate(PERCENTILES)]
    summary = stats.select(
        column_name(names), "value_count", "min_value", *percentiles, "max_value"
    )
    return add_empty_column_stats(summary, names, "value_count")


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""

    def estimate_for_columns(names: list[str]) -> DataFrame:
        values = stack_values(df, [nan_to_null(df.schema[name]) for name in names])
        estimate = F.hll_sketch_estimate(_distinct_sketch("value"))
        return (
            values.filter(F.isnotnull("value"))
            .groupBy("column_no")
            .agg(
                column_name(names),
                F.count("*").alias("filled_count"),
                F.least(estimate, F.count("*")).alias("distinct_estimate"),
            )
        )

    estimates = union_all(map(estimate_for_columns, group_columns_by_type(df)))
    return add_empty_column_stats(
        estimates, df.columns, "filled_count", "distinct_estimate"
    )


def estimate_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Return non-null and approximate distinct counts over a cube of ``dimensions``.

    A null dimension marks a total. Sketches are built once at the finest grain, then merged.
    """
    base_sketches = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("row_count"), _distinct_sketch(value_col).alias("sketch")
        )
    )
    return base_sketches.cube(*dimensions).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find every non-null value that occurs in at least a ``min_support`` fraction of rows.

    Values below half of ``min_support`` are never returned. A frequent-items sketch with m
    counters has an error below 4/m of the row count. It is sized to keep the error within an
    eighth of ``min_support``, and results are filtered at three quarters of ``min_support``.
    """
    num_counters = math.ceil(32 / min_support)
    top_k = math.ceil(2 / min_support)
    values = stack_values(df, [F.col(name).cast("string") for name in columns])
    top_values = values.groupBy("column_no").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k(value, {top_k}, {num_counters})").alias("top"),
    )
    return (
        top_values.select("column_no", "rows", F.inline("top"))
        .filter(
            F.isnotnull("item") & (F.col("count") >= F.col("rows") * min_support * 0.75)
        )
        .select(
            column_name(columns),
            F.col("item").alias("value_text"),
            F.col("count").alias("count_estimate"),
        )
    )


def _distinct_sketch(value_col: str) -> Column:
    # Hash first to support every data type and to count empty strings, which the sketch skips.
    return F.hll_sketch_agg(F.xxhash64(value_col), _HLL_REGISTER_BITS)
