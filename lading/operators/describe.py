"""Exact summary statistics.

Spark's exact ``percentile`` collects all of a column's distinct values in one task. This module
instead counts, range-partitions and sorts them, then derives quartiles from the cumulative count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lading.functions.columns import quoted
from lading.functions.dates import from_epoch_seconds, parse_timestamp, to_epoch_seconds
from lading.functions.numbers import is_finite
from lading.operators.frames import labels
from lading.operators.ordered import add_window_columns, sort_into_partitions
from lading.operators.profiling import column_name, stack_values
from lading.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def stack_finite_values(df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the numeric column names and their finite values, unpivoted by ``column_no``."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    values = stack_values(df, [F.expr(f"double({quoted(name)})") for name in columns])
    return columns, values.filter(is_finite("value"))


def add_empty_column_stats(
    summary: DataFrame, columns: Sequence[str], *count_cols: str
) -> DataFrame:
    """Add a summary row for each column with no values, setting ``count_cols`` to 0."""
    all_columns = labels(summary.sparkSession, column_name=columns)
    stats = F.broadcast(summary.drop("column_no"))  # At most one row per column.
    return all_columns.join(stats, "column_name", "left").fillna(0, list(count_cols))


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per numeric column."""
    columns, values = stack_finite_values(df)
    stat_cols = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    summary = _summarise_histogram(values.groupBy("column_no", "value").count())
    return add_empty_column_stats(
        summary.select(column_name(columns), *stat_cols), columns, "value_count"
    )


def describe_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Count null, invalid and valid date strings, and compute the range, quartiles and mean.

    Each distinct string is parsed once. Quartiles and the mean are rounded down to whole seconds.
    """
    grouped = stack_values(df, [F.col(name) for name in columns]).groupBy(
        "column_no", "value"
    )
    epoch_seconds = to_epoch_seconds(parse_timestamp(F.col("value"), formats)).cast(
        "decimal(12,0)"
    )
    counts = checkpoint(
        grouped.count().withColumns(
            {"is_null": F.isnull("value"), "value": epoch_seconds}
        )
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    unparsed_counts = counts.groupBy("column_no").agg(
        count_where(F.col("is_null")).alias("null_count"),
        count_where(~F.col("is_null") & F.isnull("value")).alias("unreadable_count"),
    )
    remainder = F.pmod("total", "value_count")
    epoch_stats = {
        "earliest": F.col("min_value"),
        **{name: F.floor(name) for name in QUARTILES},
        "latest": F.col("max_value"),
        "mean_date": (F.col("total") - remainder) / F.col("value_count"),
    }
    date_stats = _summarise_histogram(counts.dropna(subset="value")).select(
        "column_no",
        "value_count",
        *[from_epoch_seconds(value).alias(name) for name, value in epoch_stats.items()],
    )
    summary = unparsed_counts.join(date_stats, "column_no", "left").select(
        column_name(columns), "*"
    )
    return add_empty_column_stats(
        summary, columns, "null_count", "unreadable_count", "value_count"
    )


def _summarise_histogram(histogram: DataFrame) -> DataFrame:
    """Compute statistics per ``column_no`` from a histogram of ``value`` and ``count``."""
    value = F.col("value")
    count = F.col("count")
    n = F.col("value_count")
    sorted_df = sort_into_partitions(histogram, "column_no", "value")
    totals = sorted_df.groupBy("column_no").agg(
        F.sum(count).alias("value_count"),
        F.sum(value * count).alias("total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    # Clamp to [min, max] so that rounding error cannot shift the mean of a constant column.
    mean = F.least(
        F.greatest(F.col("total").cast("double") / n, "min_value"), "max_value"
    )
    totals = totals.withColumn("mean_value", mean)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("reached") > index, value.cast("double")))

    def compute_quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    sum_of_squares = F.sum(count * (value - F.col("mean_value")) ** 2)
    return (
        add_window_columns(sorted_df, ["column_no"], running_sum={"reached": count})
        .join(F.broadcast(totals), "column_no")  # One row per column.
        .groupBy(*totals.columns)
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std_value"),
            *[
                compute_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
    )
