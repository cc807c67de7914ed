"""Column profiling for any table. Each profile covers all of a DataFrame's columns in one read.

A value is *missing* if it is null or NaN. Empty strings are not missing.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from lading.functions.columns import int_array, quoted, string_array
from lading.operators.frames import labels, union_all
from lading.workspace import checkpoint

# Output column name and type used to report the values of each column kind.
VALUE_COLUMNS = {
    "discrete": ("int_value", "bigint"),
    "continuous": ("double_value", "double"),
    "categorical": ("text_value", "string"),
}


def column_kind(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "discrete"
    return "continuous" if isinstance(field.dataType, FractionalType) else "categorical"


def group_columns_by_type(df: DataFrame) -> list[list[str]]:
    groups = defaultdict(list)
    for name, data_type in df.dtypes:
        groups[data_type].append(name)
    return list(groups.values())


def nan_to_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    name = quoted(field.name)
    may_be_nan = isinstance(field.dataType, DoubleType | FloatType)
    return F.expr(f"nanvl({name}, null)" if may_be_nan else name)


def stack_values(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Unpivot same-typed ``values`` into rows of ``column_no`` (0-based) and ``value``."""
    return df.select(F.posexplode(F.array(*values)).alias("column_no", "value"))


def column_name(names: Sequence[str]) -> Column:
    """Map ``column_no`` back to its column name. Indexes are cheaper to shuffle than names."""
    return F.get(string_array(names), F.col("column_no")).alias("column_name")


def count_non_missing(df: DataFrame) -> DataFrame:
    """Return each column's data type, total row count and non-missing count."""
    counts = F.array(*[F.count(nan_to_null(field)) for field in df.schema])
    totals = df.agg(F.count("*").alias("row_count"), counts.alias("counts"))
    types = string_array(data_type for _, data_type in df.dtypes)
    per_column = totals.select(
        "row_count", F.posexplode("counts").alias("column_no", "filled")
    )
    return per_column.select(
        column_name(df.columns),
        F.get(types, F.col("column_no")).alias("data_type"),
        "row_count",
        F.col("filled").alias("filled_count"),
    )


def find_constant_columns(df: DataFrame) -> DataFrame:
    """Find columns with at most one distinct non-missing value by comparing min and max."""

    def column_stats(value: Column) -> Column:
        is_constant = F.min(value).eqNullSafe(F.max(value))
        return F.struct(
            F.count(value).alias("filled_count"), is_constant.alias("is_constant")
        )

    totals = df.agg(
        F.array(*[column_stats(nan_to_null(field)) for field in df.schema]).alias("all")
    )
    per_column = totals.select(F.posexplode("all").alias("column_no", "found"))
    return per_column.filter("found.is_constant").select(
        column_name(df.columns),
        "found.filled_count",
        F.least("found.filled_count", F.lit(1)).alias("distinct_count"),
    )


def rank_missing(counts: DataFrame) -> DataFrame:
    """Add ``missing_pct`` and ``missing_rank`` to a DataFrame with one row of counts per column."""
    missing_count = F.col("row_count") - F.col("filled_count")
    rank = F.row_number().over(Window.orderBy("filled_count", "column_name"))
    return counts.withColumns(
        {
            "missing_pct": F.try_divide(missing_count * 100.0, F.col("row_count")),
            "missing_rank": rank.cast("bigint"),
        }
    )


def count_values(df: DataFrame) -> DataFrame:
    """Return the frequency of every non-missing value, in the typed value column for its kind."""
    counts = _count_values_by_kind(df).filter("is_filled")
    return counts.select(
        "column_name", "kind", *dict(VALUE_COLUMNS.values()), "line_count"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind, missing percentage, exact distinct count and mode frequency."""
    non_missing_count = F.when(F.col("is_filled"), F.col("line_count"))
    kinds = [column_kind(field) for field in df.schema]
    all_columns = labels(df.sparkSession, column_name=df.columns, kind=kinds)
    counts = (
        union_all([_count_values_by_kind(df), all_columns])
        .groupBy("column_name", "kind")
        .agg(
            F.zeroifnull(F.sum("line_count")).alias("row_count"),
            F.zeroifnull(F.sum(non_missing_count)).alias("filled_count"),
            F.count(non_missing_count).alias("distinct_count"),
            F.zeroifnull(F.max(non_missing_count)).alias("top_count"),
        )
    )
    return rank_missing(counts).select(
        "column_name",
        "kind",
        "row_count",
        "filled_count",
        "missing_pct",
        "missing_rank",
        "distinct_count",
        "top_count",
        (F.col("distinct_count") <= 1).alias("is_constant"),
    )


def find_missing_drift(
    df: DataFrame, batch_col: str, margin: float = 0.25
) -> DataFrame:
    """Find batches where a column's missing rate exceeds its overall rate by over ``margin``."""
    fields = [field for field in df.schema if field.name != batch_col]
    missing_counts = F.array(
        *[F.count_if(nan_to_null(field).isNull()) for field in fields]
    )
    batch_counts = checkpoint(
        df.groupBy(batch_col).agg(
            F.count("*").alias("batch_rows"), missing_counts.alias("missing")
        )
    ).select(
        batch_col,
        "batch_rows",
        F.posexplode("missing").alias("column_no", "missing_rows"),
    )
    overall_counts = batch_counts.groupBy("column_no").agg(
        F.sum("batch_rows").alias("all_rows"),
        F.sum("missing_rows").alias("all_missing"),
    )

    def decimal_product(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(15,0)") * F.col(right).cast("decimal(15,0)")

    # Cross-multiply as decimals so rounding can't misclassify a rate exactly at the margin.
    excess = decimal_product("missing_rows", "all_rows") - decimal_product(
        "all_missing", "batch_rows"
    )
    threshold = decimal_product("batch_rows", "all_rows") * F.lit(margin).cast(
        "decimal(6,5)"
    )
    return (
        batch_counts.join(
            F.broadcast(overall_counts), "column_no"
        )  # One row per column.
        .filter(excess > threshold)
        .select(
            batch_col,
            column_name([field.name for field in fields]),
            "batch_rows",
            "missing_rows",
            (F.col("missing_rows") / F.col("batch_rows")).alias("batch_share"),
            (F.col("all_missing") / F.col("all_rows")).alias("overall_share"),
        )
    )


def find_duplicate_columns(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find pairs of same-typed columns that differ in at most a ``tolerance`` fraction of rows.

    Null equals null and NaN equals NaN. Each row is reduced to an *equality pattern*: for every
    column, the position of the first column with the same value. There are few distinct patterns,
    so pairwise comparison runs on those instead of on every row.
    """
    comparisons = union_all(
        _compare_columns(df, sorted(names)) for names in group_columns_by_type(df)
    )
    max_mismatches = F.col("lines") * F.lit(tolerance).cast("decimal(10,9)")
    return comparisons.filter(F.col("differing_lines") <= max_mismatches).select(
        "column_a",
        "column_b",
        "differing_lines",
        (F.col("differing_lines") == 0).alias("is_duplicate"),
    )


def fingerprint_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute reconciliation metrics per table and column to detect data loss in a copy.

    The metrics are row, non-missing and distinct counts, plus total characters for string columns.
    Empty strings count as missing here because CSV can't distinguish them from null.
    """
    fields = [(table, field) for table, df in tables.items() for field in df.schema]
    table_names = [table for table, _ in fields]

    def cast_to_string(field: StructField) -> Column:
        # Adding zero turns -0.0 into 0.0.
        value = (
            nan_to_null(field) + 0
            if column_kind(field) == "continuous"
            else nan_to_null(field)
        )
        return value.cast("string")

    stacked = union_all(
        stack_values(df, [cast_to_string(field) for field in df.schema]).select(
            (F.col("column_no") + table_names.index(table)).alias("column_no"),
            F.nullif("value", F.lit("")).alias("value"),
        )
        for table, df in tables.items()
    )
    column_indexes = stacked.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    is_string = F.col("column_no").isin(
        [
            i
            for i, (_, field) in enumerate(fields)
            if isinstance(field.dataType, StringType)
        ]
    )
    row_count = F.col("count")
    char_count = F.col("count") * F.length("value")
    return (
        union_all([stacked.groupBy("column_no", "value").count(), column_indexes])
        .groupBy("column_no")
        .agg(
            F.get(string_array(table_names), "column_no").alias("table_name"),
            column_name([field.name for _, field in fields]),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnotnull("value"), row_count))).alias(
                "filled_count"
            ),
            F.count("value").alias("distinct_count"),
            F.when(is_string, F.zeroifnull(F.sum(char_count))).alias("text_chars"),
        )
        .drop("column_no")
    )


def _compare_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count mismatched and total rows for every pair of the given columns."""
    values = df.selectExpr(f"array({', '.join(map(quoted, names))}) AS v")
    first_match_sql = ", ".join(f"array_position(v, v[{i}])" for i in range(len(names)))
    patterns = values.groupBy(
        F.expr(f"array({first_match_sql})").alias("pattern")
    ).count()

    pairs = list(combinations(range(len(names)), 2))
    pair_array = F.arrays_zip(
        int_array(a for a, _ in pairs), int_array(b for _, b in pairs)
    )
    is_mismatch = ~F.get("pattern", "a").eqNullSafe(F.get("pattern", "b"))
    return (
        patterns.select("pattern", "count", F.inline(pair_array).alias("a", "b"))
        .groupBy("a", "b")
        .agg(
            F.get(string_array(names), "a").alias("column_a"),
            F.get(string_array(names), "b").alias("column_b"),
            F.sum(F.col("count") * is_mismatch.cast("int")).alias("differing_lines"),
            F.sum("count").alias("lines"),
        )
    )


def _count_values_by_kind(df: DataFrame) -> DataFrame:
    """Count rows per column and value, including missing values, using each kind's data type."""
    typed_nulls = {
        name: F.lit(None).cast(data_type) for name, data_type in VALUE_COLUMNS.values()
    }
    counts = []
    for kind, (value_col, data_type) in VALUE_COLUMNS.items():
        fields = [field for field in df.schema if column_kind(field) == kind]
        if not fields:
            continue
        values = stack_values(
            df, [nan_to_null(field).cast(data_type) for field in fields]
        )
        output_exprs = {
            "column_name": column_name([field.name for field in fields]),
            "kind": F.lit(kind),
            "is_filled": F.isnotnull("value"),
            **typed_nulls,
            value_col: F.col("value"),
        }
        value_counts = values.groupBy("column_no", "value").agg(
            F.count("*").alias("line_count")
        )
        counts.append(value_counts.withColumns(output_exprs).drop("column_no", "value"))
    return union_all(counts)
