"""Data profiling queries used to choose cleaning rules for the raw export."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.operators import describe as summaries
from lading.operators import profiling, sketches
from lading.operators.crosstab import crosstab
from lading.operators.dependencies import propose_entities
from lading.plans.cleaning import add_lead_time_deviation, clean_lines
from lading.queries.inputs import order_lines, read_source_columns
from lading.queries.shared_sql import (
    parse_timestamp_sql,
    with_line_ctes,
    union_all_sql,
    null_if_nan_sql,
)
from lading.schema import (
    LANDED_AT,
    PII_COLUMNS,
    REAL,
    ROW_SEQ,
    SOURCE_FILE,
    SOURCE_TYPES,
    TEXT,
    WHOLE,
)
from lading.settings import DEFAULT_RULES

_KINDS = {WHOLE: "discrete", REAL: "continuous", TEXT: "categorical"}
_NUMERIC = [name for name, dtype in SOURCE_TYPES.items() if dtype != TEXT]
_UNCOUNTED = (*DEFAULT_RULES.date_columns, *PII_COLUMNS)


def _nan_to_null_sql(name: str) -> str:
    return null_if_nan_sql(name) if SOURCE_TYPES[name] == REAL else name


def raw_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: kind, missing rate, distinct count and whether it is constant."""
    return profiling.profile_columns(read_source_columns(spark, folder))


_COLUMN_COUNTS = union_all_sql(
    f"""SELECT '{name}' AS column_name, '{_KINDS[dtype]}' AS kind,
        '{dtype.simpleString()}' AS data_type, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS filled_count,
        count(v) AS distinct_count, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {_nan_to_null_sql(name)} AS v, count(*) AS n FROM order_lines GROUP BY v)"""
    for name, dtype in SOURCE_TYPES.items()
)
RAW_PROFILE_REPORT_SQL = f"""
SELECT column_name, kind, row_count, filled_count,
    100 * (row_count - filled_count) / nullif(row_count, 0) AS missing_pct,
    row_number() OVER (ORDER BY filled_count, column_name) AS missing_rank,
    distinct_count, top_count, distinct_count <= 1 AS is_constant
FROM ({_COLUMN_COUNTS})"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return a quick profile of each source column: data type and non-missing count."""
    return profiling.count_non_missing(read_source_columns(spark, folder))


COLUMN_PROFILE_SQL = f"""
SELECT column_name, data_type, row_count, filled_count FROM ({_COLUMN_COUNTS})"""


def null_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank source columns by percentage of missing values, highest first."""
    ranked = profiling.rank_missing(column_profile(spark, folder))
    return ranked.select("column_name", "missing_pct", "missing_rank")


NULL_PERCENTAGE_SQL = f"""
SELECT column_name, missing_pct, missing_rank FROM ({RAW_PROFILE_REPORT_SQL})"""


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find source columns with at most one distinct value."""
    return profiling.find_constant_columns(read_source_columns(spark, folder))


CONSTANT_COLUMNS_SQL = f"""
SELECT column_name, filled_count, distinct_count
FROM ({_COLUMN_COUNTS}) WHERE distinct_count <= 1"""


def value_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for all source columns except dates and PII."""
    return profiling.count_values(read_source_columns(spark, folder).drop(*_UNCOUNTED))


VALUE_COUNTS_BY_TYPE_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name, '{_KINDS[dtype]}' AS kind,
        {name if dtype == WHOLE else "NULL::BIGINT"} AS int_value,
        {name if dtype == REAL else "NULL::DOUBLE"} AS double_value,
        {name if dtype == TEXT else "NULL::VARCHAR"} AS text_value, count(*) AS line_count
    FROM order_lines WHERE {_nan_to_null_sql(name)} IS NOT NULL GROUP BY {name}"""
    for name, dtype in SOURCE_TYPES.items()
    if name not in _UNCOUNTED
)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count values in the status, shipping mode and payment type columns, most frequent first."""
    categorical_columns = [
        "delivery_status",
        "order_status",
        "shipping_mode",
        "payment_type",
    ]
    counts = profiling.count_values(
        order_lines(spark, folder).select(*categorical_columns)
    )
    return counts.select("column_name", "text_value", "line_count").orderBy(
        "column_name", F.desc("line_count"), "text_value"
    )


VALUE_COUNTS_SQL = """
SELECT column_name, text_value, count(*) AS line_count
FROM (UNPIVOT order_lines ON delivery_status, order_status, shipping_mode, payment_type
    INTO NAME column_name VALUE text_value)
GROUP BY ALL"""


def _describe_sql(lines: str, columns: list[str]) -> str:
    return union_all_sql(
        f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
            stddev_samp(gap) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
            quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
        FROM (
            SELECT {name}::DOUBLE AS v, v - min(v) OVER () AS gap FROM {lines} WHERE isfinite(v))"""
        for name in columns
    )


def describe_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric source column."""
    return summaries.describe_numeric_columns(read_source_columns(spark, folder))


DESCRIBE_NUMBERS_SQL = _describe_sql("order_lines", _NUMERIC)


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Describe numeric columns after cleaning, which drops columns and adds lead-time deviation."""
    return summaries.describe_numeric_columns(
        clean_lines(read_source_columns(spark, folder), {})
    )


_KEPT_NUMERIC = [name for name in _NUMERIC if name not in DEFAULT_RULES.drop_columns]
DESCRIBE_SQL = with_line_ctes(
    _describe_sql("cleaned", [*_KEPT_NUMERIC, "lead_time_deviation"])
)


def describe_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report parse failures, range, quartiles and mean for both date columns."""
    lines = order_lines(spark, folder)
    rules = DEFAULT_RULES
    return summaries.describe_dates(lines, rules.date_columns, rules.date_formats)


def _epoch_to_timestamp_sql(seconds: str) -> str:
    return f"make_timestamp(floor({seconds})::BIGINT * 1000000)"


DESCRIBE_DATES_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count({name}) - count(t) AS unreadable_count, count(t) AS value_count, min(t) AS earliest,
        {_epoch_to_timestamp_sql("quantile_cont(epoch(t), 0.25)")} AS p25,
        {_epoch_to_timestamp_sql("quantile_cont(epoch(t), 0.5)")} AS p50,
        {_epoch_to_timestamp_sql("quantile_cont(epoch(t), 0.75)")} AS p75,
        max(t) AS latest, {_epoch_to_timestamp_sql("avg(epoch(t)::BIGINT)")} AS mean_date
    FROM (SELECT {name}, {parse_timestamp_sql(name)} AS t FROM order_lines)"""
    for name in ("order_date", "shipping_date")
)


def _crosstab(spark: SparkSession, folder: str, row: str, column: str) -> DataFrame:
    return crosstab(add_lead_time_deviation(order_lines(spark, folder)), row, column)


def _crosstab_sql(row: str, column: str) -> str:
    return f"""
    WITH cells AS (
        SELECT {row}, {column}, count(*) AS n
        FROM (SELECT *, days_real - days_scheduled AS lead_time_deviation FROM order_lines)
        WHERE {row} IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT DISTINCT {row}, unnest((SELECT list(DISTINCT {column}) FROM cells)) AS {column}
        FROM cells)
    SELECT {row}, {column}, coalesce(n, 0) AS line_count FROM grid NATURAL LEFT JOIN cells"""


def crosstab_status_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines by delivery status and lead-time deviation."""
    return _crosstab(spark, folder, "delivery_status", "lead_time_deviation")


CROSSTAB_STATUS_DEVIATION_SQL = _crosstab_sql("delivery_status", "lead_time_deviation")


def crosstab_risk_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines by late-delivery flag and lead-time deviation."""
    return _crosstab(spark, folder, "late_delivery_risk", "lead_time_deviation")


CROSSTAB_RISK_DEVIATION_SQL = _crosstab_sql("late_delivery_risk", "lead_time_deviation")


def crosstab_risk_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines by late-delivery flag and delivery status."""
    return _crosstab(spark, folder, "late_delivery_risk", "delivery_status")


CROSSTAB_RISK_STATUS_SQL = _crosstab_sql("late_delivery_risk", "delivery_status")


def duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of source columns that differ in at most 1% of the lines."""
    return profiling.find_duplicate_columns(read_source_columns(spark, folder))


_DIFFERENCES = ", ".join(
    f"""{{column_a: '{a}', column_b: '{b}',
        differing_lines: sum(({a} IS DISTINCT FROM {b})::INT)::BIGINT}}"""
    for a, b in combinations(sorted(SOURCE_TYPES), 2)
    if SOURCE_TYPES[a] == SOURCE_TYPES[b]
)
DUPLICATE_COLUMNS_SQL = f"""
SELECT column_a, column_b, differing_lines, differing_lines = 0 AS is_duplicate
FROM (SELECT count(*) AS n, unnest([{_DIFFERENCES}], recursive := true) FROM order_lines)
WHERE differing_lines * 100 <= n"""


def null_drift_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Find source files where a column's missing rate is well above its overall rate."""
    lines = order_lines(spark, folder).drop(ROW_SEQ, LANDED_AT)
    return profiling.find_missing_drift(lines, SOURCE_FILE).withColumnsRenamed(
        {
            "batch_rows": "file_lines",
            "missing_rows": "missing_lines",
            "batch_share": "file_share",
        }
    )


NULL_DRIFT_BY_FILE_SQL = union_all_sql(
    f"""SELECT source_file, '{name}' AS column_name, count(*) AS file_lines,
        count(*) - count({_nan_to_null_sql(name)}) AS missing_lines,
        missing_lines / file_lines AS file_share,
        sum(missing_lines) OVER () / sum(file_lines) OVER () AS overall_share
    FROM order_lines GROUP BY source_file QUALIFY round(file_share - overall_share, 12) > 0.25"""
    for name in SOURCE_TYPES
)


def describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of numeric source columns within 0.04% rank error."""
    return sketches.describe_approx(read_source_columns(spark, folder))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source column's cardinality to distinguish keys from categorical columns."""
    return sketches.estimate_distinct(read_source_columns(spark, folder))


def frequent_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers, products, orders and locations that appear in about 1% or more of lines."""
    id_columns = ["customer_id", "product_card_id", "order_id"]
    location_columns = ["order_country", "order_city", "customer_zipcode"]
    return sketches.find_frequent_values(
        order_lines(spark, folder), [*id_columns, *location_columns]
    )


def entity_split_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Propose facts, dimensions and keys from the export's functional dependencies."""
    lines = order_lines(spark, folder).drop(SOURCE_FILE, LANDED_AT)
    int_columns = [
        name for name, dtype in lines.dtypes if dtype == "bigint" and name != ROW_SEQ
    ]
    return propose_entities(lines, [*int_columns, "order_city"], ROW_SEQ)
