"""Cleaning queries: the full pipeline, its change log, and each rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lading.operators import cleaning as steps
from lading.operators.conform import conform_to_schema
from lading.plans import cleaning, places
from lading.queries.inputs import order_lines, place_names
from lading.queries.shared_sql import (
    PII_COLUMNS_SQL,
    PLACE_COLUMNS_SQL,
    REDUNDANT_COLUMNS_SQL,
    IS_REJECTED_SQL,
    cleaned,
    connected_components_sql,
    parse_timestamp_sql,
    with_line_ctes,
    union_all_sql,
    strip_whitespace_sql,
    translate_place_sql,
)
from lading.schema import (
    DIM_GEOGRAPHY,
    LANDED_AT,
    PII_COLUMNS,
    ROW_SEQ,
    SOURCE_FILE,
    TABLE_COLUMNS,
    warehouse_schema,
)
from lading.settings import DEFAULT_RULES
from lading.sources.tables import read_table

_ZIP_COLUMNS = ("customer_zipcode", "order_zipcode")
_LABEL_COLUMNS = [
    name
    for name in DEFAULT_RULES.text_columns
    if name not in (*_ZIP_COLUMNS, *DEFAULT_RULES.drop_columns)
]
_ORDER_ZIP = "try_cast(trunc(order_zipcode) AS BIGINT)::VARCHAR AS order_zipcode"


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all cleaning rules to the order lines."""
    lines_df = order_lines(spark, folder).drop(SOURCE_FILE, LANDED_AT)
    return cleaning.clean_lines(lines_df, place_names(spark, folder))


CLEAN_ORDERS_SQL = (
    f"SELECT * EXCLUDE (source_file, landed_at) FROM ({cleaned('order_lines')})"
)


def cleaning_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List each value changed by cleaning, with its replacement and the affected row count."""
    return cleaning.build_change_log(
        order_lines(spark, folder), place_names(spark, folder)
    )


CLEANING_CHANGE_LOG_SQL = with_line_ctes(
    union_all_sql(
        f"""SELECT '{name}' AS column_name, raw.{name} AS old_value, cleaned.{name} AS new_value,
            count(*) AS line_count, min(row_seq) AS first_row_seq
        FROM order_lines raw JOIN cleaned USING (row_seq)
        WHERE raw.{name} IS DISTINCT FROM cleaned.{name} GROUP BY ALL"""
        for name in (*_LABEL_COLUMNS, "customer_zipcode")
    )
)


def place_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank region and country names by frequency before and after cleaning."""
    return cleaning.rank_place_labels(
        order_lines(spark, folder), place_names(spark, folder)
    )


_PLACE_LABELS = union_all_sql(
    f"SELECT '{name}' AS column_name, '{stage}' AS stage, {name} AS label FROM {relation}"
    for name in ("order_region", "order_country")
    for stage, relation in (("raw", "order_lines"), ("cleaned", "cleaned"))
)
PLACE_VALUE_COUNTS_SQL = with_line_ctes(f"""
SELECT column_name, stage, label, count(*) AS line_count, row_number() OVER (
    PARTITION BY column_name, stage ORDER BY count(*) DESC, label) AS frequency_rank
FROM ({_PLACE_LABELS}) WHERE label IS NOT NULL GROUP BY column_name, stage, label""")


def untranslated_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Find country names missing from the translation lookup and suggest the closest match."""
    place_names_df = read_table(spark, folder, "place_names")
    return places.find_untranslated_countries(
        order_lines(spark, folder), place_names_df
    )


def _edit_distance_sql(left: str, right: str) -> str:
    """Build SQL for the Levenshtein distance between two trimmed, lowercased strings.

    DuckDB counts edits in bytes, so each distinct character is first mapped to a single byte.
    """
    a = f"lower(trim({left}, ' '))"
    b = f"lower(trim({right}, ' '))"
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_chars = (
        "array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '')"
    )
    return f"levenshtein({', '.join(f'translate({s}, {alphabet}, {ascii_chars})' for s in (a, b))})"


UNTRANSLATED_COUNTRIES_SQL = f"""
WITH countries AS (SELECT * FROM place_names WHERE kind = 'country'),
missed AS (
    SELECT column_name, raw_name, count(*) AS line_count
    FROM (UNPIVOT order_lines ON order_country, customer_country
        INTO NAME column_name VALUE raw_name)
    WHERE raw_name NOT IN (SELECT unnest([source_name, english_name]) FROM countries)
    GROUP BY ALL)
SELECT missed.*, english_name AS suggestion,
    {_edit_distance_sql("raw_name", "source_name")} AS distance
FROM missed LEFT JOIN countries ON {_edit_distance_sql("raw_name", "source_name")} <= 2
QUALIFY row_number() OVER (PARTITION BY column_name, raw_name ORDER BY distance, source_name) = 1"""


def place_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster city spelling variants, using the most frequent as the canonical name."""
    return places.group_city_spellings(
        order_lines(spark, folder), place_names(spark, folder)
    )


PLACE_SPELLING_GROUPS_SQL = f"""
WITH cities AS (
    SELECT *, row_number() OVER (ORDER BY country, order_state, order_city) AS node
    FROM (
        SELECT country, order_state, order_city, count(*) AS line_count
        FROM (SELECT *, {translate_place_sql("order_country", "country")} AS country FROM order_lines)
        WHERE country || order_state || order_city IS NOT NULL GROUP BY ALL)),
links AS (
    SELECT x.node AS a, y.node AS b FROM cities x JOIN cities y USING (country, order_state)
    WHERE {_edit_distance_sql("x.order_city", "y.order_city")} <= 1)
SELECT country AS order_country, order_state, order_city, line_count,
    first_value(order_city) OVER (
        PARTITION BY group_id ORDER BY line_count DESC, order_city) AS canonical_city,
    count(*) OVER (PARTITION BY group_id) AS group_size
FROM cities JOIN ({connected_components_sql("links")}) USING (node)"""


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform raw lines to the geography dimension's schema, with zip codes as strings."""
    lines_df = order_lines(spark, folder)
    target_schema = warehouse_schema(
        [*TABLE_COLUMNS[DIM_GEOGRAPHY], "customer_zipcode"]
    )
    return conform_to_schema(
        lines_df, StructType([lines_df.schema[ROW_SEQ], *target_schema])
    )


CONFORM_SCHEMA_SQL = f"""
SELECT row_seq, NULL::BIGINT AS geography_key, {PLACE_COLUMNS_SQL}, {_ORDER_ZIP}, customer_zipcode
FROM order_lines"""


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order and shipping dates as timestamps. Unparseable values become null."""
    raw_dates_df = order_lines(spark, folder).select(
        ROW_SEQ, *DEFAULT_RULES.date_columns
    )
    return steps.parse_dates(
        raw_dates_df, DEFAULT_RULES.date_columns, DEFAULT_RULES.date_formats
    )


PARSE_DATES_SQL = f"""
SELECT row_seq, {parse_timestamp_sql("order_date")} AS order_date, {parse_timestamp_sql("shipping_date")} AS shipping_date
FROM order_lines"""


def cast_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the label columns and the numeric late flag to strings, preserving nulls."""
    columns = [*_LABEL_COLUMNS, "late_delivery_risk"]
    return steps.cast_to_text(
        order_lines(spark, folder).select(ROW_SEQ, *columns), columns
    )


CAST_STRINGS_SQL = f"""
SELECT row_seq, {", ".join(_LABEL_COLUMNS)}, late_delivery_risk::VARCHAR AS late_delivery_risk
FROM order_lines"""


def drop_redundant(spark: SparkSession, folder: str) -> DataFrame:
    """Drop unused, constant, duplicate and PII columns from the raw lines."""
    return drop_pii(spark, folder).drop(*DEFAULT_RULES.drop_columns)


DROP_REDUNDANT_SQL = (
    f"SELECT * EXCLUDE ({PII_COLUMNS_SQL}, {REDUNDANT_COLUMNS_SQL}) FROM order_lines"
)


def drop_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Drop email, password and street from the raw lines. Names and coordinates are retained."""
    return order_lines(spark, folder).drop(*PII_COLUMNS)


DROP_PII_SQL = f"SELECT * EXCLUDE ({PII_COLUMNS_SQL}) FROM order_lines"


def zip_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Cast both zip code columns to strings, preserving leading zeros and adding no '.0' suffix."""
    zip_codes_df = order_lines(spark, folder).select(ROW_SEQ, *_ZIP_COLUMNS)
    return steps.cast_to_text(zip_codes_df, _ZIP_COLUMNS)


ZIP_TO_STRING_SQL = f"SELECT row_seq, customer_zipcode, {_ORDER_ZIP} FROM order_lines"


def repair_misplaced_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's address, with known zip codes moved out of the state column."""
    addresses_df = order_lines(spark, folder).select(ROW_SEQ, *cleaning.ADDRESS_COLUMNS)
    return cleaning.repair_misplaced_zips(addresses_df)


REPAIR_MISPLACED_ZIP_SQL = with_line_ctes(
    "SELECT row_seq, customer_city, customer_state, customer_zipcode FROM cleaned"
)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null customer last names with 'Unknown'."""
    last_names_df = order_lines(spark, folder).select(
        ROW_SEQ, *DEFAULT_RULES.fill_columns
    )
    return steps.fill_missing(last_names_df, DEFAULT_RULES.fill_columns)


FILL_MISSING_SQL = """
SELECT row_seq, coalesce(customer_lname, 'Unknown') AS customer_lname FROM order_lines"""


def lead_time_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual minus scheduled shipping days for each line."""
    lead_times_df = order_lines(spark, folder).select(
        ROW_SEQ, "days_real", "days_scheduled"
    )
    return cleaning.add_lead_time_deviation(lead_times_df)


LEAD_TIME_DEVIATION_SQL = """
SELECT row_seq, days_real, days_scheduled, days_real - days_scheduled AS lead_time_deviation
FROM order_lines"""


def _read_standardised_places(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    lines_df = order_lines(spark, folder).select(ROW_SEQ, *columns)
    return cleaning.standardise_places(lines_df, place_names(spark, folder))


def normalize_region(spark: SparkSession, folder: str) -> DataFrame:
    """Trim whitespace from each line's region and map it to its standard name."""
    return _read_standardised_places(spark, folder, "order_region")


NORMALIZE_REGION_SQL = f"""
SELECT row_seq, {translate_place_sql(strip_whitespace_sql("order_region"), "region")} AS order_region FROM order_lines"""


def translate_country(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each line's destination and customer country to English."""
    return _read_standardised_places(spark, folder, "order_country", "customer_country")


TRANSLATE_COUNTRY_SQL = with_line_ctes(
    "SELECT row_seq, order_country, customer_country FROM cleaned"
)


def translate_city(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each line's destination city to English."""
    return _read_standardised_places(spark, folder, "order_city")


TRANSLATE_CITY_SQL = with_line_ctes("SELECT row_seq, order_city FROM cleaned")


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label each line with its destination table: clean or quarantine."""
    df = order_lines(spark, folder)
    return df.select(
        ROW_SEQ, SOURCE_FILE, cleaning.destination_table(df).alias("destination")
    )


QUARANTINE_SPLIT_SQL = f"""
SELECT row_seq, source_file, if({IS_REJECTED_SQL}, 'quarantine', 'clean') AS destination
FROM order_lines"""
