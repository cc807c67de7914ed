"""Data quality checks on order lines, source files and key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.jobs.review import validate_lines
from lading.operators.keys import ForeignKey, Key, PrimaryKey, audit_keys
from lading.operators.outliers import trim_outliers
from lading.plans import audits, validation
from lading.plans.cleaning import ADDRESS_COLUMNS, QUARANTINE, repair_misplaced_zips
from lading.queries.inputs import (
    create_store,
    order_lines,
    build_untranslated_star,
    build_translated_star,
)
from lading.queries.shared_sql import (
    HAS_NULL_KEY_SQL,
    IS_REJECTED_SQL,
    parse_timestamp_sql,
    with_line_ctes,
    union_all_sql,
)
from lading.schema import NATURAL_KEYS, ROW_SEQ, SOURCE_FILE
from lading.sources.tables import read_table

_REGION = PrimaryKey("region", ["r_regionkey"])
_NATION = PrimaryKey("nation", ["n_nationkey"])
_CUSTOMER = PrimaryKey("customer", ["c_custkey"])
_SUPPLIER = PrimaryKey("supplier", ["s_suppkey"])
_PART = PrimaryKey("part", ["p_partkey"])
_ORDERS = PrimaryKey("orders", ["o_orderkey"])

# Primary and foreign keys of an order warehouse with the TPC-H schema.
TPCH_KEYS = (
    _REGION,
    _NATION,
    _CUSTOMER,
    _SUPPLIER,
    _PART,
    _ORDERS,
    PrimaryKey("lineitem", ["l_orderkey", "l_linenumber"]),
    ForeignKey("nation", ["n_regionkey"], _REGION),
    ForeignKey("customer", ["c_nationkey"], _NATION),
    ForeignKey("supplier", ["s_nationkey"], _NATION),
    ForeignKey("orders", ["o_custkey"], _CUSTOMER),
    ForeignKey("lineitem", ["l_orderkey"], _ORDERS),
    ForeignKey("lineitem", ["l_partkey"], _PART),
    ForeignKey("lineitem", ["l_suppkey"], _SUPPLIER),
)


def validate_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid lines separately and return one row per line and failed rule."""
    store = create_store(spark, "validated")
    validate_lines(store, order_lines(spark, folder))
    return store.read(QUARANTINE).select(
        ROW_SEQ, F.explode("reasons").alias("reason"), SOURCE_FILE
    )


VALIDATE_WITH_REASONS_SQL = union_all_sql(
    f"SELECT row_seq, '{reason}' AS reason, source_file FROM order_lines WHERE {condition}"
    for reason, condition in {
        "zip_in_state": "customer_state SIMILAR TO '[0-9]{5}'",
        "unknown_city": "customer_city = 'Unknown'",
        "missing_location": """customer_city || market || order_region || order_country
            || order_state || order_city IS NULL""",
        "bad_date": f"""order_date IS NOT NULL AND {parse_timestamp_sql("order_date")} IS NULL
            OR shipping_date IS NOT NULL AND {parse_timestamp_sql("shipping_date")} IS NULL""",
        "null_key": HAS_NULL_KEY_SQL,
        "repeated_item": """order_item_id IS NOT NULL
            QUALIFY row_seq > min(row_seq) OVER (PARTITION BY order_item_id)""",
    }.items()
)


def warehouse_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each source file independently against the key constraints and store the results."""
    store = create_store(spark, "gate")
    store.publish({"verdicts": audits.validate_file_keys(order_lines(spark, folder))})
    return store.read("verdicts")


WAREHOUSE_LOAD_GATE_SQL = f"""
WITH lines AS (SELECT *, NOT {IS_REJECTED_SQL} AS ok FROM order_lines),
files AS (
    SELECT source_file, list(DISTINCT customer_id) AS customers,
        list(DISTINCT product_card_id) AS products, list(DISTINCT category_id) AS categories
    FROM lines WHERE ok GROUP BY source_file),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, ok, order_item_id) > 1 AS repeated
    FROM lines LEFT JOIN files USING (source_file))
SELECT source_file, count(*) AS rows_read, count(*) FILTER (NOT ok) AS rows_quarantined,
    count(*) FILTER (ok AND {HAS_NULL_KEY_SQL}) AS null_key_lines,
    count(DISTINCT order_item_id) FILTER (ok AND repeated) AS repeated_items,
    count(*) FILTER (ok AND NOT (list_contains(customers, order_customer_id)
        AND list_contains(products, order_item_cardprod_id)
        AND list_contains(categories, product_category_id))) AS orphan_lines,
    null_key_lines + repeated_items + orphan_lines = 0 AS loadable
FROM judged GROUP BY source_file"""


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and columns at each load stage, from raw input to the seven warehouse tables."""
    return audits.count_rows_by_stage(build_translated_star(spark, folder))


ROW_AUDIT_SQL = with_line_ctes(
    union_all_sql(
        f"""SELECT '{stage}' AS stage, count(*) AS row_count, {column_count}::BIGINT AS column_count
        FROM {relation}"""
        for stage, column_count, relation in (
            ("read", 53, "order_lines"),
            ("cleaned", 44, "cleaned"),
            ("quarantined", 40, f"order_lines WHERE {IS_REJECTED_SQL}"),
            ("accepted", 40, "accepted"),
            ("dim_product_category", 2, "categories"),
            ("dim_product_department", 2, "departments"),
            ("dim_geography", 7, "geography"),
            ("dim_customer", 10, "customers"),
            ("dim_product", 5, "products"),
            ("fact_order_header", 15, "headers"),
            ("fact_order_lineitem", 9, "accepted"),
        )
    )
)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find the null and duplicate primary keys that loading the staged lines would introduce."""
    return audits.find_primary_key_violations(build_untranslated_star(spark, folder))


_NULL_KEYS = union_all_sql(
    f"SELECT '{table}', NULL, 'null_key', count(*) FROM accepted WHERE {key} IS NULL GROUP BY {key}"
    for table, key in NATURAL_KEYS.items()
)
PRIMARY_KEY_CHECK_SQL = with_line_ctes(f"""
SELECT 'fact_order_lineitem' AS table_name, order_item_id AS key_value, 'repeated_key' AS problem,
    count(*) AS line_count
FROM accepted WHERE order_item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL {_NULL_KEYS}""")


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values that would have no matching parent row."""
    return audits.find_orphans(build_untranslated_star(spark, folder))


FOREIGN_KEY_CHECK_SQL = with_line_ctes(
    union_all_sql(
        f"""SELECT '{table}' AS child_table, '{column}' AS child_column, {column} AS key_value,
            count(*) AS child_rows
        FROM {relation} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys_sql})
        GROUP BY ALL"""
        for table, column, relation, parent_keys_sql in (
            (
                "dim_product",
                "product_category_id",
                "products",
                "category_id FROM categories",
            ),
            (
                "dim_product",
                "department_id",
                "products",
                "department_id FROM departments",
            ),
            (
                "fact_order_header",
                "order_customer_id",
                "headers",
                "customer_id FROM customers",
            ),
            (
                "fact_order_header",
                "geography_key",
                "headers",
                "geography_key FROM geography",
            ),
            ("fact_order_lineitem", "order_id", "accepted", "order_id FROM headers"),
            (
                "fact_order_lineitem",
                "order_item_cardprod_id",
                "accepted",
                "product_card_id FROM products",
            ),
        )
    )
)


def stored_schema_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the primary and foreign keys of a stored warehouse with the TPC-H schema."""
    table_names = {key.table for key in TPCH_KEYS}
    return audit_keys(
        {name: read_table(spark, folder, name) for name in table_names}, TPCH_KEYS
    )


def _key_audit_sql(key: Key) -> str:
    columns = ",".join(key.columns)
    violation_sql = "n > 1"
    if isinstance(key, ForeignKey):
        violation_sql = f"NOT EXISTS (FROM {key.parent.table} WHERE {key.parent.columns[0]} = {columns})"
    return f"""
    SELECT '{key.table}' AS table_name, '{key.kind}' AS key_kind, '{columns}' AS key_columns,
        coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_rows,
        count(*) FILTER (bad) AS bad_keys, coalesce(sum(n) FILTER (bad), 0)::BIGINT AS bad_rows
    FROM (SELECT *, NOT has_null AND {violation_sql} AS bad FROM (
        SELECT {columns}, count(*) AS n, {" + ".join(key.columns)} IS NULL AS has_null
        FROM {key.table} GROUP BY {columns}))"""


STORED_SCHEMA_KEY_AUDIT_SQL = union_all_sql(map(_key_audit_sql, TPCH_KEYS))


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys with conflicting attribute values that keep-first deduplication would discard."""
    return audits.find_attribute_conflicts(build_untranslated_star(spark, folder))


DIMENSION_CONFLICTS_SQL = union_all_sql(
    f"""SELECT '{key}' AS key_column, {key} AS key_value, '{attribute}' AS attribute,
        count(DISTINCT [{attribute}]) AS value_count, count(*) AS line_count,
        count(*) FILTER ({attribute} IS DISTINCT FROM kept) AS overruled_lines
    FROM (
        SELECT *, first_value({attribute}) OVER (PARTITION BY {key} ORDER BY row_seq) AS kept
        FROM order_lines WHERE NOT {IS_REJECTED_SQL} AND {key} IS NOT NULL)
    GROUP BY {key} HAVING value_count > 1"""
    for key, attributes in audits.AUDITED_ATTRIBUTES.items()
    for attribute in attributes
)


def risk_flag_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the late flag against actual and scheduled shipping days, per delivery status."""
    return validation.check_risk_flags(order_lines(spark, folder))


RISK_FLAG_CHECK_SQL = """
SELECT delivery_status, count(*) AS line_count,
    count(*) FILTER (verdict = 'unchecked') AS unchecked,
    count(*) FILTER (verdict = 'consistent') AS consistent,
    count(*) FILTER (verdict = 'missed') AS missed_late,
    count(*) FILTER (verdict = 'false') AS false_late
FROM (
    SELECT delivery_status,
        days_real > days_scheduled AND delivery_status IS DISTINCT FROM 'Shipping canceled' AS late,
        CASE WHEN late_delivery_risk + days_real + days_scheduled IS NULL THEN 'unchecked'
            WHEN late_delivery_risk = late::INT THEN 'consistent'
            WHEN late THEN 'missed' ELSE 'false' END AS verdict
    FROM order_lines)
GROUP BY delivery_status"""


def line_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts and shipping days that are inconsistent with other columns in the same row."""
    return validation.find_inconsistent_values(order_lines(spark, folder))


LINE_CONSISTENCY_CHECK_SQL = union_all_sql(
    f"""SELECT row_seq, '{rule}' AS rule_name, ({expected})::DOUBLE AS expected_value,
        {actual}::DOUBLE AS found_value
    FROM order_lines
    WHERE isfinite(expected_value - found_value) AND abs(expected_value - found_value) > 0.02"""
    for rule, expected, actual in (
        ("gross", "product_price * order_item_quantity", "gross_sales"),
        ("discount", "gross_sales * order_item_discount_rate", "order_item_discount"),
        ("total", "gross_sales - order_item_discount", "order_item_total"),
        (
            "days",
            f"{parse_timestamp_sql('shipping_date')}::DATE - {parse_timestamp_sql('order_date')}::DATE",
            "days_real",
        ),
    )
)


def sales_outlier_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Find gross sales outliers per product by repeating three-sigma trimming until convergence."""
    sales_df = order_lines(spark, folder).select(
        ROW_SEQ, "product_card_id", "gross_sales"
    )
    outliers_df = trim_outliers(sales_df, "product_card_id", "gross_sales")
    return outliers_df.withColumnRenamed("trim_pass", "removed_in_round")


SALES_OUTLIER_TRIMMING_SQL = """
WITH RECURSIVE passes(row_seq, product_card_id, gross_sales, pass, removed, changed) AS (
    SELECT row_seq, product_card_id, gross_sales, 0::BIGINT, false, true
    FROM order_lines WHERE product_card_id IS NOT NULL AND isfinite(gross_sales)
    UNION ALL
    SELECT *, bool_or(outlying) OVER (PARTITION BY product_card_id) FROM (
        SELECT row_seq, product_card_id, gross_sales, pass + 1,
            min(gross_sales) OVER product < max(gross_sales) OVER product
            AND abs(gross_sales - avg(gross_sales) OVER product)
                > 3 * stddev_samp(gross_sales) OVER product AS outlying
        FROM passes WHERE changed AND NOT removed
        WINDOW product AS (PARTITION BY product_card_id)))
SELECT row_seq, product_card_id, gross_sales, pass AS removed_in_round FROM passes WHERE removed"""


def suspect_address_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines whose city is a state code or 'Unknown', or whose zip code is null."""
    return validation.find_suspect_addresses(order_lines(spark, folder))


_ADDRESS = "row_seq, customer_id, customer_city, customer_state, customer_zipcode"
SUSPECT_ADDRESS_ROWS_SQL = f"""
SELECT {_ADDRESS}, coalesce(customer_city IN ('CA', 'Unknown'), false) AS city_suspect,
    customer_zipcode IS NULL AS zip_missing,
    coalesce(customer_state IN ('95758', '91732'), false) AS repairable
FROM order_lines WHERE city_suspect OR zip_missing"""


def rows_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses with shifted fields, where the city column holds the state code 'CA'."""
    shifted_df = order_lines(spark, folder).filter(F.col("customer_city") == "CA")
    return shifted_df.select(ROW_SEQ, "customer_id", *ADDRESS_COLUMNS)


ROWS_MATCHING_SQL = f"SELECT {_ADDRESS} FROM order_lines WHERE customer_city = 'CA'"


def rows_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses whose zip code is still null after repairing misplaced zip codes."""
    repaired_df = repair_misplaced_zips(order_lines(spark, folder))
    missing_zip_df = repaired_df.filter(F.isnull("customer_zipcode"))
    return missing_zip_df.select(ROW_SEQ, "customer_id", *ADDRESS_COLUMNS)


ROWS_MISSING_SQL = with_line_ctes(
    f"SELECT {_ADDRESS} FROM cleaned WHERE customer_zipcode IS NULL"
)
