"""Queries that build the star schema tables from staged lines without writing them to storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.operators.dedup import first_per_key
from lading.operators.ordered import number_rows
from lading.plans.star import item_view, with_customer
from lading.queries.inputs import (
    order_lines,
    build_untranslated_star,
    build_translated_star,
)
from lading.queries.shared_sql import PII_COLUMNS_SQL, with_line_ctes
from lading.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_HEADER,
    FACT_LINEITEM,
    GEOGRAPHY_COLUMNS,
    GEOGRAPHY_KEY,
    PII_COLUMNS,
    ROW_SEQ,
)


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct cleaned locations with surrogate keys 1 to N in order of first appearance."""
    return build_translated_star(spark, folder).table(DIM_GEOGRAPHY)


DIM_GEOGRAPHY_SQL = with_line_ctes(
    "SELECT *, NULL::VARCHAR AS order_zipcode FROM geography"
)


def attach_geography_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order line with its geography key."""
    star = build_translated_star(spark, folder)
    keyed_lines = star.with_geography_key(star.cleaned)
    return keyed_lines.select(ROW_SEQ, "order_id", "order_item_id", GEOGRAPHY_KEY)


ATTACH_GEOGRAPHY_KEY_SQL = with_line_ctes(
    "SELECT row_seq, order_id, order_item_id, geography_key FROM keyed"
)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the first accepted line per customer.

    Email, password and street are excluded.
    """
    return build_translated_star(spark, folder).table(DIM_CUSTOMER)


DIM_CUSTOMER_SQL = with_line_ctes("""
SELECT customer_id, customer_segment, customer_fname, customer_lname, customer_zipcode,
    customer_city, customer_state, customer_country, latitude, longitude
FROM customers""")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from the first accepted line per product."""
    return build_untranslated_star(spark, folder).table(DIM_PRODUCT)


DIM_PRODUCT_SQL = with_line_ctes("""
SELECT product_card_id, product_category_id, department_id, product_name, product_price
FROM products""")


def dim_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category dimension from the first accepted line per category."""
    return build_untranslated_star(spark, folder).table(DIM_CATEGORY)


DIM_PRODUCT_CATEGORY_SQL = with_line_ctes(
    "SELECT category_id, category_name FROM categories"
)


def dim_product_department(spark: SparkSession, folder: str) -> DataFrame:
    """Build the department dimension from the first accepted line per department."""
    return build_untranslated_star(spark, folder).table(DIM_DEPARTMENT)


DIM_PRODUCT_DEPARTMENT_SQL = with_line_ctes(
    "SELECT department_id, department_name FROM departments"
)


def fact_order_header(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery fact table from the first accepted line per order.

    Amounts come from that line only and are not order totals.
    """
    return build_translated_star(spark, folder).table(FACT_HEADER)


FACT_ORDER_HEADER_SQL = with_line_ctes("""
SELECT order_id, order_customer_id, geography_key, payment_type, order_profit_per_order,
    shipping_mode, days_real, days_scheduled, lead_time_deviation, order_date, shipping_date,
    delivery_status, order_status, late_delivery_risk, sales_per_customer
FROM headers""")


def fact_order_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Build the financial fact table from all accepted lines, including duplicates."""
    return build_untranslated_star(spark, folder).table(FACT_LINEITEM)


FACT_ORDER_LINEITEM_SQL = with_line_ctes("""
SELECT order_item_id, order_id, order_item_cardprod_id, order_item_quantity, product_price,
    order_item_discount_rate, order_item_discount, gross_sales, order_item_profit_ratio
FROM accepted""")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to the geography and customer dimensions, returning one wide row per order."""
    star = build_translated_star(spark, folder)
    return with_customer(star.orders(), star.table(DIM_CUSTOMER)).select(
        "order_id",
        "order_customer_id",
        "shipping_mode",
        "lead_time_deviation",
        *GEOGRAPHY_COLUMNS,
        "customer_segment",
        "customer_city",
        "customer_state",
    )


STAR_JOIN_SQL = with_line_ctes("""
SELECT h.order_id, h.order_customer_id, h.shipping_mode, h.lead_time_deviation, h.market,
    h.order_region, h.order_country, h.order_state, h.order_city,
    c.customer_segment, c.customer_city, c.customer_state
FROM headers h LEFT JOIN customers c ON c.customer_id = h.order_customer_id""")


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the star schema and return every accepted line joined across all seven tables."""
    return item_view(build_translated_star(spark, folder).tables()).select(
        "order_item_id",
        "order_id",
        "gross_sales",
        "category_name",
        "department_name",
        "order_date",
        GEOGRAPHY_KEY,
        "order_city",
        "customer_country",
    )


BUILD_STAR_SQL = with_line_ctes("""
SELECT l.order_item_id, l.order_id, l.gross_sales, k.category_name, d.department_name,
    h.order_date, h.geography_key, h.order_city, c.customer_country
FROM accepted l
LEFT JOIN products p ON p.product_card_id = l.order_item_cardprod_id
LEFT JOIN categories k ON k.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = p.department_id
LEFT JOIN headers h ON h.order_id = l.order_id
LEFT JOIN customers c ON c.customer_id = h.order_customer_id""")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Drop PII columns and deduplicate raw lines, keeping the first per order item."""
    lines = order_lines(spark, folder).drop(*PII_COLUMNS)
    return first_per_key(lines, "order_item_id", ROW_SEQ)


DEDUP_KEEP_FIRST_SQL = f"""
SELECT * EXCLUDE ({PII_COLUMNS_SQL}) FROM order_lines
WHERE row_seq IN (SELECT min(row_seq) FROM order_lines GROUP BY order_item_id)"""


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer ID a dense surrogate key, from 1 in order of first appearance."""
    lines = order_lines(spark, folder).filter(F.isnotnull("customer_id"))
    first_seen = lines.groupBy("customer_id").agg(F.min(ROW_SEQ).alias("first_row_seq"))
    return number_rows(first_seen, "first_row_seq", "customer_key")


SURROGATE_KEY_SQL = """
SELECT customer_id, min(row_seq) AS first_row_seq,
    row_number() OVER (ORDER BY min(row_seq)) AS customer_key
FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""
