"""Queries that run each batch job in a new directory and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.jobs import incremental, reporting, review
from lading.jobs.build import publish_star, rebuild_warehouse, withdraw_source_files
from lading.jobs.load import PUBLISHED, run_load
from lading.operators.differences import compare_rows
from lading.operators.frames import union_all
from lading.operators.joins import lookup
from lading.operators.keys import audit_keys
from lading.plans import entities
from lading.plans.cleaning import (
    ADDRESS_COLUMNS,
    QUARANTINE,
    clean_lines,
    quarantined_lines,
)
from lading.plans.star import (
    StarSchema,
    declared_keys,
    item_view,
    summarise_order_items,
    order_view,
)
from lading.queries import star as star_queries
from lading.queries.checks import warehouse_load_gate
from lading.queries.inputs import (
    create_settings_file,
    create_store,
    order_lines,
    place_names,
    build_translated_star,
)
from lading.queries.landing import CSV_LATIN1_SCAN_SQL
from lading.queries.shared_sql import (
    HAS_NULL_KEY_SQL,
    PLACE_COLUMNS_SQL,
    IS_REJECTED_SQL,
    first_per_key_sql,
    with_line_ctes,
    union_all_sql,
    strip_whitespace_sql,
    null_if_nan_sql,
)
from lading.schema import (
    NATURAL_KEYS,
    DIM_CUSTOMER,
    FACT_HEADER,
    FACT_LINEITEM,
    GEOGRAPHY_COLUMNS,
    GEOGRAPHY_KEY,
    LANDED_AT,
    REAL,
    ROW_SEQ,
    SOURCE_FILE,
    TABLE_COLUMNS,
    TEXT,
    WAREHOUSE_TYPES,
    warehouse_schema,
)
from lading.settings import DEFAULT_RULES, load_settings
from lading.sources.bundles import unpack_files
from lading.sources.quarantine import QuarantineFolder
from lading.sources.store import TableStore
from lading.sources.tables import read_table
from lading.workspace import new_folder_path

# A reduced warehouse: country-level geography, two renamed regions and a narrow order header.
COUNTRY_LEVEL_SETTINGS = {
    "geography_columns": ["market", "order_region", "order_country"],
    "place_name_lists": {
        "region": {"South of USA": "South US", "West of USA": "West US"}
    },
    "tables": {
        "dim_geography": ["geography_key", "market", "order_region", "order_country"],
        "fact_order_header": [
            "order_id",
            "geography_key",
            "shipping_mode",
            "days_real",
            "lead_time_deviation",
        ],
    },
}


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files and return the published orders (empty if key validation fails)."""
    settings_path = create_settings_file(spark, folder)
    folders = load_settings(spark, settings_path).folders
    unpack_files(read_table(spark, folder, "landing_files"), folders.landing)
    if run_load(spark, settings_path).status == PUBLISHED:
        tables = TableStore(spark, folders.warehouse).snapshot().tables()
    else:
        tables = {
            table: spark.createDataFrame([], warehouse_schema(columns))
            for table, columns in TABLE_COLUMNS.items()
        }
    orders = order_view(tables).join(summarise_order_items(tables), "order_id")
    return orders.select(
        "order_id",
        "order_date",
        "lead_time_deviation",
        GEOGRAPHY_KEY,
        "order_country",
        "customer_segment",
        "line_count",
        "category_count",
    )


WAREHOUSE_LOAD_SQL = with_line_ctes(
    f"""
SELECT h.order_id, h.order_date, h.lead_time_deviation, h.geography_key, h.order_country,
    c.customer_segment, count(*) AS line_count,
    count(DISTINCT p.product_category_id) AS category_count
FROM headers h
JOIN accepted l ON l.order_id = h.order_id
LEFT JOIN products p ON p.product_card_id = l.order_item_cardprod_id
LEFT JOIN customers c ON c.customer_id = h.order_customer_id
WHERE NOT EXISTS (
    SELECT 1 FROM accepted WHERE {HAS_NULL_KEY_SQL}
        OR order_item_cardprod_id NOT IN (SELECT product_card_id FROM products)
    UNION ALL SELECT 1 FROM accepted GROUP BY order_item_id HAVING count(*) > 1
    UNION ALL SELECT 1 FROM headers
        WHERE order_customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT 1 FROM products
        WHERE product_category_id NOT IN (SELECT category_id FROM categories))
GROUP BY ALL""",
    raw=f"""(
SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS row_seq
FROM ({CSV_LATIN1_SCAN_SQL}))""",
)


def _rebuild_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    store = create_store(spark, "warehouse")
    rebuild_warehouse(store, order_lines(spark, folder), place_names(spark, folder))
    return store.snapshot().tables()


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staged lines with valid keys and return them with product, order and customer."""
    return item_view(_rebuild_tables(spark, folder)).select(
        "order_item_id",
        "order_id",
        "gross_sales",
        "product_name",
        "category_name",
        "department_name",
        "shipping_mode",
        GEOGRAPHY_KEY,
        "order_country",
        "customer_segment",
    )


WAREHOUSE_BUILD_SQL = with_line_ctes(
    f"""
WITH sound AS (
    SELECT * FROM accepted
    WHERE NOT {HAS_NULL_KEY_SQL}
        AND coalesce(order_customer_id, customer_id) = customer_id
        AND coalesce(order_item_cardprod_id, product_card_id) = product_card_id
        AND coalesce(product_category_id, category_id) = category_id),
kept AS ({first_per_key_sql("sound", "order_item_id")})
SELECT l.order_item_id, l.order_id, l.gross_sales, p.product_name, k.category_name,
    d.department_name, h.shipping_mode, h.geography_key, h.order_country, c.customer_segment
FROM kept l
LEFT JOIN ({first_per_key_sql("kept", "product_card_id")}) p
    ON p.product_card_id = l.order_item_cardprod_id
LEFT JOIN ({first_per_key_sql("kept", "category_id")}) k ON k.category_id = p.product_category_id
LEFT JOIN ({first_per_key_sql("kept", "department_id")}) d ON d.department_id = p.department_id
LEFT JOIN ({first_per_key_sql("kept", "order_id")}) h ON h.order_id = l.order_id
LEFT JOIN ({first_per_key_sql("kept", "customer_id")}) c ON c.customer_id = h.order_customer_id"""
)


def star_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staged lines with valid keys and return a key audit of the seven stored tables."""
    return audit_keys(_rebuild_tables(spark, folder), declared_keys())


def warehouse_withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all lines, withdraw files that cannot load on their own, and return the row diff."""
    store = create_store(spark, "warehouse")
    lines = order_lines(spark, folder)
    translations = place_names(spark, folder)
    rebuild_warehouse(store, lines, translations)
    before = store.snapshot()
    invalid_files = warehouse_load_gate(spark, folder).filter(~F.col("loadable"))
    withdraw_source_files(store, lines, invalid_files, translations)
    after = store.snapshot()
    return union_all(
        compare_rows(before.read(table), after.read(table), key).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key in NATURAL_KEYS.items()
    )


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged lines in yearly batches and return each order with the batch that inserted it."""
    store = create_store(spark, "warehouse")
    translations = place_names(spark, folder)
    for year, lines in incremental.split_by_year(order_lines(spark, folder)):
        incremental.load_increment(store, lines, translations, load_id=year)

    snapshot = store.snapshot()
    headers = snapshot.read(FACT_HEADER).withColumnRenamed(
        incremental.LOAD_ID, "load_year"
    )
    orders = lookup(
        headers, snapshot.read(DIM_CUSTOMER), {"order_customer_id": "customer_id"}
    )
    item_counts = snapshot.read(FACT_LINEITEM).groupBy("order_id").count()
    return orders.join(item_counts, "order_id", "left").select(
        "order_id",
        "load_year",
        GEOGRAPHY_KEY,
        "lead_time_deviation",
        "customer_segment",
        F.zeroifnull("count").alias("item_count"),
    )


WAREHOUSE_INCREMENTAL_LOAD_SQL = with_line_ctes(
    """
SELECT h.order_id, year(h.landed_at) AS load_year, h.geography_key, h.lead_time_deviation,
    c.customer_segment, (SELECT count(*) FROM items i WHERE i.order_id = h.order_id) AS item_count
FROM headers h LEFT JOIN customers c ON c.customer_id = h.order_customer_id""",
    raw="""(
SELECT * REPLACE (row_number() OVER (ORDER BY year(landed_at), row_seq) AS row_seq)
FROM order_lines)""",
)


def order_line_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged lines in yearly batches and return the latest version of each order item."""
    store = create_store(spark, "items")
    for _, lines in incremental.split_by_year(order_lines(spark, folder)):
        incremental.upsert_items(store, lines)
    return store.read(incremental.CURRENT_ITEMS)


ORDER_LINE_UPSERT_SQL = with_line_ctes("""
SELECT order_item_id, row_seq, order_id, order_item_cardprod_id, order_item_quantity, product_price,
    order_item_discount_rate, order_item_discount, gross_sales, order_item_profit_ratio
FROM accepted WHERE order_item_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY order_item_id)""")


def settings_driven_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a country-level warehouse from a settings file and return orders with geography."""
    settings = load_settings(
        spark, create_settings_file(spark, folder, **COUNTRY_LEVEL_SETTINGS)
    )
    store = TableStore(spark, settings.folders.warehouse)
    star = StarSchema(order_lines(spark, folder), settings.place_names(spark), settings)
    publish_star(store, star.tables(), settings)
    return order_view(store.snapshot().tables())


SETTINGS_DRIVEN_BUILD_SQL = with_line_ctes(f"""
WITH coarse AS (
    SELECT row_seq, placed.market, placed.order_country,
        CASE {strip_whitespace_sql("raw.order_region")}
            WHEN 'South of USA' THEN 'South US' WHEN 'West of USA' THEN 'West US'
            ELSE coalesce({strip_whitespace_sql("raw.order_region")}, 'Unknown') END AS order_region
    FROM placed JOIN order_lines raw USING (row_seq)),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY first_seen) AS geography_key
    FROM (SELECT *, min(row_seq) OVER (PARTITION BY market, order_region, order_country)
        AS first_seen FROM coarse))
SELECT order_id, n.geography_key, shipping_mode, days_real, lead_time_deviation,
    n.market, n.order_region, n.order_country
FROM headers JOIN numbered n USING (row_seq)""")


def warehouse_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the seven tables as CSV and return column statistics for the exported files."""
    tables = build_translated_star(spark, folder).tables()
    return reporting.export_csv(spark, tables, new_folder_path(spark, "export"))


def _column_stats_sql(table: str, name: str) -> str:
    dtype = WAREHOUSE_TYPES[name]
    value_sql = {TEXT: f"nullif({name}, '')", REAL: null_if_nan_sql(name)}.get(
        dtype, name
    )
    char_count_sql = f"coalesce(sum(length({name})), 0)" if dtype == TEXT else "NULL"
    return f"""{{table_name: '{table}', column_name: '{name}', row_count: count(*),
        filled_count: count({value_sql}), distinct_count: count(DISTINCT {value_sql}),
        text_chars: {char_count_sql}::BIGINT}}"""


WAREHOUSE_CSV_EXPORT_SQL = union_all_sql(
    f"""SELECT unnest([{", ".join(_column_stats_sql(table, n) for n in columns)}], recursive := true)
    FROM ({getattr(star_queries, f"{table.upper()}_SQL")})"""
    for table, columns in TABLE_COLUMNS.items()
)


def delivery_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the five dashboard tables and return the delivery cube.

    The cube holds additive measures by month, market, region and shipping mode.
    """
    store = create_store(spark, "dashboard")
    reporting.refresh_dashboard(store, build_translated_star(spark, folder).orders())
    return store.read(reporting.DELIVERY_CUBE)


DELIVERY_DASHBOARD_REFRESH_SQL = with_line_ctes("""
SELECT date_trunc('month', order_date)::DATE AS order_month, market, order_region, shipping_mode,
    count(*) AS orders,
    count(*) FILTER (cancelled) AS cancelled_orders,
    count(*) FILTER (flagged) AS flagged_orders,
    count(*) FILTER (shipped) AS shipped_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    coalesce(sum(days_real) FILTER (shipped), 0)::BIGINT AS real_days,
    coalesce(sum(days_scheduled) FILTER (shipped), 0)::BIGINT AS scheduled_days
FROM headers GROUP BY ALL""")


def _export_and_read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    quarantine = QuarantineFolder(spark, new_folder_path(spark, "quarantine"))
    review.export_quarantine(quarantine, build_translated_star(spark, folder))
    return quarantine.read()


def quarantine_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export quarantined lines as CSV per source file and read them back."""
    return _export_and_read_quarantine(spark, folder).drop(LANDED_AT, "csv_path")


_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in DEFAULT_RULES.text_columns
    if name not in (*GEOGRAPHY_COLUMNS, *DEFAULT_RULES.drop_columns)
)
QUARANTINE_EXPORT_SQL = with_line_ctes(f"""
SELECT * EXCLUDE (landed_at, {PLACE_COLUMNS_SQL}, cancelled, shipped, on_time, flagged)
    REPLACE ({_EMPTY_AS_NULL})
FROM keyed WHERE {IS_REJECTED_SQL}""")


def quarantine_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export quarantined lines as CSV and count lines and distinct customers per source file."""
    return (
        _export_and_read_quarantine(spark, folder)
        .groupBy(SOURCE_FILE)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


QUARANTINE_SINK_SQL = f"""
SELECT source_file, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM order_lines WHERE {IS_REJECTED_SQL} GROUP BY source_file"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply address reviews to the quarantined lines and return the outcome for each line."""
    store = create_store(spark, "staging")
    pending_lines = quarantined_lines(order_lines(spark, folder))
    store.publish({QUARANTINE: clean_lines(pending_lines, {})})
    review.replay_quarantine(store, read_table(spark, folder, "address_reviews"))
    outcomes = store.read(review.LAST_REPLAY)
    return outcomes.select(
        ROW_SEQ, "customer_id", "review_id", "outcome", *ADDRESS_COLUMNS
    )


QUARANTINE_REPLAY_SQL = with_line_ctes(
    f"""
WITH deciding AS (
    SELECT * FROM address_reviews WHERE reviewed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT row_seq, customer_id, review_id,
    CASE WHEN verdict = 'release' AND found_city <> 'Unknown' THEN 'released'
        WHEN review_id IS NULL THEN 'unreviewed' ELSE 'held' END AS outcome,
    if(outcome = 'released', found_city, 'Unknown') AS customer_city,
    customer_state, customer_zipcode
FROM (SELECT * FROM cleaned WHERE {IS_REJECTED_SQL}) LEFT JOIN deciding USING (customer_id)"""
)


def split_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw lines as seven entity tables and measure row duplication in each."""
    store = create_store(spark, "entities")
    store.publish(entities.split_entities(order_lines(spark, folder)))
    return entities.measure_redundancy(store.snapshot().tables())


SPLIT_ENTITIES_SQL = union_all_sql(
    f"""SELECT '{entity}' AS entity, {len(columns)}::BIGINT AS column_count,
        (SELECT count(*) FROM order_lines) AS row_count, count(*) AS distinct_rows
    FROM (SELECT DISTINCT {", ".join(columns)} FROM order_lines)"""
    for entity, columns in entities.ENTITY_COLUMNS.items()
)
