"""Streaming queries that replay stored order lines in batches, restarting the job for each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.jobs.build import rebuild_from_staging
from lading.jobs.review import replay_staged_quarantine
from lading.operators.frames import union_all
from lading.plans.cleaning import CLEAN, QUARANTINE
from lading.plans.star import item_view
from lading.queries.inputs import (
    create_settings_file,
    create_store,
    order_lines,
    place_names,
)
from lading.queries.landing import CSV_LATIN1_SCAN_SQL
from lading.queries.shared_sql import IS_REJECTED_SQL, cleaned, with_line_ctes
from lading.schema import (
    DIM_GEOGRAPHY,
    GEOGRAPHY_COLUMNS,
    GEOGRAPHY_KEY,
    LANDED_AT,
    PII_COLUMNS,
    ROW_SEQ,
    SOURCE_FILE,
)
from lading.settings import DEFAULT_RULES, Settings, load_settings
from lading.sources.bundles import unpack_files
from lading.sources.store import TableStore
from lading.sources.tables import read_table
from lading.streaming import geography, ingest, orders, reviews
from lading.streaming.backfill import WAVE, assign_waves, backfill
from lading.streaming.dedup import DISTINCT_LINES, drop_redeliveries

# Input streams are pruned to the columns that each job reads.
_ROUTING_COLUMNS = (ROW_SEQ, LANDED_AT, "customer_city", "customer_state")
_ORDER_COLUMNS = (
    *_ROUTING_COLUMNS,
    "order_id",
    "delivery_status",
    "days_real",
    "days_scheduled",
)

# Settings for an export with an added, a renamed and a retyped column, plus custom null markers.
CHANGED_SOURCE_SETTINGS = {
    "source": {
        "columns": {
            "dock_door": "string",
            "gross_sales": None,
            "line_amount": "double",
            "order_zipcode": "string",
        },
        "header_names": {"Sales": "line_amount"},
        "missing_values": ["", "NULL", "see invoice"],
    },
    "cleaning": {
        "quarantine_bad_dates": True,
        "drop_columns": [
            name for name in DEFAULT_RULES.drop_columns if name != "order_zipcode"
        ],
    },
    "tables": {
        "fact_order_lineitem": ["order_item_id", "order_id", "line_amount", "dock_door"]
    },
}


def _read_routed_lines(store: TableStore) -> DataFrame:
    snapshot = store.snapshot()
    return union_all(
        snapshot.read(table).withColumn("destination", F.lit(table))
        for table in (CLEAN, QUARANTINE)
    )


def _ingest_in_increments(
    spark: SparkSession, folder: str, **changes: object
) -> Settings:
    settings = load_settings(spark, create_settings_file(spark, folder, **changes))
    num_batches = 2
    files_df = assign_waves(
        read_table(spark, folder, "landing_files"), LANDED_AT, num_batches
    )
    for batch_id in range(num_batches):
        unpack_files(files_df.filter(F.col(WAVE) == batch_id), settings.folders.landing)
        ingest.ingest_drop_folder(spark, settings)
    return settings


def _ingest_and_read_staged(
    spark: SparkSession, folder: str, **changes: object
) -> DataFrame:
    staging = TableStore(
        spark, _ingest_in_increments(spark, folder, **changes).folders.staging
    )
    staged_df = _read_routed_lines(staging).withColumnRenamed(SOURCE_FILE, "file_name")
    return staged_df.withColumn("quarantined", F.col("destination") == QUARANTINE)


def landing_ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drop folder incrementally and return each record with its quarantine flag."""
    return _ingest_and_read_staged(spark, folder).select(
        "file_name",
        "order_item_id",
        "order_id",
        "order_date",
        "order_country",
        "customer_city",
        "lead_time_deviation",
        "quarantined",
    )


LANDING_INGEST_ONCE_SQL = f"""
SELECT file_name, order_item_id, order_id, order_date, order_country, customer_city,
    lead_time_deviation, {IS_REJECTED_SQL} AS quarantined
FROM ({cleaned(f"({CSV_LATIN1_SCAN_SQL})")})"""


def ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drop folder incrementally and count staged and quarantined records per file."""
    return (
        _ingest_and_read_staged(spark, folder)
        .groupBy("file_name")
        .agg(
            F.count_if(~F.col("quarantined")).alias("rows_staged"),
            F.count_if("quarantined").alias("rows_quarantined"),
        )
    )


INGEST_ONCE_SQL = f"""
SELECT file_name, count(*) FILTER (NOT quarantined) AS rows_staged,
    count(*) FILTER (quarantined) AS rows_quarantined
FROM ({LANDING_INGEST_ONCE_SQL}) GROUP BY file_name"""


def source_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Handle a schema change using settings only and return records with any quarantine reason."""
    return _ingest_and_read_staged(spark, folder, **CHANGED_SOURCE_SETTINGS).select(
        "file_name",
        "record_no",
        "order_item_id",
        "dock_door",
        "line_amount",
        "order_zipcode",
        "customer_lname",
        "order_date",
        "shipping_date",
        "reason",
    )


def staged_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest in batches, replay reviews, publish the warehouse and return denormalized lines."""
    settings = _ingest_in_increments(spark, folder)
    replay_staged_quarantine(
        spark, settings, read_table(spark, folder, "address_reviews")
    )
    rebuild_from_staging(spark, settings)
    return item_view(
        TableStore(spark, settings.folders.warehouse).snapshot().tables()
    ).select(
        "order_item_id",
        "order_id",
        "gross_sales",
        "product_name",
        "order_date",
        GEOGRAPHY_KEY,
        "order_country",
        "customer_city",
        "customer_zipcode",
        "customer_country",
    )


def stream_clean_and_route(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the order-line stream and return each line with its destination table."""
    store = create_store(spark, "staging")
    job = partial(
        ingest.clean_and_route, store=store, place_names=place_names(spark, folder)
    )
    lines_df = order_lines(spark, folder).drop(
        *PII_COLUMNS, *DEFAULT_RULES.drop_columns
    )
    backfill(job, (lines_df, LANDED_AT))
    return _read_routed_lines(store).select(
        ROW_SEQ,
        "destination",
        "order_date",
        "order_region",
        "order_country",
        "order_city",
        "customer_city",
        "customer_zipcode",
        "lead_time_deviation",
    )


STREAM_CLEAN_AND_ROUTE_SQL = with_line_ctes(f"""
SELECT row_seq, if({IS_REJECTED_SQL}, 'quarantine', 'clean') AS destination, order_date, order_region,
    order_country, order_city, customer_city, customer_zipcode, lead_time_deviation
FROM cleaned""")


def stream_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate unchanged redeliveries in the order-line stream and return the distinct lines."""
    store = create_store(spark, "distinct-lines")
    backfill(
        partial(drop_redeliveries, store=store), (order_lines(spark, folder), LANDED_AT)
    )
    return store.read(DISTINCT_LINES).select(
        "order_item_id",
        "order_id",
        "order_status",
        "delivery_status",
        "days_real",
        "order_item_quantity",
        "gross_sales",
    )


STREAM_DEDUP_LINES_SQL = """
SELECT order_item_id, order_id, order_status, delivery_status, days_real, order_item_quantity,
    gross_sales
FROM (SELECT DISTINCT * EXCLUDE (row_seq, source_file, landed_at) FROM order_lines)"""


def stream_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one row per order from the order-line stream and return the final table."""
    store = create_store(spark, "orders")
    lines_df = order_lines(spark, folder).select(
        *_ORDER_COLUMNS, "order_customer_id", "shipping_mode"
    )
    backfill(partial(orders.maintain_order_headers, store=store), (lines_df, LANDED_AT))
    return store.read(orders.ORDER_HEADERS)


STREAM_ORDER_HEADERS_SQL = with_line_ctes("""
SELECT order_id, h.row_seq AS first_row_seq, h.order_customer_id, h.shipping_mode,
    h.delivery_status, h.lead_time_deviation, count(*) AS line_count,
    max(l.landed_at) AS last_landed_at
FROM headers h JOIN accepted l USING (order_id) GROUP BY ALL""")


def stream_daily_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the order-line stream and return daily order and on-time counts per market."""
    store = create_store(spark, "daily")
    columns = (*_ORDER_COLUMNS, "order_date", "market", "late_delivery_risk")
    lines_df = order_lines(spark, folder).select(*columns)
    backfill(
        partial(orders.maintain_daily_delivery, store=store), (lines_df, LANDED_AT)
    )
    return store.read(orders.DAILY_DELIVERY)


STREAM_DAILY_DELIVERY_SQL = with_line_ctes("""
SELECT order_date::DATE AS order_day, market, count(*) AS orders,
    count(*) FILTER (flagged) AS flagged_orders,
    count(*) FILTER (shipped) AS shipped_orders,
    count(*) FILTER (on_time) AS on_time_orders
FROM headers WHERE order_date IS NOT NULL GROUP BY ALL""")


def stream_geography_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to streamed locations and return each with its key and line count."""
    store = create_store(spark, "geography")
    translations = place_names(spark, folder)
    lines_df = order_lines(spark, folder).select(ROW_SEQ, LANDED_AT, *GEOGRAPHY_COLUMNS)
    job = partial(
        geography.assign_geography_keys, store=store, place_names=translations
    )
    backfill(job, (lines_df, LANDED_AT))
    snapshot = store.snapshot()
    line_counts_df = snapshot.read(geography.LINE_KEYS).groupBy(GEOGRAPHY_KEY).count()
    geography_df = snapshot.read(DIM_GEOGRAPHY).join(line_counts_df, GEOGRAPHY_KEY)
    return geography_df.select(
        *GEOGRAPHY_COLUMNS, GEOGRAPHY_KEY, F.col("count").alias("line_count")
    )


def stream_review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Join the quarantine and review streams and return each line's review turnaround time."""
    store = create_store(spark, "turnaround")
    backfill(
        partial(reviews.maintain_review_turnaround, store=store),
        (
            order_lines(spark, folder).select(*_ROUTING_COLUMNS, "customer_id"),
            LANDED_AT,
        ),
        (read_table(spark, folder, "address_reviews").drop("remark"), "reviewed_at"),
    )
    return store.read(reviews.TURNAROUND)


STREAM_REVIEW_TURNAROUND_SQL = f"""
SELECT row_seq, l.customer_id, landed_at, review_id, verdict,
    date_sub('hour', landed_at, reviewed_at) AS wait_hours
FROM order_lines l LEFT JOIN address_reviews r
    ON r.customer_id = l.customer_id
    AND reviewed_at BETWEEN landed_at AND landed_at + INTERVAL 90 DAY
WHERE {IS_REJECTED_SQL}
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY reviewed_at, review_id) = 1"""
