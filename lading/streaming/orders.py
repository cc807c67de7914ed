"""Incrementally maintain order-grain tables from a stream of raw lines.

Lines can arrive arbitrarily late, so per-order state can never expire. It lives in the stored
table rather than in streaming state, and each batch writes only the orders it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lading.functions.dates import day_of
from lading.operators.dedup import first_per_key
from lading.operators.frames import sum_columns
from lading.plans.cleaning import accepted_lines, clean_lines
from lading.plans.delivery import add_order_measures
from lading.plans.geography import fill_missing_places
from lading.schema import LANDED_AT, ROW_SEQ
from lading.settings import DEFAULT_RULES, CleaningRules
from lading.sources.store import TableStore, Transaction
from lading.streaming.runner import commit_batches
from lading.workspace import checkpoint

ORDER_HEADERS = "order_headers"
DAILY_DELIVERY = "daily_delivery"

_COUNTED_ORDERS = "counted_orders"
_HEADER_COLUMNS = (
    "order_customer_id",
    "shipping_mode",
    "delivery_status",
    "lead_time_deviation",
)
_DAILY_GRAIN = ("order_day", "market")
_DAILY_MEASURES = ("orders", "flagged_orders", "shipped_orders", "on_time_orders")


def maintain_order_headers(
    lines: DataFrame,
    store: TableStore,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``order_headers``: each order's first accepted line, line count and last arrival."""
    single_line_headers = _clean_order_lines(lines, rules).select(
        "order_id",
        F.col(ROW_SEQ).alias("first_row_seq"),
        *_HEADER_COLUMNS,
        F.lit(1).cast("bigint").alias("line_count"),
        F.col(LANDED_AT).alias("last_landed_at"),
    )

    def upsert_headers(transaction: Transaction, batch: DataFrame) -> None:
        existing = transaction.read_or_empty(
            ORDER_HEADERS, batch, batch.select("order_id")
        )
        by_order = batch.unionByName(existing).groupBy("order_id")
        merged = by_order.agg(
            F.min("first_row_seq").alias("first_row_seq"),
            *[F.min_by(name, "first_row_seq").alias(name) for name in _HEADER_COLUMNS],
            F.sum("line_count").alias("line_count"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        transaction.upsert(ORDER_HEADERS, merged, "order_id")

    return commit_batches(single_line_headers, store, upsert_headers, interval)


def maintain_daily_delivery(
    lines: DataFrame,
    store: TableStore,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_delivery``: order counts by order date and market.

    When an earlier line of an already counted order arrives, the order's previous contribution is
    retracted and the new one added. This restates past days without recounting every order.
    """
    contributions = add_order_measures(
        fill_missing_places(_clean_order_lines(lines, rules))
    ).select(
        "order_id",
        ROW_SEQ,
        day_of("order_date").alias("order_day"),
        "market",
        *_DAILY_MEASURES,
    )

    def update_totals(transaction: Transaction, batch: DataFrame) -> None:
        existing = transaction.read_or_empty(
            _COUNTED_ORDERS, batch, batch.select("order_id")
        )
        updated = checkpoint(
            first_per_key(batch.unionByName(existing), "order_id", ROW_SEQ)
        )
        transaction.upsert(_COUNTED_ORDERS, updated, "order_id")

        retractions = existing.withColumns(
            {name: -F.col(name) for name in _DAILY_MEASURES}
        )
        deltas = updated.unionByName(retractions).select(
            *_DAILY_GRAIN, *_DAILY_MEASURES
        )
        totals = (
            deltas.unionByName(transaction.read_or_empty(DAILY_DELIVERY, like=deltas))
            .groupBy(*_DAILY_GRAIN)
            .agg(*sum_columns(*_DAILY_MEASURES))
            .filter(F.isnotnull("order_day") & (F.col("orders") > 0))
        )
        transaction.replace({DAILY_DELIVERY: totals})

    return commit_batches(contributions, store, update_totals, interval)


def _clean_order_lines(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    return clean_lines(
        accepted_lines(lines, rules).filter(F.isnotnull("order_id")), {}, rules
    )
