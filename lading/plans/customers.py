"""Customer history, metrics and account linking. Orders may be heavily skewed to one customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.functions.columns import any_of, holds
from lading.functions.dates import period_start, to_epoch_seconds
from lading.functions.delivery import is_cancelled, is_flagged_late, is_late, is_shipped
from lading.functions.numbers import to_cents
from lading.functions.text import digest, normalise_text
from lading.operators.components import group_by_shared_tokens
from lading.operators.history import build_scd2_history
from lading.operators.joins import lookup, with_group_aggregates
from lading.operators.sketches import estimate_distinct_cube
from lading.plans.cleaning import ADDRESS_COLUMNS
from lading.plans.geography import fill_missing_places
from lading.plans.star import StarSchema
from lading.schema import ROW_SEQ
from lading.workspace import checkpoint

_SECONDS_PER_DAY = 24 * 60 * 60


def customer_history(star: StarSchema) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment and address, by order date."""
    tracked_cols = ["customer_segment", *ADDRESS_COLUMNS]
    return build_scd2_history(
        star.clean(star.accepted), "customer_id", tracked_cols, "order_date", ROW_SEQ
    )


def customer_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarise total, late and cancelled orders, date range, products and sales per customer."""
    customer_orders = orders.filter(F.isnotnull("order_customer_id"))
    order_stats = customer_orders.groupBy("order_customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(is_flagged_late()).alias("flagged_orders"),
        F.count_if(is_cancelled()).alias("cancelled_orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    order_product_sales = items.groupBy("order_id", "order_item_cardprod_id").agg(
        F.sum(to_cents("gross_sales")).alias("sales")
    )
    purchase_stats = (
        lookup(
            order_product_sales,
            customer_orders.select("order_id", "order_customer_id"),
            ["order_id"],
        )
        .groupBy("order_customer_id")
        .agg(
            F.count_distinct("order_item_cardprod_id").alias("products"),
            F.sum("sales").cast("double").alias("gross_sales"),
        )
    )
    scorecard = order_stats.join(purchase_stats, "order_customer_id", "left")
    return scorecard.fillna(0, ["products", "gross_sales"])


def reorder_rates(orders: DataFrame, within_days: int = 90) -> DataFrame:
    """Compute the reorder rate within ``within_days`` for shipped orders, by segment and lateness.

    Orders are bucketed into periods of that length. Any order before a customer's last timestamp
    in a period has a reorder in the same period. Orders at the last timestamp have one only if the
    first order of the next period is close enough. The window therefore sorts only each period's
    first and last timestamps instead of every order.
    """
    period_seconds = within_days * _SECONDS_PER_DAY
    order_events = orders.select(
        "order_customer_id",
        "customer_segment",
        to_epoch_seconds(F.col("order_date")).alias("second"),
        F.when(is_shipped(), is_late()).alias("was_late"),
    )
    order_events = checkpoint(order_events).dropna(
        subset=["order_customer_id", "second"]
    )
    periods = order_events.groupBy(
        "order_customer_id", F.floor(F.col("second") / period_seconds)
    ).agg(F.min("second").alias("first"), F.max("second").alias("second"))
    next_order_time = F.lead("first").over(
        Window.partitionBy("order_customer_id").orderBy("first")
    )
    lapses = (
        periods.withColumn(
            "lapsed", ~holds(next_order_time - F.col("second") <= period_seconds)
        )
        .filter("lapsed")
        .select("order_customer_id", "second", "lapsed")
    )
    return (
        lookup(
            order_events.dropna(subset="was_late"),
            lapses,
            ["order_customer_id", "second"],
        )
        .groupBy("customer_segment", "was_late")
        .agg(
            F.count("*").alias("shipped_orders"),
            F.count_if(F.isnull("lapsed")).alias("followed_orders"),
        )
        .withColumn("reorder_rate", F.col("followed_orders") / F.col("shipped_orders"))
    )


def estimate_reach(star: StarSchema) -> DataFrame:
    """Count accepted lines and estimate distinct customers by market and month (null = total)."""
    valid_lines = star.clean(star.accepted).dropna(subset=["customer_id", "order_date"])
    with_month = fill_missing_places(valid_lines).withColumn(
        "order_month", period_start("order_date", "month")
    )
    cube = estimate_distinct_cube(with_month, ["market", "order_month"], "customer_id")
    return cube.withColumnsRenamed(
        {"row_count": "line_count", "distinct_estimate": "customer_estimate"}
    )


def link_accounts(lines: DataFrame) -> DataFrame:
    """Group customer IDs connected by a shared email, or a shared street and zip code.

    Requires raw lines because cleaning drops PII columns. Only their hashes are persisted.
    """

    def match_token(*columns: str) -> Column:
        parts = [normalise_text(name).alias(name) for name in columns]
        is_blank = any_of(normalise_text(name) == "" for name in columns)
        return F.when(~is_blank, digest(*parts))

    contacts = lines.filter(F.isnotnull("customer_id")).select(
        "customer_id", "customer_email", "customer_street", "customer_zipcode"
    )
    token_array = F.array(
        match_token("customer_email"),
        match_token("customer_street", "customer_zipcode"),
    )
    customer_tokens = contacts.distinct().select(
        "customer_id", F.explode(token_array).alias("token")
    )
    tokens = checkpoint(customer_tokens.distinct())
    account_groups = group_by_shared_tokens(
        tokens.select("customer_id").distinct(), tokens, "customer_id"
    )
    return with_group_aggregates(
        account_groups, "group_id", "customer_id", group_size=(F.sum, F.lit(1))
    )
