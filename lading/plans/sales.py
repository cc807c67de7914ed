"""Sales and margin metrics.

``items`` and ``orders`` have one row per order item and per order, as returned by
:class:`StarSchema`. Returns and cancellations are included. Items are aggregated before any join,
to avoid skew from best-selling products or very large orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.delivery import is_flagged_late
from lading.functions.numbers import is_finite, to_cents
from lading.operators.frames import grand_total, sum_columns
from lading.operators.joins import lookup
from lading.operators.ordered import add_window_columns, sort_into_partitions
from lading.plans.star import Tables, with_product_names
from lading.schema import DIM_PRODUCT


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order's item totals alongside its header amounts, which cover only one line."""
    totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum(to_cents("sales_per_customer")).cast("double").alias("total_sales"),
        F.sum(to_cents("order_profit_per_order")).cast("double").alias("total_profit"),
    )
    headers = orders.select(
        "order_id",
        F.col("sales_per_customer").alias("header_sales"),
        F.col("order_profit_per_order").alias("header_profit"),
    )
    return headers.join(totals, "order_id", "left").fillna(0, totals.columns[1:])


def category_profitability(items: DataFrame, dimensions: Tables) -> DataFrame:
    """Compute sales, discounts, profit and margin by product department and category."""
    measures = ["item_count", "gross_sales", "discount", "net_sales", "profit"]
    group_keys = ["department_id", "product_category_id"]
    per_product = (
        _with_margins(items)
        .groupBy("order_item_cardprod_id")
        .agg(*sum_columns(*measures))
    )
    totals = (
        lookup(
            per_product,
            dimensions[DIM_PRODUCT],
            {"order_item_cardprod_id": "product_card_id"},
        )
        .groupBy(*group_keys)
        .agg(*sum_columns(*measures))
    )
    return with_product_names(totals, dimensions).select(
        *group_keys,
        "department_name",
        "category_name",
        *measures,
        F.try_divide("profit", "net_sales").alias("margin"),
    )


def margin_by_discount(items: DataFrame) -> DataFrame:
    """Compute margin and loss-making item count by segment and rounded discount percentage."""
    discount_rate = F.col("order_item_discount_rate")
    discount_pct = F.when(
        discount_rate.between(0, 1), F.round(discount_rate * 100).cast("bigint")
    )
    return (
        _with_margins(items)
        .withColumn("loss_items", (F.col("profit") < 0).cast("int"))
        .groupBy("customer_segment", discount_pct.alias("discount_pct"))
        .agg(*sum_columns("item_count", "loss_items", "net_sales", "profit"))
        .withColumn("margin", F.try_divide("profit", "net_sales"))
    )


def rank_products(items: DataFrame) -> DataFrame:
    """Rank all products by descending gross sales and add the cumulative share of sales."""
    products = (
        items.filter(F.isnotnull("product_card_id"))
        .groupBy("product_card_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(F.zeroifnull("order_item_quantity")).alias("units"),
            F.sum(to_cents("gross_sales")).alias("sales"),
        )
    )
    partitioned = sort_into_partitions(products, F.desc("sales"), "product_card_id")
    ranked = add_window_columns(
        partitioned, running_sum={"sales_rank": F.lit(1), "so_far": F.col("sales")}
    )
    total_sales = grand_total(partitioned, "sales").cast("double")
    return ranked.select(
        "product_card_id",
        "item_count",
        "units",
        F.col("sales").cast("double").alias("gross_sales"),
        "sales_rank",
        F.try_divide(F.col("so_far").cast("double"), total_sales).alias(
            "cumulative_share"
        ),
    )


def late_sales_exposure(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders and sales flagged late by category and shipping mode.

    An order is counted once per category.
    """
    order_category_sales = items.groupBy("order_id", "category_id").agg(
        F.sum(to_cents("gross_sales")).alias("sales")
    )
    shipments = orders.select(
        "order_id", "shipping_mode", is_flagged_late().alias("is_late")
    )
    late_sales = F.when(F.col("is_late"), F.col("sales")).otherwise(0)
    return (
        order_category_sales.join(shipments, "order_id")
        .groupBy("category_id", "shipping_mode")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_late").alias("late_orders"),
            F.sum("sales").cast("double").alias("gross_sales"),
            F.sum(late_sales).cast("double").alias("late_sales"),
        )
    )


def _with_margins(items: DataFrame) -> DataFrame:
    """Filter to items whose amounts are all finite, and add net sales and profit."""
    gross = F.col("gross_sales")
    discount = F.col("order_item_discount")
    ratio = F.col("order_item_profit_ratio")
    return items.filter(
        is_finite(gross) & is_finite(discount) & is_finite(ratio)
    ).withColumns(
        {
            "item_count": F.lit(1),
            "discount": discount,
            "net_sales": gross - discount,
            "profit": (gross - discount) * ratio,
        }
    )
