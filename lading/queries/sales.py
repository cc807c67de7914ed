"""Sales and margin queries. Order items are deduplicated, keeping the first accepted line."""

from pyspark.sql import DataFrame, SparkSession

from lading.plans import sales
from lading.queries.inputs import build_untranslated_star
from lading.queries.shared_sql import round_to_cents_sql, with_line_ctes
from lading.schema import DIM_CATEGORY, DIM_DEPARTMENT, DIM_PRODUCT

_PRICED_ITEMS = """(
    SELECT *, gross_sales - order_item_discount AS net, net * order_item_profit_ratio AS gain
    FROM items WHERE isfinite(gross_sales) AND isfinite(order_item_discount)
        AND isfinite(order_item_profit_ratio))"""


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile order totals summed from items against the header's first-line amounts."""
    star = build_untranslated_star(spark, folder)
    return sales.reconcile_order_totals(star.orders(), star.items())


ORDER_TOTAL_RECONCILIATION_SQL = with_line_ctes(f"""
SELECT order_id, h.sales_per_customer AS header_sales, h.order_profit_per_order AS header_profit,
    count(i.row_seq) AS item_count, sum({round_to_cents_sql("i.sales_per_customer")})::DOUBLE AS total_sales,
    sum({round_to_cents_sql("i.order_profit_per_order")})::DOUBLE AS total_profit
FROM headers h LEFT JOIN items i USING (order_id) GROUP BY ALL""")


def category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, discounts, profit and margin by department and category."""
    star = build_untranslated_star(spark, folder)
    dimensions = {
        name: star.table(name) for name in (DIM_PRODUCT, DIM_CATEGORY, DIM_DEPARTMENT)
    }
    return sales.category_profitability(star.items(), dimensions)


CATEGORY_PROFITABILITY_SQL = with_line_ctes(f"""
SELECT p.department_id, p.product_category_id, d.department_name, k.category_name,
    count(*) AS item_count, sum(i.gross_sales) AS gross_sales,
    sum(i.order_item_discount) AS discount, sum(net) AS net_sales, sum(gain) AS profit,
    sum(gain) / nullif(sum(net), 0) AS margin
FROM {_PRICED_ITEMS} i
LEFT JOIN products p ON p.product_card_id = i.order_item_cardprod_id
LEFT JOIN departments d ON d.department_id = p.department_id
LEFT JOIN categories k ON k.category_id = p.product_category_id
GROUP BY ALL""")


def margin_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute margin and loss-making item counts by customer segment and discount rate."""
    return sales.margin_by_discount(build_untranslated_star(spark, folder).items())


MARGIN_BY_DISCOUNT_SQL = with_line_ctes(f"""
SELECT customer_segment,
    CASE WHEN order_item_discount_rate BETWEEN 0 AND 1
        THEN round(order_item_discount_rate * 100)::BIGINT END AS discount_pct,
    count(*) AS item_count, count(*) FILTER (gain < 0) AS loss_items, sum(net) AS net_sales,
    sum(gain) AS profit, sum(gain) / nullif(sum(net), 0) AS margin
FROM {_PRICED_ITEMS} GROUP BY ALL""")


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by sales, with cumulative share for Pareto analysis."""
    return sales.rank_products(build_untranslated_star(spark, folder).items())


PRODUCT_SALES_RANKING_SQL = with_line_ctes(f"""
SELECT product_card_id, item_count, units, sales::DOUBLE AS gross_sales,
    row_number() OVER best AS sales_rank,
    sum(sales) OVER best / nullif(sum(sales) OVER (), 0) AS cumulative_share
FROM (
    SELECT product_card_id, count(*) AS item_count,
        coalesce(sum(order_item_quantity), 0)::BIGINT AS units, sum({round_to_cents_sql("gross_sales")}) AS sales
    FROM items WHERE product_card_id IS NOT NULL GROUP BY ALL)
WINDOW best AS (ORDER BY sales DESC, product_card_id)""")


def late_sales_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and sales affected by late delivery, per category and shipping mode."""
    star = build_untranslated_star(spark, folder)
    return sales.late_sales_exposure(star.orders(), star.items())


LATE_SALES_EXPOSURE_SQL = with_line_ctes(f"""
SELECT i.category_id, h.shipping_mode, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (h.flagged) AS late_orders,
    sum({round_to_cents_sql("i.gross_sales")})::DOUBLE AS gross_sales,
    sum(if(h.flagged, {round_to_cents_sql("i.gross_sales")}, 0))::DOUBLE AS late_sales
FROM items i JOIN headers h USING (order_id) GROUP BY ALL""")
