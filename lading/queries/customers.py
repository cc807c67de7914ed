"""Customer queries: history, value, retention and account linking."""

from pyspark.sql import DataFrame, SparkSession

from lading.plans import customers
from lading.queries.inputs import order_lines, build_untranslated_star
from lading.queries.shared_sql import (
    round_to_cents_sql,
    connected_components_sql,
    with_line_ctes,
)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of segment and address changes, which the dimension omits."""
    return customers.customer_history(build_untranslated_star(spark, folder))


_TRACKED = "customer_segment, customer_city, customer_state, customer_zipcode"
_IN_TIME = "WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, row_seq)"
CUSTOMER_HISTORY_SQL = with_line_ctes(f"""
SELECT customer_id, row_number() OVER in_time AS version_no, {_TRACKED},
    order_date AS valid_from, lead(order_date) OVER in_time AS valid_to
FROM (
    SELECT * FROM accepted WHERE customer_id IS NOT NULL AND order_date IS NOT NULL {_IN_TIME}
    QUALIFY [{_TRACKED}] IS DISTINCT FROM lag([{_TRACKED}]) OVER in_time)
{_IN_TIME}""")


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, late deliveries, first and last order, products and sales per customer."""
    star = build_untranslated_star(spark, folder)
    return customers.customer_scorecard(star.orders(), star.items())


CUSTOMER_SCORECARD_SQL = with_line_ctes(f"""
SELECT h.order_customer_id, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (h.flagged) AS flagged_orders,
    count(DISTINCT order_id) FILTER (h.cancelled) AS cancelled_orders,
    min(h.order_date) AS first_order, max(h.order_date) AS last_order,
    count(DISTINCT i.order_item_cardprod_id) AS products,
    sum({round_to_cents_sql("i.gross_sales")})::DOUBLE AS gross_sales
FROM headers h LEFT JOIN items i USING (order_id)
WHERE h.order_customer_id IS NOT NULL GROUP BY ALL""")


def reorder_after_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 90-day reorder rates after late and on-time orders."""
    return customers.reorder_rates(build_untranslated_star(spark, folder).orders())


REORDER_AFTER_LATE_DELIVERY_SQL = with_line_ctes("""
WITH dated AS (SELECT * FROM headers WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT o.customer_segment, NOT o.on_time AS was_late, count(*) AS shipped_orders,
    count(*) FILTER (later.order_date <= o.order_date + INTERVAL 90 DAY) AS followed_orders,
    followed_orders / shipped_orders AS reorder_rate
FROM dated o ASOF LEFT JOIN dated later
    ON o.order_customer_id = later.order_customer_id AND o.order_date < later.order_date
WHERE o.shipped GROUP BY o.customer_segment, was_late""")


def customer_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per market and month, with subtotals and a grand total."""
    return customers.estimate_reach(build_untranslated_star(spark, folder))


def customer_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs linked by a shared email or street address."""
    return customers.link_accounts(order_lines(spark, folder))


CUSTOMER_ACCOUNT_GROUPS_SQL = f"""
WITH contacts AS (
    SELECT DISTINCT customer_id AS id, nullif(lower(trim(customer_email, ' ')), '') AS email,
        nullif(lower(trim(customer_street, ' ')), '') AS street,
        nullif(lower(trim(customer_zipcode, ' ')), '') AS zip
    FROM order_lines WHERE customer_id IS NOT NULL),
links AS (
    SELECT id AS a, id AS b FROM contacts
    UNION SELECT x.id, y.id FROM contacts x JOIN contacts y USING (email)
    UNION SELECT x.id, y.id FROM contacts x JOIN contacts y USING (street, zip))
SELECT node AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM ({connected_components_sql("links")})"""
