"""Delivery performance queries. Each order is counted once, using its first accepted line."""

from pyspark.sql import DataFrame, SparkSession

from lading.plans import delivery
from lading.queries.inputs import build_untranslated_star, build_translated_star
from lading.queries.shared_sql import PLACE_COLUMNS_SQL, with_line_ctes, union_all_sql


def on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The share of shipped orders that went out on time, by shipping mode and market."""
    return delivery.on_time_rate(
        delivery.add_order_measures(build_untranslated_star(spark, folder).orders())
    )


ON_TIME_RATE_SQL = with_line_ctes("""
SELECT shipping_mode, market, count(*) AS orders, count(*) FILTER (cancelled) AS cancelled_orders,
    count(*) FILTER (shipped) AS shipped_orders, count(*) FILTER (on_time) AS on_time_orders,
    on_time_orders / nullif(shipped_orders, 0) AS on_time_rate
FROM headers GROUP BY shipping_mode, market""")


def late_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders flagged late by region and shipping mode (a proxy for the carrier)."""
    measures_df = delivery.add_order_measures(
        build_translated_star(spark, folder).orders()
    )
    return delivery.late_risk_distribution(measures_df)


LATE_RISK_DISTRIBUTION_SQL = with_line_ctes("""
SELECT order_region, shipping_mode, count(*) AS orders, count(*) FILTER (flagged) AS flagged_orders,
    flagged_orders / count(*) AS flagged_share,
    flagged_orders / nullif(sum(flagged_orders) OVER (), 0) AS share_of_all_flagged
FROM headers GROUP BY order_region, shipping_mode""")


def lead_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean actual and scheduled shipping days by order month."""
    measures_df = delivery.add_order_measures(
        build_untranslated_star(spark, folder).orders()
    )
    return delivery.lead_time_trend(measures_df, grain="month")


LEAD_TIME_TREND_SQL = with_line_ctes(
    """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders,
    avg(days_real) AS mean_real_days, avg(days_scheduled) AS mean_scheduled_days,
    avg(lead_time_deviation) AS mean_deviation
FROM headers WHERE order_date IS NOT NULL AND lead_time_deviation IS NOT NULL GROUP BY ALL"""
)


def order_volume_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's order count and share of all orders."""
    return delivery.order_volume(
        delivery.add_order_measures(build_untranslated_star(spark, folder).orders())
    )


ORDER_VOLUME_BY_MARKET_SQL = with_line_ctes("""
SELECT market, count(*) AS orders, count(*) / sum(count(*)) OVER () AS order_share
FROM headers GROUP BY market""")


def delivery_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up order volume and on-time rate at each geographic level, from city to grand total."""
    return delivery.drill_down(build_translated_star(spark, folder).orders())


DELIVERY_DRILLDOWN_SQL = with_line_ctes(f"""
SELECT list_count([{PLACE_COLUMNS_SQL}]) AS depth, *, on_time_orders / nullif(shipped_orders, 0) AS on_time_rate
FROM (
    SELECT {PLACE_COLUMNS_SQL}, count(*) AS orders, count(*) FILTER (shipped) AS shipped_orders,
        count(*) FILTER (on_time) AS on_time_orders
    FROM headers GROUP BY ROLLUP ({PLACE_COLUMNS_SQL}) HAVING count(*) > 0)""")


def rolling_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 28-day on-time rate per market and shipping mode."""
    return delivery.rolling_on_time_rate(
        build_untranslated_star(spark, folder).orders()
    )


ROLLING_ON_TIME_RATE_SQL = with_line_ctes("""
SELECT DISTINCT market, shipping_mode, order_day,
    count(*) OVER (PARTITION BY market, shipping_mode, order_day) AS day_orders,
    count(*) OVER recent AS orders_28d, avg(on_time::INT) OVER recent AS on_time_rate_28d
FROM (SELECT *, order_date::DATE AS order_day FROM headers WHERE shipped AND order_date IS NOT NULL)
WINDOW recent AS (PARTITION BY market, shipping_mode ORDER BY order_day
    RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)""")


def worst_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's five lanes (country and shipping mode) with the highest late rate."""
    return delivery.worst_lanes(build_translated_star(spark, folder).orders())


WORST_LANES_SQL = with_line_ctes("""
SELECT market, row_number() OVER (PARTITION BY market
        ORDER BY late_share DESC, shipped_orders DESC, order_country, shipping_mode) AS lane_rank,
    * EXCLUDE (market)
FROM (
    SELECT market, order_country, shipping_mode, count(*) AS shipped_orders,
        count(*) FILTER (NOT on_time) AS late_orders, late_orders / shipped_orders AS late_share
    FROM headers WHERE shipped AND shipping_mode IS NOT NULL
    GROUP BY market, order_country, shipping_mode HAVING count(*) >= 20)
QUALIFY lane_rank <= 5""")


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p50, p90 and p99 shipping days per region and mode, for setting realistic SLAs."""
    return delivery.lead_time_percentiles(build_translated_star(spark, folder).orders())


LEAD_TIME_PERCENTILES_SQL = with_line_ctes("""
SELECT order_region, shipping_mode, count(*) AS shipped_orders,
    avg(days_scheduled) AS mean_scheduled_days, quantile_disc(days_real, 0.5) AS p50_days,
    quantile_disc(days_real, 0.9) AS p90_days, quantile_disc(days_real, 0.99) AS p99_days
FROM headers WHERE shipped GROUP BY ALL""")


def open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's daily backlog of unshipped orders, including the overdue count."""
    return delivery.open_orders_by_day(build_untranslated_star(spark, folder).orders())


OPEN_ORDERS_BY_DAY_SQL = with_line_ctes("""
SELECT market, order_date::DATE + waited::INT AS backlog_day, count(*) AS open_orders,
    count(*) FILTER (waited >= days_scheduled) AS overdue_orders
FROM (
    SELECT market, order_date, days_scheduled,
        unnest(range(shipping_date::DATE - order_date::DATE)) AS waited
    FROM headers WHERE NOT cancelled)
GROUP BY ALL""")


def late_delivery_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the excess late rate by mode, location, segment, payment type, month and weekday."""
    return delivery.explain_lateness(build_translated_star(spark, folder).orders())


_ORDERS_BY_FACTOR = union_all_sql(
    f"""SELECT '{factor}' AS factor, {level_sql} AS level, (NOT on_time)::INT AS late,
        avg(late) OVER (PARTITION BY if(factor = 'shipping_mode', '', shipping_mode)) AS usual
    FROM headers WHERE shipped"""
    for factor, level_sql in {
        "shipping_mode": "shipping_mode",
        "market": "market",
        "order_region": "order_region",
        "customer_segment": "customer_segment",
        "payment_type": "payment_type",
        "month": "strftime(order_date, '%b')",
        "weekday": "strftime(order_date, '%a')",
    }.items()
)
LATE_DELIVERY_DRIVERS_SQL = with_line_ctes(f"""
SELECT factor, level, count(*) AS shipped_orders, sum(late)::BIGINT AS late_orders,
    avg(late) AS late_rate, avg(usual) AS expected_late_rate, avg(late - usual) AS excess_late_rate,
    sum(late - usual) / nullif(sqrt(sum(usual * (1 - usual))), 0) AS z_score,
    greatest(0, sum((sum(late - usual) ** 2 - sum(usual * (1 - usual))) / count(*))
        OVER (PARTITION BY factor))
    / (SELECT nullif(count(*) * var_pop(on_time::INT), 0) FROM headers WHERE shipped)
        AS factor_strength
FROM ({_ORDERS_BY_FACTOR}) GROUP BY factor, level""")
