"""Delivery performance metrics.

The input is one cleaned row per order with its geography columns, from
:meth:`lading.plans.star.StarSchema.orders` or, for a published warehouse,
:func:`lading.plans.star.order_view`. The four dashboard metrics take ``measures`` instead: the
output of :func:`add_order_measures`, either at order grain or summed to any coarser grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.functions.dates import day_of, period_start
from lading.functions.delivery import (
    is_cancelled,
    is_flagged_late,
    is_late,
    is_on_time,
    is_shipped,
)
from lading.operators.dedup import top_n_per_key
from lading.operators.frames import grand_total, sum_columns
from lading.schema import GEOGRAPHY_COLUMNS

CUBE_GRAIN = ("order_month", "market", "order_region", "shipping_mode")
CUBE_MEASURES = (
    "orders",
    "cancelled_orders",
    "flagged_orders",
    "shipped_orders",
    "on_time_orders",
    "real_days",
    "scheduled_days",
)
# These cover all orders with both day counts, whereas the day totals above exclude cancelled ones.
TREND_MEASURES = ("timed_orders", "timed_real_days", "timed_scheduled_days")


def add_order_measures(orders: DataFrame) -> DataFrame:
    """Add the additive measure columns to each order."""
    shipped = is_shipped()
    has_lead_times = F.isnotnull("lead_time_deviation")

    def value_or_zero(condition: Column, value: Column | int = 1) -> Column:
        return F.when(condition, value).otherwise(0)

    return orders.withColumns(
        {
            "orders": F.lit(1),
            "cancelled_orders": value_or_zero(is_cancelled()),
            "flagged_orders": value_or_zero(is_flagged_late()),
            "shipped_orders": value_or_zero(shipped),
            "on_time_orders": value_or_zero(is_on_time()),
            "real_days": value_or_zero(shipped, F.col("days_real")),
            "scheduled_days": value_or_zero(shipped, F.col("days_scheduled")),
            "timed_orders": value_or_zero(has_lead_times),
            "timed_real_days": value_or_zero(has_lead_times, F.col("days_real")),
            "timed_scheduled_days": value_or_zero(
                has_lead_times, F.col("days_scheduled")
            ),
        }
    )


def delivery_cube(orders: DataFrame) -> DataFrame:
    """Aggregate all additive measures by month, market, region and shipping mode."""
    measures = add_order_measures(orders).withColumn(
        "order_month", period_start("order_date", "month")
    )
    return measures.groupBy(*CUBE_GRAIN).agg(
        *sum_columns(*CUBE_MEASURES, *TREND_MEASURES)
    )


def on_time_rate(
    measures: DataFrame, by: Sequence[str] = ("shipping_mode", "market")
) -> DataFrame:
    """The share of shipped orders that kept their promise; null where none shipped."""
    totals = measures.groupBy(*by).agg(
        *sum_columns("orders", "cancelled_orders", "shipped_orders", "on_time_orders")
    )
    return totals.withColumn(
        "on_time_rate", F.try_divide("on_time_orders", "shipped_orders")
    )


def late_risk_distribution(
    measures: DataFrame, by: Sequence[str] = ("order_region", "shipping_mode")
) -> DataFrame:
    """Compute orders flagged late as a share of their group's orders and of all flagged orders."""
    totals = measures.groupBy(*by).agg(*sum_columns("orders", "flagged_orders"))
    total_flagged = grand_total(totals, "flagged_orders")
    return totals.withColumns(
        {
            "flagged_share": F.try_divide("flagged_orders", "orders"),
            "share_of_all_flagged": F.try_divide("flagged_orders", total_flagged),
        }
    )


def lead_time_trend(measures: DataFrame, grain: str = "month") -> DataFrame:
    """Average actual and scheduled shipping days by order day, week, month, quarter or year."""
    period_column = f"order_{grain}"
    order_count = F.sum("timed_orders")
    actual_days = F.sum("timed_real_days")
    scheduled_days = F.sum("timed_scheduled_days")
    return (
        measures.filter(F.col("timed_orders") > 0)
        .groupBy(period_start("order_date", grain).alias(period_column))
        .agg(
            order_count.alias("orders"),
            (actual_days / order_count).alias("mean_real_days"),
            (scheduled_days / order_count).alias("mean_scheduled_days"),
            ((actual_days - scheduled_days) / order_count).alias("mean_deviation"),
        )
        .filter(F.isnotnull(period_column))
    )


def order_volume(measures: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Compute each group's order count and share of the total, including cancelled orders."""
    totals = measures.groupBy(*by).agg(*sum_columns("orders"))
    return totals.withColumn(
        "order_share", F.col("orders") / grand_total(totals, "orders")
    )


def drill_down(
    orders: DataFrame, levels: Sequence[str] = GEOGRAPHY_COLUMNS
) -> DataFrame:
    """Roll up order volume and on-time rate over ``levels``; depth 0 is the grand total.

    Orders are pre-aggregated at the finest grain, so the rollup only expands aggregated rows.
    """
    measures = sum_columns("orders", "shipped_orders", "on_time_orders")
    depth = (len(levels) - F.bit_count(F.grouping_id())).cast("bigint").alias("depth")
    rollup = add_order_measures(orders).groupBy(*levels).agg(*measures).rollup(*levels)
    return rollup.agg(depth, *measures).select(
        "depth",
        *levels,
        "orders",
        "shipped_orders",
        "on_time_orders",
        F.try_divide("on_time_orders", "shipped_orders").alias("on_time_rate"),
    )


def rolling_on_time_rate(
    orders: DataFrame, days: int = 28, by: Sequence[str] = ("market", "shipping_mode")
) -> DataFrame:
    """Compute the on-time rate over the last ``days`` calendar days, per day with shipped orders.

    The window runs over daily totals, so its size depends on the date range, not on order volume.
    """
    daily_totals = (
        orders.filter(is_shipped())
        .groupBy(*by, day_of("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("day_orders"), F.count_if(is_on_time()).alias("on_time")
        )
        .filter(F.isnotnull("order_day"))
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(1 - days, 0)
    )
    rolling_orders = F.sum("day_orders").over(window)
    return daily_totals.withColumns(
        {
            f"orders_{days}d": rolling_orders,
            f"on_time_rate_{days}d": F.sum("on_time").over(window) / rolling_orders,
        }
    ).drop("on_time")


def worst_lanes(orders: DataFrame, top_n: int = 5, min_orders: int = 20) -> DataFrame:
    """Return each market's ``top_n`` lanes (country and shipping mode) by share of late orders.

    Lanes with fewer than ``min_orders`` shipped orders are excluded as too noisy to rank.
    """
    lanes = (
        orders.filter(is_shipped() & F.isnotnull("shipping_mode"))
        .groupBy("market", "order_country", "shipping_mode")
        .agg(
            F.count("*").alias("shipped_orders"),
            F.count_if(is_late()).alias("late_orders"),
        )
        .filter(F.col("shipped_orders") >= min_orders)
        .withColumn("late_share", F.col("late_orders") / F.col("shipped_orders"))
    )
    sort_order = [
        F.desc("late_share"),
        F.desc("shipped_orders"),
        "order_country",
        "shipping_mode",
    ]
    ranked = top_n_per_key(lanes, ["market"], sort_order, top_n, "lane_rank")
    return ranked.select(
        "market", F.col("lane_rank").cast("bigint"), *lanes.columns[1:]
    )


def lead_time_percentiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    by: Sequence[str] = ("order_region", "shipping_mode"),
) -> DataFrame:
    """Compute nearest-rank percentiles of actual shipping days for each group's shipped orders.

    The results are exact, as they come from a histogram of orders per whole number of days.
    """
    histogram = (
        orders.filter(is_shipped())
        .groupBy(*by, "days_real")
        .agg(F.count("*").alias("orders"), F.sum("days_scheduled").alias("scheduled"))
    )
    group_window = Window.partitionBy(*by)
    cumulative = histogram.withColumns(
        {
            "within": F.sum("orders").over(group_window.orderBy("days_real")),
            "all": F.sum("orders").over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("within") * 100 >= F.col("all") * percent
        return F.min(F.when(meets_threshold, F.col("days_real"))).alias(
            f"p{percent}_days"
        )

    return cumulative.groupBy(*by).agg(
        F.sum("orders").alias("shipped_orders"),
        (F.sum("scheduled") / F.sum("orders")).alias("mean_scheduled_days"),
        *map(compute_percentile, percentiles),
    )


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Count open (placed but not yet shipped) and overdue orders per market and day.

    Each order emits a +1 delta when it is placed or becomes overdue, and a -1 when it ships. It
    therefore needs at most three rows however long it stays open, and the backlog is a running
    sum of the daily deltas.
    """
    order_day = F.col("placed")
    ship_day = F.col("shipped")
    order_dates = (
        orders.filter(~is_cancelled())
        .withColumns(
            {"placed": day_of("order_date"), "shipped": day_of("shipping_date")}
        )
        .select("market", "placed", "shipped", "days_scheduled")
    )
    ships_late = F.col("days_scheduled") < F.datediff(ship_day, order_day)
    due_day = F.when(
        ships_late,
        F.date_add(order_day, F.greatest("days_scheduled", F.lit(0)).cast("int")),
    )

    def build_delta(day: Column, opened: int, overdue: Column) -> Column:
        return F.struct(
            day.alias("day"), F.lit(opened).alias("opened"), overdue.alias("overdue")
        )

    deltas = F.array(
        build_delta(order_day, 1, F.lit(0)),
        build_delta(due_day, 0, F.lit(1)),
        build_delta(ship_day, -1, F.when(ships_late, -1).otherwise(0)),
    )
    daily_deltas = (
        order_dates.select("market", F.inline(F.when(order_day < ship_day, deltas)))
        .filter(F.isnotnull("day"))
        .groupBy("market", "day")
        .agg(*sum_columns("opened", "overdue"))
    )
    market_window = Window.partitionBy("market").orderBy("day")
    backlog = daily_deltas.withColumns(
        {
            "open_orders": F.sum("opened").over(market_window),
            "overdue_orders": F.sum("overdue").over(market_window),
            "last_day": F.date_sub(F.lead("day").over(market_window), 1),
        }
    )
    return backlog.filter(F.col("open_orders") > 0).select(
        "market",
        F.explode(F.sequence("day", "last_day")).alias("backlog_day"),
        "open_orders",
        "overdue_orders",
    )


def explain_lateness(orders: DataFrame) -> DataFrame:
    """Measure each factor's association with late delivery, with one row per factor and level.

    Scheduled lead times vary widely by shipping mode, so every other factor is compared with the
    late rate expected from its mix of modes; the mode itself is compared with the overall rate.
    ``excess_late_rate`` is the observed minus the expected rate, and ``z_score`` is that
    difference in standard errors. ``factor_strength`` is the share of the variance in lateness
    that the factor explains, minus the share expected by chance given its number of levels.
    """
    factors = {
        "shipping_mode": F.col("shipping_mode"),
        "market": F.col("market"),
        "order_region": F.col("order_region"),
        "customer_segment": F.col("customer_segment"),
        "payment_type": F.col("payment_type"),
        "month": F.monthname("day"),
        "weekday": F.dayname("day"),
    }
    factor_levels = F.map_from_arrays(F.lit(list(factors)), F.array(*factors.values()))
    counts = (
        orders.filter(is_shipped())
        .withColumns({"day": day_of("order_date"), "is_late": is_late()})
        .select(
            "shipping_mode",
            "is_late",
            F.explode(factor_levels).alias("factor", "level"),
        )
        .groupBy("factor", "level", "shipping_mode")
        .agg(
            F.count("*").alias("shipped_orders"),
            F.count_if("is_late").alias("late_orders"),
        )
    )
    shipped = F.col("shipped_orders")
    late = F.col("late_orders")
    factor_window = Window.partitionBy("factor")
    baseline_window = Window.partitionBy(
        "factor", F.when(F.col("factor") != "shipping_mode", F.col("shipping_mode"))
    )
    baseline_rate = F.col("usual_rate")
    level_stats = (
        counts.withColumn(
            "usual_rate",
            F.sum(late).over(baseline_window) / F.sum(shipped).over(baseline_window),
        )
        .groupBy("factor", "level")
        .agg(
            *sum_columns("shipped_orders", "late_orders"),
            F.sum(shipped * baseline_rate).alias("expected"),
            F.sum(shipped * baseline_rate * (1 - baseline_rate)).alias("variance"),
        )
    )
    excess = late - F.col("expected")
    total_late = F.sum(late).over(factor_window)
    total_sum_sq = total_late * (1 - total_late / F.sum(shipped).over(factor_window))
    factor_sum_sq = F.sum((excess**2 - F.col("variance")) / shipped).over(factor_window)
    return level_stats.select(
        "factor",
        "level",
        "shipped_orders",
        "late_orders",
        (late / shipped).alias("late_rate"),
        (F.col("expected") / shipped).alias("expected_late_rate"),
        (excess / shipped).alias("excess_late_rate"),
        F.try_divide(excess, F.sqrt("variance")).alias("z_score"),
        F.try_divide(F.greatest(factor_sum_sq, F.lit(0.0)), total_sum_sq).alias(
            "factor_strength"
        ),
    )
