"""Forecast weekly order volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lading.functions.dates import day_of
from lading.operators.frames import grand_total
from lading.workspace import checkpoint

# Additive smoothing: this pseudocount of orders shrinks each seasonal factor towards 1.
_PRIOR_ORDERS = 10.0


def forecast_weekly_orders(
    orders: DataFrame, origin: date, weeks: int = 13, base_weeks: int = 26
) -> DataFrame:
    """Return forecast and actual weekly orders per market for ``weeks`` weeks from ``origin``.

    The forecast is the market's weekly mean over the ``base_weeks`` before ``origin``, times a
    seasonal factor: the ratio of orders on the same calendar days to the base period's weekly mean
    in prior years. The factor is pooled across markets because a small market has too little data
    to estimate its own. Orders on or after ``origin`` are used only for ``actual_orders``.
    """
    if weeks + base_weeks > 52:
        raise ValueError("The base period and the forecast must fit into one year")
    daily_counts = checkpoint(
        orders.groupBy("market", day_of("order_date").alias("day")).count()
    )

    # Shift each date forward by whole years until it falls in or after the base period.
    base_start = F.lit(origin - timedelta(weeks=base_weeks))
    years_back = F.greatest(
        F.ceil(F.months_between(base_start, "day") / 12), F.lit(0)
    ).cast("int")
    week = F.floor(F.datediff(F.add_months("day", years_back * 12), F.lit(origin)) / 7)
    aligned = daily_counts.withColumns({"years_back": years_back, "week": week})
    is_base_period = F.col("week") < 0
    is_current_year = F.col("years_back") == 0
    base_mean = F.when(is_base_period, F.col("count") / base_weeks)

    # Exclude years whose data starts well into the base period; they would inflate the factor.
    prior_years = (
        aligned.filter(~is_current_year)
        .groupBy("years_back", "week")
        .agg(F.sum("count").alias("count"))
        .withColumn("first_week", F.min("week").over(Window.partitionBy("years_back")))
        .filter(F.col("first_week") <= 1 - base_weeks)
        .withColumn("usual", base_mean)
    )
    baseline = F.zeroifnull(grand_total(prior_years, "usual"))
    seasonal_counts = prior_years.groupBy("week").agg(
        F.sum("count").alias("in_earlier_years")
    )
    seasonal_factor = (F.zeroifnull("in_earlier_years") + _PRIOR_ORDERS) / (
        baseline + _PRIOR_ORDERS
    )

    actuals = (
        aligned.filter(is_current_year)
        .groupBy("market", "week")
        .agg(F.sum("count").alias("actual"))
    )
    return (
        aligned.filter(F.col("day") < origin)
        .groupBy("market")
        .agg(F.zeroifnull(F.sum(F.when(is_current_year, base_mean))).alias("level"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .join(seasonal_counts, "week", "left")
        .join(actuals, ["market", "week"], "left")
        .select(
            "market",
            F.date_add(F.lit(origin), F.col("week") * 7).alias("week_start"),
            F.zeroifnull("actual").alias("actual_orders"),
            (F.col("level") * seasonal_factor).alias("forecast_orders"),
        )
    )
