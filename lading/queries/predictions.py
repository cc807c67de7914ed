"""Model queries that use a holdout period to compare predictions with actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lading.models.forecast import forecast_weekly_orders
from lading.models.lateness import predict_late_risk, predict_shipping_days
from lading.models.service_areas import assign_service_areas
from lading.queries.inputs import build_untranslated_star
from lading.schema import DIM_CUSTOMER

HELD_OUT_FROM = date(2023, 1, 1)

# The Monday 13 weeks before year end, so that the forecast horizon covers the seasonal peak.
FORECAST_ORIGIN = date(2023, 10, 2)


def late_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each holdout order's late-delivery probability from features known at order time."""
    return predict_late_risk(
        build_untranslated_star(spark, folder).orders(), HELD_OUT_FROM
    )


def shipping_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each holdout order's shipping days from features known at order time."""
    return predict_shipping_days(
        build_untranslated_star(spark, folder).orders(), HELD_OUT_FROM
    )


def order_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual orders per market for the 13 weeks through the year-end peak."""
    return forecast_weekly_orders(
        build_untranslated_star(spark, folder).orders(), FORECAST_ORIGIN
    )


def customer_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers by location into 12 service areas."""
    return assign_service_areas(
        build_untranslated_star(spark, folder).table(DIM_CUSTOMER)
    )
