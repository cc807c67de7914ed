"""Delivery status expressions for order lines. The predicates never return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED_STATUS = "Shipping canceled"


def lead_time_deviation() -> Column:
    """Return actual minus scheduled shipping days: positive when late, null if either is null."""
    return F.try_subtract("days_real", "days_scheduled")


def is_cancelled() -> Column:
    return F.col("delivery_status").eqNullSafe(CANCELLED_STATUS)


def is_shipped() -> Column:
    """True if the line isn't cancelled and has both actual and scheduled shipping days."""
    return F.col("lead_time_deviation").isNotNull() & ~is_cancelled()


def is_on_time() -> Column:
    return is_shipped() & (F.col("lead_time_deviation") <= 0)


def is_late() -> Column:
    return is_shipped() & (F.col("lead_time_deviation") > 0)


def is_flagged_late() -> Column:
    """True if the source system flagged the line as late, regardless of its shipping days."""
    return F.col("late_delivery_risk").eqNullSafe(1)
