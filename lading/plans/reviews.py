"""Manual address reviews of quarantined lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.dates import seconds_between
from lading.operators.dedup import first_per_key
from lading.operators.joins import join_next_event, lookup
from lading.schema import LANDED_AT, UNKNOWN

RELEASED = "released"
HELD = "held"
UNREVIEWED = "unreviewed"


def apply_reviews(quarantined: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the ``review_id`` of the customer's latest timestamped review, and the ``outcome``.

    A line is released only if that review has a 'release' verdict and a known city, which then
    replaces the line's ``customer_city``.
    """
    valid_reviews = reviews.dropna(subset=["customer_id", "reviewed_at"])
    latest = first_per_key(
        valid_reviews, "customer_id", F.desc("reviewed_at"), F.desc("review_id")
    )
    is_released = (F.col("verdict") == "release") & (F.col("found_city") != UNKNOWN)
    decisions = latest.select(
        "customer_id",
        "review_id",
        F.when(is_released, F.col("found_city")).alias("_city"),
    )
    outcome = (
        F.when(F.isnotnull("_city"), RELEASED)
        .when(F.isnotnull("review_id"), HELD)
        .otherwise(UNREVIEWED)
    )
    return (
        lookup(quarantined, decisions, ["customer_id"])
        .withColumns(
            {"outcome": outcome, "customer_city": F.coalesce("_city", "customer_city")}
        )
        .drop("_city")
    )


def measure_turnaround(
    quarantined: DataFrame, reviews: DataFrame, within_days: int = 90
) -> DataFrame:
    """Add the customer's first review since the line landed, and the wait time in whole hours.

    ``review_id``, ``verdict`` and ``wait_hours`` are null if no review follows within
    ``within_days`` days.
    """
    events = reviews.select("customer_id", "review_id", "verdict", "reviewed_at")
    joined = join_next_event(
        quarantined, events, "customer_id", LANDED_AT, "reviewed_at"
    )
    landed_at = F.col(LANDED_AT)
    reviewed_at = F.col("reviewed_at")
    within_limit = reviewed_at - landed_at <= F.lit(timedelta(days=within_days))
    review_columns = {
        "review_id": F.col("review_id"),
        "verdict": F.col("verdict"),
        "wait_hours": F.floor(seconds_between(landed_at, reviewed_at) / 3600),
    }
    return joined.select(
        *quarantined.columns,
        *[
            F.when(within_limit, value).alias(name)
            for name, value in review_columns.items()
        ]
    )
