"""Per-group outlier detection by iterative sigma clipping."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.columns import holds
from lading.functions.numbers import is_finite
from lading.operators.frames import union_all
from lading.operators.joins import lookup
from lading.workspace import checkpoint, scratch_folder, materialise_to_parquet

# Values are quantised to this many integer steps across their group's range before summing.
_QUANTISATION_STEPS = 2.0**40

# Values within this relative tolerance of the threshold count as equal to it and are kept.
_TIE_TOLERANCE = 1e-9


def trim_outliers(
    df: DataFrame, group_col: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Return the rows removed by iterative sigma clipping, each with its 1-based ``trim_pass``.

    Each pass removes rows more than ``sigmas`` sample standard deviations from the mean of their
    group's remaining rows. Iteration stops when a pass removes nothing. Null groups and
    non-finite values are ignored.

    Equal values in a group get the same result, so passes operate on value counts, and only on
    groups changed by the previous pass. Sums are exact, so results don't depend on partitioning.
    """
    valid_df = df.filter(F.isnotnull(group_col) & is_finite(value_col))
    counts = valid_df.groupBy(
        F.col(group_col).alias("group"), F.col(value_col).alias("value")
    ).count()
    with scratch_folder(df.sparkSession) as folder:
        flagged, outliers_by_pass = (
            materialise_to_parquet(counts.withColumn("outlying", F.lit(False)), folder),
            [],
        )
        for trim_pass in count(1):
            flagged = materialise_to_parquet(
                _flag_outliers(
                    _quantise_remaining_values(flagged, trim_pass == 1), sigmas
                ),
                folder,
            )
            outliers = flagged.filter("outlying").select("group", "value")
            outliers_by_pass.append(
                outliers.withColumn("trim_pass", F.lit(trim_pass).cast("bigint"))
            )
            if outliers.isEmpty():
                break
        all_outliers = checkpoint(union_all(outliers_by_pass))
    joined = lookup(valid_df, all_outliers, {group_col: "group", value_col: "value"})
    return joined.filter(F.isnotnull("trim_pass"))


def _quantise_remaining_values(
    flagged: DataFrame, include_unchanged: bool
) -> DataFrame:
    """Quantise each remaining value to an integer ``step`` between its group's min and max."""
    inlier_value = F.when(~F.col("outlying"), F.col("value"))
    bounds = flagged.groupBy("group").agg(
        F.min(inlier_value).alias("low"),
        F.max(inlier_value).alias("high"),
        F.max("outlying").alias("changed"),
    )
    low, high, value = (F.col(name) / 2 for name in ("low", "high", "value"))
    active_groups = bounds.filter((F.col("changed") | include_unchanged) & (low < high))
    step = F.rint((value - low) / (high - low) * _QUANTISATION_STEPS).cast("bigint")
    with_bounds = lookup(
        flagged.filter(~F.col("outlying")), active_groups, ["group"]
    ).dropna(subset="low")
    return with_bounds.select("group", "value", "count", step.alias("step"))


def _flag_outliers(values: DataFrame, sigmas: float) -> DataFrame:
    step = F.col("step").cast("decimal(13,0)")
    weight = F.col("count")
    row_count = F.sum(weight)
    total, sum_squares = (
        F.sum(weight * power).cast("double") for power in (step, step * step)
    )
    moments = values.groupBy("group").agg(
        (total / row_count).alias("mean"),
        F.sqrt((sum_squares - total * total / row_count) / (row_count - 1)).alias(
            "deviation"
        ),
    )
    threshold = sigmas * (1 + _TIE_TOLERANCE) * F.col("deviation")
    is_outlier = holds(F.abs(F.col("step") - F.col("mean")) > threshold).alias(
        "outlying"
    )
    return lookup(values, moments, ["group"]).select(
        "group", "value", "count", is_outlier
    )
