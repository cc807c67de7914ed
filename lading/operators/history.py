"""Attribute history and conflict detection by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.columns import string_array
from lading.operators.frames import union_all
from lading.operators.ordered import add_window_columns, sort_into_partitions
from lading.workspace import checkpoint


def build_scd2_history(
    df: DataFrame, key: str, attributes: Sequence[str], time_col: str, tie_breaker: str
) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per version of a key's attributes.

    Reverting to earlier values starts a new version, and comparisons are null-safe. ``valid_to``
    is the next version's ``valid_from``, or null for the current version. A key may have any
    number of rows; rows with a null key or timestamp are dropped.
    """
    states = df.select(
        key, time_col, tie_breaker, F.struct(*attributes).alias("_state")
    )
    # Checkpoint so that the filter and range-partition sampling don't each recompute these columns.
    valid_states = checkpoint(states).dropna(subset=[key, time_col])
    timeline = sort_into_partitions(valid_states, key, time_col, tie_breaker)
    with_previous = add_window_columns(
        timeline, [key], previous={"_before": F.col("_state")}
    )
    changes = with_previous.filter(~F.col("_state").eqNullSafe(F.col("_before")))
    versions = add_window_columns(
        changes,
        [key],
        running_sum={"version_no": F.lit(1)},
        following={"valid_to": F.col(time_col)},
    )
    return versions.select(
        key, "version_no", "_state.*", F.col(time_col).alias("valid_from"), "valid_to"
    )


def find_conflicts(
    df: DataFrame, attributes_by_key: Mapping[str, Sequence[str]], seq_col: str
) -> DataFrame:
    """Find attributes that have more than one distinct value for the same key value.

    ``attributes_by_key`` maps each key column to the attributes to check. ``overruled_lines``
    counts rows that differ from the key's row with the lowest ``seq_col``. Null counts as a value.
    """
    checks = [
        (key, name)
        for key, attributes in attributes_by_key.items()
        for name in attributes
    ]
    unpivoted_dfs = []
    for key, attributes in attributes_by_key.items():
        variants = (
            df.filter(F.isnotnull(key))
            .groupBy(key, *attributes)
            .agg(F.count("*").alias("lines"), F.min(seq_col).alias("first"))
        )
        values = F.posexplode(
            F.array(*[F.col(name).cast("string") for name in attributes])
        )
        unpivoted_dfs.append(
            variants.select(
                F.col(key).alias("key_value"),
                "lines",
                "first",
                values.alias("check_no", "value"),
            ).withColumn(
                "check_no", F.col("check_no") + checks.index((key, attributes[0]))
            )
        )
    return (
        union_all(unpivoted_dfs)
        .groupBy("check_no", "key_value", "value")
        .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"))
        .groupBy("check_no", "key_value")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("lines").alias("line_count"),
            (F.sum("lines") - F.min_by("lines", "first")).alias("overruled_lines"),
        )
        .filter(F.col("value_count") > 1)
        .select(
            F.get(string_array(key for key, _ in checks), "check_no").alias(
                "key_column"
            ),
            "key_value",
            F.get(string_array(name for _, name in checks), "check_no").alias(
                "attribute"
            ),
            "value_count",
            "line_count",
            "overruled_lines",
        )
    )
