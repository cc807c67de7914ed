"""Change detection between two snapshots of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.columns import true_condition_names


def compare_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``change`` for each inserted, updated or deleted row.

    Updates also list their ``changed_columns`` in sorted order. Value comparisons are null-safe,
    NaN equals NaN, and 0.0 equals -0.0.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.col(key).alias("key_value"), F.struct("*").alias(alias))

    old, new = F.col("old"), F.col("new")
    changed_cols = true_condition_names(
        {c: ~old[c].eqNullSafe(new[c]) for c in sorted(before.columns)}
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols_csv = F.when(change_type == "updated", F.array_join("differing", ","))
    return (
        to_keyed_struct(before, "old")
        .join(to_keyed_struct(after, "new"), "key_value", "full")
        .withColumn("differing", changed_cols)
        .filter(F.size("differing") > 0)
        .select(
            "key_value",
            change_type.alias("change"),
            changed_cols_csv.alias("changed_columns"),
        )
    )
