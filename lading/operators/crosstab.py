"""Contingency tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.frames import union_all
from lading.workspace import checkpoint


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return ``line_count`` for every pair of row and column labels, with 0 for unobserved pairs.

    Rows with a null in either column are dropped. The result is in long format (one row per cell),
    which preserves label types and supports high cardinality. Only the shorter axis is collected
    into an array, whose length is at most the square root of the output row count.
    """
    counts = checkpoint(df.dropna(subset=[row, column]).groupBy(row, column).count())
    cardinalities = counts.agg(
        *[F.approx_count_distinct(axis).alias(axis) for axis in (row, column)]
    )
    short_axis, long_axis = sorted(
        (row, column), key=cardinalities.first().asDict().get
    )
    short_axis_labels = counts.select(F.collect_set(short_axis)).scalar()
    all_pairs = (
        counts.select(long_axis)
        .distinct()
        .withColumn("labels", short_axis_labels)
        .select(long_axis, F.explode("labels").alias(short_axis))
    )
    return (
        union_all([counts, all_pairs])
        .groupBy(row, column)
        .agg(F.zeroifnull(F.sum("count")).alias("line_count"))
    )
