"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.operators.joins import lookup
from lading.workspace import materialise_for_size_stats


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark plans this as a window group limit: each task keeps at most ``n`` rows per key before
    the shuffle, so a hot key does not skew it.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the first row per key, including any null values. Null keys form a single group."""
    return top_n_per_key(df, [key], order_by, 1, "_rank").drop("_rank")


def mark_duplicates(
    df: DataFrame, key: Column, seq_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if a row with a lower ``seq_col`` has the same non-null ``key``.

    Duplicates are detected using only these two columns, and only the duplicates are joined back.
    They are broadcast when few; otherwise, joining on the unique ``seq_col`` avoids key skew.
    """
    keys = df.select(key.alias("key"), seq_col).dropna(subset="key")
    key_stats = keys.groupBy("key").agg(
        F.min(seq_col).alias("first"), F.count("*").alias("rows")
    )
    with_stats = lookup(keys, key_stats.filter(F.col("rows") > 1), ["key"])
    duplicates = with_stats.filter(F.col(seq_col) > F.col("first"))
    flags = materialise_for_size_stats(
        duplicates.select(seq_col, F.lit(True).alias(flag_col))
    )
    return df.join(flags, seq_col, "left").fillna({flag_col: False})
