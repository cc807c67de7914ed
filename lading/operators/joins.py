"""Skew-tolerant joins that preserve the grain of the left side."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.operators.frames import get_shuffle_partitions, union_all
from lading.operators.ordered import add_window_columns, sort_into_partitions

MAX_BROADCAST_KEYS = 500_000


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, on: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Left join the non-key columns of ``dim_df`` to ``fact_df``. Null or unmatched keys get nulls.

    ``on`` lists the join keys, or maps their names in ``fact_df`` to those in ``dim_df``. Keys must
    be unique in ``dim_df``. Spark broadcasts the dimension if it is small enough, and otherwise
    splits skewed partitions.
    """
    key_pairs = on.items() if isinstance(on, Mapping) else [(name, name) for name in on]
    aliases = {key: f"_key_{key}" for _, key in key_pairs}
    lookup_df = dim_df.dropna(subset=list(aliases)).withColumnsRenamed(aliases)
    # AQE splits a skewed join only if the join itself shuffles both sides. With plain equality, a
    # dimension just grouped by its key would not be reshuffled. Null-safe equality partitions by a
    # different expression, which forces that shuffle.
    conditions = [
        F.col(column).eqNullSafe(F.col(aliases[key])) for column, key in key_pairs
    ]
    return fact_df.join(lookup_df, conditions, "left").drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large stored table with a null-safe semi join on all columns of ``keys``.

    A range predicate on the first key column lets the scan skip files and row groups. The join
    is broadcast if there are at most ``MAX_BROADCAST_KEYS`` keys, and shuffled otherwise.
    """
    first_key = F.col(keys.columns[0])
    key_stats = keys.agg(
        F.min(first_key), F.max(first_key), F.count(first_key), F.count("*")
    )
    low, high, non_null_count, key_count = key_stats.first()
    in_range = df.filter(
        first_key.between(low, high)
        | (first_key.isNull() & (non_null_count < key_count))
    )
    distinct_keys = keys.distinct().toDF(*[f"_key_{name}" for name in keys.columns])
    conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    if key_count <= MAX_BROADCAST_KEYS:
        distinct_keys = F.broadcast(distinct_keys)
    return in_range.join(distinct_keys, conditions, "left_semi")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates to each row, like a window aggregation but salted to handle skew.

    Each aggregate pairs ``F.min``, ``F.max`` or ``F.sum`` with its input column. Rows are salted
    with a hash of ``salt_by``, so a single task only merges a key's partial aggregates, at most
    one per shuffle partition. Rows with a null key get nulls.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()]
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "_salt"], "left").select(
        *df.columns, *aggregates
    )


def join_next_event(
    df: DataFrame, events: DataFrame, key: str, row_time_col: str, event_time_col: str
) -> DataFrame:
    """Join each row to its key's earliest event at or after the row's time (forward as-of join).

    Unmatched rows get nulls. Ties between events are broken by their other columns, in order. Rows
    and events are unioned and sorted, so cost scales with the sum of their sizes rather than the
    product, as it would in a range join.
    """
    event_cols = [name for name in events.columns if name != key]
    keyed_rows = df.select(
        F.when(F.isnotnull(row_time_col), F.col(key)).alias("_key"),
        F.col(row_time_col).alias("_time"),
        F.struct("*").alias("_row"),
    )
    keyed_events = events.dropna(subset=[key, event_time_col]).select(
        F.col(key).alias("_key"),
        F.col(event_time_col).alias("_time"),
        F.struct(*event_cols).alias("_event"),
    )
    # Nulls sort first, so a row precedes any events with the same timestamp.
    timeline = sort_into_partitions(
        union_all([keyed_rows, keyed_events.distinct()]),
        "_key",
        "_time",
        "_event",
        "_row",
    )
    matched = add_window_columns(
        timeline, ["_key"], following={"_next": F.col("_event")}
    )
    return matched.filter(F.isnotnull("_row")).select("_row.*", "_next.*")
