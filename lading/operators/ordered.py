"""Order-dependent operations that avoid moving a whole table or group into a single task.

A regular window sorts each window partition in one task. Here rows are instead range-partitioned
into sorted partitions of even size, regardless of group. Each partition is processed
independently, and small per-partition aggregates carry state across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lading.functions.columns import any_of, long_array
from lading.workspace import checkpoint

SLICE, POSITION = "_slice", "_position"

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def sort_into_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort rows, adding a 0-based partition ID and position within it.

    ``order_by`` must have no ties. Partition boundaries come from a random sample, so the result
    is checkpointed to give every downstream action and task retry the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint(
        sorted_df.withColumns({SLICE: F.spark_partition_id(), POSITION: position})
    )


def number_rows(
    df: DataFrame, order_by: Column | str, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, ordered by ``order_by``."""
    partitioned = sort_into_partitions(df, order_by)
    sizes = dict(
        partitioned.groupBy(SLICE).count().collect()
    )  # One row per shuffle partition.
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    row_number = F.get(long_array(offsets), SLICE) + F.col(POSITION)
    return partitioned.withColumn(output_col, row_number).drop(SLICE, POSITION)


def add_window_columns(
    partitioned: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    running_sum: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named window columns to the output of ``sort_into_partitions``.

    The sort order must begin with ``group_cols``. ``running_sum`` computes a cumulative sum per
    group, including the current row. ``previous`` and ``following`` take the nearest non-null
    value before and after the row in its group. Rows may have been filtered since partitioning,
    and the result can be passed to this function again.
    """
    rows_before = _preceding_rows_window([SLICE, *group_cols], F.asc(POSITION))
    rows_after = _preceding_rows_window([SLICE, *group_cols], F.desc(POSITION))
    partitions_before = _preceding_rows_window(group_cols, F.asc(SLICE))
    partitions_after = _preceding_rows_window(group_cols, F.desc(SLICE))

    partition_aggs = []
    carry_exprs = {}
    output_exprs = {}
    for name, value in (running_sum or {}).items():
        carry_col = f"_carried_{name}"
        partition_aggs.append(F.sum(value).alias(carry_col))
        carry_exprs[carry_col] = F.sum(carry_col).over(partitions_before)
        running_window = rows_before.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        output_exprs[name] = F.zeroifnull(
            F.sum(value).over(running_window)
        ) + F.zeroifnull(carry_col)
    for values, boundary_agg, row_window, partition_window in (
        (previous, F.max_by, rows_before, partitions_before),
        (following, F.min_by, rows_after, partitions_after),
    ):
        for name, value in (values or {}).items():
            carry_col = f"_carried_{name}"
            non_null_position = F.when(value.isNotNull(), F.col(POSITION))
            partition_aggs.append(
                boundary_agg(value, non_null_position).alias(carry_col)
            )
            carry_exprs[carry_col] = F.last(carry_col, ignorenulls=True).over(
                partition_window
            )
            output_exprs[name] = F.coalesce(
                F.last(value, ignorenulls=True).over(row_window), carry_col
            )

    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    key_aliases = {name: f"_of_{name}" for name in (SLICE, *group_cols)}
    carry_df = (
        partitioned.groupBy(*key_aliases)
        .agg(*partition_aggs)
        .withColumns(carry_exprs)
        .filter(any_of(F.isnotnull(carry_col) for carry_col in carry_exprs))
        .withColumnsRenamed(key_aliases)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    joined = partitioned.join(F.broadcast(carry_df), join_condition, "left")
    return joined.withColumns(output_exprs).drop(*carry_exprs, *key_aliases.values())


def _preceding_rows_window(partition_by: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
