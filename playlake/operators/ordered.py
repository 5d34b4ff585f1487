"""Distributed window operations over a globally ordered table.

An unpartitioned window runs in a single task, and partitioning by key is prone to skew. Instead, the table is
range-partitioned into equally sized slices that are processed independently, and one summary row per slice
propagates results across slice boundaries. The sort order is ascending with nulls last, and the sort key
must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    lead,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from playlake.runtime.scratch import materialize


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [asc_nulls_last(name) for name in columns]


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over all preceding rows."""
    sliced = _assign_slices(df, ascending_nulls_last(order_by))
    totals = sliced.groupBy("_slice").agg(F.sum(value_col).alias("_total"))
    preceding_total = F.sum("_total").over(Window.orderBy("_slice")) - col("_total")
    slice_offsets = broadcast(
        totals.select("_slice", preceding_total.alias("_carried"))
    )
    summed = _apply_window_per_slice(sliced, F.sum(value_col), "_so_far").join(
        slice_offsets, "_slice"
    )
    return summed.select(
        *df.columns,
        (col("_carried") + col("_so_far") - col(value_col)).alias(output_col),
    )


def with_previous_row(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the previous row as a struct, or null for the first row."""
    # Sort descending so that each slice's boundary row comes first and can be selected with a filter.
    sliced = _assign_slices(df, [desc_nulls_first(column) for column in order_by])
    row = struct(*df.columns)
    first_rows = sliced.filter(col("_place") == 0)
    boundaries = broadcast(
        first_rows.select(
            "_slice", lead(row).over(Window.orderBy("_slice")).alias("_carried")
        )
    )
    with_previous = _apply_window_per_slice(sliced, lead(row), output_col).join(
        boundaries, "_slice"
    )
    return with_previous.select(
        *df.columns, coalesce(output_col, "_carried").alias(output_col)
    )


def _assign_slices(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id (`_slice`) and zero-based index in it (`_place`)."""
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() - shiftleft(
        partition_id.cast("bigint"), 33
    )
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Materialize because range boundaries are sampled and could change on recomputation.
    return materialize(
        sorted_df.withColumns({"_slice": partition_id, "_place": row_index})
    )


def _apply_window_per_slice(
    sliced: DataFrame, window_func: Column, output_col: str
) -> DataFrame:
    """Apply a window function with one slice per task. Hash partitioning would distribute the slices unevenly."""
    repartitioned = sliced.repartitionById(max(len(sliced.inputFiles()), 1), "_slice")
    return repartitioned.withColumn(
        output_col, window_func.over(Window.partitionBy("_slice").orderBy("_place"))
    )
