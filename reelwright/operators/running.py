"""Row numbers and running aggregates over window partitions that are too large for one task.

A window function processes each group in a single task. Here large groups are range-partitioned
into slices that are processed in parallel, and each slice is then offset by the aggregate of the
preceding slices. Spark samples the data to pick range boundaries, so slices are materialized
before they are read twice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from reelwright.operators.skew import find_hot_keys
from reelwright.runtime import scratch_table

Order = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, offset: Column) -> Column:
        return self.combine(self.aggregate(self.value).over(window), offset)


def preceding_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over the preceding rows, or 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def preceding_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null ``value`` of the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.min, least)


def number_rows(
    rows: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. ``order`` must have no ties."""
    sliced = scratch_table(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of data size.
    slice_stats = sliced.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    offsets = [0] * (max((stats[0] for stats in slice_stats), default=0) + 1)
    for slice_id, first_serial, count in sorted(slice_stats):
        offsets[slice_id] = start - first_serial
        start += count
    row_number = col("_serial") + get(lit(offsets), "_slice")
    return sliced.withColumn(output_col, row_number).drop("_slice", "_serial")


def number_rows_per_group(
    rows: DataFrame, group_col: str, order: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1. See ``with_running_aggregates`` for the requirements."""
    counted = with_running_aggregates(
        rows, group_col, order, **{output_col: preceding_sum(lit(1))}
    )
    return counted.withColumn(output_col, col(output_col) + 1)


def with_running_aggregates(
    rows: DataFrame, group_col: str, order: Order, /, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same group.

    Only hot groups are sliced; the rest use a regular window. ``order`` must have no ties within
    a group.
    """
    hot_keys = find_hot_keys(rows, group_col)
    if not hot_keys:
        group_window = _preceding_rows_window([group_col], order)
        return rows.withColumns(
            {
                name: agg.over(group_window, lit(None))
                for name, agg in aggregates.items()
            }
        )

    is_hot = col(group_col).isin(*hot_keys).eqNullSafe(True)
    sliced = scratch_table(
        rows.filter(is_hot)
        .repartitionByRange(group_col, *order)
        .withColumn("_slice", spark_partition_id())
    )
    unsliced = rows.filter(~is_hot).withColumn("_slice", lit(0))
    slice_window = _preceding_rows_window([group_col, "_slice"], order)
    return (
        sliced.unionByName(unsliced)
        .join(
            _compute_slice_offsets(sliced, group_col, aggregates),
            [group_col, "_slice"],
            "left",
        )
        .select(
            *rows.columns,
            *(
                agg.over(slice_window, col(name)).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def _compute_slice_offsets(
    sliced: DataFrame, group_col: str, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a group, compute the aggregates over all preceding slices."""
    per_slice = sliced.groupBy(group_col, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_slices = _preceding_rows_window([group_col], ["_slice"])
    return per_slice.withColumns(
        {
            name: agg.aggregate(name).over(preceding_slices)
            for name, agg in aggregates.items()
        }
    )


def _preceding_rows_window(partition_cols: list[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
