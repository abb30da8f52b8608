"""Ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.scaling.scratch import materialize

RunningTotal = Callable[[DataFrame, list[str], list[str], Column], DataFrame]


def running_total_in_window(
    rows: DataFrame, keys: list[str], order: list[str], weight: Column
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    ``order`` must be unique within a group. Each group is sorted in a single task.
    """
    group_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    totals = {
        "weight_before": _exclusive_running_sum(keys, order, weight),
        "group_weight": F.sum(weight).over(group_window),
    }
    return rows.withColumns(totals)


def running_total_in_slices(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    weight: Column,
    only_slices: Column | None = None,
) -> DataFrame:
    """Compute the same result as ``running_total_in_window`` for groups too large for a single task.

    Range partitioning splits the groups into ordered, evenly sized slices. Each slice's running total is computed
    independently and offset by the weight of the preceding slices. The slices are materialized because range
    boundaries are nondeterministic across evaluations.

    If only some positions are needed, pass ``only_slices``, a predicate on each slice's ``weight_before``,
    ``slice_weight`` and ``group_weight``. Slices that do not match are dropped before sorting.
    """
    slice_key = [*keys, "slice_no"]
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )
    slice_weights_df = sliced_df.groupBy(*slice_key).agg(
        F.sum(weight).alias("slice_weight")
    )
    offsets_df = running_total_in_window(
        slice_weights_df, keys, ["slice_no"], F.col("slice_weight")
    )
    if only_slices is not None:
        offsets_df = materialize(offsets_df.filter(only_slices))
    weight_before = F.col("weight_before") + _exclusive_running_sum(
        slice_key, order, weight
    )
    return sliced_df.join(offsets_df, slice_key).select(
        *rows.columns, weight_before.alias("weight_before"), "group_weight"
    )


def _exclusive_running_sum(keys: list[str], order: list[str], weight: Column) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(cumulative_window) - weight
