"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.scaling.ranking import running_total_in_slices
from wattlake.scaling.skew import transform_by_group_size


def compute_exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value_column: str,
    fractions: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with a percentile column for each named fraction, plus any ``aggregates``.

    A percentile is the linearly interpolated value at position ``fraction * (n - 1)`` of the group's sorted
    non-null values, or null if there are none.
    """

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        groups_df = small_df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(value_column)).alias("ordered"), *aggregates
        )
        percentiles = {
            name: percentile_of_sorted(F.col("ordered"), fraction)
            for name, fraction in fractions.items()
        }
        return groups_df.withColumns(percentiles).drop("ordered")

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        groups_df = (
            large_df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else large_df.select(*keys).distinct()
        )
        return groups_df.join(
            compute_percentiles_distributed(large_df, keys, value_column, fractions),
            keys,
            "left",
        ).drop("value_count")

    return transform_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups
    )


def percentile_of_sorted(values: Column, fraction: float) -> Column:
    """Return a percentile of an array that is sorted in ascending order and contains no nulls."""
    position = (F.size(values) - 1) * fraction
    lower_index = F.floor(position).cast("int")
    upper_index = F.ceil(position).cast("int")
    return _interpolate(
        F.get(values, lower_index), F.get(values, upper_index), position
    )


def compute_percentiles_distributed(
    df: DataFrame, keys: list[str], value_column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute percentiles and ``value_count`` per group without collecting any group into a single task.

    Counts each distinct value, then uses running totals of the counts to find its positions in sort order.
    Groups with only null values are omitted.
    """
    start_position = F.col("weight_before")
    last_position = F.col("group_weight") - 1
    target_positions = F.array(
        *(last_position * fraction for fraction in fractions.values())
    )
    slice_has_target = F.exists(
        target_positions,
        lambda position: position.between(
            start_position - 1, start_position + F.col("slice_weight")
        ),
    )
    counts_df = (
        df.filter(F.col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    cumulative_df = running_total_in_slices(
        counts_df, keys, [value_column], F.col("count"), only_slices=slice_has_target
    )

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(start_position <= position, F.col(value_column)))

    def compute_percentile(fraction: float) -> Column:
        position = last_position * fraction
        return _interpolate(
            get_value_at(F.floor(position)),
            get_value_at(F.ceil(position)),
            F.max(position),
        )

    return cumulative_df.groupBy(*keys).agg(
        F.max("group_weight").alias("value_count"),
        *(
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return lower + (upper - lower) * (position - F.floor(position))
