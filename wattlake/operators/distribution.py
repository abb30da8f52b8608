"""Exact distribution statistics for each series' non-null prices."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import percent, round_for_comparison
from wattlake.operators.daily import drop_null_prices
from wattlake.operators.measures import fill_missing_slots
from wattlake.scaling.quantiles import compute_exact_percentiles
from wattlake.scaling.ranking import (
    RunningTotal,
    running_total_in_slices,
    running_total_in_window,
)
from wattlake.scaling.skew import transform_by_group_size, with_group_aggregates
from wattlake.schemas import HOUR_KEY, SERIES_KEY

RISK_PERCENTILES = {"P10": 0.1, "P25": 0.25, "P50": 0.5, "P75": 0.75, "P90": 0.9}


def price_percentiles(
    history: DataFrame, percentiles: Mapping[str, float] = RISK_PERCENTILES
) -> DataFrame:
    """Return one row per series and labelled percentile, using linear interpolation between adjacent prices."""
    wide_df = compute_exact_percentiles(
        drop_null_prices(history), SERIES_KEY, "price", percentiles
    )
    return wide_df.unpivot(SERIES_KEY, list(percentiles), "label", "price")


def price_histogram(history: DataFrame, bins: int = 30) -> DataFrame:
    """Count prices in equal-width bins between each series' minimum and maximum. A constant series has one bin."""
    min_price = F.col("lowest")
    max_price = F.col("highest")
    bin_no = F.col("bin_no")
    min_max_aggs = F.min("price").alias("lowest"), F.max("price").alias("highest")
    prices_df = with_group_aggregates(
        drop_null_prices(history), SERIES_KEY, *min_max_aggs
    )
    bin_index = F.zeroifnull(
        F.floor(
            F.try_divide(bins * (F.col("price") - min_price), max_price - min_price)
        )
    )
    group_keys = ["series_id", "lowest", "highest"]
    counts_df = prices_df.groupBy(
        *group_keys, F.least(bin_index.cast("int") + 1, F.lit(bins)).alias("bin_no")
    ).count()
    all_bins = F.sequence(F.lit(1), F.when(max_price > min_price, bins).otherwise(1))

    def bin_edge(index: Column) -> Column:
        return round_for_comparison(min_price + index * (max_price - min_price) / bins)

    return fill_missing_slots(counts_df, group_keys, "bin_no", all_bins).select(
        "series_id",
        bin_no,
        bin_edge(bin_no - 1).alias("bin_low"),
        bin_edge(bin_no).alias("bin_high"),
        F.zeroifnull("count").alias("price_count"),
    )


def compute_duration_curve(history: DataFrame) -> DataFrame:
    """Compute the price duration curve: the number of hours at or above each distinct price in a series."""

    def build_curve(df: DataFrame, running_total: RunningTotal) -> DataFrame:
        price_counts_df = df.groupBy("series_id", "price").agg(
            F.count("*").alias("hours_at")
        )
        hours_at_or_above = F.col("group_weight") - F.col("weight_before")
        return running_total(
            price_counts_df, SERIES_KEY, ["price"], F.col("hours_at")
        ).select(
            *price_counts_df.columns,
            hours_at_or_above.alias("hours_at_or_above"),
            percent(hours_at_or_above, "group_weight").alias("duration_pct"),
        )

    return transform_by_group_size(
        drop_null_prices(history),
        SERIES_KEY,
        partial(build_curve, running_total=running_total_in_window),
        partial(build_curve, running_total=running_total_in_slices),
    )


def get_extreme_prices(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest- and lowest-priced rows per series, breaking ties by the earliest date and hour.

    Each task shuffles only its local ``top_n`` rows per series.
    """
    prices_df = drop_null_prices(history).select(*HOUR_KEY, "price")

    def select_top_n(side: str, sort_order: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("series_id").orderBy(
                sort_order, "price_date", "price_hour"
            )
        )
        ranked_df = prices_df.select(
            "series_id",
            F.lit(side).alias("side"),
            rank.alias("place"),
            "price_date",
            "price_hour",
            "price",
        )
        return ranked_df.filter(F.col("place") <= top_n)

    return select_top_n("dearest", F.desc("price")).unionByName(
        select_top_n("cheapest", F.asc("price"))
    )
