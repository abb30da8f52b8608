"""Measure exposure to prices strictly above a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import days_spanned, local_time
from wattlake.functions.numbers import percent
from wattlake.market import CRITICAL_PRICE, Period
from wattlake.operators.measures import fill_missing_slots, is_high
from wattlake.operators.periods import filter_to_period
from wattlake.schemas import DAY_KEY, HOUR_KEY, SERIES_KEY

# The thresholds available in the dashboard.
THRESHOLD_CHOICES = range(50, 301, 10)


def high_price_hours(
    history: DataFrame, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Return the rows priced above the threshold, with the difference as ``excess``."""
    return history.filter(is_high(threshold)).select(
        *HOUR_KEY, "price", (F.col("price") - threshold).alias("excess")
    )


def hourly_risk(history: DataFrame, threshold: float = CRITICAL_PRICE) -> DataFrame:
    """Compute how often each hour of the day exceeds the threshold, and flag each series' worst hour.

    The denominator is the number of calendar days from the series' first to its last date, so gaps lower the
    percentage and duplicate hours can push it above 100.
    """
    return _aggregate_risk_by_hour(
        history, threshold, first_day="price_date", last_day="price_date"
    )


def compute_period_hourly_risk(
    history: DataFrame, period: Period | None = None, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Compute hourly risk within a report period.

    Unlike in ``hourly_risk``, the denominator is the total number of days in the period.
    """
    return _aggregate_risk_by_hour(
        filter_to_period(history, period),
        threshold,
        first_day="start_date",
        last_day="end_date",
    )


def threshold_sweep(
    history: DataFrame, thresholds: Sequence[int] = THRESHOLD_CHOICES
) -> DataFrame:
    """Compute each series' high-price hours, high-price days and mean high price at every threshold.

    Each row is counted once, in a bucket (``step``) given by the number of thresholds it exceeds. The metrics
    for a threshold come from cumulative sums over its bucket and all higher ones.
    """
    thresholds = sorted(thresholds)
    step = F.col("step")
    exceeded_count = F.expr(
        " + ".join(f"if(price > {float(threshold)}, 1, 0)" for threshold in thresholds)
    )
    bucket_totals = (
        history.groupBy(*DAY_KEY, exceeded_count.alias("step"))
        .agg(F.count("*").alias("hours"), F.sum("price").alias("price_sum"))
        .repartition("series_id")
        .withColumn(
            "is_day_top", step == F.max(step).over(Window.partitionBy(*DAY_KEY))
        )
        .groupBy("series_id", step)
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("price_sum").alias("price_sum"),
            F.count_if("is_day_top").alias("days"),
        )
    )
    series_window = Window.partitionBy("series_id")
    cumulative_window = series_window.orderBy(F.desc("step"))
    high_hours = F.zeroifnull(F.sum("hours").over(cumulative_window))
    threshold_stats = fill_missing_slots(
        bucket_totals, SERIES_KEY, "step", F.sequence(F.lit(0), F.lit(len(thresholds)))
    ).select(
        "series_id",
        F.get(F.lit(thresholds), step - 1).alias("threshold"),
        high_hours.alias("high_hours"),
        percent(high_hours, F.sum("hours").over(series_window)).alias("high_pct"),
        F.zeroifnull(F.sum("days").over(cumulative_window)).alias("high_days"),
        F.try_divide(F.sum("price_sum").over(cumulative_window), high_hours).alias(
            "avg_high_price"
        ),
    )
    return threshold_stats.filter(F.col("threshold").isNotNull())


def high_price_episodes(
    history: DataFrame, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Find intervals of consecutive hours priced above the threshold."""
    episodes = merge_intervals(
        peaks_to_intervals(get_hourly_peaks(history, threshold), F.lit(1)),
        max_gap_hours=1,
    )
    return episodes.withColumnRenamed("high_hours", "hour_count")


def get_hourly_peaks(prices: DataFrame, threshold: float) -> DataFrame:
    """Return each hour above the threshold with its maximum price as ``peak_price``."""
    return (
        prices.filter(is_high(threshold))
        .groupBy(*HOUR_KEY)
        .agg(F.max("price").alias("peak_price"))
    )


def peaks_to_intervals(peaks: DataFrame, hour_weight: Column) -> DataFrame:
    """Convert the output of ``get_hourly_peaks`` to single-hour intervals.

    Each interval contributes ``hour_weight`` to ``high_hours`` when intervals are merged.
    """
    time_columns = (local_time().alias(name) for name in ("start_time", "end_time"))
    return peaks.select(
        "series_id",
        *time_columns,
        hour_weight.cast("long").alias("high_hours"),
        "peak_price",
    )


def merge_intervals(intervals: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each series' intervals that overlap or are at most ``max_gap_hours`` apart.

    Readings are already aggregated by hour, so each window partition is bounded by the series' time span.
    """
    time_window = Window.partitionBy("series_id").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap",
            F.col("start_time")
            > F.timestamp_add("HOUR", F.lit(max_gap_hours), max_previous_end),
        )
        .withColumn("run_no", F.count_if("follows_gap").over(time_window))
        .groupBy("series_id", "run_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("high_hours").alias("high_hours"),
            F.max("peak_price").alias("peak_price"),
        )
        .drop("run_no")
    )


def _aggregate_risk_by_hour(
    prices: DataFrame, threshold: float, first_day: str, last_day: str
) -> DataFrame:
    series_window = Window.partitionBy("series_id")
    hourly_stats = prices.groupBy("series_id", "price_hour").agg(
        F.count_if(is_high(threshold)).alias("high_hours"),
        F.min(first_day).alias("first_day"),
        F.max(last_day).alias("last_day"),
    )
    return (
        hourly_stats.withColumn(
            "period_days",
            days_spanned(
                F.min("first_day").over(series_window),
                F.max("last_day").over(series_window),
            ),
        )
        .withColumn("risk_pct", percent("high_hours", "period_days"))
        .withColumn(
            "is_worst",
            F.row_number().over(
                series_window.orderBy(F.desc("high_hours"), "price_hour")
            )
            == 1,
        )
        .filter(F.col("high_hours") > 0)
        .drop("first_day", "last_day")
    )
