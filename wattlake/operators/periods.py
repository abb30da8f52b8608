"""Reporting period selection.

A report covers either one ``Period`` for all series or, given None, each series' default period: its
latest date and the 30 days before it.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import local_time
from wattlake.market import Period
from wattlake.operators.daily import daily_average
from wattlake.scaling.pruning import collect_distinct_dates, build_date_filter
from wattlake.scaling.skew import SkewAwareLookup
from wattlake.schemas import DAY_KEY, SERIES_KEY

LOOKBACK_DAYS = 30


def default_period(latest_date: date) -> Period:
    """Return the default reporting period ending on ``latest_date``."""
    return Period(latest_date - timedelta(days=LOOKBACK_DAYS), latest_date)


def report_dates(
    latest_dates: Collection[date], with_previous: bool = True
) -> set[date]:
    """Return all dates in the default periods ending on ``latest_dates``, optionally including previous periods."""
    periods = (default_period(latest_date) for latest_date in latest_dates)
    return {
        day
        for period in periods
        for day in (period.with_previous() if with_previous else period).dates()
    }


def get_series_end_dates(prices: DataFrame) -> DataFrame:
    """Return the latest date (``end_date``) and row count of each series."""
    return prices.groupBy("series_id").agg(
        F.max("price_date").alias("end_date"), F.count("*").alias("series_rows")
    )


def filter_to_period(
    prices: DataFrame, period: Period | None = None, with_previous: bool = False
) -> DataFrame:
    """Filter prices to the period, and optionally the previous one, adding ``start_date`` and ``end_date``.

    Only dates within at least one series' period are read in full.
    """
    period_filter = in_either_period() if with_previous else in_period()
    if period:
        return _with_fixed_period(prices, period).filter(period_filter)
    end_date_lookup = SkewAwareLookup(
        get_series_end_dates(prices),
        SERIES_KEY,
        "series_rows",
        dates=F.collect_set("end_date"),
    )
    pruned_df = prices.filter(
        build_date_filter(
            "price_date", report_dates(end_date_lookup.measures["dates"], with_previous)
        )
    )
    return _with_default_start(
        end_date_lookup.join_to(pruned_df).drop("series_rows")
    ).filter(period_filter)


def with_period_bounds(daily_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Add ``start_date`` and ``end_date`` to daily aggregates, which are small enough for a per-series window."""
    if period:
        return _with_fixed_period(daily_df, period)
    latest_date = F.max("price_date").over(Window.partitionBy("series_id"))
    return _with_default_start(daily_df.withColumn("end_date", latest_date))


def in_period() -> Column:
    """Return whether a row falls within its period."""
    return F.col("price_date").between(F.col("start_date"), F.col("end_date"))


def in_either_period() -> Column:
    """Return whether a row falls within its period or the previous one, which is one day shorter."""
    previous_start = F.date_sub("start_date", F.datediff("end_date", "start_date"))
    return F.col("price_date").between(previous_start, F.col("end_date"))


def build_price_curve(history: DataFrame, period: Period | None = None) -> DataFrame:
    """Return every stored price in the period with its local timestamp and daily average."""
    daily_df = with_period_bounds(daily_average(history), period).filter(in_period())
    daily_avg_lookup = SkewAwareLookup(
        daily_df.select(*DAY_KEY, "total_hours", "avg_price"), DAY_KEY, "total_hours"
    )
    pruned_df = history.filter(
        build_date_filter("price_date", collect_distinct_dates(daily_avg_lookup.table))
    )
    return daily_avg_lookup.join_to(pruned_df).select(
        "series_id",
        local_time().alias("local_time"),
        "price",
        F.col("avg_price").alias("day_avg_price"),
    )


def _with_fixed_period(df: DataFrame, period: Period) -> DataFrame:
    return df.withColumns(
        {"start_date": F.lit(period.start), "end_date": F.lit(period.end)}
    )


def _with_default_start(df: DataFrame) -> DataFrame:
    return df.withColumn("start_date", F.date_sub("end_date", LOOKBACK_DAYS))
