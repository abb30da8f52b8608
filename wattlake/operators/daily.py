"""Daily aggregations with one row per series and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattlake.functions.hours import ALL_HOURS_MASK, hour_bit, pivot_by_hour
from wattlake.functions.numbers import units_to_price, price_to_units
from wattlake.market import HOURS_PER_DAY
from wattlake.schemas import DAILY_MEASURES, DAY_KEY


def daily_stats(prices_df: DataFrame) -> DataFrame:
    """Compute the daily mean, maximum and minimum of curated prices, with the peak and valley hours.

    Ties are broken by the earliest hour.
    """
    price_units = F.col("price_units")
    return (
        prices_df.withColumn("price_units", price_to_units(F.col("price")))
        .groupBy(*DAY_KEY)
        .agg(
            units_to_price(F.sum(price_units), divided_by=F.count("*")).alias(
                "avg_price"
            ),
            units_to_price(F.max(price_units)).alias("max_price"),
            units_to_price(F.min(price_units)).alias("min_price"),
            _argmin_hour(-price_units).alias("peak_hour"),
            _argmin_hour(price_units).alias("valley_hour"),
        )
    )


def audit_daily_stats(prices_df: DataFrame, stored_stats_df: DataFrame) -> DataFrame:
    """Return the days whose stored statistics are ``missing``, ``stale`` or ``orphan`` (no matching prices).

    The measure columns contain the recomputed values.
    """
    measures = F.struct(*DAILY_MEASURES)
    recomputed = F.col("fresh")
    stored = F.col("stored")
    finding = (
        F.when(stored.isNull(), "missing")
        .when(recomputed.isNull(), "orphan")
        .otherwise("stale")
    )
    return (
        daily_stats(prices_df)
        .select(*DAY_KEY, measures.alias("fresh"))
        .join(
            stored_stats_df.select(*DAY_KEY, measures.alias("stored")), DAY_KEY, "full"
        )
        .filter(~recomputed.eqNullSafe(stored))
        .select(
            *DAY_KEY,
            finding.alias("finding"),
            stored["avg_price"].alias("stored_avg_price"),
            "fresh.*",
        )
    )


def daily_average(history: DataFrame) -> DataFrame:
    """Compute the row count and the mean of non-null prices per series and day."""
    return history.groupBy(*DAY_KEY).agg(
        F.count("*").alias("total_hours"), F.avg("price").alias("avg_price")
    )


def build_daily_curves(prices_df: DataFrame, agg_func: str = "avg") -> DataFrame:
    """Pivot each day with prices into a ``curve`` array of 24 hourly values, with nulls for missing hours.

    ``agg_func`` aggregates multiple readings for the same hour. ``known_hours`` is a bitmask of the hours with a price.
    """
    curve = pivot_by_hour(agg_func, "price")
    known_hours = F.bit_or(hour_bit())
    return (
        drop_null_prices(prices_df)
        .groupBy(*DAY_KEY)
        .agg(curve.alias("curve"), known_hours.alias("known_hours"))
    )


def is_complete_curve() -> Column:
    """Return whether a day's ``curve`` has a value for every hour."""
    return F.col("known_hours") == ALL_HOURS_MASK


def drop_null_prices(prices_df: DataFrame) -> DataFrame:
    """Drop rows with a null price."""
    return prices_df.filter(F.col("price").isNotNull())


def calendar_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-series range window from ``start_offset`` to ``end_offset`` calendar days after the current row.

    It runs over daily rows, so a partition has at most 366 rows per year regardless of the number of readings.
    """
    return (
        Window.partitionBy("series_id")
        .orderBy(F.unix_date("price_date"))
        .rangeBetween(start_offset, end_offset)
    )


def lag_by_days(column: str, days: int) -> Column:
    """Return a daily column's value exactly ``days`` calendar days earlier, or null if that date has no row."""
    return F.first(column).over(calendar_day_window(-days, -days))


def _argmin_hour(price_units: Column) -> Column:
    """Return the hour of the minimum. Value and hour are packed into a long because ``min`` on structs forces a sort."""
    return F.pmod(
        F.min(price_units * HOURS_PER_DAY + F.col("price_hour")), HOURS_PER_DAY
    ).cast("int")
