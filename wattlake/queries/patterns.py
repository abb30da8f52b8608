"""Queries for price patterns over time and the purchasing strategies based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import bands, daily, profiles, purchasing
from wattlake.queries.sandbox import create_scratch_lake
from wattlake.sources.datasets import read_bands, read_history, read_table


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per series and day."""
    return daily.daily_average(read_history(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-of-week price profile of each series."""
    return profiles.weekday_profile(read_history(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday price profile of each series, with its most expensive and cheapest hour."""
    return profiles.hourly_profile(read_history(spark, data_dir))


def band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price level, spread and share of high prices per series and hour band."""
    return bands.band_stats(read_history(spark, data_dir), read_bands(spark, data_dir))


def band_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per series, band and hour."""
    return bands.compute_band_hourly_profile(
        read_history(spark, data_dir), read_bands(spark, data_dir)
    )


def band_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive and cheapest band of each series, and the spread between them."""
    return bands.band_spread(read_history(spark, data_dir), read_bands(spark, data_dir))


def band_advice_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether each month's cheapest band was still the cheapest the following month."""
    return bands.backtest_cheapest_band(
        read_history(spark, data_dir), read_bands(spark, data_dir)
    )


def cheapest_purchase_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest window of four consecutive hours per series and day."""
    return purchasing.find_cheapest_windows(
        read_table(spark, data_dir, "hourly_prices")
    )


def storage_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the optimal energy storage plan and return the monthly cost of constant demand with and without storage."""
    plan = purchasing.optimize_storage_plan(
        read_table(spark, data_dir, "hourly_prices")
    )
    return purchasing.compute_plan_costs(
        create_scratch_lake(spark).publish("reports/storage_plan", plan)
    )
