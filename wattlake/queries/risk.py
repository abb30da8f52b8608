"""Queries for price distributions and exposure to high prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.market import CRITICAL_PRICE
from wattlake.operators import distribution, outliers, risk, sketches
from wattlake.queries.sandbox import create_scratch_lake
from wattlake.sources.datasets import read_history, read_table


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact P10, P25, P50, P75 and P90 for each series."""
    return distribution.price_percentiles(read_history(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``price_percentiles`` in a single pass, with bounded rank error."""
    return sketches.estimate_percentiles(read_history(spark, data_dir))


def approx_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored monthly sketches into yearly and all-time percentiles for each geography."""
    history_df = read_history(spark, data_dir)
    series_df = read_table(spark, data_dir, "price_series")
    monthly_sketches_df = sketches.build_monthly_price_sketches(history_df, series_df)
    return sketches.roll_up_percentiles(
        create_scratch_lake(spark).publish(
            "sketches/monthly_prices", monthly_sketches_df
        )
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 30 equal-width bins for each series."""
    return distribution.price_histogram(read_history(spark, data_dir))


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hours at or above each price, per series."""
    return distribution.compute_duration_curve(read_history(spark, data_dir))


def top_price_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest and ten lowest prices for each series."""
    return distribution.get_extreme_prices(read_history(spark, data_dir))


def high_price_hours(
    spark: SparkSession, data_dir: str, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Return all stored prices above the threshold."""
    return risk.high_price_hours(read_history(spark, data_dir), threshold)


def high_price_episodes(
    spark: SparkSession, data_dir: str, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Return each run of consecutive hours above the threshold, with its duration and peak price."""
    return risk.high_price_episodes(read_history(spark, data_dir), threshold)


def hourly_risk(
    spark: SparkSession, data_dir: str, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Compute how often each hour of the day exceeds the threshold, and identify the riskiest hour per series."""
    return risk.hourly_risk(read_history(spark, data_dir), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-price exposure of each series at thresholds from 50 to 300."""
    return risk.threshold_sweep(read_history(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect prices that are outliers for their series and hour of day."""
    return outliers.price_spikes(read_history(spark, data_dir))


def clipped_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline price and standard deviation of each series after removing spikes by sigma clipping."""
    return outliers.compute_sigma_clipped_baseline(read_history(spark, data_dir))
