"""Queries for trends, forecasts, clustering and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake.models.forecasts import (
    HighPriceClassifier,
    PriceForecast,
    PriceQuantileForecast,
)
from wattlake.models.unusual_days import detect_anomalous_days
from wattlake.operators import trends
from wattlake.plans.training import cluster_day_shapes, train_and_test
from wattlake.queries.sandbox import create_scratch_lake
from wattlake.sources.datasets import read_history

TEST_FROM = date(2024, 10, 14)


def smoothed_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Holt-smoothed daily mean prices of each series, with a next-day forecast."""
    return trends.compute_holt_trend(read_history(spark, data_dir))


def price_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price regimes (periods with a stable price level) of each series."""
    return trends.detect_price_regimes(read_history(spark, data_dir))


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of each series, adjusted for weekday and hourly seasonality."""
    return trends.fit_linear_trend(read_history(spark, data_dir))


def naive_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of the naive previous-day and previous-week forecasts for each series."""
    return trends.compute_naive_forecast_errors(read_history(spark, data_dir))


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a model and forecast each hour from ``test_from`` onward, using the prices known the day before."""
    return train_and_test(
        PriceForecast,
        read_history(spark, data_dir),
        create_scratch_lake(spark),
        "price",
        test_from,
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the P10, P50 and P90 quantile forecasts for each hour from ``test_from`` onward."""
    return train_and_test(
        PriceQuantileForecast,
        read_history(spark, data_dir),
        create_scratch_lake(spark),
        "price_range",
        test_from,
    )


def high_price_classifier(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return the predicted probability of exceeding the critical price for each hour from ``test_from`` onward."""
    return train_and_test(
        HighPriceClassifier,
        read_history(spark, data_dir),
        create_scratch_lake(spark),
        "high_price",
        test_from,
    )


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete day to one of five intraday shape clusters."""
    return cluster_day_shapes(read_history(spark, data_dir), create_scratch_lake(spark))


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each day's price level and shape, relative to its series."""
    return detect_anomalous_days(read_history(spark, data_dir))
