"""Queries that replay a recorded table through a streaming job and return its output table.

Rows are written to the landing zone in ``deliveries`` batches, in arrival order. The stream restarts from its
checkpoint for each batch, like a scheduled incremental job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattlake.queries.sandbox import create_seeded_lake, create_scratch_lake
from wattlake.sources.datasets import read_bands, read_history, read_table
from wattlake.sources.lake import Lake
from wattlake.streaming.feed_monitors import (
    FeedFreshnessMonitor,
    IgnoredCorrectionsMonitor,
)
from wattlake.streaming.landing import LandingZone
from wattlake.streaming.loads import stream_curated, stream_history
from wattlake.streaming.monitor import Monitor
from wattlake.streaming.price_monitors import (
    BandRiskMonitor,
    HighPriceSessionMonitor,
    SlidingVolatilityMonitor,
    ThresholdAlertMonitor,
)

DELIVERIES = 3


def stream_history_load(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream all range responses into the history table and return the updated table."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    responses_df = read_table(spark, data_dir, "range_responses")
    _replay(
        responses_df, "fetched_at", lake, partial(stream_history, lake=lake), deliveries
    )
    return lake.history.read()


def stream_curated_load(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream all day responses into the curated tables and return the daily statistics."""
    lake = create_seeded_lake(spark, data_dir, "hourly_prices", "stored_daily_stats")
    responses_df = read_table(spark, data_dir, "day_responses")
    _replay(
        responses_df, "fetched_at", lake, partial(stream_curated, lake=lake), deliveries
    )
    return lake.daily_stats.read().drop("created_at")


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return one alert for each hour whose incoming price exceeded the threshold for its series."""
    series_df = read_table(spark, data_dir, "price_series")
    return _run_monitor(
        spark, data_dir, deliveries, partial(ThresholdAlertMonitor, series=series_df)
    )


def stream_band_risk(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the mean price, maximum price and high-price hours per day and band, after all revisions."""
    return _run_monitor(
        spark,
        data_dir,
        deliveries,
        partial(BandRiskMonitor, bands=read_bands(spark, data_dir)),
    )


def stream_sliding_volatility(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Compute the volatility of each series over sliding 24-hour windows."""
    return _run_monitor(spark, data_dir, deliveries, SlidingVolatilityMonitor)


def stream_high_price_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Sessionize incoming high-price hours into incidents."""
    return _run_monitor(spark, data_dir, deliveries, HighPriceSessionMonitor)


def stream_ignored_corrections(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the hours whose stored price differs from the latest incoming price."""
    return _run_monitor(
        spark,
        data_dir,
        deliveries,
        partial(IgnoredCorrectionsMonitor, history=read_history(spark, data_dir)),
    )


def stream_feed_freshness(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Report feed volume, redeliveries, null prices and late rows per series and arrival date."""
    return _run_monitor(spark, data_dir, deliveries, FeedFreshnessMonitor)


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
    make_monitor: Callable[[Lake], Monitor],
) -> DataFrame:
    batches_df = read_table(spark, data_dir, "price_batches")
    monitor = make_monitor(create_scratch_lake(spark))
    _replay(batches_df, "arrived_at", monitor.lake, monitor.start, deliveries)
    return monitor.read()


def _replay(
    source_df: DataFrame,
    time_column: str,
    lake: Lake,
    start: Callable[[LandingZone], StreamingQuery],
    deliveries: int,
) -> None:
    landing_zone = LandingZone(lake.spark, lake.path("landing"))
    for _ in landing_zone.replay(source_df, time_column, deliveries):
        start(landing_zone).awaitTermination()
