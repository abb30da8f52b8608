"""Dashboard queries. If ``period`` is omitted, each series is reported over its own last 31 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake.market import CRITICAL_PRICE, HourBand, Period
from wattlake.operators import distribution, findings, kpis, periods, profiles, risk
from wattlake.operators.bands import (
    format_band_cards,
    compute_band_hourly_profile,
    band_stats,
)
from wattlake.plans import publishing
from wattlake.queries.sandbox import create_scratch_lake
from wattlake.sources.datasets import read_bands, read_history

LAST_SIX_WEEKS = Period(date(2024, 9, 16), date(2024, 10, 27))


def period_report(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
    bands: Sequence[HourBand] | None = None,
) -> DataFrame:
    """Return the executive KPIs for each series, with period-over-period changes."""
    bands = read_bands(spark, data_dir) if bands is None else bands
    return kpis.period_report(read_history(spark, data_dir), period, threshold, bands)


def report_findings(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Generate findings for each series on trend, volatility, high prices and the spread between bands."""
    history_df = read_history(spark, data_dir)
    bands = read_bands(spark, data_dir)
    return findings.generate_findings(
        kpis.compute_period_kpis(history_df, period, threshold, bands)
    )


def report_recommendations(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Generate purchasing recommendations for each series."""
    history_df = read_history(spark, data_dir)
    bands = read_bands(spark, data_dir)
    return findings.generate_recommendations(
        kpis.compute_period_kpis(history_df, period, bands=bands)
    )


def report_labels(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Format the KPI card labels for each series."""
    return findings.format_kpi_labels(
        kpis.compute_period_kpis(read_history(spark, data_dir), period, threshold)
    )


def report_publish(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Publish and return the source table for the dashboard charts."""
    history_df = read_history(spark, data_dir)
    bands = read_bands(spark, data_dir)
    return publishing.publish_report(
        history_df, create_scratch_lake(spark), period, threshold, bands
    )


def period_price_curve(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each price in the period with its timestamp and daily mean, for the main chart."""
    return periods.build_price_curve(read_history(spark, data_dir), period)


def period_band_stats(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Compute the period's price level, spread and share of high prices per band, for the band cards."""
    return band_stats(
        _read_period_rows(spark, data_dir, period),
        read_bands(spark, data_dir),
        threshold,
    )


def band_card_labels(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
    bands: Sequence[HourBand] | None = None,
) -> DataFrame:
    """Format the band card labels for each series. An empty ``bands`` list disables the cards."""
    bands = read_bands(spark, data_dir) if bands is None else bands
    return format_band_cards(
        _read_period_rows(spark, data_dir, period), bands, threshold
    )


def period_band_hourly_profile(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute the period's mean price per band and hour, for the band charts."""
    return compute_band_hourly_profile(
        _read_period_rows(spark, data_dir, period), read_bands(spark, data_dir)
    )


def period_weekday_profile(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute the period's mean price and standard deviation per weekday, for the weekly chart and its error bars."""
    return profiles.weekday_profile(_read_period_rows(spark, data_dir, period))


def period_hourly_profile(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute the period's mean price per hour and flag the highest and lowest, for the intraday chart."""
    return profiles.hourly_profile(_read_period_rows(spark, data_dir, period))


def period_price_histogram(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Count the period's prices in 30 equal-width bins, for the distribution chart."""
    return distribution.price_histogram(_read_period_rows(spark, data_dir, period))


def period_hourly_risk(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Compute each hour's share of high-price days in the period and flag the riskiest hour, for the risk chart."""
    return risk.compute_period_hourly_risk(
        read_history(spark, data_dir), period, threshold
    )


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compare a period with the previous one for each series. Passing only ``start`` selects that single day."""
    period = Period.of(start or end, end) if start or end else LAST_SIX_WEEKS
    return kpis.compare_periods(read_history(spark, data_dir), period)


def rolling_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default report's KPIs and trend as of each stored date."""
    return kpis.compute_rolling_kpis(read_history(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs and risk percentiles per series and month, with month-over-month and year-over-year changes."""
    return kpis.monthly_report(read_history(spark, data_dir))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all series by volatility within each month."""
    return kpis.volatility_ranking(read_history(spark, data_dir))


def _read_period_rows(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    return periods.filter_to_period(read_history(spark, data_dir), period)
