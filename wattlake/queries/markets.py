"""Queries that compare prices across series and geographies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import geographies
from wattlake.sources.datasets import read_bands, read_history, read_table


def calendar_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each geography's prices by month, year and hour band, with subtotals."""
    series = read_table(spark, data_dir, "price_series")
    return geographies.compute_calendar_band_rollup(
        read_history(spark, data_dir), series, read_bands(spark, data_dir)
    )


def geography_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest and most expensive geography for each indicator and hour."""
    return geographies.geography_spread(
        read_history(spark, data_dir), read_table(spark, data_dir, "price_series")
    )


def geography_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price correlation between the geographies of each indicator."""
    return geographies.geography_correlation(
        read_history(spark, data_dir), read_table(spark, data_dir, "price_series")
    )


def coupled_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of series that clear at identical prices: coupled markets and mirrored feeds."""
    return geographies.find_coupled_series(read_history(spark, data_dir))
