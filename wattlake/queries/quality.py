"""Data quality queries for the completeness and consistency of stored prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import quality, revisions, sketches
from wattlake.queries.sandbox import AS_OF, create_scratch_lake
from wattlake.sources.datasets import read_history, read_table


def series_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stored date range and last update of each series, and whether it needs a backfill."""
    return quality.check_series_freshness(
        read_table(spark, data_dir, "price_series"),
        read_history(spark, data_dir),
        as_of,
    )


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing hours for each series and day."""
    return quality.day_completeness(read_history(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and hours in the history, per month and overall."""
    return sketches.estimate_coverage(read_history(spark, data_dir))


def repeated_hour_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hours and classify them as DST transitions, exact duplicates or conflicts."""
    return quality.find_duplicate_hours(read_history(spark, data_dir))


def history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each series to produce a regular hourly time series."""
    return quality.fill_gaps(read_history(spark, data_dir))


def history_curated_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with the curated prices, reporting matches and mismatches per day."""
    return quality.reconcile(
        read_history(spark, data_dir), read_table(spark, data_dir, "hourly_prices")
    )


def price_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of every version of each hourly price with its validity interval."""
    revisions_df = revisions.build_revision_log(
        read_table(spark, data_dir, "price_batches")
    )
    return create_scratch_lake(spark).publish("price_revisions", revisions_df)
