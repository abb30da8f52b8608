"""Readers for input tables, stored as ``<name>.parquet`` in a data directory, and for standalone CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import schemas
from wattlake.market import HourBand

INPUT_TABLES = {
    "range_responses": schemas.RANGE_RESPONSES,
    "day_responses": schemas.DAY_RESPONSES,
    "processed_files": schemas.PROCESSED_FILES,
    "price_staging": schemas.PRICE_STAGING,
    "price_batches": schemas.PRICE_BATCHES,
    "price_history": schemas.PRICE_HISTORY,
    "hourly_prices": schemas.HOURLY_PRICES,
    "stored_daily_stats": schemas.DAILY_STATS,
    "price_series": schemas.PRICE_SERIES,
    "hour_bands": schemas.HOUR_BANDS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history table, the input to most reports."""
    return read_table(spark, data_dir, "price_history")


def read_bands(spark: SparkSession, data_dir: str) -> list[HourBand]:
    """Return the configured hour bands in order of precedence.

    Operators convert the bands to column expressions, so assigning prices to bands needs no join.
    """
    rows = read_table(spark, data_dir, "hour_bands").collect()
    return [
        HourBand(row.band, row.start_hour, row.end_hour, row.band_order)
        for row in sorted(rows)
    ]


def read_csv_files(spark: SparkSession, path: str, series_id: str) -> DataFrame:
    """Read one series' processed CSV files (e.g. ``prices_2024-10-27.csv``) into the ``processed_files`` schema.

    ``path`` is a file, directory or glob. Raises if the path is not found or a file name does not end with a date.
    """
    file_name = F.col("_metadata.file_name")
    run_date = F.regexp_extract(file_name, r"(\d{4}-\d\d-\d\d)\.csv$", 1).try_cast(
        "date"
    )
    missing_date_error = F.raise_error(
        F.concat(F.lit("No run date in the file name "), file_name)
    )
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.csv").select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(series_id).alias("series_id"),
        F.coalesce(run_date, missing_date_error).alias("run_date"),
        F.col("value").alias("csv_text"),
    )
