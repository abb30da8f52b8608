"""Queries for requests, raw responses, processed files and staged rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions import parsing
from wattlake.operators import requests, responses
from wattlake.plans import extracts
from wattlake.plans.history_load import DAILY, INITIAL, LoadPolicy
from wattlake.queries.sandbox import AS_OF, create_scratch_lake
from wattlake.scaling.parallel import repartition_small_input
from wattlake.sources.archive import build_day_entries, build_range_entries
from wattlake.sources.datasets import read_table
from wattlake.sources.price_service import PriceService


def range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows of all range responses, as written to processed CSV."""
    return extracts.extract_ranges(
        read_table(spark, data_dir, "range_responses"), create_scratch_lake(spark)
    )


def day_extract(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the hourly rows of all day responses, for every geography, as written to processed CSV."""
    csv_rows = extracts.extract_days(
        read_table(spark, data_dir, "day_responses"),
        create_scratch_lake(spark),
        strict=strict,
    )
    typed_columns = {
        "price_date": F.col("price_date").cast("date"),
        "price": parsing.parse_finite_double(F.col("price")),
    }
    return csv_rows.withColumns(typed_columns).drop("run_date")


def day_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day responses as four-column CSV files, load those files and return the staging table."""
    staged = extracts.hand_over_days(
        read_table(spark, data_dir, "day_responses"), create_scratch_lake(spark)
    )
    return staged.select(
        "series_id", "run_date", "line_no", "price_date", "price_hour", "price", "unit"
    )


def csv_to_staging(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the valid processed CSV files and return the staging table."""
    staged = extracts.stage_files(
        read_table(spark, data_dir, "processed_files"),
        create_scratch_lake(spark),
        strict,
    )
    return staged.drop("run_date")


def staging_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the curated table constraints that each staged row would violate."""
    return extracts.audit_staging(
        read_table(spark, data_dir, "price_staging"), create_scratch_lake(spark), strict
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each range response."""
    return extracts.validate_responses(
        read_table(spark, data_dir, "range_responses"), create_scratch_lake(spark)
    )


def fallback_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and hour that can be recovered from each invalid datetime in the range responses."""
    return responses.recover_times(
        repartition_small_input(
            read_table(spark, data_dir, "range_responses"), "request_id"
        )
    )


def raw_response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest response body for each request and return the archive listing."""
    archive = create_scratch_lake(spark).archive
    range_responses = read_table(spark, data_dir, "range_responses")
    day_responses = read_table(spark, data_dir, "day_responses")
    archive.put(
        build_range_entries(range_responses).unionByName(
            build_day_entries(day_responses)
        )
    )
    return archive.listing()


def backfill_window_status(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    policy: LoadPolicy = LoadPolicy(),
) -> DataFrame:
    """Return whether each backfill window of every series succeeded, failed, was empty or was never attempted."""
    series = read_table(spark, data_dir, "price_series")
    windows = requests.build_period_windows(
        series, policy.period(INITIAL, as_of), policy.window_days
    )
    attempts = repartition_small_input(
        read_table(spark, data_dir, "range_responses"), "request_id"
    )
    return requests.get_window_status(windows, attempts)


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    policy: LoadPolicy = LoadPolicy(),
) -> DataFrame:
    """Return the request windows needed to backfill the dates missing from the history."""
    series = read_table(spark, data_dir, "price_series")
    history = read_table(spark, data_dir, "price_history")
    return requests.plan_refetch_windows(
        series, history, policy.period(INITIAL, as_of), policy.window_days
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of requests, failed attempts, and recovered and lost requests for both feeds."""
    return requests.compute_fetch_reliability(
        read_table(spark, data_dir, "range_responses"),
        read_table(spark, data_dir, "day_responses"),
    )


def live_api_fetch(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    service: PriceService | None = None,
) -> DataFrame:
    """Send one day's load requests to the live price service, archive the responses and return each request's status.

    The requests cover yesterday and today for every series, and yesterday in all geographies for every indicator.
    """
    service = service or PriceService.from_environment(
        read_table(spark, data_dir, "price_series")
    )
    period = LoadPolicy().period(DAILY, as_of)
    return extracts.fetch_to_archive(
        service, create_scratch_lake(spark), period, [as_of - timedelta(days=1)]
    )
