"""Jobs that convert raw input to processed CSV or staged rows and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattlake import schemas
from wattlake.market import Period
from wattlake.operators import processed_files, requests, responses, staging
from wattlake.plans.writes import upsert_into
from wattlake.scaling.parallel import run_concurrently, repartition_small_input
from wattlake.scaling.pruning import collect_distinct_dates
from wattlake.scaling.scratch import materialize, scratch_scope
from wattlake.schemas import DATE, INT, LONG, TEXT, TIMESTAMP_NTZ
from wattlake.sources.archive import build_day_entries, build_range_entries
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.formats import CSV
from wattlake.sources.lake import Lake, raise_if_rejected
from wattlake.sources.price_source import PriceSource

DAY_CSV_SCHEMA = schemas.schema_of(
    request_id=LONG,
    seq=INT,
    series_id=TEXT,
    price_date=TEXT,
    price_hour=INT,
    utc_time=TIMESTAMP_NTZ,
    price=TEXT,
    unit=TEXT,
    run_date=DATE,
)
REJECTED_DAYS_SCHEMA = StructType(
    [*schemas.DAY_RESPONSES.fields, StructField("verdict", TEXT)]
)


@scratch_scope()
def fetch_to_archive(
    source: PriceSource, lake: Lake, period: Period, run_dates: Collection[date]
) -> DataFrame:
    """Fetch and archive ``period`` for all series and ``run_dates`` for all indicators; return each request's status."""
    range_responses = source.fetch_ranges(
        requests.build_period_windows(source.series, period)
    )
    day_responses = source.fetch_days(run_dates)
    lake.archive.put(
        build_range_entries(range_responses).unionByName(
            build_day_entries(day_responses)
        )
    )
    return lake.publish(
        f"reports/fetches/{period.end}",
        requests.get_request_status(range_responses, day_responses),
    )


@scratch_scope()
def validate_responses(attempts: DataFrame, lake: Lake) -> DataFrame:
    """Return the validation result for each range response and quarantine those that are not ``ok``."""
    is_rejected = F.col("verdict") != responses.ACCEPTED
    validated = materialize(
        responses.validate_ranges(repartition_small_input(attempts, "request_id"))
        .select(*attempts.columns, "verdict", "element_count", "price_key")
        .withColumn("body", F.when(is_rejected, F.col("body")))
    )
    lake.quarantine(
        "range_responses/validation",
        validated.filter(is_rejected).select(*attempts.columns, "verdict"),
    )
    summary = validated.select(
        "request_id", "series_id", "verdict", "element_count", "price_key"
    )
    return lake.publish("reports/response_verdicts", summary)


@scratch_scope()
def extract_ranges(attempts: DataFrame, lake: Lake) -> DataFrame:
    """Write the hourly rows of range responses to ``processed/ranges`` as CSV and return the written rows."""
    extracted = materialize(
        responses.extract_ranges(repartition_small_input(attempts, "request_id"))
    )
    readings = responses.get_readings(extracted).select(
        "request_id", "seq", *schemas.PRICE_HISTORY.names
    )
    written, _ = run_concurrently(
        lake.spark,
        lambda: CSV.replace(readings, lake.path("processed/ranges")),
        lambda: lake.quarantine(
            "range_responses/extract", responses.get_rejected_responses(extracted)
        ),
    )
    return written


@scratch_scope()
def extract_days(
    attempts: DataFrame,
    lake: Lake,
    run_dates: Collection[date] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the hourly rows of day responses to ``processed/days`` as CSV, and return them as written.

    Rows and quarantined responses are kept by run date. A run replaces its ``run_dates``, by default those
    of the attempts, and no others. If ``strict``, a failed or rejected response raises before any write.
    """
    run_dates = (
        collect_distinct_dates(attempts, "run_date") if run_dates is None else run_dates
    )
    processed_table = replace(
        lake.table("processed/days", DAY_CSV_SCHEMA, ["request_id"], "run_date"),
        file_format=CSV,
    )
    extracted = materialize(
        responses.extract_days(repartition_small_input(attempts, "request_id"))
    )
    rejected = responses.get_rejected_responses(extracted)
    if strict:
        raise_if_rejected(rejected, "day responses")
    run_concurrently(
        lake.spark,
        lambda: processed_table.replace_dates(
            responses.get_readings(extracted), run_dates
        ),
        lambda: _get_day_quarantine_table(lake).replace_dates(rejected, run_dates),
    )
    return processed_table.read_dates(run_dates)


@scratch_scope()
def hand_over_days(attempts: DataFrame, lake: Lake) -> DataFrame:
    """Store the best day responses as one four-column CSV per series and run date, then stage those files.

    Each file is a row in the ``processed/files`` table. A run upserts its own files and leaves all others unchanged.
    """
    files_table = lake.table(
        "processed/files", schemas.PROCESSED_FILES, processed_files.FILE_KEY, "run_date"
    )
    run_dates = collect_distinct_dates(attempts, "run_date")
    best_attempts = requests.select_best_attempts(
        repartition_small_input(attempts, "request_id"), schemas.DAY_REQUEST_KEY
    )
    extracted = materialize(responses.extract_days(best_attempts).drop("utc_time"))
    files = materialize(processed_files.format_files(responses.get_readings(extracted)))
    run_concurrently(
        lake.spark,
        lambda: upsert_into(files_table, files, run_dates),
        lambda: _get_day_quarantine_table(lake).replace_dates(
            responses.get_rejected_responses(extracted), run_dates
        ),
    )
    return stage_files(
        files_table.read_dates(run_dates).join(
            files, processed_files.FILE_KEY, "left_semi"
        ),
        lake,
    )


@scratch_scope()
def stage_files(files: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Overwrite the staging table with the rows parsed from processed CSV files and return it.

    A missing or malformed file contributes no rows. It is quarantined or, if ``strict``, fails the job.
    """
    parsed = materialize(
        processed_files.parse_files(repartition_small_input(files, "file_id"))
    )
    lake.quarantine(
        "processed_files", processed_files.get_rejected_files(parsed), strict
    )
    return lake.stage(processed_files.get_staging_rows(parsed))


def audit_staging(staged: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Return one row per staged row and violated constraint. Quarantine the invalid rows or, if ``strict``, fail."""
    invalid_rows = materialize(
        staging.get_invalid_rows(staging.check_constraints(staged))
    )
    lake.quarantine("staged_rows/audit", invalid_rows, strict)
    return invalid_rows.select(
        "seq", F.explode("violations").alias("violation"), "series_id"
    )


def _get_day_quarantine_table(lake: Lake) -> DatePartitionedTable:
    return lake.table(
        "quarantine/day_responses", REJECTED_DAYS_SCHEMA, ["request_id"], "run_date"
    )
