"""Load the curated tables: one validated price per hour (last write wins) and daily statistics.

Prices are written first and statistics are computed from the written prices. Both writes are idempotent,
so a rerun recovers from a failure between them.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import timestamp_at_hour
from wattlake.operators import staging
from wattlake.operators.daily import daily_stats, audit_daily_stats
from wattlake.operators.requests import select_best_attempts
from wattlake.plans.extracts import extract_days, stage_files
from wattlake.plans.writes import with_created_at, insert_if_absent, upsert_into
from wattlake.scaling.parallel import run_concurrently
from wattlake.scaling.pruning import collect_distinct_dates
from wattlake.scaling.scratch import materialize, scratch_scope
from wattlake.scaling.skew import (
    DateRangePartitioner,
    KeyBitmapFilter,
    repartition_and_aggregate,
    repartition_by_hash,
    estimate_num_partitions,
)
from wattlake.schemas import DAY_KEY, DAY_REQUEST_KEY
from wattlake.sources.archive import build_day_entries
from wattlake.sources.lake import Lake
from wattlake.sources.price_source import PriceSource

# The nightly load for a date runs at this hour on the following day.
NIGHTLY_RUN_HOUR = 3


def load_day(
    source: PriceSource, lake: Lake, run_date: date, strict: bool = False
) -> None:
    """Run the nightly load: fetch one date, upsert its prices and refresh its statistics."""
    load_days(source, lake, [run_date], strict)


@scratch_scope()
def load_days(
    source: PriceSource, lake: Lake, run_dates: Collection[date], strict: bool = False
) -> None:
    """Run the nightly load for multiple dates in one job, producing the same prices as sequential runs.

    Each response includes midnight of the next day. That hour is stored too, but its date's statistics are
    only refreshed by the run for that date. If ``strict``, a failed or rejected response fails the job.
    """
    if not run_dates:
        return
    best_attempts = materialize(
        select_best_attempts(source.fetch_days(run_dates), DAY_REQUEST_KEY)
    )
    staged, _ = run_concurrently(
        lake.spark,
        lambda: lake.stage(
            extract_days(best_attempts, lake, run_dates, strict).drop("utc_time")
        ),
        lambda: lake.archive.put_distinct(build_day_entries(best_attempts)),
    )

    checked = materialize(staging.check_constraints(staged, scope=["request_id"]))
    price_updates = staging.get_valid_rows(checked).withColumn(
        "created_at", _nightly_run_time("run_date")
    )
    dates, _ = run_concurrently(
        lake.spark,
        lambda: collect_distinct_dates(price_updates),
        lambda: lake.quarantine(
            f"staged_rows/{min(run_dates)}_{max(run_dates)}",
            staging.get_invalid_rows(checked),
        ),
    )
    upsert_into(
        lake.hourly_prices,
        materialize(
            staging.deduplicate_price_updates(price_updates, "run_date", "request_id")
        ),
        dates,
    )

    stats = daily_stats(lake.hourly_prices.read_dates(run_dates))
    upsert_into(
        lake.daily_stats,
        stats.withColumn("created_at", _nightly_run_time("price_date")),
        run_dates,
    )


@scratch_scope()
def load_files(files: DataFrame, lake: Lake, strict: bool = False) -> None:
    """Stage processed CSV files and upsert them as if each were a nightly run, ordered by run date and file ID."""
    staged = stage_files(files, lake, strict).withColumnRenamed("line_no", "seq")
    checked = materialize(staging.check_constraints(staged, scope=["file_id"]))
    lake.quarantine("processed_lines", staging.get_invalid_rows(checked), strict)
    price_updates = staging.get_valid_rows(checked).withColumn(
        "created_at", _nightly_run_time("run_date")
    )
    merge_prices(
        lake,
        materialize(
            staging.deduplicate_price_updates(price_updates, "run_date", "file_id")
        ),
    )


@scratch_scope()
def merge_staged(
    staged: DataFrame,
    lake: Lake,
    run_time: datetime,
    refresh_stats: bool = True,
    strict: bool = False,
) -> None:
    """Validate staged rows and upsert the valid ones, keeping only the first row of a duplicated hour.

    Rejected rows are quarantined or, if ``strict``, fail the job before anything is written.
    """
    checked = materialize(staging.check_constraints(staged))
    lake.quarantine(
        f"staged_rows/{run_time:%Y%m%dT%H%M%S}",
        staging.get_invalid_rows(checked),
        strict,
    )
    merge_prices(
        lake, with_created_at(staging.get_valid_rows(checked), run_time), refresh_stats
    )


def merge_prices(lake: Lake, prices: DataFrame, refresh_stats: bool = True) -> None:
    """Upsert validated, deduplicated hourly prices, then refresh statistics for only the affected series and dates.

    ``prices`` is read several times, so it should be materialized.
    """
    dates = collect_distinct_dates(prices)
    upsert_into(lake.hourly_prices, prices, dates)
    if refresh_stats:
        _refresh_touched_stats(lake, prices, dates)


def fill_from_history(history: DataFrame, lake: Lake, run_time: datetime) -> int:
    """Backfill missing curated hours from the history and return the number of rows inserted.

    A large history is routed to its write partitions as whole days, which avoids shuffling individual hourly rows.
    """
    lake.hourly_prices.prepare()
    dates = collect_distinct_dates(history)
    partitioner = _plan_shared_date_ranges(
        history, lake.hourly_prices.read_dates(dates)
    )
    prices = with_created_at(
        staging.build_curated_prices(history, partitioner), run_time
    )
    append_result, _ = run_concurrently(
        lake.spark,
        lambda: insert_if_absent(lake.hourly_prices, prices, dates, partitioner),
        lambda: lake.quarantine(
            "history_rows", staging.get_invalid_history_rows(history)
        ),
    )
    return append_result.rows


def repair_stats(prices: DataFrame, lake: Lake, run_time: datetime) -> DataFrame:
    """Reconcile the stored statistics with the curated ``prices`` and return the audit findings.

    Orphaned statistics, which have no matching prices, are reported but not deleted.
    """
    lake.daily_stats.prepare()
    findings = lake.publish(
        "reports/stats_repair", audit_daily_stats(prices, lake.daily_stats.read())
    )
    repairs = findings.filter(F.col("finding") != "orphan")
    upsert_into(
        lake.daily_stats,
        with_created_at(repairs, run_time),
        collect_distinct_dates(repairs),
    )
    return findings


@scratch_scope()
def _refresh_touched_stats(
    lake: Lake, prices: DataFrame, dates: Collection[date]
) -> None:
    """Recompute and upsert the daily statistics for the series and dates in ``prices``.

    Other series on the same dates are filtered out at the scan, and the rest is aggregated in size-bounded partitions.
    The statistics are materialized because the upsert reads them three times.
    """
    affected_days = materialize(
        repartition_and_aggregate(
            prices, DAY_KEY, F.min("created_at").alias("created_at")
        )
    )
    stored_prices = lake.hourly_prices.read_dates(dates)
    num_partitions = estimate_num_partitions(lake.spark, stored_prices.count())
    candidate_prices = repartition_by_hash(
        KeyBitmapFilter(affected_days, DAY_KEY).candidates(stored_prices),
        num_partitions,
        *DAY_KEY,
    )
    stats = daily_stats(candidate_prices).join(
        affected_days.hint("shuffle_hash"), DAY_KEY
    )
    upsert_into(lake.daily_stats, materialize(stats), dates)


def _plan_shared_date_ranges(
    history: DataFrame, stored_prices: DataFrame
) -> DateRangePartitioner | None:
    """Return a partitioner that bounds the rows per partition across both tables, or None if one partition is enough."""
    spark = history.sparkSession
    date_col = F.col("price_date")
    row_counts = dict(
        history.select(date_col)
        .union(stored_prices.select(date_col))
        .dropna()
        .groupBy(date_col)
        .count()
        .collect()
    )
    # The same task joins its rows and sorts them for the write, so halve the usual partition size.
    num_partitions = estimate_num_partitions(spark, 2 * sum(row_counts.values()))
    return (
        DateRangePartitioner(spark, date_col, row_counts, num_partitions)
        if num_partitions
        else None
    )


def _nightly_run_time(date_column: str) -> Column:
    return timestamp_at_hour(F.date_add(date_column, 1), NIGHTLY_RUN_HOUR)
