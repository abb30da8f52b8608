"""Load the append-only price history: new hours are inserted and existing readings are never updated."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.market import Period
from wattlake.operators import responses
from wattlake.operators.merge import (
    filter_new_hours,
    keep_earliest_delivery,
    union_batches,
)
from wattlake.operators.quality import MIN_STORED_ROWS, needs_backfill
from wattlake.operators.requests import (
    WINDOW_DAYS,
    select_best_attempts,
    build_period_windows,
)
from wattlake.plans.backup import write_backup
from wattlake.plans.writes import insert_if_absent
from wattlake.scaling.parallel import run_concurrently, repartition_small_input
from wattlake.scaling.pruning import collect_distinct_dates
from wattlake.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from wattlake.scaling.skew import SkewAwareLookup
from wattlake.schemas import PRICE_HISTORY, RANGE_REQUEST_KEY
from wattlake.sources.archive import build_range_entries
from wattlake.sources.formats import CSV
from wattlake.sources.lake import Lake
from wattlake.sources.price_source import PriceSource

log = logging.getLogger(__name__)

INITIAL, DAILY = "initial", "daily"


@dataclass(frozen=True)
class LoadPolicy:
    """Load settings: the backfill horizon, the request window size and the row count below which a series is new."""

    horizon_days: int = 1095
    window_days: int = WINDOW_DAYS
    min_stored_rows: int = MIN_STORED_ROWS

    def period(self, mode: str, as_of: date) -> Period:
        """Return the date range to fetch. A daily load refetches the previous day to pick up late-arriving hours."""
        return Period(
            as_of - timedelta(days=self.horizon_days if mode == INITIAL else 1), as_of
        )


@dataclass(frozen=True)
class HistoryLoadResult:
    """Result of a load: the requested ``windows`` with their ``outcome`` and ``rows_fetched``, and the ``inserted`` rows."""

    windows: DataFrame
    rows_inserted: int
    inserted: DataFrame


def backfill(
    source: PriceSource, lake: Lake, as_of: date, policy: LoadPolicy = LoadPolicy()
) -> HistoryLoadResult:
    """Load the full horizon for every series in request windows. Failed or empty windows are reported and skipped."""
    return _load_history(
        source,
        lake,
        source.series.withColumn("load_mode", F.lit(INITIAL)),
        [INITIAL],
        as_of,
        policy,
    )


def run_daily_update(
    source: PriceSource, lake: Lake, as_of: date, policy: LoadPolicy = LoadPolicy()
) -> HistoryLoadResult:
    """Load the prices of every series for ``as_of`` and the previous day."""
    return _load_history(
        source,
        lake,
        source.series.withColumn("load_mode", F.lit(DAILY)),
        [DAILY],
        as_of,
        policy,
    )


@scratch_scope()
def auto_load(
    source: PriceSource,
    lake: Lake,
    as_of: date,
    mode: str | None = None,
    policy: LoadPolicy = LoadPolicy(),
) -> DataFrame:
    """Run an ``initial`` or a ``daily`` load and return a summary per series.

    With any other ``mode``, series with too few stored rows are backfilled and the rest get a daily update.
    """

    def count_stored_rows(alias: str) -> DataFrame:
        return lake.history.read().groupBy("series_id").agg(F.count("*").alias(alias))

    if mode in (INITIAL, DAILY):
        modes, load_mode = [mode], F.lit(mode)
    else:
        is_new = needs_backfill(F.col("rows_before"), policy.min_stored_rows)
        modes = [INITIAL, DAILY]
        load_mode = F.when(is_new, INITIAL).otherwise(DAILY)
    lake.history.prepare()
    series_with_counts = source.series.join(
        count_stored_rows("rows_before"), "series_id", "left"
    )
    series = materialize(series_with_counts.withColumn("load_mode", load_mode))

    windows = _load_history(source, lake, series, modes, as_of, policy).windows

    fetched_counts = windows.groupBy("series_id").agg(
        F.sum("rows_fetched").alias("rows_fetched")
    )
    rows_before = F.zeroifnull("rows_before")
    rows_after = F.zeroifnull("rows_after")
    summary = (
        series.join(fetched_counts, "series_id")
        .join(count_stored_rows("rows_after"), "series_id", "left")
        .select(
            "series_id",
            "load_mode",
            rows_before.alias("rows_before"),
            "rows_fetched",
            (rows_after - rows_before).alias("rows_inserted"),
            rows_after.alias("rows_after"),
            (F.col("rows_fetched") > 0).alias("succeeded"),
        )
    )
    return lake.publish(f"reports/history_series/{as_of}", summary)


@scratch_scope()
def save_batches(batches: DataFrame, lake: Lake) -> DataFrame:
    """Insert overlapping batches as if loaded sequentially and return the input and inserted row counts per batch.

    Batches are ordered by earliest arrival time, then by ID. Each missing hour comes from the first batch that
    contains it, resolved in a single pass over all batches. Redelivered rows are deduplicated.
    """
    lake.history.prepare()
    incoming_rows = materialize(batches.distinct())
    batch_stats = incoming_rows.groupBy("batch_id").agg(
        F.count("*").alias("rows_offered"), F.min("arrived_at").alias("since")
    )
    batch_lookup = SkewAwareLookup(batch_stats, ["batch_id"], "rows_offered")
    earliest_rows = keep_earliest_delivery(
        batch_lookup.join_to(incoming_rows), "since", "batch_id"
    )
    new_rows = materialize(
        filter_new_hours(
            earliest_rows,
            lake.history.read_dates(collect_distinct_dates(incoming_rows)),
        )
    )
    if not new_rows.isEmpty():
        append_result = lake.history.append(new_rows)
        log.info("Saving batches inserted %d rows into the history", append_result.rows)
    inserted_counts = new_rows.groupBy("batch_id").agg(
        F.count("*").alias("rows_inserted")
    )
    summary = (
        batch_lookup.table.drop("since")
        .join(inserted_counts, "batch_id", "left")
        .fillna({"rows_inserted": 0})
    )
    return lake.publish("reports/saved_batches", summary)


@scratch_scope()
def _load_history(
    source: PriceSource,
    lake: Lake,
    series: DataFrame,
    modes: Sequence[str],
    as_of: date,
    policy: LoadPolicy,
) -> HistoryLoadResult:
    """Fetch, archive, extract and insert prices. ``modes`` lists the possible ``load_mode`` values in ``series``.

    The dates and counts needed downstream are collected while materializing responses and rows to avoid extra scans.
    """
    run_id = f"{as_of}_{'_'.join(modes)}"

    def filter_series_by_mode(mode: str) -> DataFrame:
        return series.filter(F.col("load_mode") == mode)

    requests = union_batches(
        *(
            build_period_windows(
                filter_series_by_mode(mode),
                policy.period(mode, as_of),
                policy.window_days,
            )
            for mode in modes
        )
    )
    planned_windows = requests.select(*RANGE_REQUEST_KEY, "load_mode")
    best_attempts = select_best_attempts(
        source.fetch_ranges(requests), RANGE_REQUEST_KEY
    )
    best_attempts, fetch_metrics = materialize_with_metrics(
        best_attempts, dates=F.collect_set("end_date")
    )
    lake.archive.put_distinct(
        build_range_entries(best_attempts), fetch_metrics["dates"]
    )
    extracted = responses.extract_ranges(
        repartition_small_input(best_attempts, "request_id")
    )
    # Rejected responses have a null date and ``seq``, so these metrics cover only the readings.
    extracted, extract_metrics = materialize_with_metrics(
        extracted, dates=F.collect_set("price_date"), rows=F.count("seq")
    )
    readings = responses.get_readings(extracted)

    def back_up_readings(mode: str) -> None:
        rows = readings.select(*PRICE_HISTORY.names)
        known_metrics = extract_metrics
        if len(modes) > 1:
            rows = rows.join(filter_series_by_mode(mode), "series_id", "left_semi")
            known_metrics = {}
        if mode == INITIAL:
            write_backup(rows, lake.path("backups/backfill"), **known_metrics)
        else:
            CSV.replace(rows, lake.path(f"backups/daily/{as_of:%Y%m%d}"))

    append_result, windows, *_ = run_concurrently(
        lake.spark,
        lambda: insert_if_absent(lake.history, readings, extract_metrics["dates"]),
        lambda: lake.publish(
            f"reports/history_windows/{run_id}",
            _get_window_outcomes(planned_windows, extracted),
        ),
        lambda: lake.quarantine(
            f"range_responses/{run_id}", responses.get_rejected_responses(extracted)
        ),
        lambda: CSV.replace(
            readings.select(*PRICE_HISTORY.names),
            lake.path(f"processed/history/{run_id}"),
        ),
        *(partial(back_up_readings, mode) for mode in modes),
    )
    log.info("Load %s inserted %d rows into the history", run_id, append_result.rows)
    return HistoryLoadResult(
        windows, append_result.rows, lake.history.read_files(append_result.files)
    )


def _get_window_outcomes(planned_windows: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return each window's row count and outcome: its validation result, or ``no_rows`` if it returned no usable data."""
    outcome = F.col("verdict").alias("outcome")
    window_counts = extracted.groupBy(*RANGE_REQUEST_KEY, outcome).agg(
        F.count("seq").alias("rows_fetched")
    )
    return planned_windows.join(window_counts, RANGE_REQUEST_KEY, "left").fillna(
        {"outcome": "no_rows", "rows_fetched": 0}
    )
