"""Tests for curated loads: upserts, statistics, quarantine, strict mode and failure recovery."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY,
    NOON,
    body,
    make_element,
    create_df,
    history,
    collect_sorted_rows,
    write_tables,
)
from wattlake import schemas
from wattlake.errors import RejectedInputError
from wattlake.operators.daily import daily_stats
from wattlake.plans import curated_load, extracts
from wattlake.scaling.pruning import collect_distinct_dates
from wattlake.sources.datasets import read_table
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.lake import Lake
from wattlake.sources.price_source import RecordedSource

NEXT_DAY = DAY + timedelta(days=1)
OLD_TIMESTAMP = datetime(2020, 1, 1)
NIGHTLY_RUN_TIME = datetime(2024, 10, 28, 3)


@pytest.fixture
def stocked(spark, lake):
    rows = [
        ("1:8741", DAY, 0, Decimal(10), "old", OLD_TIMESTAMP),
        ("1:8741", DAY, 1, Decimal(20), "old", None),
    ]
    rows += [("other", DAY - timedelta(days=5), 0, Decimal(5), "old", OLD_TIMESTAMP)]
    lake.hourly_prices.create(create_df(spark, schemas.HOURLY_PRICES, rows))
    return lake


@pytest.fixture
def source(spark, tmp_path):
    elements = [
        make_element(DAY, hour, price)
        for hour, price in [(1, 25), (2, 30), (2, 35), (3, None)]
    ]
    elements += [make_element(NEXT_DAY, 0, 1)]
    attempts = [
        (1, "1", DAY, NOON, 200, body(*elements)),
        (2, "2", DAY, NOON, 503, "made-up outage"),
    ]
    return RecordedSource(
        spark, write_tables(tmp_path / "data", day_responses=attempts)
    )


def create_staging_df(spark, *hours_and_prices):
    rows = [
        (seq, "1:8741", str(DAY), hour, Decimal(price), "new")
        for seq, (hour, price) in enumerate(hours_and_prices)
    ]
    return create_df(spark, schemas.PRICE_STAGING, rows)


def test_nightly_load(spark, source, stocked):
    curated_load.load_day(source, stocked, DAY)
    assert [row[2:] for row in collect_sorted_rows(stocked.hourly_prices.read())] == [
        (0, 10, "old", OLD_TIMESTAMP),
        (1, 25, "EUR/MWh", None),
        (2, 30, "EUR/MWh", NIGHTLY_RUN_TIME),
        (0, 1, "EUR/MWh", NIGHTLY_RUN_TIME),
        (0, 5, "old", OLD_TIMESTAMP),
    ]
    assert collect_sorted_rows(stocked.daily_stats.read()) == [
        ("1:8741", DAY, Decimal("21.66667"), 30, 10, 2, 0, NIGHTLY_RUN_TIME)
    ]
    assert collect_sorted_rows(stocked.archive.listing(), "archive_name") == [
        ("day/1/2024-10-27",)
    ]
    assert spark.read.parquet(stocked.path("staging")).count() == 5
    rejected_responses_df = spark.read.parquet(stocked.path("quarantine/day_responses"))
    assert collect_sorted_rows(rejected_responses_df, "body", "verdict") == [
        ("made-up outage", "http_error")
    ]
    rejected_rows_df = spark.read.parquet(stocked.path("quarantine/staged_rows/*"))
    assert collect_sorted_rows(rejected_rows_df, "seq", "violations") == [
        (2, ["repeated_key"]),
        (3, ["null_price"]),
    ]


def test_rerun_recovers_from_failure_between_price_and_stats_writes(
    source, stocked, monkeypatch
):
    original_replace_dates = DatePartitionedTable.replace_dates

    def fail_on_stats_write(table, *args, **kwargs):
        if table is stocked.daily_stats:
            raise InterruptedError
        original_replace_dates(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DatePartitionedTable, "replace_dates", fail_on_stats_write)
        curated_load.load_day(source, stocked, DAY)
    prices = collect_sorted_rows(stocked.hourly_prices.read())
    assert len(prices) == 5 and stocked.daily_stats.read().isEmpty()

    curated_load.load_day(source, stocked, DAY)
    assert collect_sorted_rows(stocked.hourly_prices.read()) == prices
    assert collect_sorted_rows(stocked.daily_stats.read(), "avg_price") == [
        (Decimal("21.66667"),)
    ]


def test_backfill_matches_sequential_nightly_loads(spark, odd_dir, tmp_path):
    source = RecordedSource(spark, odd_dir)
    run_dates = collect_distinct_dates(
        read_table(spark, odd_dir, "day_responses"), "run_date"
    )[-2:]
    backfill_lake = Lake(spark, str(tmp_path / "at_once"))
    nightly_lake = Lake(spark, str(tmp_path / "nightly"))
    curated_load.load_days(source, backfill_lake, run_dates)
    for run_date in run_dates:
        curated_load.load_day(source, nightly_lake, run_date)
    assert (
        collect_sorted_rows(backfill_lake.hourly_prices.read())
        == collect_sorted_rows(nightly_lake.hourly_prices.read())
        != []
    )
    assert (
        collect_sorted_rows(backfill_lake.daily_stats.read())
        == collect_sorted_rows(nightly_lake.daily_stats.read())
        != []
    )


def test_merge_staged_is_idempotent(spark, stocked):
    staging_df = create_staging_df(spark, (1, "25.000005"), (2, "30"), (2, "35"))
    snapshots = []
    for run_time in (NIGHTLY_RUN_TIME, NOON):
        curated_load.merge_staged(staging_df, stocked, run_time)
        snapshots.append(
            (
                collect_sorted_rows(stocked.hourly_prices.read()),
                collect_sorted_rows(stocked.daily_stats.read()),
            )
        )
    assert snapshots[0] == snapshots[1]
    partition_df = stocked.hourly_prices.read_dates([DAY])
    assert collect_sorted_rows(partition_df, "price") == [
        (10,),
        (Decimal("25.00001"),),
        (30,),
    ]
    assert collect_sorted_rows(
        stocked.daily_stats.read().drop("created_at")
    ) == collect_sorted_rows(daily_stats(partition_df))


def test_single_row_merge_rewrites_only_affected_partition_once(spark, stocked):
    table_dir = Path(stocked.hourly_prices.path)
    files_before = set(table_dir.rglob("*.parquet"))
    curated_load.merge_staged(
        create_staging_df(spark, (1, "25")), stocked, NIGHTLY_RUN_TIME
    )
    files_after = set(table_dir.rglob("*.parquet"))
    assert {file.parent.name for file in files_before ^ files_after} == {
        f"price_date={DAY}"
    }
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 2
    )


def test_csv_export_stages_current_files_and_preserves_others(spark, lake):
    def export_and_stage(*responses):
        attempts = [
            (request_id, indicator, DAY, NOON, 200, text)
            for request_id, (indicator, text) in enumerate(responses)
        ]
        staging_df = extracts.hand_over_days(
            create_df(spark, schemas.DAY_RESPONSES, attempts), lake
        )
        return collect_sorted_rows(
            staging_df, "series_id", "line_no", "price_hour", "price"
        )

    first_body = body(
        make_element(DAY, 5, 1.000005),
        make_element(DAY, 0, 1e5, geo_id=9),
        make_element(NEXT_DAY, 0, "2"),
    )
    assert export_and_stage(("1", first_body), ("2", "{}")) == [
        ("1:8741", 1, 5, Decimal("1.00001")),
        ("1:8741", 2, 0, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("quarantine/processed_files")), "reason"
    ) == [("bad_price",)]
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("quarantine/day_responses")), "verdict"
    ) == [("no_indicator",)]

    assert export_and_stage(("1", body(make_element(DAY, 0, 7, geo_id=9)))) == [
        ("1:9", 1, 0, 7)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("processed/files")), "series_id", "csv_text"
    ) == [
        (
            "1:8741",
            "fecha,hora,precio_kwh,unidad\n2024-10-27,5,1.000005,EUR/MWh\n2024-10-28,0,,EUR/MWh\n",
        ),
        ("1:9", "fecha,hora,precio_kwh,unidad\n2024-10-27,0,7,EUR/MWh\n"),
    ]


STRICT_JOBS = {
    "price_staging": lambda df, lake: curated_load.merge_staged(
        df, lake, NIGHTLY_RUN_TIME, strict=True
    ),
    "day_responses": lambda df, lake: extracts.extract_days(df, lake, strict=True),
    "processed_files": lambda df, lake: extracts.stage_files(df, lake, strict=True),
}


@pytest.mark.parametrize("table", STRICT_JOBS)
def test_strict_mode_fails_and_writes_nothing(spark, odd_dir, lake, table):
    with pytest.raises(RejectedInputError):
        STRICT_JOBS[table](read_table(spark, odd_dir, table), lake)
    assert not Path(lake.root).exists()


def test_strict_audit_accepts_only_valid_rows(spark, lake):
    assert extracts.audit_staging(
        create_staging_df(spark, (1, "1")), lake, strict=True
    ).isEmpty()
    with pytest.raises(RejectedInputError, match="bad_hour"):
        extracts.audit_staging(create_staging_df(spark, (24, "1")), lake, strict=True)


def test_day_extract_overwrites_only_input_run_dates(spark, lake):
    def extract(*attempts):
        rows = [
            (request_id, "1", day, NOON, 200, text)
            for request_id, (day, text) in enumerate(attempts)
        ]
        extracts.extract_days(create_df(spark, schemas.DAY_RESPONSES, rows), lake)
        return collect_sorted_rows(
            spark.read.csv(lake.path("processed/days"), header=True), "price"
        )

    assert extract(
        (DAY, body(make_element(DAY, 0, 1))),
        (NEXT_DAY, body(make_element(NEXT_DAY, 0, 2))),
    ) == [("1",), ("2",)]
    assert extract((DAY, body(make_element(DAY, 0, 3)))) == [("2",), ("3",)]
    assert extract((DAY, "{}")) == [("2",)]


def test_stage_files_overwrites_previous_runs(spark, lake):
    def stage(*lines):
        files = [
            (file_id, "s", DAY, f"fecha,hora,precio_kwh,unidad\n{line}")
            for file_id, line in enumerate(lines)
        ]
        return collect_sorted_rows(
            extracts.stage_files(
                create_df(spark, schemas.PROCESSED_FILES, files), lake
            ),
            "price_hour",
        )

    assert stage("d,1,1,u", "d,2,1,u") == [(1,), (2,)]
    assert stage("d,3,1,u", "d,3h,1,u") == [(3,)]
    rejected_df = spark.read.parquet(lake.path("quarantine/processed_files"))
    assert collect_sorted_rows(rejected_df, "file_id", "reason") == [(1, "bad_hour")]


def test_validation_quarantines_response_bodies_unchanged(spark, odd_dir, lake):
    attempts_df = read_table(spark, odd_dir, "range_responses")
    rejected_df = (
        extracts.validate_responses(attempts_df, lake)
        .filter("verdict != 'ok'")
        .join(attempts_df, "request_id")
    )
    quarantined_df = spark.read.parquet(
        lake.path("quarantine/range_responses/validation")
    )
    assert collect_sorted_rows(
        quarantined_df, "request_id", "verdict", "body"
    ) == collect_sorted_rows(rejected_df, "request_id", "verdict", "body")


def test_fill_from_history_is_idempotent_and_quarantines_invalid_rows(spark, stocked):
    history_df = history(
        spark,
        [
            ("1:8741", DAY, hour, price)
            for hour, price in [(0, 1.0), (5, 1.0), (5, 2.0), (6, 1e5)]
        ],
    )
    assert [
        curated_load.fill_from_history(history_df, stocked, NIGHTLY_RUN_TIME)
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        stocked.hourly_prices.read_dates([DAY]), "price_hour", "price"
    ) == [(0, 10), (1, 20), (5, 1.5)]
    assert collect_sorted_rows(
        spark.read.parquet(stocked.path("quarantine/history_rows")), "reason"
    ) == [("price_overflow",)]


def test_second_repair_finds_only_orphans(spark, odd_dir, lake):
    prices_df = read_table(spark, odd_dir, "hourly_prices")
    stored_stats_df = read_table(spark, odd_dir, "stored_daily_stats")
    lake.daily_stats.create(stored_stats_df)
    findings = [
        set(
            collect_sorted_rows(
                curated_load.repair_stats(prices_df, lake, NIGHTLY_RUN_TIME), "finding"
            )
        )
        for _ in range(2)
    ]
    assert findings == [{("missing",), ("stale",), ("orphan",)}, {("orphan",)}]
    audit_columns = "series_id", "price_date", "created_at"
    assert set(collect_sorted_rows(stored_stats_df, *audit_columns)) < set(
        collect_sorted_rows(lake.daily_stats.read(), *audit_columns)
    )
