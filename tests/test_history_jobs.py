"""Tests for history load jobs: inserted rows, side outputs and idempotency."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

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
from wattlake.market import Period
from wattlake.operators.requests import build_period_windows
from wattlake.plans import backup, compaction, history_load, morning
from wattlake.plans.history_load import LoadPolicy
from wattlake.plans.writes import insert_if_absent
from wattlake.scaling import scratch
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.formats import CSV
from wattlake.sources.price_source import RecordedSource

AS_OF = DAY + timedelta(days=1)
SHORT_HORIZON_POLICY = LoadPolicy(horizon_days=8, window_days=3, min_stored_rows=3)
FIRST, SECOND, THIRD = (
    (date(2024, 10, start), date(2024, 10, start + 2)) for start in (20, 23, 26)
)


@pytest.fixture
def source(spark, tmp_path):
    attempts = [
        ("s", FIRST, 200, body(make_element(FIRST[0], 0, 99))),
        ("s", FIRST, 200, body(make_element(FIRST[0], 0, 1))),
        ("s", FIRST, 500, "later failure"),
        ("s", SECOND, 200, "<html>made-up error page</html>"),
        (
            "s",
            THIRD,
            200,
            body(
                make_element(DAY, 1, 25),
                make_element(DAY, 2, 30),
                make_element(DAY, 2, 35),
            ),
        ),
        (
            "s",
            (DAY, AS_OF),
            200,
            body(make_element(DAY, 1, 26), make_element(AS_OF, 0, 40)),
        ),
        ("t", (DAY, AS_OF), None, None),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        price_series=[(series_id, series_id, "8741", None, None) for series_id in "st"],
        range_responses=[
            (i, series_id, "8741", *window, NOON, *response)
            for i, (series_id, window, *response) in enumerate(attempts)
        ],
    )
    return RecordedSource(spark, input_dir)


def read_history_prices(lake):
    return [
        price
        for *_, price in collect_sorted_rows(
            lake.history.read(), "price_date", "price_hour", "price"
        )
    ]


def test_backfill_preserves_existing_hours_and_continues_after_failed_windows(
    spark, source, lake
):
    lake.history.create(history(spark, [("s", DAY, 0, 10.0), ("s", DAY, 1, None)]))
    result = history_load.backfill(source, lake, AS_OF, SHORT_HORIZON_POLICY)

    assert (result.rows_inserted, read_history_prices(lake)) == (
        3,
        [1, 10, None, 30, 35],
    )
    outcomes = [
        row[2:]
        for row in collect_sorted_rows(
            result.windows, "series_id", "start_date", "outcome", "rows_fetched"
        )
    ]
    assert outcomes == [("ok", 1), ("bad_json", 0), ("ok", 3), *[("no_rows", 0)] * 3]
    assert (
        "error page" in lake.archive.find("range/s/2024-10-23_2024-10-25").first().body
    )
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("quarantine/range_responses/*")), "request_id"
    ) == [(3,)]
    assert (
        CSV.read(
            spark,
            schemas.PRICE_HISTORY,
            lake.path("processed/history/2024-10-28_initial"),
        ).count()
        == 4
    )
    assert (
        CSV.read(
            spark, backup.BACKUP_SCHEMA, lake.path("backups/backfill/20241020_20241027")
        ).count()
        == 4
    )

    assert (
        history_load.backfill(source, lake, AS_OF, SHORT_HORIZON_POLICY).rows_inserted
        == 0
    )
    assert read_history_prices(lake) == [1, 10, None, 30, 35]


# Synthetic responses; some are intentionally malformed.
UNUSABLE_RESPONSES = [
    (None, None),
    (200, None),
    (500, body(make_element(DAY, 0, 1))),
    (200, body({"value": 1, "datetime": "?"})),
]
RESPONSE_WITH_DUPLICATES = (
    200,
    body(
        make_element(FIRST[0], 0, None),
        make_element(FIRST[0], 0, None),
        make_element(FIRST[1], 0, "text"),
    ),
)


@pytest.mark.parametrize(
    ("answers", "span", "rows", "archived"),
    [
        ([], "empty", 0, 0),
        (UNUSABLE_RESPONSES[:3], "empty", 0, 0),
        ([*UNUSABLE_RESPONSES, RESPONSE_WITH_DUPLICATES], "20241020_20241022", 3, 2),
    ],
)
def test_backfill_derives_backup_name_and_row_count_from_valid_rows(
    spark, lake, tmp_path, answers, span, rows, archived
):
    input_dir = write_tables(
        tmp_path / "data",
        price_series=[
            (series_id, "1", "8741", None, None) for series_id in (*"01234", None)
        ],
        range_responses=[
            (i, str(i), "8741", *FIRST, NOON, *response)
            for i, response in enumerate(answers)
        ],
    )
    assert (
        history_load.backfill(
            RecordedSource(spark, input_dir), lake, AS_OF, SHORT_HORIZON_POLICY
        ).rows_inserted
        == rows
    )
    assert Path(lake.path(f"backups/backfill/{span}/_ROWS_{rows}")).exists()
    assert lake.archive.listing().count() == archived


def test_daily_update_backup_includes_existing_hours(spark, source, lake):
    lake.history.create(history(spark, [("s", DAY, 1, 20.0)]))
    result = history_load.run_daily_update(source, lake, AS_OF)
    assert (result.rows_inserted, read_history_prices(lake)) == (1, [20, 40])
    assert collect_sorted_rows(result.windows, "series_id", "outcome") == [
        ("s", "ok"),
        ("t", "http_error"),
    ]
    backup_df = CSV.read(
        spark, schemas.PRICE_HISTORY, lake.path("backups/daily/20241028")
    )
    assert collect_sorted_rows(backup_df, "price") == [(26,), (40,)]


def test_morning_report_includes_loaded_rows_and_rerun_changes_only_new_hour_count(
    spark, source, lake, monkeypatch
):
    lake.history.create(
        history(spark, [("s", DAY, 1, 20.0), ("s", DAY - timedelta(days=30), 0, 15.0)])
    )
    monkeypatch.setattr(scratch, "_shared_root", lambda _: lake.path("scratch"))
    for new_hours in (1, 0):
        report_df = morning.load_and_report(source, lake, AS_OF, threshold=30)
        assert collect_sorted_rows(report_df) == [
            ("s", AS_OF, 2, new_hours, 1, 30, 40, 20, pytest.approx(200**0.5), 100)
        ]
    assert not list(Path(lake.path("scratch")).iterdir())


def test_compaction_deduplicates_merges_files_and_is_restartable(
    spark, lake, monkeypatch
):
    september = date(2024, 9, 1)
    august = date(2024, 8, 1)
    lake.history.create(
        history(
            spark, [("s", august, 0, 1.0), ("s", september, 0, 2.0), ("s", DAY, 0, 3.0)]
        )
    )
    for hour in (1, 2, 3):
        lake.history.append(
            history(
                spark,
                [("s", september, hour, 2.0), ("s", DAY, 0, None), ("s", DAY, 2, 4.0)],
            )
        )
    august_files = lake.history.read_dates([august]).inputFiles()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace_dates", raise_interrupted)
        compaction.compact_history(lake)
    assert compaction.compact_history(lake) == compaction.CompactionResult(
        3, [september, date(2024, 10, 1)], 9, 3
    )
    assert read_history_prices(lake) == [1, 2, 2, 2, 2, None, 3, 4, 4]
    assert collect_sorted_rows(
        compaction.get_removed_rows_table(lake).read(), "price", "copies"
    ) == [(None, 2), (4, 1)]
    assert lake.history.read_dates([august]).inputFiles() == august_files
    assert compaction.compact_history(lake) == compaction.CompactionResult(0, [], 3, 3)
    assert (
        insert_if_absent(
            lake.history, history(spark, [("s", DAY, 2, 9.0), ("s", DAY, 3, 9.0)])
        ).rows
        == 1
    )


def test_auto_load_creates_table_then_switches_to_daily_mode(source, lake):
    assert collect_sorted_rows(
        history_load.auto_load(source, lake, AS_OF, "anything", SHORT_HORIZON_POLICY)
    ) == [
        ("s", "initial", 0, 4, 4, 4, True),
        ("t", "initial", 0, 0, 0, 0, False),
    ]
    assert collect_sorted_rows(
        history_load.auto_load(source, lake, AS_OF, None, SHORT_HORIZON_POLICY)
    )[0] == ("s", "daily", 4, 2, 1, 5, True)


def test_explicit_load_mode_applies_to_all_series(source, lake):
    assert (
        collect_sorted_rows(
            history_load.auto_load(source, lake, AS_OF, "daily"), "load_mode"
        )
        == [("daily",)] * 2
    )


def test_save_batches_matches_sequential_writes_and_is_idempotent(spark, lake):
    def make_row(batch_id, seq, hour, price, minutes):
        return (
            batch_id,
            seq,
            "s",
            DAY,
            hour,
            price,
            "EUR/MWh",
            NOON + timedelta(minutes=minutes),
        )

    rows = [
        make_row(9, 0, 1, None, 0),
        make_row(9, 0, 1, None, 0),
        make_row(9, 1, 1, 5.0, 9),
    ]
    rows += [make_row(1, 0, 1, 6.0, 1), make_row(1, 1, 2, 7.0, 1)]
    batches_df = create_df(spark, schemas.PRICE_BATCHES, rows)
    assert collect_sorted_rows(history_load.save_batches(batches_df, lake)) == [
        (1, 2, 1),
        (9, 2, 2),
    ]
    assert collect_sorted_rows(history_load.save_batches(batches_df, lake)) == [
        (1, 2, 0),
        (9, 2, 0),
    ]
    assert read_history_prices(lake) == [None, 5, 7]


def test_empty_input_writes_nothing(spark, lake):
    assert history_load.save_batches(
        create_df(spark, schemas.PRICE_BATCHES, []), lake
    ).isEmpty()
    assert insert_if_absent(lake.history, history(spark, [])).rows == 0
    assert not list(Path(lake.history.path).iterdir())


def test_failed_write_raises_and_leaves_table_intact(spark, lake):
    lake.history.create(history(spark, [("s", DAY, 0, 10.0)]))
    error_expr = F.raise_error("made-up failure").cast("double")
    failing_df = (
        history(spark, [("s", DAY, 1, 1.0)])
        .repartition(1)
        .withColumn("price", error_expr)
    )
    with pytest.raises(Exception, match="made-up failure"):
        insert_if_absent(lake.history, failing_df, [DAY])
    assert read_history_prices(lake) == [10]


def test_period_windows_include_end_date(spark):
    series_df = create_df(spark, "series_id string", [("s",)])
    windows_df = build_period_windows(
        series_df, Period(date(2024, 1, 1), date(2024, 4, 1))
    )
    assert collect_sorted_rows(windows_df, "window_no", "start_date", "end_date") == [
        (1, date(2024, 1, 1), date(2024, 3, 31)),
        (2, date(2024, 4, 1), date(2024, 4, 1)),
    ]


@pytest.fixture
def saved(spark, tmp_path):
    history_df = history(
        spark, [("s", DAY, 0, 0.1 + 0.2), ("s", AS_OF, 1, None)]
    ).coalesce(1)
    return tmp_path / backup.write_backup(history_df, str(tmp_path))


def test_restore_overwrites_table_only_with_replace_flag(spark, lake, saved):
    assert saved.name == "20241027_20241028"
    lake.history.create(history(spark, [("old", date(2020, 1, 1), 0, 1.0)]))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        backup.restore_backup(str(saved), lake.history)
    backup.restore_backup(str(saved), lake.history, replace=True)
    assert read_history_prices(lake) == [0.1 + 0.2, None]


def test_backup_round_trip_preserves_special_strings(spark, lake, tmp_path):
    history_df = history(
        spark,
        [
            (series_id, DAY, 0, None)
            for series_id in ["\uffff", "", "null", ' "a",\r\n']
        ],
    )
    backup.restore_backup(
        str(tmp_path / backup.write_backup(history_df, str(tmp_path))), lake.history
    )
    assert collect_sorted_rows(lake.history.read()) == collect_sorted_rows(history_df)


def test_restore_raises_on_missing_backup(lake, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        backup.restore_backup(str(tmp_path / "nowhere"), lake.history)


def test_restore_rejects_incomplete_backup(lake, saved, tmp_path):
    partial_copy = shutil.copytree(
        saved, tmp_path / "copy", ignore=shutil.ignore_patterns("*.csv")
    )
    with pytest.raises(RejectedInputError, match="incomplete"):
        backup.restore_backup(str(partial_copy), lake.history)


@pytest.mark.parametrize(
    "line",
    ["s,2024-10-27,1", "s,2024-10-27,1,x,u,2024-10-27", "s,2024-10-27,1,5.0,u,2024-1"],
)
def test_restore_rejects_corrupt_backup_before_modifying_table(
    spark, lake, saved, line
):
    # The lines are intentionally malformed.
    (saved / "damaged.csv").write_text(
        f"{','.join(backup.BACKUP_SCHEMA.names)}\n{line}\n"
    )
    lake.history.create(history(spark, [("old", DAY, 0, 1.0)]))
    with pytest.raises(Exception, match="damaged"):
        backup.restore_backup(str(saved), lake.history, replace=True)
    assert read_history_prices(lake) == [1]
