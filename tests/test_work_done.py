"""Tests that jobs limit shuffle volume and rows per task. All prices are synthetic."""

import gzip
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import (
    DAY,
    NOON,
    body,
    date_range,
    make_element,
    create_df,
    history,
    collect_sorted_rows,
    write_tables,
)
from wattlake import schemas
from wattlake.operators import staging
from wattlake.operators.geographies import geography_spread
from wattlake.operators.quality import reconcile
from wattlake.plans import backup, compaction, curated_load, history_load
from wattlake.plans.writes import with_created_at, upsert_into
from wattlake.scaling.skew import MAX_TASK_ROWS, KeyBitmapFilter
from wattlake.sources.price_source import RecordedSource
from wattlake.streaming import loads
from wattlake.streaming.feed_monitors import IgnoredCorrectionsMonitor
from wattlake.streaming.landing import LandingZone

DAYS = date_range(DAY - timedelta(days=10), 5)
SERIES = [f"1:{geo}" for geo in range(20)]
READINGS = [
    (series_id, day, hour, float(hour))
    for series_id in SERIES
    for day in DAYS
    for hour in range(24)
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def create_curated_df(spark, rows):
    return with_created_at(
        history(spark, rows).withColumn(
            "price", F.col("price").cast(schemas.CURATED_PRICE)
        ),
        NOON,
    )


def get_job_ids(spark, job_group):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return set(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def get_stages(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages first. They have no input or shuffle records, so they are safe to omit.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark, job_ids):
    return sum(stage.shuffleWriteRecords() for stage in get_stages(spark, job_ids))


def measure_rows_read(spark, action):
    """Run ``action`` and return its result and the number of rows read from files."""
    previous_job_ids = get_job_ids(spark, None)
    result = action()
    return result, sum(
        stage.inputRecords()
        for stage in get_stages(spark, get_job_ids(spark, None) - previous_job_ids)
    )


def measure_rows_shuffled(spark, action):
    """Run ``action`` and return its result and the number of shuffle records written."""
    previous_job_ids = get_job_ids(spark, None)
    result = action()
    return result, count_shuffled_rows(
        spark, get_job_ids(spark, None) - previous_job_ids
    )


def test_saturated_bitmap_filter_preserves_all_rows(spark, tight_limits):
    df = spark.range(1000)
    key_filter = KeyBitmapFilter(spark.range(300), ["id"])
    candidates = collect_sorted_rows(key_filter.candidates(df))
    unmatched = collect_sorted_rows(key_filter.rest(df))
    assert min(unmatched) >= (300,) and sorted(
        candidates + unmatched
    ) == collect_sorted_rows(df)


def test_reconcile_shuffles_only_readings_for_curated_days(spark, settings):
    day_key = SERIES[0], DAYS[0]
    history_df = history(
        spark, [*READINGS, (*day_key, 1, -5.0), (*day_key, 1, 90.0), (*day_key, 2, 9.0)]
    )
    with settings(NO_BROADCAST):
        result, rows_shuffled = measure_rows_shuffled(
            spark,
            lambda: collect_sorted_rows(
                reconcile(
                    history_df,
                    create_curated_df(spark, [(*day_key, 1, 1.0), (*day_key, 2, 3.0)]),
                )
            ),
        )
    assert result[0] == (*day_key, 22, 0, 1, 1, 6) and {
        row[2:] for row in result[1:]
    } == {(24, 0, 0, 0, None)}
    assert 0 < rows_shuffled < len(READINGS) / 4


def test_geography_spread_sizes_partitions_by_row_count(spark, settings):
    series_rows = [
        (series_id, str(i // 2), f"geo {i % 2}", None, None)
        for i, series_id in enumerate(SERIES)
    ]
    with settings({MAX_TASK_ROWS: 200}):
        spreads_df = geography_spread(
            history(spark, READINGS),
            create_df(spark, schemas.PRICE_SERIES, series_rows),
        )
        result = (
            spreads_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert (
        len(result) == len(READINGS) / 2
        and result.task.value_counts().max() < len(result) / 4
    )
    assert {*result.cheapest_geo, *result.dearest_geo} == {"geo 0"} and (
        result.min_price == result.price_hour
    ).all()


def get_max_file_rows(table):
    return max(
        collect_sorted_rows(table.read().groupBy(F.input_file_name()).count(), "count")
    )[0]


def test_compaction_shuffles_history_once_with_bounded_task_size(spark, lake, settings):
    with settings({MAX_TASK_ROWS: 300}):
        lake.history.create(history(spark, READINGS + READINGS[:3]))
        assert get_max_file_rows(lake.history) < 450
        result, rows_shuffled = measure_rows_shuffled(
            spark, lambda: compaction.compact_history(lake)
        )
    assert result.rows_removed == 3 and collect_sorted_rows(
        lake.history.read().drop("unit")
    ) == sorted(READINGS)
    assert rows_shuffled < 1.5 * len(READINGS) and get_max_file_rows(lake.history) < 450


@pytest.mark.parametrize("hot_rows", [0, 600])
def test_compaction_scans_history_three_times_and_splits_hot_key(
    spark, lake, settings, hot_rows
):
    unique_rows = READINGS + [
        (*READINGS[0][:3], price + 0.5) for price in range(hot_rows)
    ]
    lake.history.create(history(spark, unique_rows + READINGS[:3]))
    with settings({MAX_TASK_ROWS: 300}):
        result, rows_read = measure_rows_read(
            spark, lambda: compaction.compact_history(lake)
        )
    assert result.rows_removed == 3 and collect_sorted_rows(
        lake.history.read().drop("unit")
    ) == sorted(unique_rows)
    assert (
        len(unique_rows) < rows_read < 3.5 * len(unique_rows)
        and get_max_file_rows(lake.history) < 400
    )


def test_compaction_of_large_month_does_not_split_days_or_unskewed_series(
    spark, lake, settings
):
    exprs = (
        "string(id div 120)",
        "date_add(DATE'2024-10-01', int(id div 24 % 5))",
        "int(id % 24)",
        "1D",
        "'EUR/MWh'",
    )
    df = spark.range(360_000).selectExpr(*exprs).toDF(*schemas.PRICE_HISTORY.names)
    lake.history.create(df.union(df.where("series_id = '7'")))
    with settings({MAX_TASK_ROWS: 100_000}):
        assert compaction.compact_history(lake).rows_removed == 120
    day_files_df = (
        lake.history.read().select(*schemas.DAY_KEY, F.input_file_name()).distinct()
    )
    assert (
        day_files_df.count() == 15_000
        and day_files_df.where("series_id != '7'").drop("price_date").distinct().count()
        == 2999
    )
    assert (
        lake.history.read().count() == 360_000
        and get_max_file_rows(lake.history) < 100_000
    )


@pytest.mark.parametrize("task_rows", [2, 1000])
def test_compaction_handles_edge_cases_at_any_task_size(
    spark, lake, settings, task_rows
):
    day, march = DAYS[0], date(2024, 3, 31)
    unique_rows = [
        (None, day, 0, 1.0),
        ("", day, 0, None),
        ("s", day, None, 1.0),
        ("s", march, 0, 1.0),
        ("s", march, 32, 1.0),
    ]
    with settings({MAX_TASK_ROWS: task_rows}):
        assert compaction.compact_history(lake) == compaction.CompactionResult(
            0, [], 0, 0
        )
        lake.history.append(history(spark, unique_rows * 3))
        assert [compaction.compact_history(lake).rows_removed for _ in range(2)] == [
            2 * len(unique_rows),
            0,
        ]
        assert collect_sorted_rows(lake.history.read()) == collect_sorted_rows(
            history(spark, unique_rows)
        )
        lake.history.replace_dates(history(spark, []), [day, march])
        assert compaction.compact_history(lake) == compaction.CompactionResult(
            0, [], 2, 2
        )


def test_backfill_scans_rows_once_for_each_of_five_outputs(spark, lake, tmp_path):
    payload = body(
        *(make_element(day, hour, hour) for day in DAYS for hour in range(24))
    )
    data_dir = write_tables(
        tmp_path / "data",
        price_series=[(series_id, "1", "0", None, None) for series_id in SERIES],
        range_responses=[
            (i, series_id, "0", DAYS[0], DAYS[-1], NOON, 200, payload)
            for i, series_id in enumerate(SERIES)
        ],
    )
    source = RecordedSource(spark, data_dir)
    policy = history_load.LoadPolicy(horizon_days=len(DAYS) - 1)
    _, rows_read = measure_rows_read(
        spark, lambda: history_load.backfill(source, lake, DAYS[-1], policy)
    )
    assert collect_sorted_rows(lake.history.read().drop("unit")) == sorted(READINGS)
    assert len(READINGS) < rows_read < 5.5 * len(READINGS)


def test_corrections_shuffle_only_days_in_both_history_and_batch(spark, lake, settings):
    updates = [(SERIES[0], day, 3, 9.0) for day in DAYS] + [
        (f"new {series_id}", *rest) for series_id, *rest in READINGS
    ]
    batch_df = create_df(
        spark,
        schemas.PRICE_BATCHES,
        [(1, seq, *update, "EUR/MWh", NOON) for seq, update in enumerate(updates)],
    )
    monitor = IgnoredCorrectionsMonitor(lake, history(spark, READINGS))
    with settings(NO_BROADCAST):
        _, rows_shuffled = measure_rows_shuffled(
            spark, lambda: monitor.absorb(batch_df, 0)
        )
    assert collect_sorted_rows(monitor.read()) == [
        (SERIES[0], day, 3, 9, 1, 1, 3) for day in DAYS
    ]
    assert rows_shuffled < len(READINGS) / 2


def test_fill_from_history_shuffles_unique_hours_once(spark, lake, settings):
    lake.hourly_prices.create(create_curated_df(spark, READINGS[:1]))
    with settings({MAX_TASK_ROWS: 200, **NO_BROADCAST}):
        rows_inserted, rows_shuffled = measure_rows_shuffled(
            spark,
            lambda: curated_load.fill_from_history(
                history(spark, READINGS), lake, NOON
            ),
        )
    assert rows_inserted == len(READINGS) - 1 and collect_sorted_rows(
        lake.hourly_prices.read()
    ) == collect_sorted_rows(create_curated_df(spark, READINGS))
    assert (
        rows_shuffled < 1.5 * len(READINGS)
        and get_max_file_rows(lake.hourly_prices) < 300
    )


def test_fill_from_large_history_shuffles_only_daily_aggregates_and_writes_few_files(
    spark, lake, settings
):
    lake.hourly_prices.create(create_curated_df(spark, READINGS[::7]))
    hot_key_rows = READINGS[1:2] * 600
    with settings({MAX_TASK_ROWS: 1000, **NO_BROADCAST}):
        _, rows_shuffled = measure_rows_shuffled(
            spark,
            lambda: curated_load.fill_from_history(
                history(spark, READINGS + hot_key_rows), lake, NOON
            ),
        )
    assert collect_sorted_rows(lake.hourly_prices.read()) == collect_sorted_rows(
        create_curated_df(spark, READINGS)
    )
    assert rows_shuffled < len(READINGS) / 4 and len(
        lake.hourly_prices.read().inputFiles()
    ) < 4 * len(DAYS)


@pytest.mark.parametrize("task_rows", [5, 1000])
def test_fill_from_history_handles_edge_cases_at_any_task_size(
    spark, lake, settings, task_rows
):
    existing_rows = [("s", DAY, 0, 1.0), ("s", DAY, 25, 1.0), (None, DAY, 0, 1.0)]
    max_date = date(9999, 12, 31)
    new_rows = [
        (None, DAY, 0, 2.0),
        ("", DAY, 0, 2.0),
        ("s", None, 0, 2.0),
        ("s", max_date, 0, 2.0),
        ("s", DAY, -1, 2.0),
    ]
    skipped_rows = [("s", DAY, hour, 3.0) for hour in (0, 25, None)] + [
        ("s", DAY, 1, None),
        ("s", DAYS[0], 1, 1e9),
    ]
    lake.hourly_prices.create(create_curated_df(spark, existing_rows))
    with settings({MAX_TASK_ROWS: task_rows}):
        assert curated_load.fill_from_history(history(spark, []), lake, NOON) == 0
        assert (
            curated_load.fill_from_history(
                history(spark, skipped_rows[-2:] * 5), lake, NOON
            )
            == 0
        )
        assert curated_load.fill_from_history(
            history(spark, new_rows * 2 + skipped_rows), lake, NOON
        ) == len(new_rows)
    assert collect_sorted_rows(lake.hourly_prices.read()) == collect_sorted_rows(
        create_curated_df(spark, existing_rows + new_rows)
    )


def test_fill_empty_table_from_large_history_is_idempotent(spark, lake, settings):
    with settings({MAX_TASK_ROWS: 1000}):
        insert_counts = [
            curated_load.fill_from_history(history(spark, READINGS), lake, NOON)
            for _ in range(2)
        ]
    assert insert_counts == [len(READINGS), 0] and len(
        lake.hourly_prices.read().inputFiles()
    ) <= 2 * len(DAYS)


def test_upsert_splits_large_partition_across_bounded_tasks(spark, lake, settings):
    lake.hourly_prices.create(create_curated_df(spark, READINGS))
    updates = [(SERIES[0], day, 0, 99.0) for day in DAYS]
    with settings({MAX_TASK_ROWS: 200}):
        upsert_into(lake.hourly_prices, create_curated_df(spark, updates), DAYS)
    expected_rows = {row[:3]: row for row in READINGS + updates}.values()
    assert collect_sorted_rows(lake.hourly_prices.read()) == collect_sorted_rows(
        create_curated_df(spark, expected_rows)
    )
    assert get_max_file_rows(lake.hourly_prices) < 300


def test_create_table_splits_only_large_partitions(spark, lake, settings):
    large_day_rows = [
        (f"1:{geo}", DAY, hour, 1.0) for geo in range(100) for hour in range(24)
    ]
    df = create_curated_df(
        spark, large_day_rows + [(series_id, DAYS[0], 0, 1.0) for series_id in SERIES]
    )
    with settings({MAX_TASK_ROWS: 200}):
        lake.hourly_prices.create(df)
    assert collect_sorted_rows(lake.hourly_prices.read()) == collect_sorted_rows(df)
    assert (
        get_max_file_rows(lake.hourly_prices) < len(large_day_rows) / 3
        and len(lake.hourly_prices.file_sizes(DAYS[0])) == 1
    )


def make_revision_responses():
    return [
        (i, "1", day, NOON, 200, body(make_element(day, 0, 99, geo_id=0)))
        for i, day in enumerate(DAYS)
    ]


def assert_revised_in_bounded_tasks(lake):
    prices_df = lake.hourly_prices.read()
    revised_keys = [(SERIES[0], day) for day in DAYS]
    assert (
        prices_df.count() == len(READINGS)
        and collect_sorted_rows(prices_df.where("price = 99"), *schemas.DAY_KEY)
        == revised_keys
    )
    assert (
        collect_sorted_rows(
            lake.daily_stats.read().where("max_price = 99"), *schemas.DAY_KEY
        )
        == revised_keys
    )
    assert get_max_file_rows(lake.hourly_prices) < 300


def test_load_days_merges_with_bounded_task_size(spark, lake, settings, tmp_path):
    lake.hourly_prices.create(create_curated_df(spark, READINGS))
    series_rows = [(SERIES[0], "1", "0", None, None)]
    data_dir = write_tables(
        tmp_path / "data",
        day_responses=make_revision_responses(),
        price_series=series_rows,
    )
    with settings({MAX_TASK_ROWS: 200}):
        curated_load.load_days(RecordedSource(spark, data_dir), lake, DAYS)
    assert_revised_in_bounded_tasks(lake)


def test_stream_curated_merges_with_bounded_task_size(spark, lake, settings):
    lake.hourly_prices.create(create_curated_df(spark, READINGS))
    landing = LandingZone(spark, lake.path("landing"))
    create_df(spark, schemas.DAY_RESPONSES, make_revision_responses()).write.parquet(
        landing.path
    )
    with settings({MAX_TASK_ROWS: 200}):
        loads.stream_curated(landing, lake).awaitTermination()
    assert_revised_in_bounded_tasks(lake)


def test_load_files_merges_with_bounded_task_size(spark, lake, settings):
    lake.hourly_prices.create(create_curated_df(spark, READINGS))
    header = "fecha,hora,precio_kwh,unidad"
    files = [
        (i, SERIES[0], day, f"{header}\n{day},0,99,EUR/MWh\n")
        for i, day in enumerate(DAYS)
    ]
    with settings({MAX_TASK_ROWS: 200}):
        curated_load.load_files(create_df(spark, schemas.PROCESSED_FILES, files), lake)
    assert_revised_in_bounded_tasks(lake)


def get_max_partition_rows(df):
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


def test_deduplication_keeps_latest_updates_with_bounded_task_size(spark, settings):
    revised_rows = [(*row[:3], -1.0) for row in READINGS[:100]]
    updates_df = create_curated_df(spark, READINGS).withColumn("run", F.lit(1))
    updates_df = updates_df.union(
        create_curated_df(spark, revised_rows).withColumn("run", F.lit(2))
    )
    with settings({MAX_TASK_ROWS: 200}):
        latest_df = staging.deduplicate_price_updates(updates_df, "run")
        assert collect_sorted_rows(latest_df) == collect_sorted_rows(
            create_curated_df(spark, revised_rows + READINGS[100:])
        )
        assert get_max_partition_rows(latest_df) <= 200


def test_deduplication_preaggregates_hot_key_before_shuffle(spark, settings):
    hot_key_rows = [(*READINGS[0][:3], float(price)) for price in range(20_000)]
    updates_df = create_curated_df(spark, READINGS + hot_key_rows).withColumn(
        "run", F.col("price")
    )
    with settings({MAX_TASK_ROWS: 2000}):
        latest_rows, rows_shuffled = measure_rows_shuffled(
            spark,
            lambda: collect_sorted_rows(
                staging.deduplicate_price_updates(updates_df, "run")
            ),
        )
    assert latest_rows == collect_sorted_rows(
        create_curated_df(spark, hot_key_rows[-1:] + READINGS[1:])
    ) and rows_shuffled < 1.5 * len(READINGS)


def test_detects_duplicates_above_broadcast_limit_with_bounded_task_size(
    spark, settings, tight_limits
):
    rows = [
        (seq, series_id, str(day), hour, "1", "EUR/MWh")
        for seq, (series_id, day, hour, _) in enumerate(READINGS * 2)
    ]
    schema = "seq long, series_id string, price_date string, price_hour int, price string, unit string"
    with settings({MAX_TASK_ROWS: 200}):
        checked_df = staging.check_constraints(create_df(spark, schema, rows))
        duplicates = collect_sorted_rows(
            staging.get_invalid_rows(checked_df), "seq", "violations"
        )
        assert duplicates == [
            (row[0], ["repeated_key"]) for row in rows[len(READINGS) :]
        ]
        assert (
            checked_df.count() == len(rows) and get_max_partition_rows(checked_df) < 300
        )


def test_large_backup_is_compressed_and_restores_every_row(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(backup, "MAX_PLAIN_ROWS", 1000)
    history_df = history(
        spark, READINGS + [(series_id, DAY, 0, None) for series_id in ("", ' "ñ",\r\n')]
    )
    backup_path = tmp_path / backup.write_backup(history_df, str(tmp_path))
    compressed = [file.read_bytes() for file in backup_path.glob("part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert all(
        content.startswith(b"series_id,") for content in decompressed
    ) and 5 * sum(map(len, compressed)) < sum(map(len, decompressed))
    backup.restore_backup(str(backup_path), lake.history)
    assert collect_sorted_rows(lake.history.read()) == collect_sorted_rows(history_df)


def test_stream_history_skips_conflict_resolution_for_existing_hours(
    spark, lake, settings
):
    lake.history.create(history(spark, READINGS[1:]))
    payload = body(
        *(make_element(day, hour, hour) for day in DAYS for hour in range(24))
    )
    responses = [
        (i, series_id, "0", DAYS[0], DAYS[-1], NOON, 200, payload)
        for i, series_id in enumerate(SERIES)
    ]
    responses.append(
        (
            99,
            SERIES[0],
            "0",
            DAYS[0],
            DAYS[0],
            NOON,
            200,
            body(make_element(DAYS[0], 0, 99)),
        )
    )
    landing = LandingZone(spark, lake.path("landing"))
    create_df(spark, schemas.RANGE_RESPONSES, responses).write.parquet(landing.path)
    with settings(NO_BROADCAST):
        query = loads.stream_history(landing, lake)
        query.awaitTermination()
    assert collect_sorted_rows(lake.history.read().drop("unit")) == sorted(READINGS)
    assert (
        0
        < count_shuffled_rows(spark, get_job_ids(spark, str(query.runId)))
        < 1.5 * len(READINGS)
    )


def test_stream_curated_recomputes_stats_only_for_updated_series(spark, lake, settings):
    existing_rows = [(f"1:{geo}", day, 1, 1.0) for geo in range(500) for day in DAYS]
    lake.hourly_prices.create(create_curated_df(spark, existing_rows))
    landing = LandingZone(spark, lake.path("landing"))
    create_df(spark, schemas.DAY_RESPONSES, make_revision_responses()).write.parquet(
        landing.path
    )
    with settings({MAX_TASK_ROWS: 500, **NO_BROADCAST}):
        query = loads.stream_curated(landing, lake)
        query.awaitTermination()
    assert collect_sorted_rows(lake.daily_stats.read()) == [
        (SERIES[0], day, 50, 99, 1, 0, 1, NOON) for day in DAYS
    ]
    assert (
        0
        < count_shuffled_rows(spark, get_job_ids(spark, str(query.runId)))
        < 1.5 * len(existing_rows)
    )
