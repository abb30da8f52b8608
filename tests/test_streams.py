"""Streaming results are independent of micro-batch boundaries and restarts."""

import threading
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import DAY, NOON, create_df, history, collect_sorted_rows
from tests.comparing import assert_same_rows, check_against_sql, run_sql
from wattlake import schemas
from wattlake.queries.catalog import get_named_queries
from wattlake.queries.expected import load_expected_sql
from wattlake.sources.datasets import read_table
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.streaming.feed_monitors import (
    FeedFreshnessMonitor,
    IgnoredCorrectionsMonitor,
)
from wattlake.streaming.landing import LandingZone
from wattlake.streaming.price_monitors import (
    BandRiskMonitor,
    HighPriceSessionMonitor,
    SlidingVolatilityMonitor,
)


def create_batch_df(spark, batch_id, *rows):
    """Create a price batch from (seq, date, hour, price) tuples. Arrival time increases with ``batch_id``."""
    arrived_at = NOON + timedelta(minutes=batch_id)
    records = [(batch_id, seq, "s", *row, "EUR/MWh", arrived_at) for seq, *row in rows]
    return create_df(spark, schemas.PRICE_BATCHES, records)


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if name.startswith("stream_")]
)
class TestStopBetweenWriteAndCommit:
    @pytest.fixture(scope="class")
    @classmethod
    def epochs_seen(cls, spark, odd_dir, run_for_all_names):
        original_consume = LandingZone.consume
        thread_state = threading.local()

        def consume_with_restart(landing, schema, checkpoint, handle):
            epochs = thread_state.epochs

            def handle_and_fail_once(batch_df, epoch):
                handle(batch_df, epoch)
                epochs.append(epoch)
                if epochs == [0, 1]:
                    raise InterruptedError("made-up stop")

            if epochs == [0]:
                with pytest.raises(StreamingQueryException, match="made-up stop"):
                    original_consume(
                        landing, schema, checkpoint, handle_and_fail_once
                    ).awaitTermination()
            return original_consume(landing, schema, checkpoint, handle_and_fail_once)

        def check_query(name):
            thread_state.epochs = []
            check_against_sql(spark, odd_dir, name, deliveries=2)
            return thread_state.epochs

        with pytest.MonkeyPatch.context() as patcher:
            patcher.setattr(LandingZone, "consume", consume_with_restart)
            return run_for_all_names(check_query)

    def test_restart_does_not_lose_or_duplicate_rows(self, epochs_seen, name):
        assert epochs_seen[name].result() == [0, 1, 1]


@pytest.mark.parametrize(
    "monitor_type",
    [SlidingVolatilityMonitor, HighPriceSessionMonitor, FeedFreshnessMonitor],
)
def test_split_and_out_of_order_batches_match_expected_sql(
    spark, odd_dir, lake, monitor_type
):
    monitor = monitor_type(lake)
    batches_df = read_table(spark, odd_dir, "price_batches")
    split_df = lake.publish(
        "parts", batches_df.withColumn("part", F.floor(F.rand(1) * 2))
    )
    for part in range(2):
        monitor.absorb(split_df.filter(F.col("part") == part).drop("part"), part)
    assert_same_rows(
        monitor.read().toArrow(),
        run_sql(load_expected_sql(f"stream_{monitor.name}"), odd_dir),
    )


def test_late_record_merges_sessions_across_month_boundary(spark, lake):
    monitor = HighPriceSessionMonitor(lake)
    october = date(2024, 10, 31)
    november = date(2024, 11, 1)
    monitor.absorb(
        create_batch_df(spark, 1, (0, october, 20, 160.0), (1, november, 2, 170.0)), 0
    )
    assert monitor.read().count() == 2
    monitor.absorb(create_batch_df(spark, 2, (0, october, 23, 155.0)), 1)
    assert collect_sorted_rows(monitor.read()) == [
        ("s", datetime(2024, 10, 31, 20), datetime(2024, 11, 1, 2), 3, 170)
    ]


def test_late_record_rewrites_only_affected_partition(spark, lake):
    monitor = HighPriceSessionMonitor(lake)
    old_day = DAY - timedelta(days=9)
    monitor.absorb(
        create_batch_df(
            spark, 1, (0, DAY, 1, 160.0), (1, DAY - timedelta(days=1), 1, 160.0)
        ),
        0,
    )
    files_before = set(monitor.read().inputFiles())
    monitor.absorb(
        create_batch_df(spark, 2, (0, old_day, 1, 170.0), (1, DAY, 1, 155.0)), 1
    )
    assert [
        f"day={old_day}" in path
        for path in files_before ^ set(monitor.read().inputFiles())
    ] == [True]
    assert collect_sorted_rows(monitor.read(), "high_hours", "peak_price") == [
        (1, 160),
        (1, 160),
        (1, 170),
    ]


def test_session_recovers_from_failure_while_moving_between_partitions(
    spark, lake, monkeypatch
):
    monitor = HighPriceSessionMonitor(lake)
    previous_day = DAY - timedelta(days=1)
    replace_dates = DatePartitionedTable.replace_dates
    monitor.absorb(create_batch_df(spark, 1, (0, previous_day, 23, 160.0)), 0)

    def clear_old_partition_and_fail(table, df, dates):
        replace_dates(
            table,
            df.filter(F.to_date("end_time") == F.lit(previous_day)),
            [previous_day],
        )
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(
            DatePartitionedTable, "replace_dates", clear_old_partition_and_fail
        )
        monitor.absorb(create_batch_df(spark, 2, (0, DAY, 1, 155.0)), 1)
    assert monitor.read().isEmpty()
    monitor.absorb(create_batch_df(spark, 2, (0, DAY, 1, 155.0)), 1)
    assert collect_sorted_rows(monitor.read()) == [
        ("s", datetime(2024, 10, 26, 23), datetime(2024, 10, 27, 1), 2, 160)
    ]


def test_update_matching_stored_price_clears_correction(spark, lake):
    lake.history.create(history(spark, [("s", DAY, 0, 10.0), ("s", DAY, 0, None)]))
    monitor = IgnoredCorrectionsMonitor(lake)
    monitor.absorb(create_batch_df(spark, 1, (0, DAY, 0, 11.0)), 0)
    assert collect_sorted_rows(monitor.read()) == [("s", DAY, 0, 11, 1, 2, 10)]
    monitor.absorb(create_batch_df(spark, 2, (0, DAY, 0, 10.0)), 1)
    assert monitor.read().isEmpty()


def test_later_row_in_same_batch_is_not_a_revision(spark, lake):
    monitor = BandRiskMonitor(lake)
    monitor.absorb(create_batch_df(spark, 1, (0, DAY, 2, 10.0)), 0)
    monitor.absorb(create_batch_df(spark, 1, (1, DAY, 2, 200.0)), 1)
    monitor.absorb(create_batch_df(spark, 2, (0, DAY, 2, None)), 2)
    assert collect_sorted_rows(monitor.read()) == [("s", DAY, "Valle", 1, 10, 10, 0)]


def test_batch_replay_is_idempotent_after_ledger_compaction(spark, lake):
    monitor = FeedFreshnessMonitor(lake)
    monitor.compact_every = 2
    for epoch in (0, 1, 1):
        monitor.absorb(create_batch_df(spark, 1, (0, DAY, 2, 10.0)), epoch)
    assert collect_sorted_rows(monitor.read(), "delivered_rows", "distinct_rows") == [
        (2, 1)
    ]
    assert (
        len(
            spark.read.parquet(lake.path("monitors/feed_freshness/ledger")).inputFiles()
        )
        == 1
    )


def test_running_stream_processes_new_files(spark, lake):
    landing = LandingZone(
        spark, lake.path("landing"), interval="100 milliseconds", max_files_per_batch=1
    )
    monitor = BandRiskMonitor(lake)
    query = monitor.start(landing)
    try:
        for batch_id, price in enumerate([10.0, 200.0]):
            create_batch_df(spark, batch_id, (0, DAY, 2, price)).write.mode(
                "append"
            ).parquet(landing.path)
            query.processAllAvailable()
            assert collect_sorted_rows(monitor.read(), "avg_price") == [(price,)]
    finally:
        query.stop()
