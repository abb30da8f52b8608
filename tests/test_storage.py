"""Tests for date-partitioned tables, the response archive, the lake, exports and scratch storage."""

import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    DAY,
    NOON,
    create_df,
    history,
    collect_sorted_rows,
    write_tables,
)
from wattlake import schemas
from wattlake.errors import ConfigurationError
from wattlake.plans.writes import insert_if_absent
from wattlake.scaling import scratch
from wattlake.scaling.parallel import run_concurrently
from wattlake.sources.archive import build_day_entries
from wattlake.sources.datasets import read_bands
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.filesystem import Folder

SEPTEMBER = date(2024, 9, 30)
DAY_BEFORE = DAY - timedelta(days=1)


@pytest.fixture(params=["month", "day"])
def table(request, spark, tmp_path):
    price_table = DatePartitionedTable(
        spark,
        str(tmp_path / "table"),
        schemas.PRICE_HISTORY,
        schemas.HOUR_KEY,
        grain=request.param,
    )
    price_table.create(
        history(
            spark,
            [("s", SEPTEMBER, 0, 1.0), ("s", DAY_BEFORE, 0, 2.0), ("s", DAY, 0, 3.0)],
        )
    )
    return price_table


def collect_prices(df):
    return [price for (price,) in collect_sorted_rows(df, "price")]


def test_date_filtered_reads_prune_partitions(table):
    for df in (table.read_dates([DAY, date(1999, 1, 1)]), table.read_since(DAY)):
        assert collect_prices(df) == [3] and not any(
            "2024-09" in path for path in df.inputFiles()
        )


def test_replace_dates_preserves_other_rows_and_files(table):
    september_files = table.read_dates([SEPTEMBER]).inputFiles()
    table.replace_dates(
        table.read_dates([DAY]).withColumn("price", F.col("price") * 10), [DAY]
    )
    assert collect_prices(table.read()) == [1, 2, 30]
    assert table.read_dates([SEPTEMBER]).inputFiles() == september_files


def test_replace_dates_with_empty_input_deletes_rows(spark, table):
    table.replace_dates(history(spark, []), [SEPTEMBER, DAY])
    assert collect_prices(table.read()) == [2]


def test_next_job_recovers_interrupted_partition_overwrite(spark, table):
    # Simulate a Spark job killed after deleting a partition but before moving its staged replacement into place.
    november = date(2024, 11, 1)
    staging_table = replace(table, path=f"{table.path}/.spark-staging-made-up")
    staging_table.create(
        history(spark, [("s", november, 0, 30.0), ("s", SEPTEMBER, 0, 99.0)])
    )
    assert table.read_dates([november]).isEmpty()

    table.prepare()
    table.append(history(spark, [("s", november, 1, 40.0)]))
    table.prepare()
    assert collect_prices(table.read()) == [1, 2, 3, 30, 40]


def test_insert_splits_skewed_hour_across_tasks_and_recovers_from_partial_commit(
    spark, table, settings, monkeypatch
):
    readings_df = spark.range(4000).select(
        F.lit(DAY), (F.col("id") % 2 * F.col("id") % 22 + 1).cast("int"), "id"
    )
    skewed_df = readings_df.toDF("price_date", "price_hour", "seq").withColumns(
        {"series_id": F.lit("s"), "price": F.lit(7.0), "unit": F.lit("EUR/MWh")}
    )
    original_move_to = Folder.move_to

    def move_then_interrupt(file, target):
        original_move_to(file, target)
        raise InterruptedError

    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move_to", move_then_interrupt)
            insert_if_absent(table, skewed_df)
        assert 3 < table.read().count() < 4003
        assert insert_if_absent(table, skewed_df).rows == 0
    rows_per_file_df = (
        table.read().filter("price_hour = 1").groupBy(F.input_file_name()).count()
    )
    assert table.read().count() == 4003 and max(
        collect_sorted_rows(rows_per_file_df, "count")
    ) < (1500,)


def test_append_ignores_orphaned_task_output_from_killed_job(spark, table):
    df = history(spark, [("s", DAY, 1, 4.0)])
    partition = Path(table.read_dates([DAY]).inputFiles()[0]).parent.name
    df.write.parquet(f"{table.path}/_temporary/0/task_made_up/{partition}")
    df.write.parquet(f"{table.path}/_incoming-made-up/{partition}")
    table.prepare()
    table.append(df)
    assert collect_prices(table.read()) == [1, 2, 3, 4]


def test_create_tables_syncs_catalog_with_lake(spark, lake):
    lake.create_tables("energy")
    assert spark.table("energy.daily_stats").isEmpty()
    lake.history.append(history(spark, [("s", DAY, 0, 3.0)]))
    lake.create_tables("energy")
    assert collect_prices(
        spark.sql("SELECT price FROM energy.history WHERE month = '2024-10-01'")
    ) == [3]


def test_mismatched_partition_grain_raises(table):
    mismatched_table = replace(
        table, grain="day" if table.grain == "month" else "month"
    )
    with pytest.raises(ConfigurationError):
        mismatched_table.read_dates([DAY])


def test_archive_upserts_entries_by_name(spark, lake):
    def archive_responses(*responses):
        lake.archive.put(
            build_day_entries(create_df(spark, schemas.DAY_RESPONSES, responses))
        )

    archive_responses(
        (1, "a/../b", DAY, NOON, 200, "first"),
        (2, "c", DAY, NOON, 200, "ñ\r\n\x00"),
        (3, "c", SEPTEMBER, NOON, 200, ""),
    )
    archive_responses(
        (0, "a/../b", DAY, NOON - timedelta(days=1), 200, "second"),
        (4, "c", DAY, NOON, 500, "failure"),
    )
    assert collect_sorted_rows(lake.archive.listing(), "request_id", "body_bytes") == [
        (0, 6),
        (2, 5),
        (3, 0),
    ]
    assert lake.archive.find("day/c/2024-10-27").first().body == "ñ\r\n\x00"


def test_new_archive_entry_does_not_rewrite_existing_files(spark, lake):
    file_snapshots = []
    for request_id, indicator in enumerate("ab"):
        responses_df = create_df(
            spark, schemas.DAY_RESPONSES, [(request_id, indicator, DAY, NOON, 200, "")]
        )
        lake.archive.put(build_day_entries(responses_df))
        file_snapshots.append(set(lake.archive.listing().inputFiles()))
    assert file_snapshots[0] < file_snapshots[1] and lake.archive.listing().count() == 2


def test_read_bands_has_no_row_limit(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, hour_bands=[(-order, f"band {order}", 0, 23) for order in range(400)]
    )
    assert [band.order for band in read_bands(spark, input_dir)] == list(range(-399, 1))


def test_sql_binds_parameters_and_raises_on_errors(spark, lake):
    lake.history.create(history(spark, [("it's", DAY, 0, 1.0), ("other", DAY, 0, 2.0)]))
    assert collect_prices(
        lake.sql("SELECT price FROM {history} WHERE series_id = :name", name="it's")
    ) == [1]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        lake.sql("SELECT nothing FROM {daily_stats}")
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        lake.sql("SELECT price FROM {history} WHERE series_id = :name")
    assert lake.sql(
        "SELECT price FROM {history} WHERE series_id = :query", query="' OR true --"
    ).isEmpty()


def test_scratch_folder_is_created_under_configured_root(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: str(tmp_path)
    )
    assert Path(scratch.create_scratch_folder(spark)).parent == tmp_path


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_path = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_paths = [
            scratch.create_scratch_folder(spark),
            *run_concurrently(spark, lambda: scratch.create_scratch_folder(spark)),
        ]
        assert all(Folder(spark, path).exists() for path in scoped_paths)
    assert Folder(spark, unscoped_path).exists() and not any(
        Folder(spark, path).exists() for path in scoped_paths
    )


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(spark)
