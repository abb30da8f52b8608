"""Queries that load, maintain, back up and restore the price history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.market import CRITICAL_PRICE, Period
from wattlake.operators.periods import default_period
from wattlake.plans import backup, compaction, history_load, morning
from wattlake.queries.sandbox import (
    AS_OF,
    RUN_DATE,
    create_seeded_lake,
    create_scratch_lake,
)
from wattlake.scaling.skew import SkewAwareLookup
from wattlake.schemas import PRICE_HISTORY, SERIES_KEY
from wattlake.sources.datasets import read_table
from wattlake.sources.price_source import RecordedSource

_PRICES_BETWEEN_SQL = """
SELECT series_id, price_date, price_hour, price, unit
FROM {history}
WHERE month BETWEEN trunc(:first, 'month') AND :last AND price_date BETWEEN :first AND :last
"""
_SERIES_DATE_RANGES_SQL = """
SELECT series_id, min(price_date) AS first_date, max(price_date) AS last_update, count(*) AS series_rows
FROM {history}
GROUP BY series_id
"""


def history_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the missing hours of the last three years for every series and return the history."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    history_load.backfill(RecordedSource(spark, data_dir), lake, as_of)
    return lake.history.read()


def history_daily_update(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Insert the missing hours of yesterday and today for every series and return the history."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    history_load.run_daily_update(RecordedSource(spark, data_dir), lake, as_of)
    return lake.history.read()


def history_auto_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, mode: str | None = None
) -> DataFrame:
    """Return the selected load mode (backfill or daily update) and the resulting row counts per series."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    return history_load.auto_load(RecordedSource(spark, data_dir), lake, as_of, mode)


def history_load_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Run the morning load and return the KPIs for each series from the updated history."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    return morning.load_and_report(
        RecordedSource(spark, data_dir), lake, as_of, threshold
    )


def history_save_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming batches into the history and return the input and inserted row counts per batch."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    return history_load.save_batches(read_table(spark, data_dir, "price_batches"), lake)


def history_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history restored from its CSV backup, with the date span that identifies the backup."""
    lake = create_scratch_lake(spark)
    backup_span = backup.write_backup(
        read_table(spark, data_dir, "price_history"), lake.path("backups/history")
    )
    backup.restore_backup(lake.path(f"backups/history/{backup_span}"), lake.history)
    return lake.history.read().select(
        "*", backup.date_text(), F.lit(backup_span).alias("backup_span")
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after deduplicating reloaded rows and compacting small files."""
    lake = create_seeded_lake(spark, data_dir, "price_history")
    compaction.compact_history(lake)
    return lake.history.read()


def stored_table_sql(
    spark: SparkSession, data_dir: str, period: Period = default_period(RUN_DATE)
) -> DataFrame:
    """Return the stored rows for ``period`` and the previous period, read with the same parameterized SQL query."""
    lake = create_seeded_lake(spark, data_dir, "price_history")

    def read_period(start_date: date, end_date: date, label: str) -> DataFrame:
        return lake.sql(
            _PRICES_BETWEEN_SQL, first=start_date, last=end_date
        ).withColumn("period", F.lit(label))

    current = read_period(period.start, period.end, "current")
    previous = read_period(
        period.with_previous().start, period.start - timedelta(days=1), "previous"
    )
    date_range_lookup = SkewAwareLookup(
        lake.sql(_SERIES_DATE_RANGES_SQL), SERIES_KEY, "series_rows"
    )
    return date_range_lookup.join_to(current.union(previous)).select(
        "period", *PRICE_HISTORY.names, "first_date", "last_update"
    )
