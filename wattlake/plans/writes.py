"""Insert and upsert strategies for the stored tables. Each reads only the dates present in the incoming rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import timestamp_ntz_lit
from wattlake.operators.merge import filter_new_hours, keep_earliest_delivery, upsert
from wattlake.scaling.pruning import collect_distinct_dates
from wattlake.scaling.scratch import materialize_with_metrics, scratch_scope
from wattlake.scaling.skew import DateRangePartitioner, estimate_num_partitions
from wattlake.sources.dated_table import AppendResult, DatePartitionedTable


def insert_if_absent(
    table: DatePartitionedTable,
    rows: DataFrame,
    dates: Collection[date] | None = None,
    partitioning: int | DateRangePartitioner | None = None,
) -> AppendResult:
    """Append the rows for hours that are not yet in the table. Existing rows take precedence.

    Pass the rows' ``dates``, if known, to avoid an extra scan. For large inputs, set ``partitioning`` to a partition
    count or a ``DateRangePartitioner``. Rows it has already partitioned by series and date are not shuffled again.
    """
    table.prepare()
    dates = collect_distinct_dates(rows) if dates is None else dates
    if not dates:
        return AppendResult()
    existing_rows = table.read_dates(dates)
    if isinstance(partitioning, DateRangePartitioner):
        return table.append(
            filter_new_hours(rows, existing_rows, partitioning), in_ranges=True
        )
    return table.append(filter_new_hours(rows, existing_rows), partitioning)


@scratch_scope()
def insert_earliest(
    table: DatePartitionedTable, rows: DataFrame, *order: str
) -> AppendResult:
    """Like ``insert_if_absent``, but take all rows for each hour from its earliest delivery, ranked by ``order``.

    Existing hours are filtered out first, so overlapping deliveries are only ranked for new hours.
    """
    table.prepare()
    new_rows = filter_new_hours(
        rows.select(*table.schema.names, *order),
        table.read_dates(collect_distinct_dates(rows)),
    )
    new_rows, metrics = materialize_with_metrics(new_rows, rows=F.count("*"))
    if not metrics["rows"]:
        return AppendResult()
    return table.append(
        keep_earliest_delivery(new_rows, *order),
        estimate_num_partitions(table.spark, metrics["rows"]),
    )


def upsert_into(
    table: DatePartitionedTable, rows: DataFrame, dates: Collection[date]
) -> None:
    """Upsert ``rows``, which must have unique keys and fall on ``dates``. Incoming rows take precedence."""
    table.prepare()
    merge_key = [
        table.date_column,
        *(name for name in table.key if name != table.date_column),
    ]
    table.replace_dates(
        upsert(table.read_dates(dates), rows, merge_key), dates, in_ranges=True
    )


def with_created_at(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``run_time`` as the ``created_at`` column. Writes keep this value only for newly inserted keys."""
    return rows.withColumn("created_at", timestamp_ntz_lit(run_time))
