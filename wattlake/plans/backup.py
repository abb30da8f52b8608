"""Back up history rows to CSV and restore a table from a backup."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattlake.errors import RejectedInputError
from wattlake.scaling.scratch import materialize_with_metrics, scratch_scope
from wattlake.schemas import PRICE_HISTORY, TEXT
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.filesystem import Folder
from wattlake.sources.formats import CSV, GZIPPED_CSV

BACKUP_SCHEMA = StructType([*PRICE_HISTORY.fields, StructField("date_text", TEXT)])
EMPTY_SPAN = "empty"
# Roughly a spreadsheet's row limit. Leaving larger backups uncompressed only wastes storage.
MAX_PLAIN_ROWS = 1_000_000


def date_text() -> Column:
    """Return the last field of a backup record: a copy of the date that also serves to detect truncated lines."""
    return F.col("price_date").cast("string").alias("date_text")


def write_backup(
    history: DataFrame,
    folder: str,
    dates: Collection[date] | None = None,
    rows: int | None = None,
) -> str:
    """Write the rows to ``<folder>/<span>`` and return the span, their date range as ``YYYYMMDD_YYYYMMDD``.

    Backups with more than ``MAX_PLAIN_ROWS`` rows are gzipped.
    A row count marker is written last.
    Pass both ``dates`` and the row count ``rows``, if known, to avoid an extra scan.
    """
    if dates is None or rows is None:
        date_bounds = [
            F.date_format(agg_func("price_date"), "yyyyMMdd")
            for agg_func in (F.min, F.max)
        ]
        span, rows = history.agg(F.concat_ws("_", *date_bounds), F.count("*")).first()
    else:
        span = f"{min(dates)}_{max(dates)}".replace("-", "") if dates else None
    span = span or EMPTY_SPAN
    file_format = GZIPPED_CSV if rows > MAX_PLAIN_ROWS else CSV
    file_format.replace(
        history.select(*PRICE_HISTORY.names, date_text()), f"{folder}/{span}"
    )
    Folder(history.sparkSession, f"{folder}/{span}").mark(_row_count_marker_name(rows))
    return span


@scratch_scope()
def restore_backup(
    backup: str, table: DatePartitionedTable, replace: bool = False
) -> None:
    """Restore a history table from a backup. Fail if the backup is missing or has corrupt or missing records.

    An existing table is overwritten only if ``replace`` is set, and only after the whole backup has been validated.
    """
    records = CSV.read(table.spark, BACKUP_SCHEMA, backup)
    is_intact = F.assert_true(
        F.col("date_text") == date_text(), f"A line of {backup} is damaged"
    ).isNull()
    history, metrics = materialize_with_metrics(
        records.filter(is_intact).select(*PRICE_HISTORY.names), rows=F.count("*")
    )
    if not (
        Folder(table.spark, backup) / _row_count_marker_name(metrics["rows"])
    ).exists():
        raise RejectedInputError(
            f"{backup} is incomplete: it was not written with the {metrics['rows']} rows it has"
        )
    table.create(history, replace)


def _row_count_marker_name(rows: int) -> str:
    return f"_ROWS_{rows}"
