"""Helpers for pruning a scan to the dates present in another table, without a join."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str = "price_date") -> list[date]:
    """Collect a column's distinct dates, sorted. The result size is bounded by the date range, not the row count."""
    return sorted(df.agg(F.collect_set(F.col(column).cast("date"))).first()[0])


def build_date_filter(column: str, dates: Collection[date]) -> Column:
    """Build a filter matching a date or timestamp column against ``dates`` that supports predicate pushdown."""
    if not dates:
        return F.lit(False)
    min_date, max_date = min(dates), max(dates)
    if len(set(dates)) == (max_date - min_date).days + 1:
        return F.col(column).cast("date").between(min_date, max_date)
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"CAST(`{column}` AS DATE) IN ({literals})")
