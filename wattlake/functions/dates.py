"""Date and time arithmetic in wall-clock time, where every date has hours 0 to 23."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.market import HOURS_PER_DAY
from wattlake.schemas import TIMESTAMP_NTZ

MARCH, OCTOBER = 3, 10
SUNDAY = 6


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal, avoiding the local time zone shift that ``F.lit`` applies to datetimes."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP_NTZ)


def timestamp_at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return F.timestamp_add("HOUR", F.lit(hour), day.cast(TIMESTAMP_NTZ))


def local_time() -> Column:
    """Combine ``price_date`` and ``price_hour`` into a timestamp."""
    return timestamp_at_hour(F.col("price_date"), F.col("price_hour"))


def hour_index(hour: Column | None = None) -> Column:
    """Convert ``price_date`` and ``hour`` (default: ``price_hour``) to a sequential index of hours since the epoch."""
    return F.unix_date("price_date") * HOURS_PER_DAY + (
        F.col("price_hour") if hour is None else hour
    )


def hour_index_to_timestamp(index: Column) -> Column:
    """Convert an ``hour_index`` value to a timestamp."""
    return F.timestamp_add("HOUR", index, timestamp_ntz_lit(datetime(1970, 1, 1)))


def month_start() -> Column:
    """Truncate ``price_date`` to the first day of the month, aliased as ``month_start``."""
    return F.trunc("price_date", "month").alias("month_start")


def days_spanned(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def is_dst_start(day: Column) -> Column:
    """Check whether ``day`` is the last Sunday of March, when DST starts and hour 2 is skipped."""
    return _is_last_sunday(day, MARCH)


def is_dst_end(day: Column) -> Column:
    """Check whether ``day`` is the last Sunday of October, when DST ends and hour 2 occurs twice."""
    return _is_last_sunday(day, OCTOBER)


def _is_last_sunday(day: Column, month: int) -> Column:
    return (
        (F.month(day) == month)
        & (F.weekday(day) == SUNDAY)
        & (F.datediff(F.last_day(day), day) < 7)
    )
