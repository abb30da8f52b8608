"""Expressions that pack a day's hourly data into a 24-element array or a bitmask with one bit per hour.

Packing happens during partial aggregation, so the shuffle moves one row per series and day regardless of
the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.market import HOURS, HOURS_PER_DAY, HourBand

ALL_HOURS_MASK = (1 << HOURS_PER_DAY) - 1


def aggregate_per_hour(template: str) -> Column:
    """Build an array of SQL aggregates by substituting each hour of the day for ``{hour}`` in ``template``."""
    return F.expr(f"array({', '.join(template.format(hour=hour) for hour in HOURS)})")


def pivot_by_hour(agg_func: str, column: str) -> Column:
    """Aggregate ``column`` with the SQL function ``agg_func`` into an array indexed by hour."""
    return aggregate_per_hour(
        f"{agg_func}({column}) FILTER (WHERE price_hour = {{hour}})"
    )


def hour_bit() -> Column:
    """Return the bit for ``price_hour``. Aggregate with ``bit_or`` to get a bitmask of the hours present."""
    return F.expr("shiftleft(1, price_hour)")


def hours_in_mask(mask: Column) -> Column:
    """Return the hours set in ``mask``, in ascending order."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.bit_get(mask, hour) == 1,
    )


def first_hour_in(mask: Column) -> Column:
    """Return the earliest hour set in ``mask``, or null if no bits are set."""
    return F.when(mask != 0, F.bit_count(mask.bitwiseAND(-mask) - 1))


def in_band(band: HourBand) -> Column:
    """Check whether ``price_hour`` falls within ``band``."""
    return F.col("price_hour").between(band.start_hour, band.end_hour)


def band_price(band: HourBand) -> Column:
    """Return ``price`` for hours in ``band`` and null otherwise, so all bands can be aggregated in one pass."""
    return F.when(in_band(band), F.col("price"))
