"""Electricity market conventions shared by load jobs and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# The unit of all published prices, the mainland geography id, and the price threshold above which an hour is "high".
PRICE_UNIT = "EUR/MWh"
MAINLAND_GEO = "8741"
CRITICAL_PRICE = 150.0

HOURS_PER_DAY = 24
HOURS = range(HOURS_PER_DAY)


@dataclass(frozen=True)
class HourBand:
    """A named range of hours of the day, inclusive at both ends. Bands may overlap or leave gaps.

    ``order`` is the band's display order and defaults to its position in the list.
    """

    name: str
    start_hour: int
    end_hour: int
    order: int | None = None


# The tariff bands: off-peak, shoulder and peak. Ties resolve to the band listed first.
TARIFF_BANDS = (
    HourBand("Valle", 0, 7),
    HourBand("Llano", 8, 17),
    HourBand("Punta", 18, 23),
)


@dataclass(frozen=True)
class Period:
    """A range of dates, inclusive at both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def of(cls, start: date, end: date | None = None) -> Period:
        """Create a period from ``start`` to ``end``, or a single-day period if ``end`` is omitted."""
        return cls(start, end or start)

    def with_previous(self) -> Period:
        """Return this period extended to include the preceding comparison period.

        The comparison period begins ``end - start`` days before ``start``, so it is one day shorter than this
        period, and empty for a single-day period.
        """
        return Period(self.start - (self.end - self.start), self.end)

    def dates(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days + 1)
        ]
