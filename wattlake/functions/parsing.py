"""Strict parsers for date, time and numeric strings. Invalid input becomes null.

Spark's casts tolerate padding, missing fields and trailing text, so each parser validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.schemas import CURATED_PRICE, TIMESTAMP_NTZ

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_DATETIME = rf"{_DATE}T{_HOUR}:[0-5]\d:[0-5]\d(?:\.\d+)?{_OFFSET}?"
_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return F.when(_matches_fully(text, _DATE), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Parse a two-digit hour from ``00`` to ``23``."""
    return F.when(_matches_fully(text, _HOUR), text.try_cast("int"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(_matches_fully(text, _INTEGER), text.try_cast("int"))


def parse_curated_price(text: Column) -> Column:
    """Parse a curated price, rounding half away from zero to five decimal places. Return null on overflow."""
    return F.when(_matches_fully(text, _NUMBER), round_to_curated_price(text))


def round_to_curated_price(number: Column) -> Column:
    """Convert a decimal or an already validated numeric string to a price, as ``parse_curated_price`` does.

    The decimal cast cannot handle extreme exponents, so the magnitude is checked first: tiny values become zero
    and huge values become null.
    """
    magnitude = F.abs(number.try_cast("double"))
    return F.when(magnitude < 1e-9, F.lit(0).cast(CURATED_PRICE)).when(
        magnitude < 1e9, number.try_cast(CURATED_PRICE)
    )


def parse_finite_double(number: Column) -> Column:
    """Parse a numeric string as a double, returning null if the result is not finite."""
    parsed = number.try_cast("double")
    return F.when(F.abs(parsed) < float("inf"), parsed)


def is_datetime(text: Column) -> Column:
    """Return whether the text is a valid ``YYYY-MM-DDTHH:MM:SS`` with optional fraction and offset. Never null."""
    return extract_local_date(text).isNotNull() & _matches_fully(text, _DATETIME)


def extract_local_date(datetime_text: Column) -> Column:
    """Extract the local date from a valid datetime string, ignoring its UTC offset."""
    return F.substring(datetime_text, 1, 10).try_cast("date")


def extract_local_hour(datetime_text: Column) -> Column:
    """Extract the local hour from a valid datetime string, ignoring its UTC offset."""
    return F.substring(datetime_text, 12, 2).try_cast("int")


def parse_utc_timestamp(datetime_text: Column) -> Column:
    """Convert a valid datetime string to a UTC timestamp, returning null if it has no offset."""

    def parse_without_suffix(suffix_length: int) -> Column:
        return F.left(
            datetime_text, F.octet_length(datetime_text) - suffix_length
        ).try_cast(TIMESTAMP_NTZ)

    sign = F.substring(datetime_text, -6, 1)
    minutes = F.substring(datetime_text, -5, 2).try_cast("int") * 60 + F.substring(
        datetime_text, -2, 2
    ).try_cast("int")
    offset = F.when(sign == "+", minutes).otherwise(-minutes) * F.expr(
        "INTERVAL 1 MINUTE"
    )
    utc_time = parse_without_suffix(len("+HH:MM")) - offset
    return F.when(sign.isin("+", "-"), utc_time).when(
        datetime_text.endswith("Z"), parse_without_suffix(len("Z"))
    )


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
