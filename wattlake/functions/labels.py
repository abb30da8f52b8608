"""Format prices, percentages, hours and dates for display. Null inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.functions.numbers import COMPARISON_DECIMALS

# Weekday names, starting with Monday.
WEEKDAYS_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
WEEKDAYS_EN = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def format_decimal(value: Column, scale: int) -> Column:
    """Format a number to exactly ``scale`` decimal places, rounding half away from zero and avoiding ``-0.0``."""
    decimal_text = F.round(
        value.try_cast(DecimalType(38, COMPARISON_DECIMALS)), scale
    ).cast("string")
    fallback_text = F.when(value.isNotNull(), F.format_string(f"%.{scale}f", value))
    return F.coalesce(decimal_text, fallback_text)


def format_price(price: Column) -> Column:
    """Format a price, e.g. ``1234.50 €/MWh``."""
    return concat_text(format_decimal(price, 2), " €/MWh")


def format_percent(value: Column) -> Column:
    """Format a percentage, e.g. ``-3.2%``."""
    return concat_text(format_decimal(value, 1), "%")


def format_hour(hour: Column) -> Column:
    """Format an hour, e.g. ``08:00``."""
    return concat_text(F.lpad(hour.cast("string"), 2, "0"), ":00")


def format_date(day: Column | str) -> Column:
    """Format a date, e.g. ``27/10/2024``."""
    return F.date_format(day, "dd/MM/yyyy")


def format_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-10``."""
    return F.date_format(day, "yyyy-MM")


def format_year(day: Column | str) -> Column:
    """Format a date as a year, e.g. ``2024``."""
    return F.date_format(day, "yyyy")


def weekday_name(weekday_num: Column, names: list[str]) -> Column:
    """Look up a weekday name by number (Monday is 0), independent of the locale."""
    return F.lit(names)[weekday_num]
