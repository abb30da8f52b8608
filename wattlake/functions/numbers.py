"""Ratios, exact means and floating-point comparisons. Undefined results, such as division by zero, are null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.schemas import CURATED_PRICE

# Summation order affects the last digits of a double, so results are compared to nine decimal places.
COMPARISON_DECIMALS = 9
TOLERANCE = 1e-9

UNITS_PER_EURO = 10**CURATED_PRICE.scale


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return F.try_divide(part, total) * 100


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``. A negative base flips the sign."""
    return percent(value - base, base)


def round_for_comparison(value: Column | str) -> Column:
    """Round away floating-point error so that the value can be compared with a threshold."""
    return F.round(value, COMPARISON_DECIMALS)


def exceeds(value: Column, threshold: float) -> Column:
    """Return whether the value is strictly above ``threshold`` after ``round_for_comparison``.

    Rounding a double is slow, so only values close to the threshold are rounded.
    """
    return (
        F.when(
            is_close(value, F.lit(threshold)), round_for_comparison(value)
        ).otherwise(value)
        > threshold
    )


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the range ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_close(value: Column, target: Column) -> Column:
    """Return whether two values are equal within ``TOLERANCE``."""
    return F.abs(value - target) <= TOLERANCE


def price_to_units(price: Column) -> Column:
    """Convert a curated price to fixed-point integer units. Longs aggregate twice as fast as decimals.

    A double holds all ten digits of the price, so the intermediate cast loses no precision.
    """
    return F.rint(price.cast("double") * UNITS_PER_EURO).cast("long")


def units_to_price(units: Column, divided_by: Column | int = 1) -> Column:
    """Invert ``price_to_units``, dividing by ``divided_by`` in decimal arithmetic and rounding half away from zero."""
    return (units.cast("decimal(20, 0)") / (F.lit(divided_by) * UNITS_PER_EURO)).cast(
        CURATED_PRICE
    )


def array_sum(
    values: Column | str, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Apply ``transform`` to each element of an array of doubles and sum the results, ignoring nulls."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: F.coalesce(acc + transform(value), acc)
    )


def subtract_arrays(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return F.zip_with(left, right, lambda x, y: x - y)


def squared(value: Column) -> Column:
    """Return the square of the value."""
    return value * value


def moments(value: Column | str) -> Column:
    """Aggregate values into the count, mean and sum of squared deviations used by ``pooled_std``.

    The result is null for a group with no non-null values.
    """
    count = F.count(value)
    stats = F.struct(
        count.cast("double").alias("n"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * count).alias("m2"),
    )
    return F.when(count > 0, stats)


def pooled_std(partial_moments: Column) -> Column:
    """Compute the overall sample standard deviation from an array of ``moments``.

    Partial aggregates are merged pairwise (Chan, Golub and LeVeque, 1979), which is numerically stable even when
    the variance is tiny relative to the mean.
    """

    def merge_moments(left: Column, right: Column) -> Column:
        count = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        right_weight = right["n"] / count
        return F.struct(
            count.alias("n"),
            (left["mean"] + delta * right_weight).alias("mean"),
            (left["m2"] + right["m2"] + delta * delta * right_weight * left["n"]).alias(
                "m2"
            ),
        )

    def compute_sample_std(merged: Column) -> Column:
        return F.when(merged["n"] > 1, F.sqrt(merged["m2"] / (merged["n"] - 1)))

    initial_moments = F.struct(
        *(F.lit(0.0).alias(name) for name in ("n", "mean", "m2"))
    )
    return F.aggregate(
        partial_moments, initial_moments, merge_moments, compute_sample_std
    )
