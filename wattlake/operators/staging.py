"""Validate staged rows and prepare them for the curated price table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions import parsing
from wattlake.functions.hours import pivot_by_hour
from wattlake.functions.numbers import units_to_price, price_to_units
from wattlake.market import HOURS_PER_DAY, PRICE_UNIT
from wattlake.scaling.skew import (
    DateRangePartitioner,
    SkewAwareLookup,
    repartition_and_aggregate,
    repartition_by_hash,
    estimate_num_partitions,
)
from wattlake.schemas import CURATED_PRICE, DAY_KEY, HOUR_KEY

MAX_UNIT_LENGTH = 10


def check_constraints(staged: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add a ``violations`` column listing the curated table constraints that each row violates.

    A row is a duplicate if a row with a lower ``seq``, valid or not, has the same series, date string and hour
    within the same ``scope``. Dates are strings; prices may be strings or decimals.
    """
    key_columns = [*scope, *HOUR_KEY]
    key_stats = repartition_and_aggregate(
        staged,
        key_columns,
        F.min("seq").alias("first_seq"),
        F.count("*").alias("copies"),
    )
    duplicate_lookup = SkewAwareLookup(
        key_stats.filter(F.col("copies") > 1), key_columns, "copies"
    )
    price = F.col("price")
    hour = F.col("price_hour")
    unit = F.col("unit")
    violation_conditions = {
        "bad_date": parsing.parse_iso_date(F.col("price_date")).isNull(),
        "bad_hour": hour.isNull() | ~hour.between(0, HOURS_PER_DAY - 1),
        "null_price": price.isNull(),
        "price_overflow": price.isNotNull()
        & parsing.round_to_curated_price(price).isNull(),
        "bad_unit": unit.isNull() | (F.length(unit) > MAX_UNIT_LENGTH),
        "repeated_key": F.col("seq") > F.col("first_seq"),
    }
    violations = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in violation_conditions.items()
            )
        )
    )
    num_partitions = estimate_num_partitions(staged.sparkSession, staged.count())
    return duplicate_lookup.join_to(staged, "left", num_partitions).select(
        *staged.columns, violations.alias("violations")
    )


def get_invalid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that violate a constraint, with their staged values unchanged."""
    return checked.filter(F.size("violations") > 0)


def get_valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that satisfy all constraints, cast to the curated types."""
    typed_columns = {
        "price_date": F.col("price_date").try_cast("date"),
        "price": parsing.round_to_curated_price(F.col("price")),
    }
    return (
        checked.filter(F.size("violations") == 0)
        .drop("violations")
        .withColumns(typed_columns)
    )


def deduplicate_price_updates(updates: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate updates to one row per hour, keeping the latest price and the earliest ``created_at``.

    This is equivalent to upserting the updates in ``order_by`` order.
    """
    latest = F.max(F.struct(*order_by, "price", "unit")).alias("latest")
    merged = repartition_and_aggregate(
        updates, HOUR_KEY, latest, F.min("created_at").alias("created_at")
    )
    return merged.select(*HOUR_KEY, "latest.price", "latest.unit", "created_at")


def get_invalid_history_rows(history: DataFrame) -> DataFrame:
    """Return the history rows that cannot be converted to curated prices, each with a rejection ``reason``."""
    return history.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def build_curated_prices(
    history: DataFrame, partitioning: int | DateRangePartitioner | None = None
) -> DataFrame:
    """Build one curated price per hour: the exact mean of its valid history prices, at five decimal places.

    Only daily aggregates are shuffled. The output is partitioned by series and date according to
    ``partitioning``, so a downstream join on those keys does not shuffle hourly rows either.
    """
    units = price_to_units(F.col("price").try_cast(CURATED_PRICE))
    valid_rows = history.filter(_rejection_reason().isNull()).withColumn("units", units)
    # An out-of-range hour has no array slot, so it goes in slot 0 of a separate group.
    hour = F.col("price_hour")
    slot = F.when(hour.between(0, HOURS_PER_DAY - 1), hour).otherwise(0)
    daily_aggregates = (
        valid_rows.withColumns({"first_hour": hour - slot, "price_hour": slot})
        .groupBy(*DAY_KEY, "first_hour")
        .agg(
            pivot_by_hour("sum", "units").alias("sums"),
            pivot_by_hour("count", "*").alias("counts"),
        )
    )
    price = units_to_price(F.col("sums")[F.col("slot")], divided_by=F.col("readings"))
    return (
        repartition_by_hash(daily_aggregates, partitioning, *DAY_KEY)
        .select("*", F.posexplode("counts").alias("slot", "readings"))
        .filter(F.col("readings") > 0)
        .withColumns(
            {
                "price_hour": F.col("first_hour") + F.col("slot"),
                "price": price,
                "unit": F.lit(PRICE_UNIT),
            }
        )
        .drop("first_hour", "sums", "counts", "slot", "readings")
    )


def _rejection_reason() -> Column:
    price = F.col("price")
    return (
        F.when(price.isNull(), "null_price")
        .when(price.try_cast(CURATED_PRICE).isNull(), "price_overflow")
        .when(~F.col("unit").eqNullSafe(PRICE_UNIT), "other_unit")
    )
