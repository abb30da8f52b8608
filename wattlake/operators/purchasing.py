"""Purchase optimization: cheapest daily windows and scheduling of small-scale energy storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from wattlake.functions.dates import month_start
from wattlake.functions.hours import pivot_by_hour
from wattlake.functions.kernels import plan_storage
from wattlake.functions.numbers import (
    UNITS_PER_EURO,
    price_to_units,
    round_for_comparison,
)
from wattlake.market import HOURS_PER_DAY
from wattlake.schemas import DAY_KEY, INT, schema_of

COST_TYPE = DecimalType(18, 5)


def find_cheapest_windows(prices: DataFrame, window_hours: int = 4) -> DataFrame:
    """Find each day's cheapest window of consecutive curated hours and its saving against the daily average.

    A window never spans a missing hour or midnight. Ties are broken by earliest start hour.
    """
    if not 1 <= window_hours <= HOURS_PER_DAY:
        raise ValueError(f"A window has 1 to {HOURS_PER_DAY} hours")
    start_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - window_hours))
    window_sums = F.transform(
        start_hours,
        lambda start: sum(
            F.col("curve")[start + offset] for offset in range(window_hours)
        ),
    )
    min_sum = F.array_min("sums")
    return (
        prices.withColumn("units", price_to_units(F.col("price")))
        .groupBy(*DAY_KEY)
        .agg(
            pivot_by_hour("max", "units").alias("curve"),
            (F.avg("units") / UNITS_PER_EURO).alias("day_avg"),
        )
        .withColumn("sums", window_sums)
        .filter(min_sum.isNotNull())
        .select(
            *DAY_KEY,
            (F.array_position("sums", min_sum).cast("int") - 1).alias("start_hour"),
            (min_sum / (window_hours * UNITS_PER_EURO)).alias("window_avg"),
            "day_avg",
        )
        .withColumn(
            "saving", round_for_comparison(F.col("day_avg") - F.col("window_avg"))
        )
    )


def optimize_storage_plan(prices: DataFrame, capacity: int = 4) -> DataFrame:
    """Compute the minimum-cost hourly purchase plan for a load of 1 MWh per hour with lossless storage.

    The plan buys 0, 1 or 2 MWh each hour. Storage holds up to ``capacity`` MWh and is empty at the start and
    end of every calendar month, so each month of a series (at most 744 hours) is solved independently.
    """
    plan_type = ArrayType(schema_of(bought_mwh=INT, stored_mwh=INT))
    plan_udf = F.arrow_udf(
        lambda monthly_prices: plan_storage(monthly_prices, capacity), plan_type
    )
    hour_struct = F.struct(
        "price_date",
        "price_hour",
        "price",
        price_to_units(F.col("price")).alias("units"),
    )
    return (
        prices.groupBy("series_id", month_start())
        .agg(F.sort_array(F.collect_list(hour_struct)).alias("hour"))
        .withColumn("plan", plan_udf("hour.units"))
        .select("series_id", "month_start", F.inline(F.arrays_zip("hour", "plan")))
        .select("series_id", "month_start", "hour.*", "plan.*")
        .drop("units")
    )


def compute_plan_costs(plan_df: DataFrame) -> DataFrame:
    """Compare the monthly cost of a plan from ``optimize_storage_plan`` with that of buying 1 MWh every hour."""
    return plan_df.groupBy("series_id", "month_start").agg(
        F.count("*").alias("hour_count"),
        F.sum("price").cast(COST_TYPE).alias("plain_cost"),
        F.sum(F.col("price") * F.col("bought_mwh")).cast(COST_TYPE).alias("best_cost"),
    )
