"""Hourly features shared by all forecast models, using only data available on the previous evening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import clamp
from wattlake.market import HOURS
from wattlake.operators.daily import (
    calendar_day_window,
    build_daily_curves,
    lag_by_days,
)
from wattlake.scaling.quantiles import percentile_of_sorted
from wattlake.scaling.scratch import materialize
from wattlake.schemas import DAY_KEY

# Minimum assumed volatility of one cent, so that a constant series still has a non-zero scale.
MIN_SCALE = 0.01


def clip_daily_curves(history: DataFrame) -> DataFrame:
    """Return each day's ``curve`` with its median ``level``, P10-to-P90 ``spread`` and a clipped copy, ``tamed``.

    Outliers in the copy are clipped to within two spreads of the median.
    """
    sorted_prices = F.col("ordered")
    level = F.col("level")
    spread = F.col("spread")
    return (
        build_daily_curves(history)
        .withColumn("ordered", F.sort_array(F.array_compact("curve")))
        .withColumn("level", percentile_of_sorted(sorted_prices, 0.5))
        .withColumn(
            "spread",
            percentile_of_sorted(sorted_prices, 0.9)
            - percentile_of_sorted(sorted_prices, 0.1),
        )
        .withColumn(
            "tamed",
            F.transform(
                "curve",
                lambda value: clamp(value, level - 2 * spread, level + 2 * spread),
            ),
        )
        .drop("ordered")
    )


def build_forecast_features(history: DataFrame) -> DataFrame:
    """Build one feature row per hour that has both an ``actual`` value and a ``day_before`` value.

    All other features come from the preceding seven calendar days. ``anchor`` is the hour's rolling mean clipped
    price and ``scale`` is the series' typical volatility, which lets series at any price level share one model.
    ``hour_lift`` and ``level_lift`` are the previous day's clipped hourly price and median minus their rolling means.
    """
    trailing_week = calendar_day_window(-7, -1)
    scale = (
        F.avg("spread").over(trailing_week)
        + F.stddev_pop("level").over(trailing_week)
        + MIN_SCALE
    )
    daily_features = clip_daily_curves(history).select(
        *DAY_KEY,
        F.col("curve").alias("actual"),
        lag_by_days("curve", 1).alias("day_before"),
        lag_by_days("tamed", 1).alias("tamed_before"),
        F.array(
            *(F.avg(F.expr(f"tamed[{hour}]")).over(trailing_week) for hour in HOURS)
        ).alias("anchor"),
        (lag_by_days("level", 1) - F.avg("level").over(trailing_week)).alias(
            "level_lift"
        ),
        scale.alias("scale"),
    )
    exploded_hours = F.posexplode(
        F.arrays_zip("actual", "day_before", "tamed_before", "anchor")
    ).alias("price_hour", "hour")
    return (
        materialize(daily_features.filter(F.col("day_before").isNotNull()))
        .select(*DAY_KEY, exploded_hours, "level_lift", "scale")
        .select(*DAY_KEY, "price_hour", "hour.*", "level_lift", "scale")
        .dropna(subset=["actual", "day_before"])
        .withColumn("hour_lift", F.col("tamed_before") - F.col("anchor"))
        .drop("tamed_before")
    )
