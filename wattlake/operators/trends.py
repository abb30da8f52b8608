"""Trend estimation and change point detection for price series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wattlake.functions import kernels
from wattlake.functions.numbers import TOLERANCE
from wattlake.operators.daily import (
    daily_average,
    build_daily_curves,
    lag_by_days,
    drop_null_prices,
)
from wattlake.schemas import DOUBLE, INT, schema_of


def compute_holt_trend(
    history: DataFrame, level_weight: float = 0.3, slope_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to each series' daily means and forecast the next day that has prices."""

    def append_holt_state(acc: Column, price: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        level = F.coalesce(
            level_weight * price
            + (1 - level_weight) * (previous["level"] + previous["slope"]),
            price,
        )
        slope = F.zeroifnull(
            slope_weight * (level - previous["level"])
            + (1 - slope_weight) * previous["slope"]
        )
        return F.concat(
            acc, F.array(F.struct(level.alias("level"), slope.alias("slope")))
        )

    states = F.aggregate(
        "avg_price",
        F.array().cast("array<struct<level: double, slope: double>>"),
        append_holt_state,
    )
    return (
        _daily_means_as_arrays(history)
        .withColumn("fit", states)
        .select("series_id", F.inline(F.arrays_zip("price_date", "avg_price", "fit")))
        .withColumns(
            {
                "smoothed_price": F.col("fit.level"),
                "next_forecast": F.col("fit.level") + F.col("fit.slope"),
            }
        )
        .drop("fit")
    )


def detect_price_regimes(history: DataFrame, min_days: int = 7) -> DataFrame:
    """Split each series' daily means into the best-fitting piecewise-constant segments."""
    segment_udf = kernels.make_array_udf(
        partial(kernels.segment, min_length=min_days, min_variance=TOLERANCE),
        schema_of(
            first=ArrayType(INT), day_count=ArrayType(INT), level=ArrayType(DOUBLE)
        ),
    )
    start_index = F.col("segment.first")
    day_count = F.col("segment.day_count")
    return (
        _daily_means_as_arrays(history)
        .withColumn("cuts", segment_udf("avg_price"))
        .select("series_id", "price_date", "cuts.*")
        .select(
            "*",
            F.posexplode(F.arrays_zip("first", "day_count", "level")).alias(
                "place", "segment"
            ),
        )
        .select(
            "series_id",
            (F.col("place") + 1).alias("segment_no"),
            F.col("price_date")[start_index].alias("start_date"),
            F.col("price_date")[start_index + day_count - 1].alias("end_date"),
            day_count,
            F.col("segment.level").alias("avg_price"),
        )
    )


def fit_linear_trend(history: DataFrame) -> DataFrame:
    """Fit each series' least-squares slope per day, with a fixed effect for every (weekday, hour) pair.

    Fitting the fixed effects is equivalent to centring each group on its mean. The slope can therefore be
    computed from sums of squares within the 168 groups, without a design matrix.
    """
    epoch_day = F.unix_date("price_date").cast("double")
    price = F.col("price")
    has_multiple_dates = F.min("price_date") < F.max("price_date")
    group_stats = (
        drop_null_prices(history)
        .groupBy("series_id", F.weekday("price_date"), "price_hour")
        .agg(
            F.count("*").alias("price_count"),
            F.when(has_multiple_dates, F.regr_sxx(price, epoch_day)).alias("sxx"),
            F.when(has_multiple_dates, F.regr_sxy(price, epoch_day)).alias("sxy"),
            F.regr_syy(price, epoch_day).alias("syy"),
        )
    )

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)

    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    within_r_squared = F.when(
        F.sum("syy") >= TOLERANCE, slope * F.sum("sxy") / F.sum("syy")
    )
    return group_stats.groupBy("series_id").agg(
        F.sum("price_count").alias("price_count"),
        zero_if_negligible(slope).alias("slope_per_day"),
        zero_if_negligible(within_r_squared).alias("explained_share"),
    )


def compute_naive_forecast_errors(
    history: DataFrame, lags: Sequence[int] = (1, 7)
) -> DataFrame:
    """Compute the MAE and RMSE of a seasonal naive forecast per series and lag.

    Each hour's mean price is compared with that of the same hour ``lags`` calendar days earlier.
    """
    forecasts = [
        F.struct(
            F.lit(lag).alias("lag_days"), lag_by_days("curve", lag).alias("earlier")
        )
        for lag in lags
    ]
    error = F.col("curve") - F.col("earlier")
    return (
        build_daily_curves(history)
        .withColumn("forecasts", F.array(*forecasts))
        .select("series_id", "curve", F.inline("forecasts"))
        .select("series_id", "lag_days", F.inline(F.arrays_zip("curve", "earlier")))
        .dropna()
        .groupBy("series_id", "lag_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
    )


def _daily_means_as_arrays(history: DataFrame) -> DataFrame:
    """Collect each series' dates and daily means into date-ordered arrays, with at most 366 entries per year."""
    sorted_days = F.sort_array(F.collect_list(F.struct("price_date", "avg_price")))
    series_arrays = (
        daily_average(drop_null_prices(history))
        .groupBy("series_id")
        .agg(sorted_days.alias("days"))
    )
    return series_arrays.select("series_id", "days.price_date", "days.avg_price")
