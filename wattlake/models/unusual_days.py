"""Daily anomaly scores relative to each series' own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.hours import aggregate_per_hour
from wattlake.functions.numbers import subtract_arrays, squared, array_sum
from wattlake.models.features import MIN_SCALE, clip_daily_curves
from wattlake.operators.daily import calendar_day_window
from wattlake.operators.outliers import MAD_TO_STD
from wattlake.scaling.quantiles import percentile_of_sorted
from wattlake.schemas import DAY_KEY


def detect_anomalous_days(
    history: DataFrame, threshold: float = 4.0, half_window_days: int = 14
) -> DataFrame:
    """Score each day with prices on level and shape, and flag days whose ``score`` exceeds ``threshold``.

    The series' average intraday profile is subtracted first, so missing hours do not bias the result.
    ``level`` is the mean of the residuals and ``shape_distance`` is their root mean square deviation.
    ``expected_level`` is the rolling median level over ``half_window_days`` on either side, which tracks level
    shifts, plus the series' median weekday or weekend offset. Both deviations are converted to robust z-scores
    per series, and ``score`` is their Euclidean norm. A negative shape score contributes nothing.
    ``series_days`` is the number of days in the baseline; scores are unreliable when it is small.
    """
    series_window = Window.partitionBy("series_id")
    day_type_window = Window.partitionBy("series_id", F.weekday("price_date") >= 5)
    level = F.col("level")
    hour_count = F.bit_count("known_hours")
    sum_of_squares = array_sum(
        subtract_arrays("curve", "pattern"), lambda residual: squared(residual - level)
    )
    daily_df = (
        clip_daily_curves(history)
        .withColumn(
            "pattern",
            aggregate_per_hour(
                "avg(tamed[{hour}] - level) OVER (PARTITION BY series_id)"
            ),
        )
        .withColumn(
            "level", array_sum(subtract_arrays("tamed", "pattern")) / hour_count
        )
        .select(
            *DAY_KEY, level, F.sqrt(sum_of_squares / hour_count).alias("shape_distance")
        )
        .withColumn(
            "nearby",
            F.sort_array(
                F.collect_list(level).over(
                    calendar_day_window(-half_window_days, half_window_days)
                )
            ),
        )
        .withColumn("nearby", percentile_of_sorted(F.col("nearby"), 0.5))
        .withColumn(
            "expected_level",
            F.col("nearby") + F.median(level - F.col("nearby")).over(day_type_window),
        )
    )
    scored_df = _with_robust_scores(
        daily_df,
        level_score=level - F.col("expected_level"),
        shape_score=F.col("shape_distance"),
    )
    score = F.hypot("level_score", F.greatest("shape_score", F.lit(0.0)))
    return scored_df.select(
        *DAY_KEY,
        "level",
        "expected_level",
        "level_score",
        "shape_distance",
        "shape_score",
        score.alias("score"),
        (score > threshold).alias("is_unusual"),
        F.count("*").over(series_window).alias("series_days"),
    )


def _with_robust_scores(daily_df: DataFrame, **deviations: Column) -> DataFrame:
    series_window = Window.partitionBy("series_id")
    centred_df = daily_df.withColumns(
        {
            name: col - F.median(col).over(series_window)
            for name, col in deviations.items()
        }
    )
    scales = {
        name: MAD_TO_STD * F.median(F.abs(name)).over(series_window) + MIN_SCALE
        for name in deviations
    }
    return centred_df.withColumns(
        {name: F.col(name) / scale for name, scale in scales.items()}
    )
