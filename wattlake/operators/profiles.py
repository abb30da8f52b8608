"""Weekly and intraday price patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.labels import WEEKDAYS_EN, WEEKDAYS_ES, weekday_name
from wattlake.functions.numbers import is_close
from wattlake.operators.measures import fill_missing_slots
from wattlake.schemas import SERIES_KEY


def weekday_profile(history: DataFrame) -> DataFrame:
    """Compute the mean price and sample standard deviation for all seven days of the week (Monday = 0)."""
    weekday = F.col("weekday_num")
    stats_df = history.groupBy(
        "series_id", F.weekday("price_date").alias("weekday_num")
    ).agg(
        F.count("*").alias("total_hours"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("std_price"),
    )
    return fill_missing_slots(
        stats_df, SERIES_KEY, "weekday_num", F.sequence(F.lit(0), F.lit(6))
    ).select(
        "series_id",
        weekday,
        weekday_name(weekday, WEEKDAYS_ES).alias("weekday_name"),
        weekday_name(weekday, WEEKDAYS_EN).alias("weekday_name_en"),
        F.zeroifnull("total_hours").alias("total_hours"),
        "avg_price",
        "std_price",
    )


def hourly_profile(history: DataFrame) -> DataFrame:
    """Compute the mean price per hour of day and flag the highest and lowest, breaking ties by earliest hour."""
    series_window = Window.partitionBy("series_id")
    hour = F.col("price_hour")
    avg_price = F.col("avg_price")

    def is_earliest_match(target_col: str) -> Column:
        return hour.eqNullSafe(
            F.min(F.when(is_close(avg_price, F.col(target_col)), hour)).over(
                series_window
            )
        )

    return (
        history.groupBy("series_id", hour)
        .agg(F.avg("price").alias("avg_price"))
        .withColumns(
            {
                "highest": F.max(avg_price).over(series_window),
                "lowest": F.min(avg_price).over(series_window),
            }
        )
        .withColumns(
            {
                "is_dearest": is_earliest_match("highest"),
                "is_cheapest": is_earliest_match("lowest"),
            }
        )
        .drop("highest", "lowest")
    )
