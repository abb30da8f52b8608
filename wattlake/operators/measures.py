"""Price aggregations shared by most reports. Row counts include null prices; statistics ignore them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_high(threshold: float) -> Column:
    """Return whether a row's price is strictly above the threshold."""
    return F.col("price") > threshold


def price_measures(threshold: float, condition: Column | None = None) -> list[Column]:
    """Return count, mean, max, min, sample stddev and high-hour aggregates over rows matching ``condition``."""
    condition = F.lit(True) if condition is None else condition
    price = F.when(condition, F.col("price"))
    return [
        F.count_if(condition).alias("total_hours"),
        F.avg(price).alias("avg_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        F.stddev_samp(price).alias("std_price"),
        F.count_if(price > threshold).alias("high_hours"),
    ]


def fill_missing_slots(
    df: DataFrame, keys: list[str], slot_col: str, all_slots: Column
) -> DataFrame:
    """Return one row per key and value in the ``all_slots`` array, with null measures for missing slots."""
    measure_cols = [name for name in df.columns if name not in (*keys, slot_col)]
    measures_by_slot = F.map_from_entries(
        F.collect_list(F.struct(slot_col, F.struct(*measure_cols)))
    )
    return (
        df.groupBy(*keys)
        .agg(measures_by_slot.alias("found"))
        .withColumn(slot_col, F.explode(all_slots))
        .select(
            *keys,
            slot_col,
            *(
                F.col("found")[F.col(slot_col)][name].alias(name)
                for name in measure_cols
            ),
        )
    )
