"""Sorting and row numbering of a keyed table for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import month_start
from wattlake.scaling.ranking import running_total_in_window
from wattlake.schemas import SERIES_KEY


def add_time_ordered_row_number(df: DataFrame, key: list[str]) -> DataFrame:
    """Sort by the unique ``key`` (series, then time) and add ``row_no``, the row number within each series.

    Each month is numbered independently to spread a long series across tasks. A sentinel row at the start of each
    month holds its offset, the row count of all earlier months. Numbering and sorting share one range shuffle.
    """
    month_key = ["series_id", "month_start"]
    time_cols = key[1:]
    with_month_df = df.select("*", month_start())
    counts_df = running_total_in_window(
        with_month_df.groupBy(*month_key).count(),
        SERIES_KEY,
        ["month_start"],
        F.col("count"),
    )
    offsets_df = counts_df.select(
        *month_key, F.col("weight_before").alias("rows_before")
    )

    running_window = (
        Window.partitionBy(*month_key)
        .orderBy(*time_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_month_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionByRange(*month_key)
        .withColumn(
            "row_no", F.sum(F.coalesce("rows_before", F.lit(1))).over(running_window)
        )
        .filter(F.col("rows_before").isNull())
        .sortWithinPartitions(*month_key, *time_cols)
        .select("series_id", "row_no", *df.drop("series_id").columns)
    )
