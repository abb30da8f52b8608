"""Track the revision history of hourly prices across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.daily import drop_null_prices
from wattlake.operators.merge import deduplicate_by_key
from wattlake.scaling.ranking import running_total_in_slices
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import transform_by_group_size
from wattlake.schemas import DAY_KEY, HOUR_KEY

_ARRIVAL_ORDER = ["arrived_at", "batch_id"]


def get_first_prices(batches: DataFrame) -> DataFrame:
    """Return the earliest-arriving row with a non-null price for each hour."""
    return deduplicate_by_key(
        drop_null_prices(batches), HOUR_KEY, *_ARRIVAL_ORDER, "seq"
    )


def get_latest_prices(batches: DataFrame) -> DataFrame:
    """Return each hour's first row with a non-null price from the latest batch that has one."""
    return deduplicate_by_key(
        drop_null_prices(batches), HOUR_KEY, *map(F.desc, _ARRIVAL_ORDER), "seq"
    )


def build_revision_log(batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 log of hourly prices. Each version is valid from its arrival until the next one arrives.

    Each batch contributes its first non-null price per hour. A new version starts only when the price changes.
    """
    rows = drop_null_prices(batches).select(*HOUR_KEY, *_ARRIVAL_ORDER, "seq", "price")
    # Detect skew per day, which is far cheaper than per hour: if a day fits in one task, so does each of its hours.
    versions = transform_by_group_size(
        rows, DAY_KEY, _build_versions_with_window, _build_versions_distributed
    )
    return versions.select(
        *HOUR_KEY,
        F.col("place").cast("int").alias("version_no"),
        "price",
        "batch_id",
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
    )


def _deduplicate_within_batch(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(rows, [*HOUR_KEY, "batch_id"], "seq").drop("seq")


def _changes(updates: DataFrame) -> DataFrame:
    return updates.filter(~F.col("price").eqNullSafe(F.col("price_before"))).select(
        *HOUR_KEY, *_ARRIVAL_ORDER, "price"
    )


def _build_versions_with_window(rows: DataFrame) -> DataFrame:
    arrival_window = Window.partitionBy(*HOUR_KEY).orderBy(*_ARRIVAL_ORDER)
    updates = _deduplicate_within_batch(rows.repartition(*HOUR_KEY)).withColumn(
        "price_before", F.lag("price").over(arrival_window)
    )
    return _changes(updates).withColumns(
        {
            "place": F.row_number().over(arrival_window),
            "valid_to": F.lead("arrived_at").over(arrival_window),
        }
    )


def _build_versions_distributed(rows: DataFrame) -> DataFrame:
    """Build versions for hot keys too large to sort in one task, replacing lag and lead with row-number self-joins."""
    updates = _with_offset_value(
        _deduplicate_within_batch(rows), -1, "price", "price_before"
    )
    return _with_offset_value(_changes(updates), 1, "arrived_at", "valid_to")


def _with_offset_value(
    rows: DataFrame, offset: int, input_col: str, output_col: str
) -> DataFrame:
    running_counts = running_total_in_slices(rows, HOUR_KEY, _ARRIVAL_ORDER, F.lit(1))
    numbered_rows = materialize(
        running_counts.select(
            *rows.columns, (F.col("weight_before") + 1).alias("place")
        )
    )
    offset_values = numbered_rows.select(
        *HOUR_KEY,
        (F.col("place") - offset).alias("place"),
        F.col(input_col).alias(output_col),
    )
    return numbered_rows.join(offset_values, [*HOUR_KEY, "place"], "left")
