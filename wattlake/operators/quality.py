"""Data quality checks on the history: freshness, gaps, duplicates, revisions and reconciliation with curated prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import (
    is_dst_end,
    is_dst_start,
    hour_index,
    hour_index_to_timestamp,
)
from wattlake.functions.hours import (
    ALL_HOURS_MASK,
    first_hour_in,
    hour_bit,
    pivot_by_hour,
    hours_in_mask,
)
from wattlake.functions.labels import format_date
from wattlake.market import HOURS_PER_DAY
from wattlake.operators.daily import build_daily_curves, drop_null_prices
from wattlake.scaling.skew import KeyBitmapFilter, SkewAwareLookup
from wattlake.schemas import DAY_KEY, HOUR_KEY

# A series with fewer stored rows than this has not been backfilled yet.
MIN_STORED_ROWS = 100
CLOCK_CHANGE_HOUR = 2
# Half of the curated price's last decimal place.
PRICE_MATCH_TOLERANCE = 0.000005


def needs_backfill(row_count: Column, min_rows: int = MIN_STORED_ROWS) -> Column:
    """Return whether a series has fewer than ``min_rows`` stored rows, treating a null count as zero."""
    return F.zeroifnull(row_count) < min_rows


def get_date_bounds(history: DataFrame) -> DataFrame:
    """Return the row count and the first and last date and timestamp of each series."""
    return history.groupBy("series_id").agg(
        F.count("*").alias("stored_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        hour_index_to_timestamp(F.min(hour_index())).alias("first_time"),
        hour_index_to_timestamp(F.max(hour_index())).alias("last_time"),
    )


def check_series_freshness(
    series: DataFrame, history: DataFrame, as_of: date, min_rows: int = MIN_STORED_ROWS
) -> DataFrame:
    """Report the date range, lag and backfill status of each listed or stored series."""
    listed_df = series.select("series_id", F.lit(True).alias("listed"))
    return listed_df.join(get_date_bounds(history), "series_id", "full").withColumns(
        {
            "listed": F.col("listed").isNotNull(),
            "stored_rows": F.zeroifnull("stored_rows"),
            "last_update": format_date("last_date"),
            "days_behind": F.datediff(F.lit(as_of), "last_date"),
            "needs_backfill": needs_backfill(F.col("stored_rows"), min_rows),
        }
    )


def day_completeness(history: DataFrame) -> DataFrame:
    """Report the hours with no price for every date in a series' date range, accounting for DST transitions."""
    day = F.col("price_date")
    daily_df = history.groupBy(*DAY_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.bit_or(F.when(F.col("price").isNotNull(), hour_bit())).alias("priced"),
    )
    days_to_next = F.datediff(
        F.lead(day).over(Window.partitionBy("series_id").orderBy(day)), day
    )

    def zero_fill(col_name: str) -> Column:
        return F.zeroifnull(F.when(F.col("offset") == 0, F.col(col_name))).alias(
            col_name
        )

    calendar_df = (
        daily_df.withColumn("empty_days", F.zeroifnull(days_to_next - 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .withColumn("price_date", F.date_add(day, "offset"))
        .select(*DAY_KEY, zero_fill("stored_rows"), zero_fill("priced"))
    )
    dst_gap_mask = F.when(is_dst_start(day), 1 << CLOCK_CHANGE_HOUR).otherwise(0)
    missing_mask = ALL_HOURS_MASK - F.col("priced").bitwiseOR(dst_gap_mask)
    missing_hours = F.array_join(hours_in_mask(missing_mask).cast("array<string>"), ",")
    dst_adjustment = F.when(is_dst_start(day), -1).when(is_dst_end(day), 1).otherwise(0)
    return calendar_df.select(
        *DAY_KEY,
        "stored_rows",
        (HOURS_PER_DAY + dst_adjustment).alias("clock_hours"),
        F.when(missing_mask == 0, "").otherwise(missing_hours).alias("missing_hours"),
        (missing_mask == 0).alias("is_complete"),
    )


def find_duplicate_hours(history: DataFrame) -> DataFrame:
    """Find hours stored more than once and classify each as ``clock_change``, ``copies`` or ``conflict``.

    A cheap first pass finds the days with more rows than distinct hours; only those are grouped by hour.
    """
    daily_df = history.groupBy(*DAY_KEY).agg(
        F.count("*").alias("day_rows"), F.bit_or(hour_bit()).alias("hours")
    )
    duplicate_day_lookup = SkewAwareLookup(
        daily_df.filter(F.col("day_rows") > F.bit_count("hours")), DAY_KEY, "day_rows"
    )
    is_dst_repeated_hour = (F.col("price_hour") == CLOCK_CHANGE_HOUR) & is_dst_end(
        F.col("price_date")
    )
    duplicate_kind = (
        F.when((F.col("stored_rows") == 2) & is_dst_repeated_hour, "clock_change")
        .when(F.col("distinct_prices") == 1, "copies")
        .otherwise("conflict")
    )
    return (
        duplicate_day_lookup.join_to(history)
        .groupBy(*HOUR_KEY, "price")
        .count()
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("stored_rows") > 1)
        .withColumn("kind", duplicate_kind)
    )


def fill_gaps(history: DataFrame) -> DataFrame:
    """Resample each series hourly, averaging duplicates and linearly interpolating gaps without extrapolating.

    ``gap_hours`` is the length of the gap containing an interpolated hour. The next known price is looked up in
    the same day's curve or at the start of the next available one, so only daily rows are shuffled and sorted.
    """
    price = F.col("price")
    step = F.col("step")
    distance = F.col("distance")
    known_mask = F.col("known_hours")

    def get_point(hour: Column) -> Column:
        return F.when(
            hour.isNotNull(),
            F.struct(
                hour_index(hour).alias("index"), F.col("curve")[hour].alias("price")
            ),
        )

    next_day_point = F.lead(get_point(first_hour_in(known_mask))).over(
        Window.partitionBy("series_id").orderBy("price_date")
    )
    later_hours_mask = known_mask.bitwiseAND(-2 * hour_bit())
    next_point = F.coalesce(get_point(first_hour_in(later_hours_mask)), "next_day")
    is_observed = step == 0
    return (
        build_daily_curves(history)
        .withColumn("next_day", next_day_point)
        .select("*", F.posexplode("curve").alias("price_hour", "price"))
        .filter(price.isNotNull())
        .withColumns(
            {
                "distance": next_point["index"] - hour_index(),
                "rise": next_point["price"] - price,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.zeroifnull(distance - 1))))
        .select(
            "series_id",
            hour_index_to_timestamp(hour_index() + step).alias("local_time"),
            F.when(is_observed, price)
            .otherwise(price + F.col("rise") * step / distance)
            .alias("price"),
            F.when(is_observed, 0).otherwise(distance - 1).alias("gap_hours"),
        )
    )


def reconcile(history: DataFrame, curated: DataFrame) -> DataFrame:
    """Count the hours that match, differ or exist in only one table, per series and date.

    An hour matches if any of its history prices matches the curated price. Counts come from daily hour bitmasks.
    Individual readings are shuffled only for days that may be in ``curated``, then joined to that day's curve.
    """
    curves_df = build_daily_curves(
        curated.withColumn("price", F.col("price").cast("double")), "max"
    ).select(*DAY_KEY, "curve")
    price_diff = F.abs(F.col("price") - F.get("curve", F.col("price_hour")))
    mismatch_diffs = F.filter(
        "gaps", lambda _, hour: F.bit_get(F.zeroifnull("matching"), hour) == 0
    )
    # Grouping by a struct rather than the join key columns lets adaptive query execution split a skewed day.
    comparison_df = (
        KeyBitmapFilter(curated, DAY_KEY)
        .candidates(drop_null_prices(history))
        .join(curves_df, DAY_KEY)
        .withColumn("gap", price_diff)
        .groupBy(F.struct(*DAY_KEY).alias("day"))
        .agg(
            F.bit_or(F.when(F.col("gap") < PRICE_MATCH_TOLERANCE, hour_bit())).alias(
                "matching"
            ),
            pivot_by_hour("max", "gap").alias("gaps"),
        )
        .select("day.*", "matching", F.array_max(mismatch_diffs).alias("max_gap"))
    )
    history_masks_df = history.groupBy(*DAY_KEY).agg(
        F.bit_or(hour_bit()).alias("in_history")
    )
    curated_masks_df = curated.groupBy(*DAY_KEY).agg(
        F.bit_or(hour_bit()).alias("in_curated")
    )
    history_mask, curated_mask, match_mask = map(
        F.zeroifnull, ("in_history", "in_curated", "matching")
    )
    overlap_mask = history_mask.bitwiseAND(curated_mask)
    masks = {
        "history_only": history_mask - overlap_mask,
        "curated_only": curated_mask - overlap_mask,
        "agreeing": match_mask,
        "differing": overlap_mask - match_mask,
    }
    daily_df = history_masks_df.join(comparison_df, DAY_KEY, "left").join(
        curated_masks_df, DAY_KEY, "full"
    )
    count_cols = (
        F.bit_count(mask).cast("long").alias(name) for name, mask in masks.items()
    )
    return daily_df.select(*DAY_KEY, *count_cols, "max_gap")
