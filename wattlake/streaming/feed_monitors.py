"""Feed monitors that track corrections the history load would ignore, and delivery health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import hour_index, hour_index_to_timestamp
from wattlake.operators.revisions import get_latest_prices
from wattlake.scaling.pruning import collect_distinct_dates, build_date_filter
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import KeyBitmapFilter
from wattlake.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    HOUR_KEY,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    schema_of,
)
from wattlake.sources.lake import Lake
from wattlake.streaming.monitor import LedgerMonitor

_BITS_PER_MASK = 64


class IgnoredCorrectionsMonitor(LedgerMonitor):
    """Tracks stored hours whose latest incoming price matches none of their stored prices.

    An insert-if-absent load silently skips these updates. A later update that matches clears the correction.
    """

    name = "ignored_corrections"
    schema = schema_of(
        series_id=TEXT,
        price_date=DATE,
        price_hour=INT,
        new_price=DOUBLE,
        batch_id=LONG,
        stored_rows=LONG,
        stored_min_price=DOUBLE,
    )

    def __init__(self, lake: Lake, history: DataFrame | None = None):
        """Compare updates against ``history``, which defaults to the lake's history at the time they arrive."""
        super().__init__(lake)
        self.history = history

    def condense(self, batch_df: DataFrame, epoch_id: int) -> DataFrame:
        """Compare updates with the history on arrival, and return ledger entries only for stored hours.

        Most updates are for new days and most stored days receive none, so each side is pre-filtered by the
        other's day keys before the shuffle.
        """
        dates = collect_distinct_dates(batch_df)
        history_df = (
            self.lake.history.read_dates(dates)
            if self.history is None
            else self.history
        )
        pruned_history_df = history_df.filter(
            build_date_filter("price_date", dates)
        ).select(*HOUR_KEY, "price")
        stored_df = materialize(
            KeyBitmapFilter(batch_df, DAY_KEY).candidates(pruned_history_df)
        )
        updates_df = materialize(
            get_latest_prices(
                KeyBitmapFilter(stored_df, DAY_KEY).candidates(batch_df.drop("unit"))
            )
        )
        # Group by the whole update row rather than the join key so that adaptive execution can split a skewed hour.
        return (
            stored_df.select(*HOUR_KEY, F.col("price").alias("stored_price"))
            .join(updates_df, HOUR_KEY)
            .groupBy(F.struct(*updates_df.columns).alias("offer"))
            .agg(
                F.count("*").alias("stored_rows"),
                F.min("stored_price").alias("stored_min_price"),
                F.bool_or(F.col("stored_price").eqNullSafe(F.col("price"))).alias(
                    "agrees"
                ),
            )
            .select("offer.*", "stored_rows", "stored_min_price", "agrees")
        )

    def derive(self, entries_df: DataFrame) -> DataFrame:
        return (
            get_latest_prices(entries_df)
            .filter(~F.col("agrees"))
            .withColumnRenamed("price", "new_price")
        )


class FeedFreshnessMonitor(LedgerMonitor):
    """Tracks volume, redeliveries, null prices, late rows and the latest hour per series and arrival date.

    To deduplicate redelivered rows, the ledger records the sequence numbers seen in each batch as
    64-bit masks.
    """

    name = "feed_freshness"
    schema = schema_of(
        series_id=TEXT,
        arrival_date=DATE,
        delivered_rows=LONG,
        distinct_rows=LONG,
        batch_count=LONG,
        null_prices=LONG,
        late_rows=LONG,
        newest_time=TIMESTAMP_NTZ,
    )
    date_column = ledger_date_column = "arrival_date"
    _MASK_KEY = ("series_id", "arrival_date", "batch_id", "first_seq")

    def condense(self, batch_df: DataFrame, epoch_id: int) -> DataFrame:
        bit_position = F.pmod("seq", _BITS_PER_MASK)
        row_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        is_late = F.datediff("arrival_date", "price_date") > 1
        return (
            batch_df.withColumns(
                {
                    "arrival_date": F.to_date("arrived_at"),
                    "first_seq": F.col("seq") - bit_position,
                }
            )
            .groupBy(*self._MASK_KEY)
            .agg(
                F.lit(epoch_id).cast("long").alias("epoch"),
                F.count("*").alias("delivered"),
                F.bit_or(row_bit).alias("seen"),
                F.bit_or(F.when(F.col("price").isNull(), row_bit)).alias("unpriced"),
                F.bit_or(F.when(is_late, row_bit)).alias("late"),
                F.max(hour_index()).alias("newest"),
            )
        )

    def derive(self, entries_df: DataFrame) -> DataFrame:
        def count_set_bits(mask_column: str) -> Column:
            return F.zeroifnull(F.sum(F.bit_count(mask_column)))

        return (
            entries_df.distinct()
            .groupBy(*self._MASK_KEY)
            .agg(
                F.sum("delivered").alias("delivered"),
                *(
                    F.bit_or(mask_column).alias(mask_column)
                    for mask_column in ("seen", "unpriced", "late")
                ),
                F.max("newest").alias("newest"),
            )
            .groupBy("series_id", "arrival_date")
            .agg(
                F.sum("delivered").alias("delivered_rows"),
                count_set_bits("seen").alias("distinct_rows"),
                F.count_distinct("batch_id").alias("batch_count"),
                count_set_bits("unpriced").alias("null_prices"),
                count_set_bits("late").alias("late_rows"),
                hour_index_to_timestamp(F.max("newest")).alias("newest_time"),
            )
        )
