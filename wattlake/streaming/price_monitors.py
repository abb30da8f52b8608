"""Price monitors: threshold alerts, band risk, volatility and high-price sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import local_time
from wattlake.functions.hours import hour_bit
from wattlake.functions.numbers import TOLERANCE, percent
from wattlake.market import CRITICAL_PRICE, HOURS_PER_DAY, TARIFF_BANDS, HourBand
from wattlake.operators.bands import assign_bands
from wattlake.operators.measures import is_high
from wattlake.operators.revisions import get_latest_prices, get_first_prices
from wattlake.operators.risk import (
    peaks_to_intervals,
    merge_intervals,
    get_hourly_peaks,
)
from wattlake.plans.writes import insert_if_absent
from wattlake.scaling.parallel import run_concurrently
from wattlake.scaling.pruning import collect_distinct_dates
from wattlake.scaling.scratch import materialize_with_metrics
from wattlake.scaling.skew import SkewAwareLookup
from wattlake.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    INT,
    LONG,
    SERIES_KEY,
    TEXT,
    TIMESTAMP_NTZ,
    schema_of,
)
from wattlake.sources.filesystem import Folder
from wattlake.sources.lake import Lake
from wattlake.streaming.monitor import LedgerMonitor, Monitor


class ThresholdAlertMonitor(Monitor):
    """Write one outbox alert per series and hour, for the first price above the series' threshold.

    Series without an ``alert_threshold`` use the default. Alerts are never updated or deleted.
    """

    name = "threshold_alerts"
    schema = schema_of(
        series_id=TEXT,
        price_date=DATE,
        price_hour=INT,
        price=DOUBLE,
        threshold=DOUBLE,
        batch_id=LONG,
        arrived_at=TIMESTAMP_NTZ,
    )

    def __init__(
        self, lake: Lake, series: DataFrame, default_threshold: float = CRITICAL_PRICE
    ):
        super().__init__(lake)
        self.thresholds = series.select(
            "series_id", F.col("alert_threshold").alias("threshold")
        )
        self.default_threshold = default_threshold

    def absorb(self, batch_df: DataFrame, epoch_id: int) -> None:
        series_counts = (
            batch_df.groupBy("series_id")
            .count()
            .join(self.thresholds, "series_id", "left")
        )
        thresholds = SkewAwareLookup(
            series_counts.fillna({"threshold": self.default_threshold}),
            SERIES_KEY,
            "count",
        )
        breaches = thresholds.join_to(batch_df).filter(
            F.col("price") > F.col("threshold")
        )
        insert_if_absent(
            self.results, get_first_prices(breaches), collect_distinct_dates(breaches)
        )


class BandRiskMonitor(LedgerMonitor):
    """Compute mean price, maximum price and high-price hour count per day and band, from each hour's latest price."""

    name = "band_risk"
    schema = schema_of(
        series_id=TEXT,
        price_date=DATE,
        band=TEXT,
        hour_count=LONG,
        avg_price=DOUBLE,
        max_price=DOUBLE,
        high_hours=LONG,
    )

    def __init__(
        self,
        lake: Lake,
        bands: Sequence[HourBand] = TARIFF_BANDS,
        threshold: float = CRITICAL_PRICE,
    ):
        super().__init__(lake)
        self.bands = bands
        self.threshold = threshold

    def condense(self, batch_df: DataFrame, epoch_id: int) -> DataFrame:
        return get_latest_prices(batch_df.drop("unit"))

    def derive(self, ledger_df: DataFrame) -> DataFrame:
        return (
            assign_bands(get_latest_prices(ledger_df), self.bands)
            .groupBy(*DAY_KEY, "band")
            .agg(
                F.count("*").alias("hour_count"),
                F.avg("price").alias("avg_price"),
                F.max("price").alias("max_price"),
                F.count_if(is_high(self.threshold)).alias("high_hours"),
            )
        )


class SlidingVolatilityMonitor(LedgerMonitor):
    """Compute volatility over 24-hour windows sliding every six hours, from each hour's first price."""

    name = "sliding_volatility"
    schema = schema_of(
        series_id=TEXT,
        window_start=TIMESTAMP_NTZ,
        hour_count=LONG,
        avg_price=DOUBLE,
        std_price=DOUBLE,
        volatility_pct=DOUBLE,
    )
    date_column = "window_start"
    days_ahead = 1

    def condense(self, batch_df: DataFrame, epoch_id: int) -> DataFrame:
        return get_first_prices(batch_df.drop("unit"))

    def derive(self, ledger_df: DataFrame) -> DataFrame:
        mean = F.col("avg_price")
        return (
            get_first_prices(ledger_df)
            .withColumn("local_time", local_time())
            .select(
                "series_id",
                "price",
                F.window("local_time", "24 hours", "6 hours")["start"].alias(
                    "window_start"
                ),
            )
            .groupBy("series_id", "window_start")
            .agg(
                F.count("*").alias("hour_count"),
                F.avg("price").alias("avg_price"),
                F.stddev_samp("price").alias("std_price"),
            )
            .withColumn(
                "volatility_pct",
                F.when(F.abs(mean) > TOLERANCE, percent("std_price", mean)),
            )
        )


class HighPriceSessionMonitor(Monitor):
    """Sessionize high-price hours that are at most ``max_gap_hours`` apart.

    Each micro-batch recomputes only the sessions near its time range, and overwrites only the dates on which a changed
    session ends. A state table holds a daily bitmask of high-price hours to deduplicate redelivered hours.

    Extending a session can move it to another date, and a failure could leave only one of the two dates updated. Each
    micro-batch therefore records its changes in a write-ahead log, which a retry replays instead of recomputing them.
    """

    name = "high_price_sessions"
    schema = schema_of(
        series_id=TEXT,
        start_time=TIMESTAMP_NTZ,
        end_time=TIMESTAMP_NTZ,
        high_hours=LONG,
        peak_price=DOUBLE,
    )
    date_column = "end_time"

    def __init__(
        self, lake: Lake, threshold: float = CRITICAL_PRICE, max_gap_hours: int = 3
    ):
        super().__init__(lake)
        self.threshold = threshold
        self.max_gap_hours = max_gap_hours
        self.counted = self._table(
            "counted",
            schema_of(series_id=TEXT, price_date=DATE, hours=INT),
            "price_date",
        )

    def absorb(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.results.prepare()
        self.counted.prepare()
        peaks = get_hourly_peaks(batch_df, self.threshold)
        digest = F.bit_xor(F.xxhash64(*peaks.columns))
        peaks, metrics = materialize_with_metrics(
            peaks, dates=F.collect_set("price_date"), digest=digest
        )
        if not metrics["dates"]:
            return
        wal_path = f"monitors/{self.name}/changes"
        marker = f"_OF_BATCH_{epoch_id}_{metrics['digest']}"
        wal_dir = Folder(self.lake.spark, self.lake.path(wal_path))
        if not (wal_dir / marker).exists():
            self.lake.publish(wal_path, self._changes(peaks, metrics["dates"]))
            wal_dir.mark(marker)
        run_concurrently(
            self.lake.spark,
            lambda: self.counted.append(
                peaks.groupBy(*DAY_KEY).agg(F.bit_or(hour_bit()).alias("hours"))
            ),
            lambda: self._apply(self.lake.spark.read.parquet(wal_dir.path)),
        )

    def _changes(self, peaks: DataFrame, dates: list[date]) -> DataFrame:
        """Return the session changelog for ``peaks``: ``change`` is 1 for inserts and -1 for superseded sessions."""
        counted_hours = (
            self.counted.read_dates(dates)
            .groupBy(*DAY_KEY)
            .agg(F.bit_or("hours").alias("hours"))
        )
        new_intervals = peaks_to_intervals(
            peaks.join(counted_hours, DAY_KEY, "left"),
            F.zeroifnull("hours").bitwiseAND(hour_bit()) == 0,
        )

        gap = F.make_dt_interval(hours=F.lit(self.max_gap_hours))
        time_bounds = F.min(local_time() - gap).alias("since"), F.max(
            local_time() + gap
        ).alias("to")
        candidate_sessions = (
            self.results.read_since(
                min(dates) - timedelta(days=self.max_gap_hours // HOURS_PER_DAY + 1)
            )
            .join(peaks.groupBy("series_id").agg(*time_bounds), "series_id")
            .filter(
                (F.col("end_time") >= F.col("since"))
                & (F.col("start_time") <= F.col("to"))
            )
            .select(*self.schema.names)
        )
        merged_sessions = merge_intervals(
            new_intervals.unionByName(candidate_sessions), self.max_gap_hours
        )
        changes = merged_sessions.withColumn("change", F.lit(1)).unionByName(
            candidate_sessions.withColumn("change", F.lit(-1))
        )
        return (
            changes.groupBy(*self.schema.names)
            .agg(F.sum("change").alias("change"))
            .filter(F.col("change") != 0)
        )

    def _apply(self, changes: DataFrame) -> None:
        dates = collect_distinct_dates(changes, self.date_column)
        unchanged_sessions = self.results.read_dates(dates).join(
            changes, self.schema.names, "left_anti"
        )
        self.results.replace_dates(
            unchanged_sessions.unionByName(
                changes.filter(F.col("change") > 0).drop("change")
            ),
            dates,
        )
