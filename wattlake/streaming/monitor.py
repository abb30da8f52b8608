"""Monitors that incrementally update a result table from the stream of price batches.

Monitors accept arbitrarily late data, so nothing could ever be evicted from Spark's state store. State is
kept in date-partitioned tables instead. Each micro-batch recomputes only the affected series and days,
so unchanged partitions add no processing cost.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattlake.scaling.scratch import materialize
from wattlake.schemas import PRICE_BATCHES
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.lake import Lake
from wattlake.streaming.landing import LandingZone


class Monitor(ABC):
    """Maintains a result table under ``monitors/<name>``, partitioned by ``date_column``."""

    name: ClassVar[str]
    schema: ClassVar[StructType]
    date_column: ClassVar[str] = "price_date"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.results = self._table("results", self.schema, self.date_column)

    def start(self, landing: LandingZone) -> StreamingQuery:
        """Start streaming price batches from a landing directory, resuming from this monitor's checkpoint."""
        return landing.consume(
            PRICE_BATCHES, self.lake.path(f"checkpoints/{self.name}"), self.absorb
        )

    def read(self) -> DataFrame:
        """Read the current results."""
        return self.results.read()

    @abstractmethod
    def absorb(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Update the results with one micro-batch. Implementations must be idempotent."""

    def _table(
        self, table_name: str, schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        return self.lake.table(
            f"monitors/{self.name}/{table_name}",
            schema,
            ["series_id", date_column],
            date_column,
        )


class LedgerMonitor(Monitor):
    """A monitor that derives results per series and day from ledger entries appended by each micro-batch.

    The ledger is append-only and ``derive`` is unaffected by duplicate entries, so reprocessing the
    micro-batch recovers from an interruption at any point.
    """

    ledger_date_column: ClassVar[str] = "price_date"
    # Lookahead: the number of days after its own date that a result depends on.
    days_ahead: ClassVar[int] = 0
    # Number of micro-batches between compactions of the ledger's small files.
    compact_every: int = 50

    @abstractmethod
    def condense(self, batch_df: DataFrame, epoch_id: int) -> DataFrame:
        """Reduce a micro-batch to ledger entries."""

    @abstractmethod
    def derive(self, entries_df: DataFrame) -> DataFrame:
        """Compute results from all ledger entries for a set of series and days."""

    def absorb(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.results.prepare()
        entries_df = materialize(self.condense(batch_df, epoch_id))
        ledger = self._table("ledger", entries_df.schema, self.ledger_date_column)
        ledger.prepare()
        append_result = ledger.append(entries_df)
        if (epoch_id + 1) % self.compact_every == 0:
            ledger.replace_dates(
                ledger.read_dates(append_result.dates), append_result.dates
            )

        series_days_df = entries_df.select(
            "series_id", F.col(ledger.date_column).alias("day")
        ).distinct()
        batch_keys = _SeriesDayKeys(series_days_df, set(append_result.dates))
        affected_keys = batch_keys.widened(before=self.days_ahead, after=0)
        input_keys = batch_keys.widened(before=self.days_ahead, after=self.days_ahead)

        derived_df = self.derive(
            input_keys.keep(ledger.read_dates(input_keys.dates), ledger.date_column)
        )
        updated_df = affected_keys.keep(
            derived_df.select(*self.schema.names), self.date_column
        )
        unchanged_df = affected_keys.leave_out(
            self.results.read_dates(affected_keys.dates), self.date_column
        )
        self.results.replace_dates(
            updated_df.unionByName(unchanged_df), affected_keys.dates
        )


@dataclass(frozen=True)
class _SeriesDayKeys:
    """Join key ``pairs`` of ``series_id`` and ``day``, with their distinct ``dates`` for partition pruning."""

    pairs: DataFrame
    dates: set[date]

    def widened(self, before: int, after: int) -> _SeriesDayKeys:
        offsets = range(-before, after + 1)
        shifted_day = F.explode(
            F.array(*(F.date_add("day", offset) for offset in offsets))
        )
        dates = {
            day + timedelta(days=offset) for day in self.dates for offset in offsets
        }
        return _SeriesDayKeys(self.pairs.withColumn("day", shifted_day), dates)

    def keep(self, df: DataFrame, date_column: str) -> DataFrame:
        return self._match(df, date_column, "left_semi")

    def leave_out(self, df: DataFrame, date_column: str) -> DataFrame:
        return self._match(df, date_column, "left_anti")

    def _match(self, df: DataFrame, date_column: str, join_type: str) -> DataFrame:
        return (
            df.withColumn("day", F.to_date(date_column))
            .join(self.pairs, self.pairs.columns, join_type)
            .drop("day")
        )
