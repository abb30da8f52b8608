"""Sources that supply price responses to load jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wattlake.scaling.pruning import collect_distinct_dates, build_date_filter
from wattlake.scaling.skew import SkewAwareLookup
from wattlake.schemas import RANGE_REQUEST_KEY
from wattlake.sources.datasets import read_table


class PriceSource(Protocol):
    """A source that returns one row per request attempt. Failed attempts are returned as rows, never raised."""

    @property
    def series(self) -> DataFrame:
        """The series to load, with ``series_id``, ``indicator_code`` and ``geo_code``."""

    def fetch_ranges(self, requests_df: DataFrame) -> DataFrame:
        """Return attempts in the ``RANGE_RESPONSES`` schema for ``series`` rows with a start and end date."""

    def fetch_days(self, run_dates: Collection[date]) -> DataFrame:
        """Return attempts in the ``DAY_RESPONSES`` schema for every indicator on each run date."""


@dataclass(frozen=True)
class RecordedSource:
    """A price source that replays the attempts recorded in a data directory."""

    spark: SparkSession
    data_dir: str

    @property
    def series(self) -> DataFrame:
        """The series listed in ``price_series``."""
        return read_table(self.spark, self.data_dir, "price_series")

    def fetch_ranges(self, requests_df: DataFrame) -> DataFrame:
        """Return the recorded attempts whose series and date range exactly match a request."""
        recorded_df = read_table(self.spark, self.data_dir, "range_responses")
        attempts_df = recorded_df.filter(
            build_date_filter(
                "start_date", collect_distinct_dates(requests_df, "start_date")
            )
        )
        requested_keys_df = (
            attempts_df.groupBy(*RANGE_REQUEST_KEY)
            .count()
            .join(requests_df, RANGE_REQUEST_KEY, "left_semi")
        )
        return (
            SkewAwareLookup(requested_keys_df, RANGE_REQUEST_KEY, "count")
            .join_to(attempts_df)
            .select(*attempts_df.columns)
        )

    def fetch_days(self, run_dates: Collection[date]) -> DataFrame:
        """Return the recorded attempts for ``run_dates``."""
        return read_table(self.spark, self.data_dir, "day_responses").filter(
            build_date_filter("run_date", run_dates)
        )
