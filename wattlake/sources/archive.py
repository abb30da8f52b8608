"""Archive of raw responses, stored unmodified so that any load can be audited and replayed.

Bodies are stored as rows of a Parquet table, since one file per response would create billions of small
files. Each archive name ends with a date that identifies its partition.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.merge import keep_top_ranked_per_key
from wattlake.operators.requests import day_request_name, range_request_name
from wattlake.operators.responses import is_http_ok
from wattlake.scaling.pruning import collect_distinct_dates, build_date_filter
from wattlake.scaling.scratch import scratch_scope
from wattlake.schemas import DATE, LONG, TEXT, TIMESTAMP_NTZ, schema_of
from wattlake.sources.dated_table import DatePartitionedTable

ARCHIVE_SCHEMA = schema_of(
    archive_name=TEXT,
    request_date=DATE,
    request_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    body=TEXT,
)
_KEY_COLUMNS = ["archive_name"]


def build_range_entries(responses_df: DataFrame) -> DataFrame:
    """Build archive entries from successful range responses with a non-null body."""
    return _build_entries(responses_df, range_request_name(), "end_date")


def build_day_entries(responses_df: DataFrame) -> DataFrame:
    """Build archive entries from successful day responses with a non-null body."""
    return _build_entries(responses_df, day_request_name(), "run_date")


class ResponseArchive:
    """Stores one response body per archive name, whether or not the body is valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(
            spark, path, ARCHIVE_SCHEMA, _KEY_COLUMNS, "request_date"
        )

    @scratch_scope()
    def put(self, entries_df: DataFrame) -> None:
        """Upsert the latest entry for each archive name."""
        self.put_distinct(
            keep_top_ranked_per_key(
                entries_df, _KEY_COLUMNS, F.max, "fetched_at", "request_id"
            )
        )

    def put_distinct(
        self, entries_df: DataFrame, dates: Collection[date] | None = None
    ) -> None:
        """Upsert entries that are already deduplicated by archive name.

        New names are appended. Only partitions where an incoming name already exists are rewritten.
        Pass ``dates`` to avoid an extra scan of the bodies; it must include the date of every entry.
        """
        self._table.prepare()
        dates = set(
            collect_distinct_dates(entries_df, "request_date")
            if dates is None
            else dates
        )
        conflict_dates = self._dates_with_stored_names(entries_df, dates)
        is_conflict_date = build_date_filter("request_date", conflict_dates)
        if conflict_dates:
            unchanged_df = self._table.read_dates(conflict_dates).join(
                entries_df, _KEY_COLUMNS, "left_anti"
            )
            self._table.replace_dates(
                entries_df.filter(is_conflict_date).unionByName(unchanged_df),
                conflict_dates,
            )
        if dates - conflict_dates:
            self._table.append(entries_df.filter(~is_conflict_date))

    def find(self, archive_name: str) -> DataFrame:
        """Return the entry for ``archive_name``, or an empty DataFrame if there is none."""
        request_date = date.fromisoformat(archive_name[-len("YYYY-MM-DD") :])
        return self._table.read_dates([request_date]).filter(
            F.col("archive_name") == archive_name
        )

    def listing(self) -> DataFrame:
        """Return each archive name with its request ID, body size in bytes and body SHA-256."""
        return self._table.read().select(
            "archive_name",
            "request_id",
            F.octet_length("body").cast("long").alias("body_bytes"),
            F.sha2("body", 256).alias("body_sha256"),
        )

    def _dates_with_stored_names(
        self, entries_df: DataFrame, dates: set[date]
    ) -> set[date]:
        if dates.isdisjoint(self._table.partitions()):
            return set()
        return set(
            collect_distinct_dates(
                self._table.read_dates(dates).join(
                    entries_df, _KEY_COLUMNS, "left_semi"
                ),
                "request_date",
            )
        )


def _build_entries(
    responses_df: DataFrame, archive_name: Column, date_column: str
) -> DataFrame:
    successful_df = responses_df.filter(is_http_ok() & F.col("body").isNotNull())
    return successful_df.withColumns(
        {"archive_name": archive_name, "request_date": F.col(date_column)}
    ).select(*ARCHIVE_SCHEMA.names)
