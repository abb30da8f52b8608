"""Tables partitioned by date, so that a load reads and rewrites only the affected partitions."""

from __future__ import annotations

import math
from calendar import monthrange
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from wattlake.errors import ConfigurationError
from wattlake.scaling.pruning import build_date_filter
from wattlake.scaling.skew import repartition_by_range, estimate_num_partitions
from wattlake.schemas import DATE
from wattlake.sources.filesystem import Folder, TemporaryFolder
from wattlake.sources.formats import PARQUET, FileFormat

APPENDED_FILE_PREFIX = "appended-"

_INCOMING_PREFIX = "_incoming"
_READY_MARKER = "_READY"
# Spark's staging directory for a dynamic overwrite, and the marker it writes there once all files are staged.
_STAGING_PREFIX = ".spark-staging"
_STAGED_MARKER = "_SUCCESS"
_COMMIT_MARKER = "_SETTLED"


@dataclass(frozen=True)
class AppendResult:
    """The row count, dates and file paths written by an append."""

    rows: int = 0
    dates: list[date] = field(default_factory=list)
    files: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table with one partition per day of ``date_column``. Concurrent writers are not supported.

    Append-only tables can set ``grain`` to "month" instead. Each file is sorted by ``key``, which
    clusters the rows of a series so that reports can partially aggregate them before a shuffle. A missing
    directory is read as an empty table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: list[str]
    date_column: str = "price_date"
    grain: Literal["day", "month"] = "day"
    file_format: FileFormat = PARQUET

    @property
    def partition_column(self) -> str:
        """The partition column name: ``date_column`` where possible, so that filters on it prune partitions."""
        is_date_type = self.schema[self.date_column].dataType == DATE
        return self.date_column if is_date_type and self.grain == "day" else self.grain

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read all rows stored at the time of the call."""
        return self.read_partitioned().select(*self.schema.names)

    def read_partitioned(self) -> DataFrame:
        """Read all rows including ``partition_column``, which callers can filter on to prune partitions."""
        return self.file_format.read(
            self.spark, self._stored_schema, *([self.path] if self.exists() else [])
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for ``dates`` without listing or scanning files in other partitions."""
        return self._read_partitions(self._stored_partitions_of(dates)).filter(
            build_date_filter(self.date_column, dates)
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows on or after ``start_date`` without listing or scanning files in earlier partitions."""
        partitions = [
            partition
            for partition in self.partitions()
            if partition >= self._partition_of(start_date)
        ]
        return self._read_partitions(partitions).filter(self._date >= F.lit(start_date))

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read specific files or directories within the table."""
        df = self.file_format.read(
            self.spark, self._stored_schema, *paths, root=self.path if paths else None
        )
        return df.select(*self.schema.names)

    def partitions(self) -> list[date]:
        """Return the start date of each existing partition, in ascending order."""
        partition_specs = [
            name.split("=") for name in self._folder.names() if "=" in name
        ]
        if any(column != self.partition_column for column, _ in partition_specs):
            raise ConfigurationError(
                f"{self.path} is not partitioned by {self.partition_column}"
            )
        return [date.fromisoformat(value) for _, value in partition_specs]

    def file_sizes(self, partition: date) -> dict[str, int]:
        """Return the size in bytes of each data file in an existing partition, keyed by file name."""
        sizes = (self._folder / self._partition_name(partition)).sizes()
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def prepare(self) -> None:
        """Create the table if it is missing, and recover any write interrupted while committing its files.

        Every job calls this before reading a table that it will modify.
        """
        self._folder.create()
        for marker in self._folder.matching(f"{_INCOMING_PREFIX}-*/{_READY_MARKER}"):
            self._adopt_files(marker.parent)
            marker.move_to(marker.parent / _COMMIT_MARKER)
        for marker in self._folder.matching(f"{_STAGING_PREFIX}-*/{_STAGED_MARKER}"):
            for staged_partition in marker.parent.matching("*=*"):
                if not (self._folder / staged_partition.name).exists():
                    staged_partition.move_to(self._folder / staged_partition.name)
            marker.move_to(marker.parent / _COMMIT_MARKER)

    def register(self, table_name: str) -> None:
        """Register the table and its current partitions in the Spark catalog as an external table."""
        self._folder.create()
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._stored_schema.toDDL()}) "
            f"USING {self.file_format.name} PARTITIONED BY ({self.partition_column}) LOCATION '{location}'"
        )
        self.spark.catalog.recoverPartitions(table_name)

    def create(self, rows: DataFrame, replace: bool = False) -> None:
        """Create the table from a source scan. Raises if the table exists, unless ``replace`` is set."""
        num_tasks = estimate_num_partitions(self.spark, rows.count())
        is_partitioned_by_date = self.partition_column == self.date_column
        repartitioned_df = (
            self._in_day_slices(rows, num_tasks)
            if is_partitioned_by_date
            else self._in_ranges(rows, num_tasks)
        )
        self._write(
            repartitioned_df, self.path, "overwrite" if replace else "errorifexists"
        )

    def append(
        self, rows: DataFrame, num_tasks: int | None = None, in_ranges: bool = False
    ) -> AppendResult:
        """Append ``rows`` as an all-or-nothing write, using ``num_tasks`` tasks if specified.

        Files are staged next to the partitions, marked as ready and then moved into place. Once the marker exists,
        ``prepare`` completes an interrupted move, so a rerun never sees a partially loaded hour and skips the rest.
        Set ``in_ranges`` to skip the shuffle when the rows are already range-partitioned by date.
        """
        observation = Observation()
        incoming_dir = TemporaryFolder(self.spark, self.path, _INCOMING_PREFIX)
        metrics = F.count("*").alias("rows"), F.collect_set(self._date).alias("dates")
        output_df = (
            rows.select(*self.schema.names)
            if in_ranges
            else self._in_ranges(rows, num_tasks)
        )
        self._write(
            output_df.observe(observation, *metrics), incoming_dir.path, "append"
        )
        incoming_dir.outlive_application()
        incoming_dir.mark(_READY_MARKER)
        files = self._adopt_files(incoming_dir)
        incoming_dir.discard()
        return AppendResult(**observation.get, files=files)

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Collection[date],
        num_tasks: int | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Overwrite all data for ``dates`` with ``rows`` in one write. ``rows`` may be derived from this table.

        Spark swaps partitions one at a time. After a crash and ``prepare``, each is entirely old or entirely new, so
        the job must be safe to rerun. Set ``in_ranges`` to skip the shuffle when the rows are already
        range-partitioned by date. Otherwise they are repartitioned, across ``num_tasks`` tasks if specified.
        """
        if not dates:
            return
        output_df = (
            rows.select(*self.schema.names)
            if in_ranges
            else self._in_ranges(rows, num_tasks)
        )
        existing_partitions = self._stored_partitions_of(dates)
        observation = Observation()
        if self.grain == "month" and (
            partial_months := existing_partitions - self._whole_months_of(dates)
        ):
            output_df = output_df.union(
                self._read_partitions(partial_months).filter(
                    ~build_date_filter(self.date_column, dates)
                )
            )
        observed_df = output_df.observe(
            observation, F.collect_set(self._partition).alias("partitions")
        )
        self._write(observed_df, self.path, "overwrite", overwrite_mode="dynamic")
        # A dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for stale_partition in existing_partitions.difference(
            observation.get["partitions"]
        ):
            empty_df = self.read_files([]).drop(self.partition_column)
            self.file_format.replace(
                empty_df, f"{self.path}/{self._partition_name(stale_partition)}"
            )

    def _write(
        self, rows: DataFrame, path: str, mode: str, overwrite_mode: str = "static"
    ) -> None:
        partition_column = self.partition_column
        # Deduplicate the sort columns so that Spark can skip the sort when the rows are already in this order.
        sort_columns = dict.fromkeys([partition_column, *self.key])
        sorted_df = rows.withColumn(
            partition_column, self._partition
        ).sortWithinPartitions(*sort_columns)
        writer = self.file_format.writer(sorted_df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode(mode).partitionBy(partition_column).save(path)

    def _adopt_files(self, incoming_dir: Folder) -> list[str]:
        committed_paths = []
        for file in incoming_dir.matching("*=*/part-*"):
            target = (
                self._folder / f"{file.parent.name}/{APPENDED_FILE_PREFIX}{file.name}"
            )
            target.parent.create()
            file.move_to(target)
            committed_paths.append(target.path)
        return committed_paths

    def _in_ranges(self, rows: DataFrame, num_tasks: int | None) -> DataFrame:
        """Repartition by range, salting with the input partition ID and integer columns to split skewed keys."""
        integer_columns = [
            column.name
            for column in rows.schema
            if isinstance(column.dataType, IntegralType)
        ]
        salted_df = rows.select(
            *self.schema.names,
            F.hash(F.spark_partition_id(), *integer_columns).alias("spread"),
        )
        return repartition_by_range(
            salted_df, num_tasks, self._partition, *self.key, "spread"
        ).drop("spread")

    def _in_day_slices(self, rows: DataFrame, num_tasks: int | None) -> DataFrame:
        """Hash-partition by day, since with ranges one task would write hundreds of files for sparse old days.

        Large days are salted into buckets of at most half a task's share of rows. Only one count per date is
        collected to the driver.
        """
        df = rows.select(*self.schema.names)
        counts_by_date = (
            dict(
                df.filter(self._date.isNotNull())
                .groupBy(self.date_column)
                .count()
                .collect()
            )
            if num_tasks
            else {}
        )
        if not counts_by_date:
            return df.hint("rebalance", self.date_column)
        start_date = min(counts_by_date)
        rows_per_bucket = sum(counts_by_date.values()) / num_tasks / 2
        date_range = (
            start_date + timedelta(days=offset)
            for offset in range((max(counts_by_date) - start_date).days + 1)
        )
        bucket_counts_sql = ", ".join(
            str(math.ceil(counts_by_date.get(day, 1) / rows_per_bucket))
            for day in date_range
        )
        num_buckets = F.get(
            F.expr(f"array({bucket_counts_sql})"),
            F.datediff(self._date, F.lit(start_date)),
        )
        leading_key = next(
            (name for name in self.key if name != self.date_column), self.date_column
        )
        return df.repartition(
            num_tasks, self.date_column, F.pmod(F.xxhash64(leading_key), num_buckets)
        )

    def _read_partitions(self, partitions: Collection[date]) -> DataFrame:
        return self.read_files(
            [
                f"{self.path}/{self._partition_name(partition)}"
                for partition in sorted(partitions)
            ]
        )

    def _stored_partitions_of(self, dates: Collection[date]) -> set[date]:
        return set(map(self._partition_of, dates)).intersection(self.partitions())

    def _whole_months_of(self, dates: Collection[date]) -> set[date]:
        days_per_month = Counter(map(self._partition_of, set(dates)))
        return {
            month
            for month, count in days_per_month.items()
            if count == monthrange(month.year, month.month)[1]
        }

    def _partition_of(self, day: date) -> date:
        return day.replace(day=1) if self.grain == "month" else day

    def _partition_name(self, partition: date) -> str:
        return f"{self.partition_column}={partition.isoformat()}"

    @property
    def _stored_schema(self) -> StructType:
        if self.partition_column == self.date_column:
            return self.schema
        return StructType([*self.schema, StructField(self.partition_column, DATE)])

    @property
    def _date(self) -> Column:
        return F.col(self.date_column).cast("date")

    @property
    def _partition(self) -> Column:
        return F.trunc(self._date, "month") if self.grain == "month" else self._date

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)
