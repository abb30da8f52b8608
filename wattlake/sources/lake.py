"""The data lake that all loads write to, with a fixed path for each table and auxiliary output."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattlake import schemas
from wattlake.errors import RejectedInputError
from wattlake.sources.archive import ResponseArchive
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.formats import PARQUET


def raise_if_rejected(rejected_df: DataFrame, input_name: str) -> None:
    """Raise ``RejectedInputError`` with a sample row if ``rejected_df`` is not empty."""
    if sample_row := rejected_df.drop("body", "csv_text").first():
        raise RejectedInputError(
            f"Rejected input among {input_name}, for example {sample_row.asDict()}"
        )


class Lake:
    """A data lake rooted at a directory on shared storage.

    ``history`` holds every reading and is append-only. ``hourly_prices`` holds the latest validated
    price per hour, and ``daily_stats`` holds its daily aggregates.

    The history is partitioned by month. All other tables are partitioned by day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = DatePartitionedTable(
            spark,
            self.path("history"),
            schemas.PRICE_HISTORY,
            schemas.HOUR_KEY,
            grain="month",
        )
        self.hourly_prices = self.table(
            "hourly_prices", schemas.HOURLY_PRICES, schemas.HOUR_KEY
        )
        self.daily_stats = self.table(
            "daily_stats", schemas.DAILY_STATS, schemas.DAY_KEY
        )
        self.archive = ResponseArchive(spark, self.path("archive"))

    def path(self, name: str) -> str:
        """Return the path of a directory under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        key_columns: list[str],
        date_column: str = "price_date",
    ) -> DatePartitionedTable:
        """Return a day-partitioned table under the lake root."""
        return DatePartitionedTable(
            self.spark, self.path(name), schema, key_columns, date_column
        )

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Create or overwrite the named Parquet table and return the data read back from it."""
        return PARQUET.replace(df, self.path(name), *partition_by)

    def stage(self, df: DataFrame) -> DataFrame:
        """Overwrite the staging table with ``df`` and return the staged data."""
        return self.publish("staging", df)

    def quarantine(
        self, name: str, rejected_df: DataFrame, strict: bool = False
    ) -> None:
        """Write rejected rows to ``quarantine/<name>``. In ``strict`` mode, raise instead if there are any."""
        if strict:
            raise_if_rejected(rejected_df, name)
        self.publish(f"quarantine/{name}", rejected_df)

    def sql(self, query: str, /, **parameters: Any) -> DataFrame:
        """Run Spark SQL over ``{history}``, ``{hourly_prices}`` and ``{daily_stats}``, binding ``:parameters``.

        Parameters are always bound as values, and an unbound parameter raises. Filter on ``month`` for the history
        and on ``price_date`` for the other tables to prune partitions.
        """
        referenced_tables = {
            name: table.read_partitioned()
            for name, table in self._main_tables().items()
            if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args=parameters, **referenced_tables)

    def create_tables(self, namespace: str) -> None:
        """Create the three main tables if they are missing, and register them in the Spark catalog for SQL clients.

        These are external tables. Call this again after a load so that the catalog picks up the new files.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:namespace)",
            args={"namespace": namespace},
        )
        for name, table in self._main_tables().items():
            table.register(f"{namespace}.{name}")

    def _main_tables(self) -> dict[str, DatePartitionedTable]:
        return {
            "history": self.history,
            "hourly_prices": self.hourly_prices,
            "daily_stats": self.daily_stats,
        }
