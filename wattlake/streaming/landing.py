"""File streams over a landing directory, where producers write Parquet files in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattlake.scaling.scratch import create_scratch_folder, scratch_scope
from wattlake.sources.filesystem import Folder


@dataclass(frozen=True)
class LandingZone:
    """A landing directory with the trigger and rate limit used to read it.

    Without a trigger ``interval`` such as ``"5 minutes"``, a stream processes the available files and then stops.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def consume(
        self,
        schema: StructType,
        checkpoint_path: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch and its epoch ID to ``batch_handler``, resuming from ``checkpoint_path``.

        The last micro-batch may be reprocessed after a restart, so ``batch_handler`` must be idempotent.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, epoch_id: int) -> None:
            with scratch_scope():
                batch_handler(batch_df, epoch_id)

        Folder(self.spark, self.path).create()
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = reader.parquet(self.path).writeStream.option(
            "checkpointLocation", checkpoint_path
        )
        return (
            writer.foreachBatch(process_batch_with_cleanup).trigger(**trigger).start()
        )

    def replay(
        self, recorded_df: DataFrame, time_column: str, num_deliveries: int
    ) -> Iterator[None]:
        """Replay recorded rows in time order as up to ``num_deliveries`` similarly sized parts, yielding after each."""
        quantiles = [index / num_deliveries for index in range(1, num_deliveries + 1)]
        upper_bounds = (
            recorded_df.agg(
                F.percentile_approx(time_column, quantiles, 100).cast("array<string>")
            ).first()[0]
            or []
        )
        row_time = F.col(time_column)
        time_type = recorded_df.schema[time_column].dataType
        delivery_index = sum(
            (
                (row_time > F.lit(bound).cast(time_type)).cast("int")
                for bound in upper_bounds[:-1]
            ),
            F.lit(0),
        )

        staging_dir = Folder(self.spark, create_scratch_folder(self.spark, "replay"))
        recorded_df.withColumn("delivery", delivery_index).write.mode(
            "append"
        ).partitionBy("delivery").parquet(staging_dir.path)
        landing_dir = Folder(self.spark, self.path)
        landing_dir.create()
        for index in range(num_deliveries):
            delivery_dir = staging_dir / f"delivery={index}"
            if delivery_dir.exists():
                delivery_dir.move_to(
                    landing_dir / f"delivery-{len(landing_dir.names()):06d}"
                )
                yield
