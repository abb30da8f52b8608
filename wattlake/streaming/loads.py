"""Streaming versions of the history and curated loads, reading responses from a landing directory.

Their only state is the target table. They use no watermark, because it would drop late responses for old
dates, which must still be applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake import schemas
from wattlake.operators import responses, staging
from wattlake.plans.curated_load import merge_prices
from wattlake.plans.writes import insert_earliest
from wattlake.scaling.parallel import run_concurrently, repartition_small_input
from wattlake.scaling.scratch import materialize
from wattlake.sources.lake import Lake
from wattlake.streaming.landing import LandingZone

_FETCH_ORDER = ("fetched_at", "request_id")


def stream_history(landing: LandingZone, lake: Lake) -> StreamingQuery:
    """Stream range responses into the history. All rows for an hour come from the first response containing it."""

    def process_batch(attempts_df: DataFrame, epoch_id: int) -> None:
        extracted_df = materialize(
            responses.extract_ranges(repartition_small_input(attempts_df, "request_id"))
        )
        run_concurrently(
            lake.spark,
            lambda: insert_earliest(
                lake.history, responses.get_readings(extracted_df), *_FETCH_ORDER
            ),
            lambda: lake.quarantine(
                f"streamed_range_responses/epoch={epoch_id}",
                responses.get_rejected_responses(extracted_df),
            ),
        )

    return landing.consume(
        schemas.RANGE_RESPONSES, lake.path("checkpoints/history"), process_batch
    )


def stream_curated(landing: LandingZone, lake: Lake) -> StreamingQuery:
    """Stream day responses into the curated tables, upserting the latest prices and updating their statistics.

    A new row's ``created_at`` is the fetch time of the first response that contained it.
    """

    def process_batch(attempts_df: DataFrame, epoch_id: int) -> None:
        extracted_df = materialize(
            responses.extract_days(
                repartition_small_input(attempts_df, "request_id")
            ).drop("utc_time")
        )
        checked_df = materialize(
            staging.check_constraints(
                responses.get_readings(extracted_df), scope=["request_id"]
            )
        )
        updates_df = staging.get_valid_rows(checked_df).withColumn(
            "created_at", F.col("fetched_at")
        )
        run_concurrently(
            lake.spark,
            lambda: merge_prices(
                lake,
                materialize(
                    staging.deduplicate_price_updates(updates_df, *_FETCH_ORDER)
                ),
            ),
            lambda: lake.quarantine(
                f"streamed_day_responses/epoch={epoch_id}",
                responses.get_rejected_responses(extracted_df),
            ),
            lambda: lake.quarantine(
                f"streamed_rows/epoch={epoch_id}", staging.get_invalid_rows(checked_df)
            ),
        )

    return landing.consume(
        schemas.DAY_RESPONSES, lake.path("checkpoints/curated"), process_batch
    )
