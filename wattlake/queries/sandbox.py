"""Scratch lake helpers and default dates for the named queries."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from wattlake.scaling.parallel import run_concurrently
from wattlake.scaling.scratch import create_scratch_folder
from wattlake.sources.datasets import read_table
from wattlake.sources.lake import Lake

AS_OF = date(2024, 10, 28)
RUN_DATE = date(2024, 10, 27)
RUN_TIME = datetime(2024, 10, 28, 3)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared checkpoint directory."""
    return Lake(spark, create_scratch_folder(spark, "lake"))


def create_seeded_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake seeded with copies of the given tables from ``data_dir``."""
    lake = create_scratch_lake(spark)
    target_tables = {
        "price_history": lake.history,
        "hourly_prices": lake.hourly_prices,
        "stored_daily_stats": lake.daily_stats,
    }
    run_concurrently(
        spark,
        *(
            partial(target_tables[name].create, read_table(spark, data_dir, name))
            for name in table_names
        ),
    )
    return lake
