"""Helpers for building small test tables. All prices, response bodies and series in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake import schemas
from wattlake.market import PRICE_UNIT
from wattlake.scaling.skew import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from wattlake.sources.datasets import INPUT_TABLES

DAY = date(2024, 10, 27)
NOON = datetime(2024, 10, 28, 12)

# Low thresholds let small tables exercise the code paths for skewed groups and lookups too large to broadcast.
LOW_LIMITS_CONF = {
    MAX_BROADCAST_ROWS: 5,
    MAX_GROUP_ROWS: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def history(spark: SparkSession, rows) -> DataFrame:
    """Create a price history DataFrame from (series, date, hour, price) rows."""
    return create_df(spark, schemas.PRICE_HISTORY, [(*row, PRICE_UNIT) for row in rows])


def write_tables(folder: Path, **tables) -> str:
    """Write input tables to a data directory as Parquet files with small row groups."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(INPUT_TABLES[name], rows),
            folder / f"{name}.parquet",
            row_group_size=2000,
        )
    return str(folder)


def make_element(day: date, hour: int, value, **extra_fields) -> dict:
    return {
        "value": value,
        "datetime": f"{day}T{hour:02d}:00:00.000+02:00",
        **extra_fields,
    }


def body(*elements) -> str:
    return json.dumps(
        {"indicator": {"name": "Índice", "values": list(elements)}}, ensure_ascii=False
    )


def date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
