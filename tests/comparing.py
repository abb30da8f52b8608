"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wattlake.queries.catalog import get_named_queries
from wattlake.queries.expected import load_expected_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def check_against_sql(spark: SparkSession, data_dir: str, name: str, **options) -> None:
    """Assert that a named query matches its reference SQL, which omits any free-text ``message`` column."""
    result_df = get_named_queries()[name](spark, data_dir, **options).drop("message")
    assert_same_rows(result_df.toArrow(), run_sql(load_expected_sql(name), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert not pc.any(pc.is_nan(left)).as_py(), f"{name} has NaN"
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=2e-9, equal_nan=True
            )
        else:
            matches = pc.coalesce(
                pc.equal(left, right), pc.and_(left.is_null(), right.is_null())
            ).to_numpy()
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows: "
            f"{actual.take(mismatch_indices[:2]).to_pylist()} != {expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
