"""Materialization of intermediate results in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattlake.errors import ConfigurationError
from wattlake.session import changed_settings
from wattlake.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are safe to clean up once a step is materialized, as they are never read again.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Options = ParamSpec("Options")
Operator = Callable[Concatenate[DataFrame, Options], DataFrame]

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, purpose: str = "step") -> str:
    """Create an empty shared folder that lasts until its ``scratch_scope`` (or, if unscoped, the application) exits."""
    folder = TemporaryFolder(spark, _shared_root(spark), prefix=f"wattlake-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate the DataFrame once, write it to a scratch table and return that table.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with the named aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def keeps_only_result(operator: Operator[Options]) -> Operator[Options]:
    """Decorate a multi-step operator to run eagerly, materialize its result and delete its intermediate files."""

    @wraps(operator)
    def wrapper(
        rows: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "result")
        with scratch_scope(), changed_settings(rows.sparkSession, _STEP_SETTINGS):
            return _write_and_reload(operator(rows, *args, **kwargs), folder)

    return wrapper


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattlake-"))
    return sc.getCheckpointDir()
