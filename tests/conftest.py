"""Shared pytest fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.building import LOW_LIMITS_CONF
from tests.odd_tables import write_edge_case_tables
from wattlake.session import build_session, changed_settings
from wattlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST transitions, which must not affect any result."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("wattlake-tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a data directory populated with edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def settings(spark):
    """Provide a context manager that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def tight_limits(settings):
    with settings(LOW_LIMITS_CONF):
        yield


@pytest.fixture(scope="class")
def run_for_all_names(request):
    """Run a check concurrently for each selected query ``name`` in a test class and return futures keyed by name.

    Queries on small tables spend most of their time in Spark planning and scheduling, so they parallelize well.
    """

    def run_concurrently(check):
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is request.cls
        ]
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(check, name) for name in names}

    return run_concurrently
