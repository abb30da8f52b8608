"""Tests that named queries match the results of their reference SQL in DuckDB."""

from functools import partial

import pytest

from tests.building import LOW_LIMITS_CONF
from tests.comparing import check_against_sql
from wattlake.scaling.skew import MAX_GROUP_ROWS

SIZE_CHECKED_QUERIES = [
    "coupled_series_groups",
    "geography_correlation",
    "geography_spread",
    "history_save_batches",
    "monthly_report",
    "period_price_curve",
    "period_report",
    "price_duration_curve",
    "price_histogram",
    "price_percentiles",
    "price_revision_log",
    "price_spikes",
    "raw_response_archive",
    "repeated_hour_audit",
    "report_publish",
    "staging_violations",
    "volatility_ranking",
]


@pytest.mark.parametrize("name", SIZE_CHECKED_QUERIES)
class TestLargeGroupCodePaths:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, odd_dir, run_for_all_names, settings):
        with settings(LOW_LIMITS_CONF):
            return run_for_all_names(partial(check_against_sql, spark, odd_dir))

    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize(
    "name",
    ["monthly_report", "price_duration_curve", "price_percentiles", "price_spikes"],
)
class TestSkewedGroupAcrossPartitions:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, odd_dir, run_for_all_names, settings):
        multi_partition_conf = {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 16,
        }
        with settings({MAX_GROUP_ROWS: 300, **multi_partition_conf}):
            return run_for_all_names(partial(check_against_sql, spark, odd_dir))

    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()
