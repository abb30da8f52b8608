"""Scalability regression tests for the physical plans of read-only queries."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from wattlake.operators.geographies import geography_correlation
from wattlake.queries.catalog import get_named_queries
from wattlake.queries.expected import load_expected_sql
from wattlake.scaling.skew import MAX_BROADCAST_BYTES, SkewAwareLookup
from wattlake.sources.datasets import read_history, read_table

SINGLE_SCAN_QUERIES = {
    "band_spread": 1,
    "band_stats": 1,
    "cheapest_purchase_window": 1,
    "daily_average": 1,
    "day_completeness": 2,
    "high_price_episodes": 2,
    "high_price_hours": 0,
    "history_gap_fill": 2,
    "hourly_profile": 2,
    "hourly_risk": 2,
    "naive_forecast_backtest": 2,
    "period_comparison": 2,
    "rolling_period_kpis": 2,
    "threshold_sweep": 2,
    "trend_fit": 2,
    "unusual_day_scores": 2,
    "weekday_profile": 2,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys, settings):
    def explain(name):
        with settings({"spark.sql.maxMetadataStringLength": 1000}):
            get_named_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "shuffles"), SINGLE_SCAN_QUERIES.items())
def test_query_scans_once_and_partially_aggregates_before_shuffle(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Python|NestedLoop|Cartesian", plan)
    assert shuffles == 0 or "partial_" in plan.rpartition("Exchange")[2]
    assert "unit" not in plan.rpartition("ReadSchema")[2]


@pytest.mark.parametrize(
    "name",
    ["period_report", "report_findings", "report_labels", "report_recommendations"],
)
def test_report_pushes_down_default_period_filter_and_partially_aggregates_before_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "price_history" in line
    )
    assert re.search(r"PushedFilters: \[.*(In|GreaterThanOrEqual)\(price_date", scan)
    assert "unit" not in scan.rpartition("ReadSchema")[2]
    assert (
        plan.count("Exchange hash") == 2
        and "partial_" in plan.rpartition("Exchange hash")[2]
    )
    assert not re.search("SinglePartition|Python|NestedLoop|Cartesian", plan)


def test_lookup_with_wide_rows_is_broadcast_only_within_byte_limit(
    spark, settings, capsys
):
    lookup_df = spark.range(10).select(
        "id", F.lit(1).alias("weight"), F.array_repeat(F.lit("text"), 100).alias("wide")
    )
    for max_bytes, is_broadcast in [(20_000, True), (2_000, False)]:
        with settings(
            {MAX_BROADCAST_BYTES: max_bytes, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            SkewAwareLookup(lookup_df, ["id"], "weight").join_to(
                spark.range(5)
            ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_correlations_are_independent_of_block_size(spark, odd_dir):
    correlations_df = geography_correlation(
        read_history(spark, odd_dir), read_table(spark, odd_dir, "price_series"), 2
    )
    assert_same_rows(
        correlations_df.toArrow(),
        run_sql(load_expected_sql("geography_correlation"), odd_dir),
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(price_date,2024-08-06)" in plan_of("period_comparison")
    assert "GreaterThan(price,150.0)" in plan_of("high_price_episodes")


def test_top_prices_apply_window_group_limit_before_shuffle(plan_of):
    assert len(re.findall("WindowGroupLimit.*Partial", plan_of("top_price_hours"))) == 2


def test_lookup_over_broadcast_limit_spreads_hot_key_across_partitions(
    spark, tight_limits, settings
):
    row_id = F.col("id")
    skewed_df = spark.range(9000, numPartitions=6).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 100).alias("key")
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        joined_df = SkewAwareLookup(
            skewed_df.groupBy("key").count(), ["key"], "count"
        ).join_to(skewed_df)
        tasks_pdf = (
            joined_df.select("key", F.spark_partition_id().alias("task"))
            .toArrow()
            .to_pandas()
        )
    assert (
        len(tasks_pdf) == 9000
        and tasks_pdf[tasks_pdf.key == -1].task.value_counts().max() == 500
    )
