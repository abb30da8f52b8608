"""Tests that sketch estimates match exact results within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df, collect_sorted_rows
from wattlake.operators import sketches
from wattlake.operators.distribution import RISK_PERCENTILES
from wattlake.queries import risk
from wattlake.sources.datasets import read_history, read_table


@pytest.fixture(scope="module")
def big_history(spark):
    """Return a skewed history with some duplicate keys, large enough to force every sketch to compress."""
    row_id = F.col("id")
    return spark.range(300_000, numPartitions=7).select(
        F.when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 5000).cast("string"))
        .alias("series_id"),
        F.date_add(F.lit("2023-12-01").cast("date"), (row_id % 89).cast("int")).alias(
            "price_date"
        ),
        (row_id % 23).cast("int").alias("price_hour"),
        F.when(row_id % 50 > 0, F.exp(F.randn(1))).alias("price"),
    )


@pytest.fixture(params=["odd", "big"])
def prices(request, spark, odd_dir, big_history):
    return big_history if request.param == "big" else read_history(spark, odd_dir)


def assert_rank_within(values, estimate, quantile, error, slack=0):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + error) * len(values) + slack
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - slack


def check_rollup(estimates_df, prices_df, series):
    joined_df = (
        prices_df.dropna(subset=["price"])
        .join(series, "series_id", "left")
        .fillna({"geo_code": "unknown"})
    )
    pdf = (
        joined_df.select(
            "geo_code", F.year("price_date").cast("string").alias("year"), "price"
        )
        .toArrow()
        .to_pandas()
    )
    groups = dict(list(pdf.groupby(["geo_code", "year"]).price))
    groups |= {
        (geo_code, "all"): values for geo_code, values in pdf.groupby("geo_code").price
    }
    actual = {(row.geo_code, row.period_label): row for row in estimates_df.collect()}
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        assert row.price_count == len(groups[key]) and row.p10 <= row.p50 <= row.p90
        for percentile in (10, 50, 90):
            assert_rank_within(
                groups[key].to_numpy(),
                row[f"p{percentile}"],
                percentile / 100,
                error=0.02,
                slack=1,
            )


def test_percentile_estimates_per_series_are_within_rank_error(prices):
    pdf = prices.dropna(subset=["price"]).toArrow().to_pandas()
    groups = {
        series_id: values.to_numpy()
        for series_id, values in pdf.groupby("series_id").price
    }
    estimates = sketches.estimate_percentiles(prices).collect()
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        assert row.price_count == len(groups[row.series_id])
        assert_rank_within(
            groups[row.series_id], row.estimate, RISK_PERCENTILES[row.label], error=0.01
        )


def test_rollup_from_stored_sketches(spark, data_dir):
    estimates_df = risk.approx_percentile_rollup(spark, data_dir)
    check_rollup(
        estimates_df,
        read_history(spark, data_dir),
        read_table(spark, data_dir, "price_series"),
    )


def test_sketches_stay_small_and_accurate_for_large_groups(spark, big_history, lake):
    series_df = create_df(spark, "series_id string, geo_code string", [("hot", "8741")])
    sketches_df = lake.publish(
        "sketches", sketches.build_monthly_price_sketches(big_history, series_df)
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 25_000
    check_rollup(sketches.roll_up_percentiles(sketches_df), big_history, series_df)


def test_coverage_estimates_are_within_error_bounds(prices):
    pdf = prices.drop("price", "unit").toArrow().to_pandas()
    groups = dict(list(pdf.groupby(pdf.price_date.astype(str).str[:7]))) | {"all": pdf}
    actual = {
        row.period_label: row for row in sketches.estimate_coverage(prices).collect()
    }
    assert actual.keys() == groups.keys()
    for label, group_pdf in groups.items():
        exact_counts = np.array(
            [group_pdf.series_id.nunique(), len(group_pdf.drop_duplicates())]
        )
        errors = np.abs(
            exact_counts - [actual[label].series_estimate, actual[label].hours_estimate]
        )
        assert (
            actual[label].stored_rows == len(group_pdf)
            and (errors <= np.maximum(0.05 * exact_counts, 2)).all()
        )


def test_coverage_estimates_ignore_duplicates_and_row_order(big_history):
    duplicated_df = big_history.union(big_history).repartition(3, "price")
    columns = "period_label", "series_estimate", "hours_estimate"
    estimates = [
        collect_sorted_rows(sketches.estimate_coverage(df), *columns)
        for df in (big_history.coalesce(1), duplicated_df)
    ]
    assert estimates[0] == estimates[1]
