"""Test operators that have no reference SQL query against brute-force implementations."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.building import DAY, date_range, create_df, history, collect_sorted_rows
from tests.comparing import run_sql
from wattlake.functions import kernels
from wattlake.operators import geographies, outliers, purchasing, trends
from wattlake.queries import outlook, patterns, risk
from wattlake.scaling.components import connected_components
from wattlake.sources.datasets import read_history, read_table


def query_lists_by_key(sql, data_dir):
    """Run a SQL query and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def query_daily_means(data_dir):
    return query_lists_by_key(
        """SELECT series_id, list(mean ORDER BY price_date)
           FROM (SELECT series_id, price_date, avg(price) AS mean FROM price_history GROUP BY ALL)
           WHERE mean IS NOT NULL GROUP BY series_id""",
        data_dir,
    )


def compute_sigma_clipped_stats(prices):
    inliers, passes = prices, 0
    for _ in range(10):
        mean, threshold = statistics.fmean(inliers), (
            3 * statistics.stdev(inliers) + 1e-9 if len(inliers) > 1 else math.inf
        )
        next_inliers = [price for price in inliers if abs(price - mean) <= threshold]
        passes += len(next_inliers) < len(inliers)
        inliers = next_inliers
    stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    return (
        passes,
        len(inliers),
        len(prices) - len(inliers),
        statistics.fmean(inliers),
        stddev,
    )


def compute_min_cost(prices, capacity=4):
    costs = {0: 0}
    for price in prices:
        candidate_costs = defaultdict(list)
        for (level, cost), bought in itertools.product(costs.items(), range(3)):
            candidate_costs[level + bought - 1].append(cost + bought * price)
        costs = {
            level: min(candidates)
            for level, candidates in candidate_costs.items()
            if 0 <= level <= capacity
        }
    return costs[0]


def enumerate_segmentations(size, min_length, start=0):
    yield [start]
    for split in range(start + min_length, size - min_length + 1):
        yield from (
            [start, *rest] for rest in enumerate_segmentations(size, min_length, split)
        )


def find_best_segmentation(values, min_length):
    """Return the start indices of the lowest-cost segmentation, using fractions so that ties are exact."""
    exact_values = list(map(Fraction, values))
    penalty = Fraction(2 * statistics.pvariance(values) * math.log(len(values)))

    def sort_key(starts):
        segments = [
            exact_values[start:end]
            for start, end in zip(starts, [*starts[1:], len(exact_values)])
        ]
        return (
            sum(
                statistics.pvariance(segment) * len(segment) + penalty
                for segment in segments
            ),
            len(starts),
            starts,
        )

    return min(enumerate_segmentations(len(values), min_length), key=sort_key)


def check_baselines(spark, data_dir):
    prices = query_lists_by_key(
        "SELECT series_id, list(price) FROM price_history WHERE price NOT NULL GROUP BY 1",
        data_dir,
    )
    actual = {
        row[:1]: row[1:]
        for row in collect_sorted_rows(risk.clipped_price_baseline(spark, data_dir))
    }
    assert actual == {
        key: approx(compute_sigma_clipped_stats(values), abs=1e-9)
        for key, values in prices.items()
    }


def test_clipped_baseline(spark, data_dir):
    check_baselines(spark, data_dir)


def test_clipped_baseline_with_oversized_series(spark, odd_dir, tight_limits):
    check_baselines(spark, odd_dir)


@pytest.mark.parametrize("limits", [{}, {"spark.wattlake.maxGroupRows": 1}])
def test_clipping_stops_at_max_passes(spark, settings, limits):
    prices = [0.0, 1.0] * 20 + [100.0**power for power in range(1, 6)]
    with settings(limits):
        baseline_df = outliers.compute_sigma_clipped_baseline(
            history(spark, [("s", DAY, 0, price) for price in prices]), max_passes=3
        )
        assert collect_sorted_rows(baseline_df, "rounds", "removed_count") == [(3, 3)]


def test_smoothed_trend(spark, data_dir):
    expected = []
    for (series_id,), means in sorted(query_daily_means(data_dir).items()):
        level, slope = means[0], 0
        for mean in means:
            level, prev_level = 0.3 * mean + 0.7 * (level + slope), level
            slope = 0.1 * (level - prev_level) + 0.9 * slope
            expected.append(approx((series_id, mean, level, level + slope), abs=1e-9))
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_rows(outlook.smoothed_daily_trend(spark, data_dir))
    ] == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 10, 20]), st.integers(1, 5)),
        min_size=1,
        max_size=5,
    )
)
def test_segmentation_is_optimal(runs):
    values = [float(level) for level, length in runs for _ in range(length)]
    assert kernels.segment(np.array(values), min_length=3, min_variance=1e-9)[
        "first"
    ] == find_best_segmentation(values, 3)


def test_regimes_detect_level_shift_across_missing_days(spark):
    days = date_range(date(2024, 1, 1), 40)[::2]
    rows = [("s", day, 0, 50.0 if i < 8 else 90.0) for i, day in enumerate(days)]
    rows += [("s", DAY, 0, None), ("short", DAY, 0, 1.0), ("unpriced", DAY, 0, None)]
    assert collect_sorted_rows(trends.detect_price_regimes(history(spark, rows))) == [
        ("s", 1, days[0], days[7], 8, 50),
        ("s", 2, days[8], days[19], 12, 90),
        ("short", 1, DAY, DAY, 1, 1),
    ]


def test_regimes_cover_every_priced_day(spark, data_dir):
    remaining = query_daily_means(data_dir)
    for series_id, _, _, _, day_count, level in collect_sorted_rows(
        outlook.price_regime_changes(spark, data_dir)
    ):
        assert level == approx(statistics.fmean(remaining[series_id,][:day_count]))
        del remaining[series_id,][:day_count]
    assert not any(remaining.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(-5, 9), min_size=1, max_size=30), min_size=1, max_size=4
    ),
    st.integers(0, 5),
)
def test_storage_plan_is_feasible_and_optimal(prices_by_month, capacity):
    for prices, plan in zip(
        prices_by_month,
        kernels.plan_storage(pa.array(prices_by_month), capacity),
        strict=True,
    ):
        bought, stored = (field.to_pylist() for field in plan.values.flatten())
        assert (
            set(bought) <= {0, 1, 2}
            and stored == np.cumsum(np.subtract(bought, 1)).tolist()
        )
        assert set(stored) <= set(range(capacity + 1)) and stored[-1] == 0
        assert np.dot(bought, prices) == compute_min_cost(prices, capacity)


def test_storage_costs(spark, data_dir):
    prices_by_month = query_lists_by_key(
        """SELECT series_id, date_trunc('month', price_date)::DATE, list(price ORDER BY price_date, price_hour)
           FROM hourly_prices GROUP BY ALL""",
        data_dir,
    )
    expected = [
        (*key, len(prices), sum(prices), compute_min_cost(prices))
        for key, prices in sorted(prices_by_month.items())
    ]
    assert (
        collect_sorted_rows(patterns.storage_purchase_plan(spark, data_dir)) == expected
    )


def test_storage_levels_match_cumulative_net_purchases(spark, odd_dir):
    plan_df = purchasing.optimize_storage_plan(
        read_table(spark, odd_dir, "hourly_prices")
    )
    level = 0
    for *_, bought, stored in collect_sorted_rows(plan_df):
        level += bought - 1
        assert stored == level


@pytest.mark.parametrize("shape", ["ordered chain", "shuffled chain", "sparse"])
def test_connected_components(spark, shape):
    rng, nodes = random.Random(3), list(range(120))
    if shape != "ordered chain":
        rng.shuffle(nodes)
    edges = (
        [rng.sample(nodes, 2) for _ in range(80)]
        if shape == "sparse"
        else list(itertools.pairwise(nodes))
    )
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = create_df(
        spark, "node int, neighbour int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_correlation_is_independent_of_block_size(spark, odd_dir):
    tables = read_history(spark, odd_dir), read_table(spark, odd_dir, "price_series")
    single_block, multi_block = (
        collect_sorted_rows(geographies.geography_correlation(*tables, block_size=size))
        for size in (1000, 2)
    )
    assert len(single_block) > 5 and multi_block == [
        approx(row) for row in single_block
    ]
