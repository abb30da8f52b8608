"""Small test cases with hand-calculated expected results, independent of the reference SQL queries."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.building import DAY, NOON, collect_sorted_rows, write_tables
from wattlake.market import HourBand
from wattlake.queries.catalog import get_named_queries


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, prices=(), options=None, **tables):
        data_dir = write_tables(
            tmp_path, price_history=[(*row, "EUR/MWh") for row in prices], **tables
        )
        return collect_sorted_rows(
            get_named_queries()[name](spark, data_dir, **(options or {}))
        )

    return run_query


def make_series_rows(*series_ids):
    return [(series_id, *series_id.split(":"), None, None) for series_id in series_ids]


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_fetch_health(run):
    attempts = [
        ("a", 0, None),
        ("a", 50_000.9, 200),
        ("b", 0, 200),
        ("b", 1, 500),
        ("c", 0, 503),
    ]
    responses = [
        (i, indicator, DAY, seconds_after_noon(delay), status, "")
        for i, (indicator, delay, status) in enumerate(attempts)
    ]
    assert run("fetch_health", day_responses=responses, range_responses=[]) == [
        ("day", NOON.date(), 3, 5, 3, 1, 1, 50_000)
    ]


def test_refetch_plan(run):
    prices = [
        ("1:a", date(2024, 7, 1), 0, None),
        ("1:a", date(2024, 10, 26), 0, 1.0),
        ("unlisted", DAY, 0, 1.0),
    ]
    assert run("refetch_plan", prices, price_series=make_series_rows("1:a")) == [
        ("1:a", date(2024, 7, 2), date(2024, 9, 30), 91),
        ("1:a", date(2024, 10, 1), date(2024, 10, 25), 25),
        ("1:a", date(2024, 10, 27), date(2024, 10, 28), 2),
    ]


def test_history_gap_fill(run):
    prices = [
        ("s", DAY, hour, price)
        for hour, price in [(0, None), (1, 5.0), (1, 15.0), (2, None), (4, 40.0)]
    ]
    filled = [
        (time.hour, price, gap)
        for _, time, price, gap in run("history_gap_fill", prices)
    ]
    assert filled == [(1, 10, 0), (2, approx(20), 2), (3, approx(30), 2), (4, 40, 0)]


def test_price_spikes(run):
    # At hour 0 the median is 11 and the median absolute deviation (MAD) is 1. At hour 1 the MAD is 0.
    prices = [("s", DAY, 0, price) for price in (9.0, 10.0, 11.0, 12.0, 31.0)]
    prices += [("s", DAY, 1, price) for price in (5.0, 5.0, 500.0)]
    assert run("price_spikes", prices) == [("s", DAY, 0, 31, 11, approx(20 / 1.4826))]


def test_trend_fit(run):
    # Prices at two hours rise by 7 and 21 in a week: a mean slope of 2 per day, with R-squared = 1 - 49/245.
    week_before = DAY - timedelta(days=7)
    prices = [
        ("s", week_before, 0, 0.0),
        ("s", DAY, 0, 7.0),
        ("s", week_before, 1, 100.0),
        ("s", DAY, 1, 121.0),
    ]
    assert run("trend_fit", [*prices, ("t", DAY, 0, 1.0)]) == [
        ("s", 4, approx(2), approx(0.8)),
        ("t", 1, None, None),
    ]


def test_geography_spread(run):
    prices = [
        ("1:b", DAY, 0, 10.0),
        ("1:a", DAY, 0, 5.0),
        ("1:a", DAY, 0, 15.0),
        ("1:c", DAY, 0, 25.0),
    ]
    prices += [("1:a", DAY, 1, 1.0), ("1:b", DAY, 1, None), ("1:z", DAY, 0, 99.0)]
    spread = run(
        "geography_spread", prices, price_series=make_series_rows("1:a", "1:b", "1:c")
    )
    assert spread == [("1", DAY, 0, 3, "a", 10, "c", 25, 15)]


def test_price_revision_log(run):
    updates = [
        (1, 0, 10.0),
        (1, 1, 99.0),
        (2, 0, 10.0),
        (3, 0, None),
        (3, 1, 20.0),
        (4, 0, 10.0),
    ]
    batches = [
        (batch_id, seq, "s", DAY, 0, price, "EUR/MWh", seconds_after_noon(batch_id))
        for batch_id, seq, price in updates
    ]
    assert [row[3:] for row in run("price_revision_log", price_batches=batches)] == [
        (1, 10, 1, seconds_after_noon(1), seconds_after_noon(3)),
        (2, 20, 3, seconds_after_noon(3), seconds_after_noon(4)),
        (3, 10, 4, seconds_after_noon(4), None),
    ]


def test_high_price_episodes(run):
    prices = [("s", DAY - timedelta(days=1), 23, 151.0)]
    prices += [("s", DAY, 0, 170.0), ("s", DAY, 0, 160.0), ("s", DAY, 1, 150.0)]
    assert run("high_price_episodes", prices) == [
        ("s", datetime(2024, 10, 26, 23), datetime(2024, 10, 27), 2, 170)
    ]


def test_band_card_labels(run):
    prices = [
        ("s", DAY, 0, 200.0),
        ("s", DAY, 7, 0.01),
        ("s", DAY, 7, None),
        ("s", DAY - timedelta(days=31), 0, 9.0),
    ]
    bands = [HourBand("Night", 0, 7), HourBand("Noon", 12, 12)]
    assert run("band_card_labels", prices, {"bands": bands}) == [
        ("s", "Night", 1, "Night (0-7h)", "100.01 €/MWh", "33.3%"),
        ("s", "Noon", 2, "Noon (12-12h)", None, None),
    ]
    assert run("band_card_labels", prices, {"bands": []}) == []
