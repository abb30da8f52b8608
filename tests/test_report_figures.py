"""Tests for report metrics, using datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.building import DAY, date_range, history, collect_sorted_rows
from wattlake.market import HourBand, Period
from wattlake.operators import (
    bands,
    distribution,
    findings,
    kpis,
    panels,
    periods,
    profiles,
    risk,
)

SECOND_WEEK = Period(date(2024, 1, 8), date(2024, 1, 14))


@pytest.fixture(scope="module")
def ramp(spark):
    """Return two weeks of hourly prices, where price = 10 * day of month + 5 * hour."""
    days = date_range(date(2024, 1, 1), 14)
    return history(
        spark,
        [
            ("s", day, hour, 10.0 * day.day + 5 * hour)
            for day in days
            for hour in range(24)
        ],
    )


@pytest.fixture(scope="module")
def week(ramp):
    return periods.filter_to_period(ramp, SECOND_WEEK)


def create_two_period_df(spark, **prices):
    """Create a history with two prices per series: one in the previous period and one in the default period."""
    days = [DAY - timedelta(days=40), DAY]
    return history(
        spark,
        [
            (series_id, day, 0, price)
            for series_id, pair in prices.items()
            for day, price in zip(days, pair)
        ],
    )


def test_period_kpis(ramp):
    kpi_row = kpis.compute_period_kpis(ramp, SECOND_WEEK).first()
    assert (
        kpi_row.total_hours,
        kpi_row.avg_price,
        kpi_row.max_price,
        kpi_row.min_price,
    ) == (168, 167.5, 255, 80)
    assert (kpi_row.std_price, kpi_row.volatility_pct) == approx((40.093454, 23.936390))
    assert (kpi_row.high_hours, kpi_row.high_pct, kpi_row.worst_hour) == (105, 62.5, 15)
    assert (kpi_row.dearest_band, kpi_row.cheapest_band, kpi_row.band_spread_pct) == (
        "Punta",
        "Valle",
        approx(200 / 3),
    )


def test_previous_period_is_one_day_shorter(ramp):
    comparison = kpis.compare_periods(ramp, SECOND_WEEK).first()
    assert (comparison.previous_hours, comparison.previous_avg) == (144, 102.5)
    assert [comparison[col_name] for col_name in kpis.CHANGE_COLUMNS] == approx(
        [63.414634, 37.837838, 300]
    )


def test_single_day_has_no_previous_period(ramp):
    kpis_df = kpis.compute_period_kpis(ramp, Period.of(date(2024, 1, 9)))
    assert collect_sorted_rows(
        kpis_df, "total_hours", "has_previous", "avg_change_pct"
    ) == [(24, False, 0)]
    assert findings.format_kpi_labels(kpis_df).first().avg_delta_label is None


def test_period_cannot_end_before_it_starts():
    with pytest.raises(ValueError):
        Period(DAY, DAY - timedelta(days=1))


def test_band_stats(week):
    assert collect_sorted_rows(
        bands.band_stats(week), "band", "avg_price", "high_hours", "total_hours"
    ) == [
        ("Llano", 172.5, 54, 70),
        ("Punta", 212.5, 42, 42),
        ("Valle", 127.5, 9, 56),
    ]


def test_weekday_and_hourly_profiles(week):
    weekdays = collect_sorted_rows(
        profiles.weekday_profile(week), "weekday_num", "weekday_name", "avg_price"
    )
    assert (weekdays[0], weekdays[6]) == ((0, "Lunes", 137.5), (6, "Domingo", 197.5))
    extreme_hours_df = profiles.hourly_profile(week).filter("is_dearest OR is_cheapest")
    assert collect_sorted_rows(
        extreme_hours_df, "price_hour", "avg_price", "is_dearest"
    ) == [(0, 110, False), (23, 225, True)]


def test_price_percentiles_and_histogram(week):
    assert [
        price
        for _, price in collect_sorted_rows(
            distribution.price_percentiles(week), "label", "price"
        )
    ] == approx([115, 138.75, 167.5, 196.25, 220])
    bins = collect_sorted_rows(
        distribution.price_histogram(week, bins=5), "bin_low", "price_count"
    )
    assert bins == [(80, 16), (115, 40), (150, 49), (185, 43), (220, 20)]


def test_hourly_risk_uses_period_days_as_denominator(ramp):
    risk_df = risk.compute_period_hourly_risk(
        ramp, Period(date(2024, 1, 8), date(2024, 1, 21))
    )
    assert collect_sorted_rows(
        risk_df.filter("is_worst"),
        "price_hour",
        "high_hours",
        "period_days",
        "risk_pct",
    ) == [(15, 7, 14, 50)]
    assert collect_sorted_rows(risk_df, "price_hour")[0] == (3,)


def test_chart_panels_use_custom_period_threshold_and_bands(ramp):
    panels_df = panels.build_chart_panels(
        ramp, SECOND_WEEK, threshold=250, bands=[HourBand("first", 0, 0)]
    )
    filtered_df = panels_df.filter("panel IN ('risk', 'band')")
    assert collect_sorted_rows(filtered_df, "panel", "item", "metric") == [
        ("band", "first", 110),
        ("risk", "23:00", approx(100 / 7)),
    ]


def test_price_curve_for_custom_period(ramp):
    curve_df = periods.build_price_curve(ramp, Period.of(date(2024, 1, 2)))
    assert collect_sorted_rows(curve_df, "day_avg_price") == [(77.5,)] * 24


def test_findings_are_ordered_and_include_band_names(ramp):
    rows = collect_sorted_rows(
        findings.generate_findings(kpis.compute_period_kpis(ramp, SECOND_WEEK)),
        "ordinal",
        "code",
        "message",
    )
    assert [row[:2] for row in rows] == [
        (1, "rising"),
        (2, "high_prices"),
        (3, "band_spread"),
    ]
    assert (
        "Punta" in rows[2][2] and "Valle" in rows[2][2] and all(row[2] for row in rows)
    )


def test_thresholds_are_exclusive_and_undefined_changes_are_reported_as_stable(spark):
    prices_df = create_two_period_df(
        spark,
        at_limit=(100.0, 105.0),
        falls=(100.0, 90.0),
        from_zero=(0.0, 9.0),
        negative=(-10.0, 10.0),
    )
    assert collect_sorted_rows(
        findings.generate_findings(kpis.compute_period_kpis(prices_df)),
        "series_id",
        "code",
        "metric",
    ) == [
        ("at_limit", "stable", None),
        ("falls", "falling", approx(10)),
        ("from_zero", "stable", None),
        ("negative", "falling", approx(200)),
    ]


def test_recommendations_include_band_name(ramp):
    recommendations = (
        findings.generate_recommendations(kpis.compute_period_kpis(ramp))
        .filter("band IS NOT NULL")
        .collect()
    )
    assert len(recommendations) == 2 and all(
        row.band in row.message for row in recommendations
    )


def test_without_bands_only_monitoring_is_recommended(ramp):
    assert collect_sorted_rows(
        findings.generate_recommendations(kpis.compute_period_kpis(ramp, bands=[])),
        "ordinal",
        "code",
    ) == [(3, "monitor")]
    assert bands.band_stats(ramp, bands=[]).isEmpty()


def test_labels_round_half_away_from_zero_and_normalize_negative_zero(spark):
    prices_df = create_two_period_df(
        spark, a=(1.0, 2.675), b=(1.0, -2.675), c=(-0.004001, -0.004), d=(1.0, 1e30)
    )
    labels = collect_sorted_rows(
        findings.format_kpi_labels(kpis.compute_period_kpis(prices_df)),
        "series_id",
        "avg_label",
        "avg_delta_label",
    )
    assert labels[:3] == [
        ("a", "2.68 €/MWh", "167.5%"),
        ("b", "-2.68 €/MWh", "-367.5%"),
        ("c", "0.00 €/MWh", "0.0%"),
    ]
    assert labels[3][1] == f"1{'0' * 30}.00 €/MWh"
