"""Tests that models outperform their baselines on held-out days without leaking future data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.building import DAY, date_range, history, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from wattlake.models.forecasts import (
    HighPriceClassifier,
    PriceForecast,
    PriceQuantileForecast,
)
from wattlake.models.unusual_days import detect_anomalous_days
from wattlake.plans.training import cluster_day_shapes, train_and_test
from wattlake.queries import outlook
from wattlake.queries.expected import load_expected_sql
from wattlake.schemas import DAY_KEY, HOUR_KEY
from wattlake.sources.datasets import read_history


def query_held_out_hours(data_dir):
    query = f"""
        WITH known AS ({load_expected_sql("hourly_values")})
        SELECT today.series_id, today.price_date, today.price_hour, today.value AS actual, earlier.value AS day_before
        FROM known today JOIN known earlier
          ON earlier.series_id = today.series_id AND earlier.local_time = today.local_time - INTERVAL 1 DAY
        WHERE today.price_date >= DATE '{outlook.TEST_FROM}'"""
    return run_sql(query, data_dir)


def test_forecast_outperforms_previous_day_baseline_and_reports_mae_for_both(
    spark, sample_dir, lake
):
    predictions_df = train_and_test(
        PriceForecast, read_history(spark, sample_dir), lake, "price", outlook.TEST_FROM
    )
    pdf = predictions_df.toArrow().to_pandas()
    mean_abs_errors = (pdf.actual - pdf.forecast).abs().mean(), (
        pdf.actual - pdf.day_before
    ).abs().mean()
    assert mean_abs_errors[0] < 0.9 * mean_abs_errors[1]
    assert collect_sorted_rows(spark.read.parquet(lake.path("reports/price"))) == [
        approx(mean_abs_errors)
    ]


def test_every_held_out_hour_has_finite_forecast(spark, data_dir):
    forecasts = outlook.day_ahead_forecast(spark, data_dir).toArrow()
    assert np.isfinite(forecasts["forecast"].to_numpy()).all()
    assert_same_rows(forecasts.drop_columns("forecast"), query_held_out_hours(data_dir))


@pytest.mark.parametrize(
    ("model_type", "column"),
    [
        (PriceForecast, "forecast"),
        (PriceQuantileForecast, "p90"),
        (HighPriceClassifier, "probability"),
    ],
)
def test_predictions_do_not_leak_same_day_or_future_prices(
    spark, sample_dir, lake, model_type, column
):
    cutoff_date = F.lit(outlook.TEST_FROM + timedelta(days=3))
    prices_df = read_history(spark, sample_dir)
    perturbed_df = prices_df.withColumn(
        "price",
        F.col("price") * F.when(F.col("price_date") >= cutoff_date, -7).otherwise(1),
    )

    def collect_predictions(df):
        predictions_df = train_and_test(
            model_type, df, lake, "model", outlook.TEST_FROM
        )
        return collect_sorted_rows(
            predictions_df.where(F.col("price_date") <= cutoff_date), *HOUR_KEY, column
        )

    assert collect_predictions(perturbed_df) == [
        (*row[:3], approx(row[3])) for row in collect_predictions(prices_df)
    ]


def test_prediction_intervals_are_calibrated_and_sharp(spark, sample_dir):
    pdf = outlook.forecast_intervals(spark, sample_dir).toArrow().to_pandas()
    pdf = pdf.merge(
        query_held_out_hours(sample_dir).to_pandas().drop(columns="actual"), how="outer"
    )

    def pinball_loss(*prediction_cols):
        residuals = [pdf.actual - pdf[col_name] for col_name in prediction_cols]
        return sum(
            np.maximum(q * residual, (q - 1) * residual).mean()
            for q, residual in zip((0.1, 0.5, 0.9), residuals)
        )

    assert pdf.notna().all(axis=None) and pdf.p50.between(pdf.p10, pdf.p90).all()
    assert 0.7 <= pdf.actual.between(pdf.p10, pdf.p90).mean() <= 0.9
    assert pinball_loss("p10", "p50", "p90") <= 0.8 * pinball_loss(*["day_before"] * 3)


def test_classifier_outperforms_previous_day_baseline_on_brier_score(spark, sample_dir):
    pdf = outlook.high_price_classifier(spark, sample_dir).toArrow().to_pandas()
    pdf = pdf.merge(query_held_out_hours(sample_dir).to_pandas(), how="outer")
    assert (pdf.is_high == (pdf.actual.round(9) > 150)).all()
    assert (pdf.was_high == (pdf.day_before.round(9) > 150)).all()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability - pdf.is_high) ** 2).mean() <= 0.9 * (
        pdf.was_high != pdf.is_high
    ).mean()


def test_constant_low_series_has_zero_high_price_probability(spark, lake):
    prices_df = history(
        spark, [("s", day, 3, 40.0) for day in date_range(date(2024, 10, 1), 20)]
    )
    predictions_df = train_and_test(
        HighPriceClassifier, prices_df, lake, "chance", outlook.TEST_FROM
    )
    assert collect_sorted_rows(predictions_df, "probability") == [(0,)] * 7


def test_training_requires_data_before_test_period(spark, lake):
    prices_df = history(spark, [("s", day, 3, 40.0) for day in date_range(DAY, 3)])
    with pytest.raises(ValueError, match="before"):
        train_and_test(PriceForecast, prices_df, lake, "price", outlook.TEST_FROM)


def test_days_are_assigned_to_nearest_centroid(spark, sample_dir, lake):
    assignments_pdf = (
        cluster_day_shapes(read_history(spark, sample_dir), lake).toArrow().to_pandas()
    )
    query = f"""
        SELECT series_id, price_date, list(value ORDER BY price_hour) AS curve FROM ({load_expected_sql("hourly_values")})
        GROUP BY ALL HAVING count(*) = 24 AND max(value) - min(value) > 1e-9"""
    days_pdf = (
        run_sql(query, sample_dir)
        .to_pandas()
        .merge(assignments_pdf, on=DAY_KEY, how="outer")
    )
    curves = np.stack(days_pdf.curve)
    shapes = (curves - curves.mean(axis=1, keepdims=True)) / curves.std(
        axis=1, keepdims=True
    )
    centroids = np.array(
        collect_sorted_rows(spark.read.parquet(lake.path("models/day_shapes")))
    )[:, 2].reshape(5, 24)
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)

    assert days_pdf.distance.to_numpy() == approx(distances.min(axis=1))
    assert days_pdf.distance.to_numpy() == approx(
        distances[np.arange(len(days_pdf)), days_pdf.cluster_no]
    )
    for cluster_no, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(
                shapes[days_pdf.cluster_no == cluster_no].mean(axis=0) - centroid
            )
            < 0.1
        )
    assert (days_pdf.distance**2).sum() <= 0.5 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_is_capped_by_distinct_shapes(spark, lake):
    slopes = {"up": 1.0, "also up": 1.0, "down": -1.0, "flat": 0.0}
    rows = [
        (series_id, DAY, hour, slope * hour)
        for series_id, slope in slopes.items()
        for hour in range(24)
    ]
    assignments = dict(
        collect_sorted_rows(
            cluster_day_shapes(history(spark, rows), lake), "series_id", "cluster_no"
        )
    )
    assert assignments.keys() == {"up", "also up", "down"} and set(
        assignments.values()
    ) == {0, 1}
    assert assignments["up"] == assignments["also up"]


def test_detects_only_injected_anomalies(spark):
    rng = random.Random(5)
    days = date_range(date(2024, 6, 3), 120)
    high_price_day, inverted_day = days[40], days[80]

    def generate_price(day, hour):
        level = (
            100
            + 0.1 * days.index(day)
            - 15 * (day.weekday() >= 5)
            + 40 * (day == high_price_day)
        )
        return (
            level
            + (hour - 11.5) * (-2 if day == inverted_day else 2)
            + rng.uniform(-6, 6)
        )

    rows = [
        ("s", day, hour, generate_price(day, hour))
        for day in days
        for hour in range(24)
    ]
    rows += [("constant", day, hour, 7.0) for day in days[:20] for hour in range(5)]
    rows += [("young", day, 0, 1000.0 * (day == days[2])) for day in days[:5]] + [
        ("unpriced", DAY, 0, None)
    ]
    scores_df = detect_anomalous_days(history(spark, rows))
    assert scores_df.count() == scores_df.dropna().count() == 145
    is_level_anomaly = F.abs("level_score") > F.col("shape_score")
    anomalies_df = scores_df.where("is_unusual").select(
        *DAY_KEY, is_level_anomaly.alias("by_level")
    )
    assert collect_sorted_rows(anomalies_df) == [
        ("s", high_price_day, True),
        ("s", inverted_day, False),
        ("young", days[2], True),
    ]
    assert dict(collect_sorted_rows(scores_df, "series_id", "series_days")) == {
        "s": 120,
        "constant": 20,
        "young": 5,
    }
