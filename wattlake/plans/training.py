"""Jobs that fit a model on the history and store it under ``models/``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.models import day_shapes
from wattlake.models.features import build_forecast_features
from wattlake.models.forecasts import (
    HighPriceClassifier,
    PriceForecast,
    PriceQuantileForecast,
)
from wattlake.scaling.scratch import materialize
from wattlake.sources.lake import Lake

log = logging.getLogger(__name__)

ForecastType = (
    type[PriceForecast] | type[PriceQuantileForecast] | type[HighPriceClassifier]
)


def train_and_test(
    model_type: ForecastType,
    history: DataFrame,
    lake: Lake,
    model_name: str,
    test_from: date,
) -> DataFrame:
    """Train a forecast model on the dates before ``test_from`` and return its predictions for the remaining dates.

    Predictions come from the saved model, as they would in production. Error metrics for the model and for a
    naive previous-day baseline are logged and written to ``reports/<model_name>``.
    """
    features = build_forecast_features(history)
    is_held_out = F.col("price_date") >= F.lit(test_from)
    if features.filter(~is_held_out).isEmpty():
        raise ValueError(
            f"The history has no two consecutive priced days before {test_from} to learn from"
        )
    model_type.fit(features.filter(~is_held_out)).save(
        lake.spark, lake.path(f"models/{model_name}")
    )

    model = model_type.load(lake.spark, lake.path(f"models/{model_name}"))
    scores = lake.publish(
        f"reports/{model_name}", model.score(features.filter(is_held_out))
    )
    log.info(
        "Scores of %s from %s on: %s", model_name, test_from, scores.first().asDict()
    )
    return model.predict(features.filter(is_held_out))


def cluster_day_shapes(
    history: DataFrame, lake: Lake, num_clusters: int = 5
) -> DataFrame:
    """Learn typical day shapes, write them to ``models/day_shapes``, and assign every complete day to one."""
    shapes = materialize(day_shapes.compute_day_shapes(history))
    centroids = day_shapes.fit_centroids(shapes, num_clusters)
    lake.publish(
        "models/day_shapes", day_shapes.build_centroid_table(lake.spark, centroids)
    )
    return day_shapes.assign_clusters(shapes, centroids)
