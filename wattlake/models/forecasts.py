"""Global day-ahead models trained across all series: point forecast, quantile forecast and high-price classifier.

Each implements ``fit``, ``save``, ``load``, ``predict`` and ``score``, and takes the output of
``features.build_forecast_features`` as input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import clamp, exceeds
from wattlake.market import CRITICAL_PRICE
from wattlake.scaling.scratch import materialize
from wattlake.schemas import HOUR_KEY

QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Scaled deviations beyond this bound are feed errors or one-off spikes, so they are clipped.
MAX_SCALED_DEVIATION = 1.5
# A near-constant series has a very large price level relative to its scale, so the scaled level is clipped.
MAX_SCALED_LEVEL = 3.0
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class PriceForecast:
    """Linear model of the deviation from an hour's anchor price, fitted in one pass using normal equations."""

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, features_df: DataFrame) -> PriceForecast:
        """Fit a ridge regression on the previous day's lift and day-of-week effects."""
        train_df = features_df.select(
            _build_price_features(),
            _scale_and_clip(F.col("actual") - F.col("anchor")).alias("label"),
        )
        return cls(GeneralizedLinearRegression(regParam=RIDGE_PENALTY).fit(train_df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.regression.write().session(spark).overwrite().save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceForecast:
        """Load a saved model from ``path``."""
        return cls(
            GeneralizedLinearRegressionModel.read()
            .session(spark)
            .load(f"{path}/regression")
        )

    def with_forecast(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted price as a ``forecast`` column."""
        predictions_df = self.regression.transform(
            features_df.select("*", _build_price_features())
        )
        forecast = F.col("anchor") + F.col("scale") * F.col("prediction")
        return predictions_df.select(*features_df.columns, forecast.alias("forecast"))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Return the actual, previous-day and forecast price for each hour."""
        return self.with_forecast(features_df).select(
            *HOUR_KEY, "actual", "day_before", "forecast"
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Compute the mean absolute error of the model and of the previous-day baseline."""
        actual = F.col("actual")
        return self.predict(features_df).agg(
            F.avg(F.abs(actual - F.col("forecast"))).alias("model_error"),
            F.avg(F.abs(actual - F.col("day_before"))).alias("baseline_error"),
        )


@dataclass(frozen=True)
class PriceQuantileForecast:
    """Hourly P10, P50 and P90 forecast: the point forecast offset by quantiles of its scaled residuals."""

    centre: PriceForecast
    offsets: dict[str, float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> PriceQuantileForecast:
        """Fit the point forecast, then compute the quantiles of its residuals.

        Rounding scaled residuals to three decimals keeps cardinality low, so exact percentiles need little memory.
        """
        point_model = PriceForecast.fit(features_df)
        residual = (
            F.rint(_scale_and_clip(F.col("actual") - F.col("forecast")) * 1000) / 1000
        )
        offsets = (
            point_model.with_forecast(features_df)
            .agg(F.percentile(residual, list(QUANTILE_LEVELS.values())))
            .first()[0]
        )
        return cls(point_model, dict(zip(QUANTILE_LEVELS, offsets)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.centre.save(spark, path)
        _save_params(spark, self.offsets, f"{path}/offsets")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceQuantileForecast:
        """Load a saved model from ``path``."""
        return cls(
            PriceForecast.load(spark, path), _load_params(spark, f"{path}/offsets")
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Return the actual price and the three predicted quantiles for each hour."""
        return self._with_levels(features_df).select(
            *HOUR_KEY, "actual", *QUANTILE_LEVELS
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Compute the mean pinball loss of the model and of the previous-day baseline, and the P10-P90 coverage."""

        def pinball_loss(prediction_col: str, quantile: float) -> Column:
            residual = F.col("actual") - F.col(prediction_col)
            return F.greatest(quantile * residual, (quantile - 1) * residual) / len(
                QUANTILE_LEVELS
            )

        return self._with_levels(features_df).agg(
            F.avg(
                sum(
                    pinball_loss(name, quantile)
                    for name, quantile in QUANTILE_LEVELS.items()
                )
            ).alias("model_error"),
            F.avg(
                sum(
                    pinball_loss("day_before", quantile)
                    for quantile in QUANTILE_LEVELS.values()
                )
            ).alias("baseline_error"),
            F.avg(
                F.col("actual").between(F.col("p10"), F.col("p90")).cast("double")
            ).alias("coverage"),
        )

    def _with_levels(self, features_df: DataFrame) -> DataFrame:
        quantile_cols = {
            name: F.col("forecast") + offset * F.col("scale")
            for name, offset in self.offsets.items()
        }
        return self.centre.with_forecast(features_df).withColumns(quantile_cols)


@dataclass(frozen=True)
class HighPriceClassifier:
    """Logistic regression that uses the forecast's margin to predict whether a price exceeds the threshold."""

    centre: PriceForecast
    classifier: LogisticRegressionModel
    threshold: float

    @classmethod
    def fit(
        cls, features_df: DataFrame, threshold: float = CRITICAL_PRICE
    ) -> HighPriceClassifier:
        """Fit the point forecast, then the classifier.

        There are only about a thousand distinct input combinations, so the solver iterates over those, weighted
        by count, instead of over every hourly row.
        """
        point_model = PriceForecast.fit(features_df)
        counts_df = (
            _with_classifier_inputs(point_model, features_df, threshold)
            .groupBy("margin", "was_high", "is_high")
            .count()
        )
        label = F.col("is_high").cast("double").alias("label")
        train_df = materialize(counts_df).select(
            _build_classifier_features(), label, "count"
        )
        estimator = LogisticRegression(
            family="binomial", weightCol="count", regParam=RIDGE_PENALTY, tol=1e-4
        )
        return cls(point_model, estimator.fit(train_df), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.centre.save(spark, path)
        self.classifier.write().session(spark).overwrite().save(f"{path}/classifier")
        _save_params(spark, {"threshold": self.threshold}, f"{path}/threshold")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HighPriceClassifier:
        """Load a saved model from ``path``."""
        classifier = (
            LogisticRegressionModel.read().session(spark).load(f"{path}/classifier")
        )
        return cls(
            PriceForecast.load(spark, path),
            classifier,
            **_load_params(spark, f"{path}/threshold"),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Return each hour's high-price probability with its actual and previous-day high-price flags."""
        inputs_df = _with_classifier_inputs(
            self.centre, features_df, self.threshold
        ).select("*", _build_classifier_features())
        probability = vector_to_array(F.col("probability"))[1]
        return self.classifier.transform(inputs_df).select(
            *HOUR_KEY, "is_high", "was_high", probability.alias("probability")
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Compute the Brier score of the model and of the previous-day baseline."""

        def brier_score(prediction_col: str) -> Column:
            return F.avg(
                (F.col(prediction_col).cast("double") - F.col("is_high").cast("double"))
                ** 2
            )

        return self.predict(features_df).agg(
            brier_score("probability").alias("model_error"),
            brier_score("was_high").alias("baseline_error"),
        )


def _scale_and_clip(deviation: Column) -> Column:
    return clamp(
        deviation / F.col("scale"), -MAX_SCALED_DEVIATION, MAX_SCALED_DEVIATION
    )


def _build_price_features() -> Column:
    """Build the feature vector. Weekday indicators are weighted by price level, as their effect is proportional to it."""
    scaled_level = clamp(
        F.col("anchor") / F.col("scale"), -MAX_SCALED_LEVEL, MAX_SCALED_LEVEL
    )
    weekday_features = [
        F.when(F.weekday("price_date") == weekday, scaled_level).otherwise(0.0)
        for weekday in range(7)
    ]
    return array_to_vector(
        F.array(
            _scale_and_clip(F.col("hour_lift")),
            _scale_and_clip(F.col("level_lift")),
            *weekday_features,
        )
    ).alias("features")


def _with_classifier_inputs(
    point_model: PriceForecast, features_df: DataFrame, threshold: float
) -> DataFrame:
    return point_model.with_forecast(features_df).withColumns(
        {
            "margin": F.rint(_scale_and_clip(F.col("forecast") - threshold) * 100)
            / 100,
            "is_high": exceeds(F.col("actual"), threshold),
            "was_high": exceeds(F.col("day_before"), threshold),
        }
    )


def _build_classifier_features() -> Column:
    return array_to_vector(F.array("margin", F.col("was_high").cast("double"))).alias(
        "features"
    )


def _save_params(spark: SparkSession, params: dict[str, float], path: str) -> None:
    columns = [F.lit(value).alias(name) for name, value in params.items()]
    params_df = spark.range(1, numPartitions=1).select(*columns)
    params_df.write.mode("overwrite").parquet(path)


def _load_params(spark: SparkSession, path: str) -> dict[str, float]:
    return spark.read.parquet(path).first().asDict()
