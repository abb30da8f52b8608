"""K-means clustering of intraday price shapes across all series."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import TOLERANCE, subtract_arrays, squared, array_sum
from wattlake.market import HOURS_PER_DAY
from wattlake.operators.daily import build_daily_curves, is_complete_curve
from wattlake.schemas import DAY_KEY

MAX_FIT_ATTEMPTS = 5


def compute_day_shapes(history: DataFrame) -> DataFrame:
    """Return the ``shape`` of each complete, non-constant day: its 24 values scaled to zero mean and unit variance."""

    def repeat_per_hour(value: Column) -> Column:
        """Repeat the value as an array, since referencing it inside a lambda would recompute it for every hour."""
        return F.array_repeat(value, HOURS_PER_DAY)

    std = F.sqrt(array_sum("centred", squared) / HOURS_PER_DAY)
    return (
        build_daily_curves(history)
        .filter(
            is_complete_curve()
            & (F.array_max("curve") - F.array_min("curve") > TOLERANCE)
        )
        .withColumn(
            "centred",
            subtract_arrays(
                "curve", repeat_per_hour(array_sum("curve") / HOURS_PER_DAY)
            ),
        )
        .select(
            *DAY_KEY,
            F.zip_with("centred", repeat_per_hour(std), F.try_divide).alias("shape"),
        )
    )


def fit_centroids(shapes: DataFrame, n_clusters: int = 5) -> list[np.ndarray]:
    """Fit k-means and return the centroids; fewer than ``n_clusters`` if there are fewer distinct shapes.

    A fit that produces an empty cluster is retried with a different seed.
    """
    n_distinct = shapes.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("shape")))
    ).first()[0]
    if n_distinct < 2:
        return [np.array(row.shape) for row in shapes.take(1)]
    vectors = shapes.select(array_to_vector(F.col("shape")).alias("features"))
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=min(n_clusters, n_distinct),
            solver="row",
            seed=seed,
            tol=0.01,
            maxIter=100,
        ).fit(vectors)
        centroids = [
            centroid
            for centroid, size in zip(
                model.clusterCenters(), model.summary.clusterSizes
            )
            if size
        ]
        if len(centroids) == model.getK():
            break
    return centroids


def assign_clusters(shapes: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    """Assign each day to its nearest centroid and return the cluster number and Euclidean distance."""

    def squared_distance(centroid: np.ndarray) -> Column:
        return array_sum(subtract_arrays("shape", F.lit(centroid)), squared)

    min_squared_distance = F.array_min("distances")
    return shapes.withColumn(
        "distances", F.array(*map(squared_distance, centroids)).cast("array<double>")
    ).select(
        *DAY_KEY,
        (F.array_position("distances", min_squared_distance).cast("int") - 1).alias(
            "cluster_no"
        ),
        F.sqrt(min_squared_distance).alias("distance"),
    )


def build_centroid_table(spark: SparkSession, centroids: list[np.ndarray]) -> DataFrame:
    """Return the centroids as a DataFrame with one row per cluster and hour."""
    centroid_array = F.array(*map(F.lit, centroids)).cast("array<array<double>>")
    centroids_df = spark.range(1, numPartitions=1).select(
        F.posexplode(centroid_array).alias("cluster_no", "centre")
    )
    return centroids_df.select(
        "cluster_no", F.posexplode("centre").alias("price_hour", "value")
    )
