"""Price spike detection and per-series baselines that exclude outliers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions import kernels
from wattlake.functions.numbers import TOLERANCE
from wattlake.operators.daily import drop_null_prices
from wattlake.operators.merge import union_batches
from wattlake.scaling.quantiles import (
    percentile_of_sorted,
    compute_percentiles_distributed,
)
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import SkewAwareLookup, transform_by_group_size
from wattlake.schemas import DOUBLE, HOUR_KEY, INT, LONG, SERIES_KEY, schema_of

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_STD = 1.4826

_HOUR_OF_DAY_KEY = ["series_id", "price_hour"]
_BASELINE_SCHEMA = schema_of(
    rounds=INT,
    kept_count=LONG,
    removed_count=LONG,
    baseline_avg=DOUBLE,
    baseline_std=DOUBLE,
)


def price_spikes(history: DataFrame, z_threshold: float = 3.5) -> DataFrame:
    """Return rows whose absolute robust z-score, within their series and hour of day, exceeds ``z_threshold``.

    The score is the difference from the median divided by the scaled median absolute deviation (MAD). Groups
    with zero MAD produce no spikes.
    """
    prices_df = drop_null_prices(history).select(*HOUR_KEY, "price")
    mad = F.when(F.col("deviation") >= TOLERANCE, F.col("deviation"))
    return (
        transform_by_group_size(
            prices_df,
            _HOUR_OF_DAY_KEY,
            _compute_medians_in_memory,
            _compute_medians_distributed,
        )
        .withColumn(
            "score", (F.col("price") - F.col("median_price")) / (MAD_TO_STD * mad)
        )
        .filter(F.abs("score") > z_threshold)
        .select(*prices_df.columns, "median_price", "score")
    )


def compute_sigma_clipped_baseline(
    history: DataFrame, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of each series after iterative sigma clipping.

    Clipping stops when a pass removes no prices, or after ``max_passes``. The ``rounds`` column counts
    the passes that removed at least one price.
    """
    return transform_by_group_size(
        drop_null_prices(history).select("series_id", "price"),
        SERIES_KEY,
        partial(_sigma_clip_in_memory, deviations=deviations, max_passes=max_passes),
        partial(_sigma_clip_distributed, deviations=deviations, max_passes=max_passes),
    )


def _compute_medians_in_memory(rows: DataFrame) -> DataFrame:
    """Add each group's median and MAD using sorted arrays.

    Prices are never null here. ``zeroifnull`` only marks them non-nullable so Spark can sort the arrays unboxed.
    """

    def median(sorted_values: Column) -> Column:
        return percentile_of_sorted(sorted_values, 0.5)

    median_price = F.col("median_price")
    return (
        rows.groupBy(*_HOUR_OF_DAY_KEY)
        .agg(
            F.collect_list(
                F.struct("price_date", F.zeroifnull("price").alias("price"))
            ).alias("readings")
        )
        .withColumn("prices", F.sort_array("readings.price"))
        .withColumn("median_price", F.zeroifnull(median(F.col("prices"))))
        .withColumn(
            "distances",
            F.sort_array(
                F.transform("prices", lambda price: F.abs(price - median_price))
            ),
        )
        .withColumn("deviation", median(F.col("distances")))
        .select(*_HOUR_OF_DAY_KEY, median_price, "deviation", F.inline("readings"))
    )


def _compute_medians_distributed(rows: DataFrame) -> DataFrame:
    def with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        medians_df = compute_percentiles_distributed(
            df, _HOUR_OF_DAY_KEY, input_col, {output_col: 0.5}
        )
        return (
            SkewAwareLookup(medians_df, _HOUR_OF_DAY_KEY, "value_count")
            .join_to(df)
            .drop("value_count")
        )

    with_median_df = with_median(rows, "price", "median_price")
    abs_deviations_df = with_median_df.withColumn(
        "distance", F.abs(F.col("price") - F.col("median_price"))
    )
    return with_median(abs_deviations_df, "distance", "deviation").drop("distance")


def _sigma_clip_in_memory(
    rows: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    kernel = partial(
        kernels.clip, deviations=deviations, max_passes=max_passes, margin=TOLERANCE
    )
    clip_udf = kernels.make_array_udf(kernel, _BASELINE_SCHEMA)
    series_df = rows.groupBy("series_id").agg(F.collect_list("price").alias("prices"))
    return series_df.select("series_id", clip_udf("prices").alias("baseline")).select(
        "series_id", "baseline.*"
    )


def _sigma_clip_distributed(
    rows: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """Sigma-clip with one aggregation per pass. The retained prices are fully identified by their min and max."""
    rows = materialize(rows)
    price = F.col("price")

    def compute_stats(df: DataFrame, price_count: Column, pass_num: int) -> DataFrame:
        summary_df = df.groupBy("series_id").agg(
            F.lit(pass_num).alias("rounds"),
            F.count("*").alias("kept_count"),
            price_count.alias("price_count"),
            F.avg(price).alias("baseline_avg"),
            F.stddev_samp(price).alias("baseline_std"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
        return materialize(summary_df)

    def is_outlier(value: Column) -> Column:
        return (
            F.abs(value - F.col("baseline_avg"))
            > deviations * F.zeroifnull("baseline_std") + TOLERANCE
        )

    has_outliers = is_outlier(F.col("lowest")) | is_outlier(F.col("highest"))
    converged_dfs = []
    stats_df = compute_stats(rows, F.count("*"), 0)
    for pass_num in range(1, max_passes + 1):
        if stats_df.filter(has_outliers).isEmpty():
            break
        converged_dfs.append(stats_df.filter(~has_outliers))
        unconverged_df = SkewAwareLookup(
            stats_df.filter(has_outliers), SERIES_KEY, "price_count"
        ).join_to(rows)
        inliers_df = unconverged_df.filter(
            price.between(F.col("lowest"), F.col("highest")) & ~is_outlier(price)
        )
        stats_df = compute_stats(inliers_df, F.max("price_count"), pass_num)
    baselines_df = union_batches(*converged_dfs, stats_df).withColumn(
        "removed_count", F.col("price_count") - F.col("kept_count")
    )
    return baselines_df.select("series_id", *_BASELINE_SCHEMA.names)
