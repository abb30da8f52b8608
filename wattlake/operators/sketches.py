"""Approximate aggregations using bounded-size sketches, trading exactness for a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import month_start
from wattlake.functions.labels import format_month, format_year
from wattlake.operators.daily import drop_null_prices
from wattlake.operators.distribution import RISK_PERCENTILES
from wattlake.operators.geographies import ALL, with_geography
from wattlake.scaling.skew import SkewAwareLookup
from wattlake.schemas import HOUR_KEY, SERIES_KEY

# A KLL sketch of this size takes about 20 KB and has a rank error of about 0.35 percent.
KLL_SIZE = 800
# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error of about 0.8 percent.
HLL_BITS = 14


def estimate_percentiles(
    history: DataFrame,
    quantiles: Mapping[str, float] = RISK_PERCENTILES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate each series' price percentiles with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        drop_null_prices(history)
        .groupBy("series_id")
        .agg(F.count("*").alias("price_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select(
            "series_id",
            F.lit(list(quantiles))[F.col("place")].alias("label"),
            "price_count",
            "estimate",
        )
    )


def build_monthly_price_sketches(history: DataFrame, series: DataFrame) -> DataFrame:
    """Build one mergeable quantile ``sketch`` per geography and month.

    Geography is joined before aggregating because one series has too few prices per month for a sketch to compress.
    """
    prices = drop_null_prices(history)
    geo_lookup = SkewAwareLookup(
        with_geography(prices.groupBy("series_id").count(), series), SERIES_KEY, "count"
    )
    return (
        geo_lookup.join_to(prices)
        .groupBy("geo_code", month_start())
        .agg(
            F.count("*").alias("price_count"),
            F.kll_sketch_agg_double("price", KLL_SIZE).alias("sketch"),
        )
    )


def roll_up_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate yearly and all-time P10, P50 and P90 per geography."""
    period_sketches = sketches.withColumn(
        "period_label", F.explode(F.array(format_year("month_start"), F.lit(ALL)))
    )
    return _merge_sketches(period_sketches, "geo_code", "period_label").select(
        "geo_code",
        "period_label",
        "price_count",
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
                f"p{percentile}"
            )
            for percentile in (10, 50, 90)
        ),
    )


def estimate_coverage(history: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct series and hour counts, per month and overall."""
    monthly_sketches = history.groupBy(month_start()).agg(
        F.count("*").alias("stored_rows"),
        F.hll_sketch_agg(F.xxhash64("series_id"), HLL_BITS).alias("series"),
        F.hll_sketch_agg(F.xxhash64(*HOUR_KEY), HLL_BITS).alias("hours"),
    )
    monthly = monthly_sketches.select(
        format_month("month_start").alias("period_label"),
        "stored_rows",
        "series",
        "hours",
    )
    overall = monthly_sketches.agg(
        F.lit(ALL),
        F.sum("stored_rows"),
        F.hll_union_agg("series"),
        F.hll_union_agg("hours"),
    )
    return monthly.union(overall).select(
        "period_label",
        F.zeroifnull("stored_rows").alias("stored_rows"),
        _estimate_distinct_count("series").alias("series_estimate"),
        _estimate_distinct_count("hours").alias("hours_estimate"),
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The sketch is unioned with itself because an unmerged sketch's estimate depends on row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("price_count").alias("price_count"),
        F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
    )
