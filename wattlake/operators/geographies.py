"""Cross-series comparisons: geography rollups, spreads and correlations within an indicator, and price coupling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import month_start
from wattlake.functions.hours import band_price, in_band
from wattlake.functions.labels import format_month, format_year
from wattlake.functions.numbers import TOLERANCE, clamp, is_close
from wattlake.market import CRITICAL_PRICE, HOURS_PER_DAY, TARIFF_BANDS, HourBand
from wattlake.operators.bands import build_band_array
from wattlake.operators.daily import build_daily_curves, is_complete_curve
from wattlake.scaling.components import connected_components
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import (
    SkewAwareLookup,
    transform_by_group_size,
    repartition_by_hash,
    estimate_num_partitions,
    with_group_aggregates,
)

ALL = "all"
UNKNOWN_GEO = "unknown"
_BLOCK_PAIR = ["low_block", "high_block"]


def with_geography(summary_df: DataFrame, series: DataFrame) -> DataFrame:
    """Add each series' ``geo_code``, defaulting to ``unknown`` for unmatched series."""
    joined_df = summary_df.join(
        series.select("series_id", "geo_code"), "series_id", "left"
    )
    return joined_df.fillna({"geo_code": UNKNOWN_GEO})


def compute_calendar_band_rollup(
    history: DataFrame,
    series: DataFrame,
    bands: Sequence[HourBand] = TARIFF_BANDS,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Roll up prices per geography by period (month, year, all time) and band (including an all-hours total).

    Subtotals are computed from monthly pre-aggregates per series, never from individual rows.
    """

    def aggregate_band(band: HourBand) -> Column:
        price = band_price(band)
        return F.struct(
            F.lit(band.name).alias("band"),
            F.count_if(in_band(band)).alias("row_count"),
            F.count_if(price > threshold).alias("high_count"),
            F.count(price).alias("price_count"),
            F.sum(price).alias("price_sum"),
            F.max(price).alias("max_price"),
            F.min(price).alias("min_price"),
        )

    all_hours_band = HourBand(ALL, 0, HOURS_PER_DAY - 1)
    monthly_df = history.groupBy("series_id", month_start()).agg(
        build_band_array([*bands, all_hours_band], aggregate_band).alias("bands")
    )
    period_labels = F.array(
        format_month("month_start"), format_year("month_start"), F.lit(ALL)
    )
    return (
        with_geography(monthly_df, series)
        .withColumn("period_label", F.explode(period_labels))
        .select("geo_code", "series_id", "period_label", F.inline("bands"))
        .filter(F.col("row_count") > 0)
        .groupBy("geo_code", "period_label", "band")
        .agg(
            F.sum("row_count").alias("total_hours"),
            F.count_distinct("series_id").alias("series_count"),
            F.sum("high_count").alias("high_hours"),
            F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
        )
    )


def geography_spread(history: DataFrame, series: DataFrame) -> DataFrame:
    """Find the lowest- and highest-priced geography for each indicator and hour with at least two geographies.

    A geography's price is the mean of its readings in that hour. Ties are broken by the smallest ``geo_code``.
    Geographies are compared as daily curves to avoid sorting or grouping hourly rows, unless the indicator has
    too many geographies for a single task.
    """
    hour_key = ["indicator_code", "price_date", "price_hour"]
    value = F.col("value")
    min_price = F.col("min_price")
    max_price = F.col("max_price")

    def explode_curves(curves_df: DataFrame) -> DataFrame:
        exploded_curve = F.posexplode("curve").alias("price_hour", "value")
        hourly_df = curves_df.select(
            "indicator_code", "geo_code", "price_date", exploded_curve
        )
        return hourly_df.filter(value.isNotNull())

    def aggregate_extremes(hourly_df: DataFrame) -> DataFrame:
        def find_first_geo(target_price: Column) -> Column:
            return F.min(F.when(is_close(value, target_price), F.col("geo_code")))

        return hourly_df.groupBy(*hour_key).agg(
            F.count("*").alias("geo_count"),
            find_first_geo(min_price).alias("cheapest_geo"),
            F.min(value).alias("min_price"),
            find_first_geo(max_price).alias("dearest_geo"),
            F.max(value).alias("max_price"),
        )

    def compare_with_arrays(series_df: DataFrame) -> DataFrame:
        def find_first_geo(target_price: Column) -> Column:
            return F.array_min(
                F.zip_with(
                    "values",
                    "codes",
                    lambda price, code: F.when(is_close(price, target_price), code),
                )
            )

        def get_prices_for_hour(hour: Column) -> Column:
            return F.transform("geos", lambda geo: geo["curve"][hour])

        day_key = hour_key[:-1]
        num_partitions = estimate_num_partitions(history.sparkSession, history.count())
        prices_by_hour = F.transform(
            F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)), get_prices_for_hour
        )
        return (
            repartition_by_hash(
                _build_curves_with_metadata(history, series_df),
                num_partitions,
                *day_key,
            )
            .groupBy(*day_key)
            .agg(F.collect_list(F.struct("geo_code", "curve")).alias("geos"))
            .filter(F.size("geos") > 1)
            .withColumn("codes", F.col("geos.geo_code"))
            .select(
                *day_key,
                "codes",
                F.posexplode(prices_by_hour).alias("price_hour", "values"),
            )
            .withColumns(
                {"min_price": F.array_min("values"), "max_price": F.array_max("values")}
            )
            .select(
                *hour_key,
                F.size(F.array_compact("values")).cast("long").alias("geo_count"),
                find_first_geo(min_price).alias("cheapest_geo"),
                min_price,
                find_first_geo(max_price).alias("dearest_geo"),
                max_price,
            )
        )

    def compare_with_join(series_df: DataFrame) -> DataFrame:
        hourly_df = explode_curves(
            materialize(_build_curves_with_metadata(history, series_df))
        )
        min_max_aggs = F.min(value).alias("min_price"), F.max(value).alias("max_price")
        return aggregate_extremes(
            with_group_aggregates(hourly_df, hour_key, *min_max_aggs)
        )

    extremes_df = transform_by_group_size(
        series, ["indicator_code"], compare_with_arrays, compare_with_join
    )
    spread = F.when(max_price - min_price < TOLERANCE, 0.0).otherwise(
        max_price - min_price
    )
    return extremes_df.filter(F.col("geo_count") > 1).withColumn("spread", spread)


def geography_correlation(
    history: DataFrame, series: DataFrame, block_size: int = 128
) -> DataFrame:
    """Compute pairwise correlation and mean absolute difference of an indicator's geographies over shared hours.

    Daily curves are self-joined on indicator and date, so only series that overlap in time are paired. Indicators
    with many series are hashed into blocks of about ``block_size`` series, and each unordered block pair gets its
    own join key, which bounds the work per key. Hourly values are partially aggregated in the same stage as the join.
    """
    comparable_df = with_group_aggregates(series, ["indicator_code"]).filter(
        F.col("group_rows") > 1
    )
    num_blocks = F.ceil(F.col("group_rows") / block_size).cast("int")
    blocks_df = comparable_df.withColumns(
        {"last_block": num_blocks - 1, "block": F.pmod(F.hash("series_id"), num_blocks)}
    )
    curves_df = materialize(
        _build_curves_with_metadata(
            history,
            blocks_df.select("series_id", "indicator_code", "block", "last_block"),
        )
    )

    def build_join_side(
        prefix: str, other_prefix: str, other_blocks: Column
    ) -> DataFrame:
        return curves_df.select(
            "indicator_code",
            "price_date",
            F.col("block").alias(f"{prefix}_block"),
            F.explode(other_blocks).alias(f"{other_prefix}_block"),
            F.col("series_id").alias(f"{prefix}_series"),
            F.col("curve").alias(f"{prefix}_curve"),
        )

    def order_pair_by_series(suffix: str, *aliases: str) -> list[Column]:
        low = F.col(f"low_{suffix}")
        high = F.col(f"high_{suffix}")
        ordered_cols = F.when(is_ordered, low).otherwise(high), F.when(
            is_ordered, high
        ).otherwise(low)
        return [
            col.alias(name) for col, name in zip(ordered_cols, aliases, strict=True)
        ]

    a = F.col("a")
    b = F.col("b")
    is_ordered = F.col("low_series") < F.col("high_series")
    both_non_constant = (F.max(a) - F.min(a) >= TOLERANCE) & (
        F.max(b) - F.min(b) >= TOLERANCE
    )
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        build_join_side("low", "high", F.sequence("block", "last_block"))
        .join(
            build_join_side("high", "low", F.sequence(F.lit(0), "block")),
            ["indicator_code", "price_date", *_BLOCK_PAIR],
        )
        .filter(is_ordered | (F.col("low_block") < F.col("high_block")))
        .select(
            *order_pair_by_series("series", "series_a", "series_b"),
            *order_pair_by_series("curve", "a", "b"),
        )
        .select("series_a", "series_b", F.inline(F.arrays_zip(a, b)))
        .dropna()
        .groupBy("series_a", "series_b")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(both_non_constant, clamp(correlation, -1.0, 1.0)).alias(
                "correlation"
            ),
            F.avg(F.abs(a - b)).alias("mean_abs_gap"),
        )
        .filter(F.col("shared_hours") > 1)
    )


def find_coupled_series(history: DataFrame) -> DataFrame:
    """Group series that are connected, directly or transitively, by identical price curves on the same date.

    Only complete, non-constant 24-hour curves are compared; duplicate readings resolve to the minimum price. Series
    with the same curve each get an edge to the smallest ``series_id`` among them, so n series produce n - 1 edges.
    """
    curve_key = ["price_date", "curve"]
    curves_df = materialize(
        build_daily_curves(history, "min").filter(
            is_complete_curve() & (F.array_min("curve") < F.array_max("curve"))
        )
    )
    curve_groups_df = curves_df.groupBy(*curve_key).agg(
        F.min("series_id").alias("neighbour"), F.count("*").alias("copies")
    )
    edges_df = (
        SkewAwareLookup(
            curve_groups_df.filter(F.col("copies") > 1), curve_key, "copies"
        )
        .join_to(curves_df)
        .select(F.col("series_id").alias("node"), "neighbour")
        .filter(F.col("node") != F.col("neighbour"))
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "series_id"
    )
    members_df = (
        history.select("series_id").distinct().join(components_df, "series_id", "left")
    )
    non_root_counts = SkewAwareLookup(
        components_df.groupBy(F.col("root").alias("group_id")).count(),
        ["group_id"],
        "count",
    )
    grouped_df = non_root_counts.join_to(
        members_df.withColumn("group_id", F.coalesce("root", "series_id")), "left"
    )
    return grouped_df.select(
        "series_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def _build_curves_with_metadata(history: DataFrame, series: DataFrame) -> DataFrame:
    return build_daily_curves(history).join(series, "series_id")
