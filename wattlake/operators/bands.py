"""Price aggregations by hour band. A row is included in every band that contains its hour."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import month_start
from wattlake.functions.hours import band_price, in_band
from wattlake.functions.labels import format_percent, format_price
from wattlake.functions.numbers import percent, percent_change, is_close
from wattlake.market import CRITICAL_PRICE, TARIFF_BANDS, HourBand
from wattlake.operators.measures import price_measures


def build_band_array(
    bands: Sequence[HourBand], value_fn: Callable[[HourBand], Column]
) -> Column:
    """Build an array with one value per band, in band order. Return a typed empty array if ``bands`` is empty."""
    if not bands:
        return F.slice(F.array(value_fn(HourBand("", 0, 0))), 1, 0)
    return F.array(*map(value_fn, bands))


def band_names_for_hour(bands: Sequence[HourBand]) -> Column:
    """Return the names of the bands that contain the row's hour."""
    return F.array_compact(
        build_band_array(bands, lambda band: F.when(in_band(band), band.name))
    )


def assign_bands(
    prices_df: DataFrame, bands: Sequence[HourBand] = TARIFF_BANDS
) -> DataFrame:
    """Explode each row into one row per ``band`` that contains its hour."""
    return prices_df.withColumn("band", F.explode(band_names_for_hour(bands)))


def aggregate_band_means(bands: Sequence[HourBand]) -> Column:
    """Return the ``band_means`` aggregate expression: the mean price of each band, in band order."""
    return build_band_array(bands, lambda band: F.avg(band_price(band))).alias(
        "band_means"
    )


def with_extreme_bands(df: DataFrame, bands: Sequence[HourBand]) -> DataFrame:
    """Add the highest- and lowest-priced bands in ``band_means``, their means and the percentage spread."""
    max_mean = F.array_max("band_means")
    min_mean = F.array_min("band_means")

    def find_first_band(target_mean: Column) -> Column:
        position = F.array_position(
            F.transform(
                "band_means", lambda band_mean: is_close(band_mean, target_mean)
            ),
            True,
        )
        return F.get(_band_names(bands), position.cast("int") - 1)

    return df.withColumns(
        {
            "dearest_band": find_first_band(max_mean),
            "dearest_avg": max_mean,
            "cheapest_band": find_first_band(min_mean),
            "cheapest_avg": min_mean,
            "spread_pct": percent_change(max_mean, min_mean),
        }
    )


def band_stats(
    history: DataFrame,
    bands: Sequence[HourBand] = TARIFF_BANDS,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Compute price statistics and the percentage of high-price hours per series and band, including empty bands."""

    def build_measures(band: HourBand) -> Column:
        return F.struct(
            F.lit(band.name).alias("band"), *price_measures(threshold, in_band(band))
        )

    return (
        history.groupBy("series_id")
        .agg(build_band_array(bands, build_measures).alias("bands"))
        .select("series_id", F.inline("bands"))
        .withColumn("high_pct", percent("high_hours", "total_hours"))
    )


def format_band_cards(
    history: DataFrame,
    bands: Sequence[HourBand] = TARIFF_BANDS,
    threshold: float = CRITICAL_PRICE,
) -> DataFrame:
    """Format each series' band cards: title, mean price and percentage of high-price hours.

    The result is empty if ``bands`` is empty.
    """
    display_order = {
        band: position if band.order is None else band.order
        for position, band in enumerate(bands, start=1)
    }

    def build_heading(band: HourBand) -> Column:
        title = F.lit(f"{band.name} ({band.start_hour}-{band.end_hour}h)")
        return F.struct(
            F.lit(display_order.get(band)).cast("long").alias("band_order"),
            title.alias("title"),
        )

    heading = F.get(
        build_band_array(bands, build_heading),
        F.array_position(_band_names(bands), F.col("band")).cast("int") - 1,
    )
    labels = format_price(F.col("avg_price")).alias("avg_label"), format_percent(
        F.col("high_pct")
    ).alias("risk_label")
    cards_df = band_stats(history, bands, threshold).withColumn("heading", heading)
    return cards_df.select("series_id", "band", "heading.*", *labels)


def compute_band_hourly_profile(
    history: DataFrame, bands: Sequence[HourBand] = TARIFF_BANDS
) -> DataFrame:
    """Compute the mean price per series, band and hour."""
    hourly_df = history.groupBy("series_id", "price_hour").agg(
        F.avg("price").alias("avg_price")
    )
    return assign_bands(hourly_df, bands).select(
        "series_id", "band", "price_hour", "avg_price"
    )


def band_spread(
    history: DataFrame, bands: Sequence[HourBand] = TARIFF_BANDS
) -> DataFrame:
    """Return the highest- and lowest-priced bands and their spread for each series with at least one band mean."""
    means_df = history.groupBy("series_id").agg(aggregate_band_means(bands))
    return (
        with_extreme_bands(means_df, bands)
        .filter(F.col("dearest_avg").isNotNull())
        .drop("band_means")
    )


def backtest_cheapest_band(
    history: DataFrame, bands: Sequence[HourBand] = TARIFF_BANDS
) -> DataFrame:
    """For each month, compare the cost of buying in the previous month's cheapest band with the optimal band."""
    monthly_df = history.groupBy("series_id", month_start()).agg(
        aggregate_band_means(bands), F.avg("price").alias("month_avg")
    )
    month_window = Window.partitionBy("series_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    advised_band = F.col("advised_band")
    best_band = F.col("cheapest_band")
    advised_avg = F.get(
        "band_means", F.array_position(_band_names(bands), advised_band).cast("int") - 1
    )
    return (
        with_extreme_bands(monthly_df, bands)
        .withColumn(
            "advised_band",
            F.when(is_consecutive_month, F.lag(best_band).over(month_window)),
        )
        .filter(advised_band.isNotNull() & best_band.isNotNull())
        .select(
            "series_id",
            "month_start",
            advised_band,
            advised_avg.alias("advised_avg"),
            best_band.alias("best_band"),
            F.col("cheapest_avg").alias("best_avg"),
            "month_avg",
            (advised_band == best_band).alias("advice_held"),
        )
    )


def _band_names(bands: Sequence[HourBand]) -> Column:
    return build_band_array(bands, lambda band: F.lit(band.name))
