"""Dashboard chart metrics as a single long-format table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import days_spanned
from wattlake.functions.labels import format_hour
from wattlake.functions.numbers import percent
from wattlake.market import CRITICAL_PRICE, TARIFF_BANDS, HourBand, Period
from wattlake.operators.bands import band_names_for_hour
from wattlake.operators.daily import drop_null_prices
from wattlake.operators.distribution import price_percentiles
from wattlake.operators.measures import is_high
from wattlake.operators.periods import filter_to_period
from wattlake.scaling.scratch import materialize
from wattlake.schemas import HOUR_KEY


def build_chart_panels(
    history: DataFrame,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
    bands: Sequence[HourBand] = TARIFF_BANDS,
) -> DataFrame:
    """Return one ``metric`` per series, ``panel`` and ``item`` for the period.

    The ``daily``, ``weekday``, ``hour`` and ``band`` panels hold mean prices, and ``percentile`` holds exact
    percentiles. ``risk`` holds each hour's high-price count as a percentage of the days in the period.
    """
    period_days = days_spanned("start_date", "end_date").alias("period_days")
    prices_df = materialize(
        drop_null_prices(filter_to_period(history, period)).select(
            *HOUR_KEY, "price", period_days
        )
    )
    percentiles_df = price_percentiles(prices_df).select(
        "series_id",
        F.lit("percentile").alias("panel"),
        F.col("label").alias("item"),
        F.col("price").alias("metric"),
    )
    return _build_calendar_panels(prices_df, threshold, bands).unionByName(
        percentiles_df
    )


def _build_calendar_panels(
    df: DataFrame, threshold: float, bands: Sequence[HourBand]
) -> DataFrame:
    """Roll up all five calendar panels from per-date and per-hour totals computed in a single scan."""
    day = F.col("price_date")
    hour = F.col("price_hour")
    totals_df = df.groupingSets(
        [["series_id", day], ["series_id", hour]], "series_id", day, hour
    ).agg(
        F.sum("price").alias("price_sum"),
        F.count("*").alias("price_count"),
        F.count_if(is_high(threshold)).alias("high_count"),
        F.max("period_days").alias("period_days"),
    )
    daily_panel_keys = F.array(
        _panel_item_key("daily", day), _panel_item_key("weekday", F.weekday(day))
    )
    hourly_panel_keys = F.concat(
        F.array(
            _panel_item_key("hour", format_hour(hour)),
            _panel_item_key("risk", format_hour(hour)),
        ),
        F.transform(
            band_names_for_hour(bands), lambda name: _panel_item_key("band", name)
        ),
    )
    is_risk_panel = F.col("panel") == "risk"
    risk_pct = percent(F.sum("high_count"), F.max("period_days"))
    avg_price = F.sum("price_sum") / F.sum("price_count")
    return (
        totals_df.select(
            "*",
            F.inline(
                F.when(day.isNotNull(), daily_panel_keys).otherwise(hourly_panel_keys)
            ),
        )
        .filter(~is_risk_panel | (F.col("high_count") > 0))
        .groupBy("series_id", "panel", "item")
        .agg(F.when(is_risk_panel, risk_pct).otherwise(avg_price).alias("metric"))
    )


def _panel_item_key(panel: str, item: Column) -> Column:
    return F.struct(F.lit(panel).alias("panel"), item.cast("string").alias("item"))
