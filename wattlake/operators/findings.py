"""Report text: findings, recommendations and KPI labels built from the output of ``kpis.compute_period_kpis``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.labels import (
    format_date,
    format_hour,
    concat_text,
    format_percent,
    format_price,
)
from wattlake.functions.numbers import round_for_comparison


@dataclass(frozen=True)
class FindingThresholds:
    """Percentage thresholds that a metric must exceed to trigger a finding."""

    trend: float = 5.0
    volatility: float = 30.0
    high_prices: float = 20.0
    band_spread: float = 30.0


def trend(thresholds: FindingThresholds) -> Column:
    """Return ``rising`` or ``falling`` if the mean price changed by more than the trend threshold, otherwise null."""
    change_pct = round_for_comparison("avg_change_pct")
    return F.when(change_pct > thresholds.trend, "rising").when(
        change_pct < -thresholds.trend, "falling"
    )


def generate_findings(
    kpis_df: DataFrame, thresholds: FindingThresholds = FindingThresholds()
) -> DataFrame:
    """Return one row per triggered rule for each series, or a single ``stable`` row if no rule triggers."""

    def build_rule(
        code: Column, metric_col: str, prefix: Column | str, suffix: Column | str
    ) -> Column:
        metric = F.abs(metric_col)
        message = concat_text(prefix, format_percent(metric), suffix)
        return F.when(code.isNotNull(), _build_finding(code, metric, message))

    def build_threshold_rule(
        code: str,
        metric_col: str,
        threshold: float,
        prefix: Column | str,
        suffix: Column | str,
    ) -> Column:
        return build_rule(
            F.when(round_for_comparison(metric_col) > threshold, code),
            metric_col,
            prefix,
            suffix,
        )

    direction = trend(thresholds)
    rules = F.array(
        build_rule(
            direction,
            "avg_change_pct",
            concat_text("The mean price is ", direction, ": "),
            " on the previous period.",
        ),
        build_threshold_rule(
            "volatile",
            "volatility_pct",
            thresholds.volatility,
            "Prices swing widely: ",
            " around their mean.",
        ),
        build_threshold_rule(
            "high_prices",
            "high_pct",
            thresholds.high_prices,
            "The critical price is passed in ",
            " of all hours.",
        ),
        build_threshold_rule(
            "band_spread",
            "band_spread_pct",
            thresholds.band_spread,
            concat_text("Band ", F.col("dearest_band"), " costs "),
            concat_text(" more than band ", F.col("cheapest_band"), "."),
        ),
    )
    stable_finding = _build_finding(
        F.lit("stable"),
        F.lit(None).cast("double"),
        F.lit("Prices are steady; no action is needed."),
    )
    triggered = F.col("fired")
    return (
        kpis_df.select("series_id", F.array_compact(rules).alias("fired"))
        .select(
            "series_id",
            F.posexplode(
                F.when(F.size(triggered) > 0, triggered).otherwise(
                    F.array(stable_finding)
                )
            ),
        )
        .select("series_id", (F.col("pos") + 1).alias("ordinal"), "col.*")
    )


def generate_recommendations(kpis_df: DataFrame) -> DataFrame:
    """Generate purchasing, contract review and monitoring recommendations. The first two require a band mean."""

    def build_recommendation(
        ordinal: int, code: str, band: Column, *message_parts: Column | str
    ) -> Column:
        return F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(code).alias("code"),
            band.alias("band"),
            concat_text(*message_parts).alias("message"),
        )

    min_price_band = F.col("cheapest_band")
    max_price_band = F.col("dearest_band")
    recommendations = F.array(
        build_recommendation(
            1,
            "buy",
            min_price_band,
            "Move flexible purchases into band ",
            min_price_band,
            ", the cheapest.",
        ),
        build_recommendation(
            2,
            "review_contracts",
            max_price_band,
            "Review the terms of customers who use much in band ",
            max_price_band,
            ".",
        ),
        build_recommendation(
            3,
            "monitor",
            F.lit(None).cast("string"),
            "Keep watching volatility, above all in the riskiest hours.",
        ),
    )
    return kpis_df.select("series_id", F.inline(recommendations)).filter(
        F.col("message").isNotNull()
    )


def format_kpi_labels(kpis_df: DataFrame) -> DataFrame:
    """Format the labels for each series' KPI cards. Undefined metrics get a null label."""

    def format_delta(change_col: str) -> Column:
        return F.when(F.col("has_previous"), format_percent(F.col(change_col)))

    return kpis_df.select(
        "series_id",
        concat_text(format_date("start_date"), " - ", format_date("end_date")).alias(
            "period_label"
        ),
        format_price(F.col("avg_price")).alias("avg_label"),
        format_price(F.col("max_price")).alias("max_label"),
        format_price(F.col("std_price")).alias("std_label"),
        format_delta("avg_change_pct").alias("avg_delta_label"),
        format_delta("max_change_pct").alias("max_delta_label"),
        concat_text(
            F.col("high_hours"), " h (", format_percent(F.col("high_pct")), ")"
        ).alias("high_label"),
        format_hour(F.col("worst_hour")).alias("worst_hour_label"),
    )


def _build_finding(code: Column, metric: Column, message: Column) -> Column:
    return F.struct(
        code.alias("code"), metric.alias("metric"), message.alias("message")
    )
