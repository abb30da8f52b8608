"""Period KPIs and period-over-period changes.

Prices are pre-aggregated by series and period or by series and day. The KPIs are derived from those partial
aggregates, so that step costs the same for every series regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import month_start
from wattlake.functions.hours import band_price, pivot_by_hour, aggregate_per_hour
from wattlake.functions.numbers import (
    TOLERANCE,
    moments,
    percent,
    percent_change,
    pooled_std,
)
from wattlake.market import CRITICAL_PRICE, TARIFF_BANDS, HourBand, Period
from wattlake.operators.bands import with_extreme_bands
from wattlake.operators.daily import calendar_day_window
from wattlake.operators.findings import FindingThresholds, trend
from wattlake.operators.measures import is_high, price_measures
from wattlake.operators.periods import LOOKBACK_DAYS, in_period, filter_to_period
from wattlake.scaling.quantiles import compute_exact_percentiles
from wattlake.scaling.ranking import running_total_in_slices
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import SkewAwareLookup, transform_by_group_size
from wattlake.schemas import DAY_KEY

LEVEL_COLUMNS = ["avg_price", "max_price", "min_price"]
PREVIOUS_COLUMNS = ["previous_avg", "previous_max", "previous_min"]
CHANGE_COLUMNS = ["avg_change_pct", "max_change_pct", "min_change_pct"]
MONTHLY_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
RANKING_DECIMALS = 6

# Applies an aggregate function to a pre-aggregated column over a date range.
PeriodAggregator = Callable[[Callable[[Column], Column], str], Column]


def compute_period_kpis(
    history: DataFrame,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
    bands: Sequence[HourBand] = TARIFF_BANDS,
) -> DataFrame:
    """Compute all report KPIs, returning one row per series with data in the period.

    Select only the columns you need; Spark prunes the rest.
    """
    period_df = filter_to_period(history, period, with_previous=True).withColumn(
        "is_current", in_period()
    )
    report_key = ["series_id", "start_date", "end_date"]
    is_current = F.col("is_current")

    def make_aggregator(condition: Column) -> PeriodAggregator:
        return lambda agg_func, col_name: agg_func(F.when(condition, F.col(col_name)))

    def band_mean(index: int) -> Column:
        return _mean(make_aggregator(is_current), f"band_{index}")

    max_high_hours = F.array_max("high_by_hour")
    worst_hour = F.array_position("high_by_hour", max_high_hours).cast("int") - 1
    totals_df = (
        _summarize_prices(period_df, [*report_key, "is_current"], threshold, bands)
        .groupBy(*report_key)
        .agg(
            *_period_measures(
                make_aggregator(is_current), make_aggregator(~is_current)
            ),
            F.array(*map(band_mean, range(len(bands))))
            .cast("array<double>")
            .alias("band_means"),
            aggregate_per_hour(
                "sum(high_by_hour[{hour}]) FILTER (WHERE is_current)"
            ).alias("high_by_hour"),
        )
        .filter(F.col("total_hours") > 0)
    )
    return (
        with_extreme_bands(_with_ratios(totals_df), bands)
        .withColumnRenamed("spread_pct", "band_spread_pct")
        .withColumn("worst_hour", F.when(max_high_hours > 0, worst_hour))
        .drop("band_means", "high_by_hour")
    )


def period_report(
    history: DataFrame,
    period: Period | None = None,
    threshold: float = CRITICAL_PRICE,
    bands: Sequence[HourBand] = TARIFF_BANDS,
) -> DataFrame:
    """Build the executive summary for each series: price level, risk, changes and spread between bands."""
    return compute_period_kpis(history, period, threshold, bands).select(
        "series_id",
        "start_date",
        "end_date",
        "total_hours",
        *LEVEL_COLUMNS,
        "std_price",
        "high_hours",
        "high_pct",
        "volatility_pct",
        "has_previous",
        *CHANGE_COLUMNS,
        "dearest_band",
        "cheapest_band",
        "band_spread_pct",
    )


def compare_periods(history: DataFrame, period: Period) -> DataFrame:
    """Return the mean, max and min prices of a period and the previous one, with percentage changes."""
    return compute_period_kpis(history, period, bands=()).select(
        "series_id",
        "total_hours",
        "previous_hours",
        *LEVEL_COLUMNS,
        *PREVIOUS_COLUMNS,
        *CHANGE_COLUMNS,
    )


def compute_rolling_kpis(
    history: DataFrame,
    threshold: float = CRITICAL_PRICE,
    finding_thresholds: FindingThresholds = FindingThresholds(),
) -> DataFrame:
    """Compute the default-period KPIs as of each stored date."""

    def make_aggregator(start_offset: int, end_offset: int) -> PeriodAggregator:
        return lambda agg_func, col_name: agg_func(F.col(col_name)).over(
            calendar_day_window(start_offset, end_offset)
        )

    measures = _period_measures(
        make_aggregator(-LOOKBACK_DAYS, 0),
        make_aggregator(-2 * LOOKBACK_DAYS, -LOOKBACK_DAYS - 1),
    )
    daily_df = _summarize_prices(history, DAY_KEY, threshold)
    rolling_df = daily_df.select(
        "series_id", F.col("price_date").alias("end_date"), *measures
    )
    trend_label = F.coalesce(trend(finding_thresholds), F.lit("none")).alias("trend")
    return _with_ratios(rolling_df).select(
        "series_id",
        "end_date",
        "total_hours",
        *LEVEL_COLUMNS,
        "std_price",
        "high_pct",
        "avg_change_pct",
        trend_label,
    )


def monthly_report(history: DataFrame, threshold: float = CRITICAL_PRICE) -> DataFrame:
    """Compute monthly KPIs and exact risk percentiles, with month-over-month and year-over-year changes."""
    monthly_df = compute_exact_percentiles(
        history.select("series_id", month_start(), "price"),
        ["series_id", "month_start"],
        "price",
        MONTHLY_PERCENTILES,
        *price_measures(threshold),
    )
    window = Window.partitionBy("series_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def avg_change_pct(months: int) -> Column:
        return percent_change(
            F.col("avg_price"),
            F.first("avg_price").over(window.rangeBetween(-months, -months)),
        )

    return monthly_df.select(
        "series_id",
        "month_start",
        "total_hours",
        *LEVEL_COLUMNS,
        "std_price",
        *MONTHLY_PERCENTILES,
        percent("high_hours", "total_hours").alias("high_pct"),
        avg_change_pct(1).alias("month_change_pct"),
        avg_change_pct(12).alias("year_change_pct"),
    )


def volatility_ranking(history: DataFrame) -> DataFrame:
    """Rank series within each month by coefficient of variation, descending; ties share a rank.

    A series is ranked only in months where it has at least two prices and a positive mean.
    """
    month_key = ["month_start"]
    rank_key = ["month_start", "calmness"]
    monthly_df = materialize(
        history.groupBy(month_start(), "series_id")
        .agg(
            F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("std_price")
        )
        .filter(F.col("std_price").isNotNull() & (F.col("avg_price") > TOLERANCE))
        .select(
            "month_start",
            "series_id",
            percent("std_price", "avg_price").alias("volatility_pct"),
        )
        .withColumn("calmness", F.round(-F.col("volatility_pct"), RANKING_DECIMALS))
    )

    def select_ranking(df: DataFrame, rank: Column, group_size: Column) -> DataFrame:
        rank = rank.cast("long").alias("volatility_rank")
        return df.select(
            "month_start",
            "series_id",
            "volatility_pct",
            rank,
            group_size.alias("series_ranked"),
        )

    def rank_with_window(df: DataFrame) -> DataFrame:
        month_window = Window.partitionBy(*month_key)
        return select_ranking(
            df,
            F.rank().over(month_window.orderBy("calmness")),
            F.count("*").over(month_window),
        )

    def rank_distributed(df: DataFrame) -> DataFrame:
        counts_df = running_total_in_slices(
            df.groupBy(*rank_key).count(), month_key, ["calmness"], F.col("count")
        )
        return select_ranking(
            SkewAwareLookup(counts_df, rank_key, "count").join_to(df),
            F.col("weight_before") + 1,
            F.col("group_weight"),
        )

    return transform_by_group_size(
        monthly_df, month_key, rank_with_window, rank_distributed
    )


def _summarize_prices(
    history: DataFrame, key: list[str], threshold: float, bands: Sequence[HourBand] = ()
) -> DataFrame:
    price_cols = {"price": F.col("price")} | {
        f"band_{index}": band_price(band) for index, band in enumerate(bands)
    }
    return (
        history.withColumn("is_high", is_high(threshold))
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(price).alias(f"{name}_sum") for name, price in price_cols.items()),
            *(
                F.count(price).alias(f"{name}_count")
                for name, price in price_cols.items()
            ),
            F.max("price").alias("highest"),
            F.min("price").alias("lowest"),
            moments("price").alias("moments"),
            F.count_if("is_high").alias("high_count"),
            pivot_by_hour("count_if", "is_high").alias("high_by_hour"),
        )
    )


def _mean(aggregator: PeriodAggregator, prefix: str) -> Column:
    return F.try_divide(
        aggregator(F.sum, f"{prefix}_sum"), aggregator(F.sum, f"{prefix}_count")
    )


def _period_measures(
    agg_current: PeriodAggregator, agg_previous: PeriodAggregator
) -> list[Column]:
    return [
        agg_current(F.sum, "row_count").alias("total_hours"),
        _mean(agg_current, "price").alias("avg_price"),
        agg_current(F.max, "highest").alias("max_price"),
        agg_current(F.min, "lowest").alias("min_price"),
        pooled_std(agg_current(F.collect_list, "moments")).alias("std_price"),
        agg_current(F.sum, "high_count").alias("high_hours"),
        F.zeroifnull(agg_previous(F.sum, "row_count")).alias("previous_hours"),
        _mean(agg_previous, "price").alias("previous_avg"),
        agg_previous(F.max, "highest").alias("previous_max"),
        agg_previous(F.min, "lowest").alias("previous_min"),
    ]


def _with_ratios(df: DataFrame) -> DataFrame:
    """Add percentage KPIs. Changes are 0 if the previous period is empty; ``std_price`` is 0 for a constant price."""
    has_previous = F.col("previous_hours") > 0
    is_constant = F.col("std_price").isNotNull() & (
        F.col("max_price") == F.col("min_price")
    )

    def change_pct(measure: str) -> Column:
        change = percent_change(F.col(f"{measure}_price"), F.col(f"previous_{measure}"))
        return F.when(has_previous, change).otherwise(0.0)

    return df.withColumn(
        "std_price", F.when(is_constant, 0.0).otherwise(F.col("std_price"))
    ).withColumns(
        {
            "high_pct": percent("high_hours", "total_hours"),
            "volatility_pct": percent("std_price", "avg_price"),
            "has_previous": has_previous,
            "avg_change_pct": change_pct("avg"),
            "max_change_pct": change_pct("max"),
            "min_change_pct": change_pct("min"),
        }
    )
