"""Plan request date windows for the price service and summarize request attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import days_spanned
from wattlake.functions.labels import concat_text
from wattlake.market import Period
from wattlake.operators.merge import keep_top_ranked_per_key
from wattlake.operators.responses import element_count, parse_bodies, is_http_ok
from wattlake.scaling.pruning import collect_distinct_dates, build_date_filter
from wattlake.schemas import DAY_KEY, DAY_REQUEST_KEY, RANGE_REQUEST_KEY

# The service times out on ranges of more than about three months.
WINDOW_DAYS = 91


def split_into_date_windows(
    ranges: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Split each row's ``start_date`` to ``end_date`` range into consecutive windows, truncating the last one.

    ``window_no`` starts at 1. Every date in a range falls in exactly one window.
    """
    if window_days < 1:
        raise ValueError("A window needs at least one day")
    window_count = (
        F.floor(F.datediff("end_date", "start_date") / window_days).cast("int") + 1
    )
    window_start = F.date_add("start_date", (F.col("window_no") - 1) * window_days)
    window_end = F.least(F.date_add(window_start, window_days - 1), "end_date")
    return (
        ranges.filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("window_no", F.explode(F.sequence(F.lit(1), window_count)))
        .withColumns({"start_date": window_start, "end_date": window_end})
    )


def build_period_windows(
    series: DataFrame, period: Period, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build the request windows that cover ``period`` for every series."""
    ranges = series.withColumns(
        {"start_date": F.lit(period.start), "end_date": F.lit(period.end)}
    )
    return split_into_date_windows(ranges, window_days)


def select_best_attempts(attempts: DataFrame, request_key: list[str]) -> DataFrame:
    """Return each request's latest successful attempt, or its latest failure if none succeeded.

    Attempts are ordered by ``fetched_at``, then ``request_id``.
    """
    return keep_top_ranked_per_key(
        attempts,
        request_key,
        F.max,
        is_http_ok().alias("succeeded"),
        "fetched_at",
        "request_id",
    )


def range_request_name() -> Column:
    """Format a range request's name as ``range/SERIES/START_END``."""
    return concat_text(
        "range/", F.col("series_id"), "/", F.col("start_date"), "_", F.col("end_date")
    )


def day_request_name() -> Column:
    """Format a day request's name as ``day/INDICATOR/DATE``."""
    return concat_text("day/", F.col("indicator_code"), "/", F.col("run_date"))


def get_request_status(range_attempts: DataFrame, day_attempts: DataFrame) -> DataFrame:
    """Return one row per request with its attempt count and the status and body size of its best attempt."""
    response = F.struct(
        is_http_ok().alias("succeeded"),
        "fetched_at",
        "request_id",
        "http_status",
        F.octet_length("body").alias("body_bytes"),
    )

    def select_responses(attempts: DataFrame, request_name: Column) -> DataFrame:
        return attempts.select(request_name.alias("request"), response.alias("answer"))

    return (
        select_responses(range_attempts, range_request_name())
        .union(select_responses(day_attempts, day_request_name()))
        .groupBy("request")
        .agg(F.count("*").alias("attempts"), F.max("answer").alias("best"))
        .select(
            "request",
            "attempts",
            "best.succeeded",
            "best.http_status",
            "best.body_bytes",
        )
    )


def get_window_status(windows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Classify each planned window as ``missing``, ``failed``, ``empty`` or ``ok``.

    Response bodies are reduced to an element count map-side to avoid shuffling them.
    """
    window_attempts = attempts.filter(
        build_date_filter("start_date", collect_distinct_dates(windows, "start_date"))
    )
    parsed_attempts = parse_bodies(window_attempts, element="struct<>")
    success = F.when(
        is_http_ok(),
        F.struct("fetched_at", "request_id", element_count().alias("element_count")),
    )
    request_stats = (
        parsed_attempts.select(*RANGE_REQUEST_KEY, success.alias("success"))
        .groupBy(*RANGE_REQUEST_KEY)
        .agg(F.count("*").alias("attempts"), F.max("success").alias("latest"))
    )
    outcome = (
        F.when(F.col("attempts").isNull(), "missing")
        .when(F.col("latest").isNull(), "failed")
        .when(F.col("latest.element_count") == 0, "empty")
        .otherwise("ok")
    )
    return windows.join(request_stats, RANGE_REQUEST_KEY, "left").select(
        "series_id",
        "window_no",
        "start_date",
        "end_date",
        F.zeroifnull("attempts").alias("attempts"),
        "latest.request_id",
        F.zeroifnull("latest.element_count").alias("element_count"),
        outcome.alias("outcome"),
    )


def plan_refetch_windows(
    series: DataFrame,
    history: DataFrame,
    horizon: Period,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build request windows to backfill the dates on which a listed series has no rows.

    A series is expected from its first stored date, or from the start of ``horizon`` if it has none, up
    to the end of ``horizon``.
    """
    stored_days = series.select("series_id").join(
        history.select(*DAY_KEY).distinct(), "series_id", "left"
    )
    next_stored_date = F.lead("price_date").over(
        Window.partitionBy("series_id").orderBy("price_date")
    )
    day_before_gap = F.coalesce("price_date", F.lit(horizon.start - timedelta(days=1)))
    gaps = stored_days.select(
        "series_id",
        F.date_add(day_before_gap, 1).alias("start_date"),
        F.least(F.date_sub(next_stored_date, 1), F.lit(horizon.end)).alias("end_date"),
    )
    return split_into_date_windows(gaps, window_days).select(
        "series_id",
        "start_date",
        "end_date",
        days_spanned("start_date", "end_date").alias("day_count"),
    )


def compute_fetch_reliability(
    range_attempts: DataFrame, day_attempts: DataFrame
) -> DataFrame:
    """Compute request, failure and retry metrics per feed and day.

    A request is attributed to the day of its first attempt. It counts as recovered if it first succeeded on a
    retry, and as lost if it never succeeded.
    """
    requests = _summarize_attempts(
        range_attempts, RANGE_REQUEST_KEY, "range"
    ).unionByName(_summarize_attempts(day_attempts, DAY_REQUEST_KEY, "day"))
    is_recovered = F.col("first_success") != F.col("first_attempt")
    recovery_time = F.col("first_success.fetched_at") - F.col(
        "first_attempt.fetched_at"
    )
    return requests.groupBy(
        "feed", F.to_date("first_attempt.fetched_at").alias("fetch_date")
    ).agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.count_if(is_recovered).alias("recovered_requests"),
        F.count_if(F.col("first_success").isNull()).alias("lost_requests"),
        F.max(F.when(is_recovered, recovery_time.cast("long"))).alias(
            "max_recovery_seconds"
        ),
    )


def _summarize_attempts(
    attempts: DataFrame, request_key: list[str], feed: str
) -> DataFrame:
    attempt = F.struct("fetched_at", "request_id")
    request_stats = attempts.groupBy(*request_key).agg(
        F.count("*").alias("attempts"),
        F.count_if(~is_http_ok()).alias("failed_attempts"),
        F.min(attempt).alias("first_attempt"),
        F.min(F.when(is_http_ok(), attempt)).alias("first_success"),
    )
    return request_stats.drop(*request_key).withColumn("feed", F.lit(feed))
