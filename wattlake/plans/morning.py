"""The morning job: load the latest prices, then build a report from the updated history table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.market import CRITICAL_PRICE
from wattlake.operators.kpis import LEVEL_COLUMNS, compute_period_kpis
from wattlake.operators.periods import in_period
from wattlake.plans.history_load import run_daily_update
from wattlake.plans.publishing import history_to_report
from wattlake.scaling.scratch import scratch_scope
from wattlake.schemas import DAY_KEY
from wattlake.sources.lake import Lake
from wattlake.sources.price_source import PriceSource

log = logging.getLogger(__name__)

_METRIC_COLUMNS = [
    "total_hours",
    "new_hours",
    "high_hours",
    *LEVEL_COLUMNS,
    "std_price",
    "avg_change_pct",
]


@scratch_scope()
def load_and_report(
    source: PriceSource, lake: Lake, as_of: date, threshold: float = CRITICAL_PRICE
) -> DataFrame:
    """Run the daily update and overwrite ``reports/morning`` with the KPIs for each series' default period.

    ``new_hours`` counts the rows in the period that this run inserted. A series with no fetched rows is reported
    from its existing data; ``reports/history_windows`` records why none were fetched.
    """
    load_result = run_daily_update(source, lake, as_of)
    if empty_series_count := load_result.windows.filter(
        F.col("rows_fetched") == 0
    ).count():
        log.warning("%d series got no prices for %s", empty_series_count, as_of)

    kpis = compute_period_kpis(history_to_report(lake), threshold=threshold, bands=())
    kpis = kpis.select(
        "series_id",
        "start_date",
        "end_date",
        *(name for name in _METRIC_COLUMNS if name in kpis.columns),
    )
    report = (
        kpis.join(load_result.inserted.groupBy(*DAY_KEY).count(), "series_id", "left")
        .groupBy(*kpis.columns)
        .agg(
            F.zeroifnull(F.sum(F.when(in_period(), F.col("count")))).alias("new_hours")
        )
    )
    return lake.publish(
        "reports/morning", report.select("series_id", "end_date", *_METRIC_COLUMNS)
    )
