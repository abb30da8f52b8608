"""Compact the append-only history table by removing duplicate rows and merging small files."""

from __future__ import annotations

import calendar
import hashlib
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.functions.dates import is_dst_end, month_start
from wattlake.functions.hours import hour_bit
from wattlake.market import HOURS_PER_DAY, Period
from wattlake.operators.merge import union_batches
from wattlake.scaling.pruning import build_date_filter
from wattlake.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from wattlake.scaling.skew import (
    DateRangePartitioner,
    KeyBitmapFilter,
    repartition_by_hash,
    estimate_num_partitions,
)
from wattlake.schemas import (
    DAY_KEY,
    HOUR_KEY,
    LONG,
    PRICE_HISTORY,
    SERIES_KEY,
    TEXT,
    schema_of,
)
from wattlake.sources.dated_table import APPENDED_FILE_PREFIX, DatePartitionedTable
from wattlake.sources.lake import Lake

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 << 20
REPEATED_HOUR = 2
MAX_MONTH_DAYS = 31
# Hash partitioning is balanced only if each task gets many groups of rows.
MIN_GROUPS_PER_TASK = 100


@dataclass(frozen=True)
class CompactionResult:
    """Summary of a compaction run over the months it scanned."""

    rows_removed: int
    months_rewritten: list[date]
    files_before: int
    files_after: int


def get_removed_rows_table(lake: Lake) -> DatePartitionedTable:
    """Return the audit table of rows removed by compaction, with the number of ``copies`` removed for each.

    ``month_state`` is a fingerprint of the files in the row's month partition at the time of removal.
    """
    schema = StructType([*PRICE_HISTORY, *schema_of(copies=LONG, month_state=TEXT)])
    return DatePartitionedTable(
        lake.spark, lake.path("history_removed"), schema, HOUR_KEY, grain="month"
    )


@scratch_scope()
def compact_history(lake: Lake, period: Period | None = None) -> CompactionResult:
    """Remove exact duplicates, keeping one copy of each row, or up to two in the repeated hour when DST ends.

    All months are scanned, or only those overlapping ``period`` if given. A month is rewritten only if it has
    duplicates or small appended files. Duplicates are first recorded in the audit table (``get_removed_rows_table``),
    once per month fingerprint, so a restart neither loses them nor records them twice.

    Only days with more rows than distinct hours can contain duplicates, so other days are skipped. The scan
    that finds those days also collects the monthly row counts for the rewrite.
    """
    history = lake.history
    audit_table = get_removed_rows_table(lake)
    history.prepare()
    audit_table.prepare()
    period = period or Period(date.min, date.max)
    months = [
        month
        for month in history.partitions()
        if period.start.replace(day=1) <= month <= period.end
    ]
    files_by_month = {month: history.file_sizes(month) for month in months}

    stored_rows = history.read_dates(_dates_in_months(months))
    size_observation = Observation()
    candidate_filter = KeyBitmapFilter(
        materialize(_find_days_with_duplicates(stored_rows, months, size_observation)),
        DAY_KEY,
    )
    duplicate_counts = materialize(
        _count_duplicates(candidate_filter.candidates(stored_rows))
    )
    duplicates, metrics = materialize_with_metrics(
        duplicate_counts.filter(F.col("copies") > 0),
        copies=_sum_by_month("copies", months),
    )
    removed_by_month = {
        month: copies for month, copies in metrics["copies"].items() if copies
    }
    if removed_by_month:
        fingerprints = F.create_map(
            *(
                F.lit(value)
                for month in removed_by_month
                for value in (month, _fingerprint_files(files_by_month[month]))
            )
        )
        recorded_fingerprints = (
            audit_table.read_dates(_dates_in_months(list(removed_by_month)))
            .select("month_state")
            .distinct()
        )
        audit_rows = duplicates.withColumn("month_state", fingerprints[month_start()])
        audit_table.append(
            audit_rows.join(recorded_fingerprints, "month_state", "left_anti")
        )

    months_to_rewrite = [
        month
        for month in months
        if month in removed_by_month or _is_fragmented(files_by_month[month])
    ]
    if dates := _dates_in_months(months_to_rewrite):
        unchanged_rows = candidate_filter.rest(history.read_dates(dates))
        copy_number = F.explode(F.sequence(F.lit(1), "kept"))
        deduplicated_rows = duplicate_counts.filter(
            build_date_filter("price_date", dates)
        ).withColumn("turn", copy_number)
        inputs = [
            (unchanged_rows, HOURS_PER_DAY),
            (
                deduplicated_rows.select(*PRICE_HISTORY.names),
                size_observation.get["largest_day"],
            ),
        ]
        month_row_counts = size_observation.get["month_rows"]
        _rewrite_partitions(
            history,
            inputs,
            {
                month: month_row_counts[month] - removed_by_month.get(month, 0)
                for month in months_to_rewrite
            },
        )
    files_after = sum(len(history.file_sizes(month)) for month in months)
    result = CompactionResult(
        sum(removed_by_month.values()),
        months_to_rewrite,
        sum(map(len, files_by_month.values())),
        files_after,
    )
    log.info(
        "Removed %d rows from the history; %d files became %d",
        result.rows_removed,
        result.files_before,
        files_after,
    )
    return result


def _find_days_with_duplicates(
    history: DataFrame, months: list[date], size_observation: Observation
) -> DataFrame:
    """Return the days with more rows than distinct hours.

    ``size_observation`` collects the ``month_rows`` and ``largest_day`` metrics over all days, before filtering.
    """
    has_duplicate_hours = F.count("*") > F.bit_count(F.zeroifnull(F.bit_or(hour_bit())))
    return (
        history.groupBy(*DAY_KEY)
        .agg(F.count("*").alias("day_rows"), has_duplicate_hours.alias("is_crowded"))
        .observe(
            size_observation,
            _sum_by_month("day_rows", months).alias("month_rows"),
            F.max("day_rows").alias("largest_day"),
        )
        .filter("is_crowded")
    )


def _sum_by_month(column: str, months: list[date]) -> Column:
    """Aggregate ``column`` into a map of monthly sums. It needs no grouping, so it can be observed during a write."""

    def sum_for_month(month: date) -> Column:
        return F.zeroifnull(
            F.sum(
                F.when(
                    build_date_filter("price_date", _dates_in_months([month])),
                    F.col(column),
                )
            )
        )

    return F.create_map(
        *(expr for month in months for expr in (F.lit(month), sum_for_month(month)))
    )


def _rewrite_partitions(
    history: DatePartitionedTable,
    inputs: list[tuple[DataFrame, int]],
    month_row_counts: dict[date, int],
) -> None:
    """Overwrite month partitions with ``inputs``, given as (DataFrame, maximum rows per series and day) pairs.

    The monthly row counts are already known, so no extra scan is needed to find the range boundaries.
    """
    dates = _dates_in_months(list(month_row_counts))
    total_rows = sum(month_row_counts.values())
    if num_partitions := estimate_num_partitions(history.spark, total_rows):
        grouped = union_batches(
            *(
                _with_file_group(df, max_day_rows, total_rows / num_partitions)
                for df, max_day_rows in inputs
            )
        )
        partitioner = DateRangePartitioner(
            history.spark, month_start(), month_row_counts, num_partitions
        )
        history.replace_dates(
            repartition_by_hash(grouped, partitioner, "group"), dates, in_ranges=True
        )
    else:
        history.replace_dates(union_batches(*(df for df, _ in inputs)), dates)


def _with_file_group(
    df: DataFrame, max_day_rows: int, rows_per_task: float
) -> DataFrame:
    """Add a ``group`` hash that co-locates rows in one output file.

    A group is one month of a series, falling back to a day or a single row if that could be too large.
    """
    max_group_rows = rows_per_task / MIN_GROUPS_PER_TASK
    if MAX_MONTH_DAYS * max_day_rows <= max_group_rows:
        key_columns = SERIES_KEY
    else:
        key_columns = DAY_KEY if max_day_rows <= max_group_rows else PRICE_HISTORY.names
    return df.withColumn("group", F.xxhash64(*key_columns))


def _count_duplicates(history: DataFrame) -> DataFrame:
    """Return each distinct row with the number of occurrences to keep (``kept``) and to remove (``copies``)."""
    is_repeated_dst_hour = is_dst_end(F.col("price_date")) & (
        F.col("price_hour") == REPEATED_HOUR
    )
    keep_count = F.least("count", F.when(is_repeated_dst_hour, 2).otherwise(1))
    return (
        history.groupBy(*PRICE_HISTORY.names)
        .count()
        .withColumns({"kept": keep_count, "copies": F.col("count") - keep_count})
    )


def _is_fragmented(file_sizes: dict[str, int]) -> bool:
    small_files = [name for name, size in file_sizes.items() if size < SMALL_FILE_BYTES]
    return len(small_files) > 1 and any(
        name.startswith(APPENDED_FILE_PREFIX) for name in small_files
    )


def _fingerprint_files(file_sizes: dict[str, int]) -> str:
    return hashlib.sha256("/".join(sorted(file_sizes)).encode()).hexdigest()


def _dates_in_months(months: list[date]) -> list[date]:
    days_in_month = {
        month: calendar.monthrange(month.year, month.month)[1] for month in months
    }
    return [
        month.replace(day=day + 1)
        for month in months
        for day in range(days_in_month[month])
    ]
