"""Skew handling that detects hot keys by size and processes them separately.

The limits come from four session settings, which affect the query plan but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import date
from itertools import accumulate
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wattlake.scaling.scratch import materialize_with_metrics

MAX_BROADCAST_ROWS = "spark.wattlake.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.wattlake.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.wattlake.maxGroupRows"
MAX_TASK_ROWS = "spark.wattlake.maxTaskRows"
_DEFAULT_LIMITS = {
    MAX_BROADCAST_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 16 << 20,
    MAX_GROUP_ROWS: 250_000,
    MAX_TASK_ROWS: 1_000_000,
}
_BITMAP_WORD_BYTES = 24

Transform = Callable[[DataFrame], DataFrame]


class SkewAwareLookup:
    """A materialized lookup table with one row per key, for joining to potentially skewed data.

    ``weight`` names the column holding the number of rows each key will match. The broadcast limit is the largest
    row count that satisfies both the row and byte limits, assuming every row has the maximum row size. A table
    within the limit is broadcast in full. Otherwise, hot keys use a broadcast join and the remaining keys use a
    shuffle join. A key is hot if it is too large for one task and holds more than ``1 / limit`` of the total
    weight, so the number of hot keys is always below the limit.

    Additional ``metrics`` are aggregated while the table is written and stored in ``measures``.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: list[str], weight: str, **metrics: Column
    ):
        self.keys = keys
        spark = lookup_df.sparkSession
        row_bytes = _estimate_size_bytes(F.struct(*lookup_df.columns), lookup_df.schema)
        self.table, stats = materialize_with_metrics(
            lookup_df,
            keys=F.count("*"),
            total=F.sum(weight),
            heaviest=F.max(weight),
            widest=F.max(row_bytes),
            **metrics,
        )
        self.measures = {name: stats[name] for name in metrics}
        max_rows_by_size = _get_limit(spark, MAX_BROADCAST_BYTES) // (
            stats["widest"] or 1
        )
        broadcast_limit = max(
            1, min(_get_limit(spark, MAX_BROADCAST_ROWS), max_rows_by_size)
        )
        self._fits = stats["keys"] <= broadcast_limit
        self._hot = None
        if not self._fits:
            hot_key_threshold = max(
                stats["total"] / broadcast_limit, _get_limit(spark, MAX_GROUP_ROWS)
            )
            if stats["heaviest"] > hot_key_threshold:
                self._hot = F.broadcast(
                    self.table.filter(F.col(weight) > hot_key_threshold)
                )

    def join_to(
        self,
        df: DataFrame,
        how: Literal["inner", "left"] = "inner",
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``df``, using ``num_partitions`` for any shuffled rows if given."""
        if self._fits:
            return df.join(F.broadcast(self.table), self.keys, how)
        non_skewed_df = (
            df if self._hot is None else df.join(self._hot, self.keys, "left_anti")
        )
        joined_df = (
            non_skewed_df.repartition(num_partitions, *self.keys)
            if num_partitions
            else non_skewed_df
        ).join(self.table, self.keys, how)
        return (
            joined_df
            if self._hot is None
            else df.join(self._hot, self.keys).unionByName(joined_df)
        )


class KeyBitmapFilter:
    """A bitmap of a table's hashed keys (a single-hash Bloom filter) for filtering other tables without a shuffle.

    The bitmap never exceeds the broadcast limits: more keys only raise the false positive rate. Rows with the
    same key always get the same result.
    """

    def __init__(self, df: DataFrame, keys: list[str]):
        spark = df.sparkSession
        key_hash = F.xxhash64(*keys)
        num_words = max(
            1,
            min(
                _get_limit(spark, MAX_BROADCAST_ROWS),
                _get_limit(spark, MAX_BROADCAST_BYTES) // _BITMAP_WORD_BYTES,
            ),
        )
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        self._bitmap = F.broadcast(
            df.groupBy(word_index.alias("sieve_word")).agg(
                F.bit_or(bit_mask).alias("sieve_bits")
            )
        )
        self._is_set = (word_index == F.col("sieve_word")) & (
            F.col("sieve_bits").bitwiseAND(bit_mask) != 0
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus possible false positives."""
        return df.join(self._bitmap, self._is_set, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by ``candidates``, whose keys are definitely not in the table."""
        return df.join(self._bitmap, self._is_set, "left_anti")


class DateRangePartitioner:
    """A partitioner that assigns contiguous date ranges to partitions with roughly equal row counts.

    ``row_counts`` maps each value of ``day`` to its row count. It is broadcast, and its size is bounded by the date
    range. Unlike Spark's range partitioning, this needs no sampling pass and uses the same boundaries for every
    table. A date with many rows spans several partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        day: Column,
        row_counts: Mapping[date, int],
        num_partitions: int,
    ):
        self.tasks = num_partitions
        self._day = day
        self._total = sum(row_counts.values())
        dates, counts = zip(*sorted(row_counts.items()), strict=True)
        spans = pa.table(
            {
                "span_day": dates,
                "span_start": [0, *accumulate(counts[:-1])],
                "span_rows": counts,
            }
        )
        self._spans = F.broadcast(spark.createDataFrame(spans))

    def with_task(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Add a ``task`` partition ID by hashing ``keys`` across the date's partitions (all of them for unknown dates)."""
        position = F.zeroifnull("span_start") + F.pmod(
            F.xxhash64(*keys), F.coalesce("span_rows", F.lit(self._total))
        )
        partition_id = (
            F.floor(position * self.tasks / self._total).cast("int").alias("task")
        )
        is_same_day = F.unix_date(self._day) == F.unix_date("span_day")
        return df.join(self._spans, is_same_day, "left").select(
            *df.columns, partition_id
        )


def with_group_aggregates(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Add the group's ``aggregates`` and its row count, ``group_rows``, to each row.

    Equivalent to a window partitioned by ``keys``, but never shuffles a large group into a single task.
    """
    aggregates_df = df.groupBy(*keys).agg(F.count("*").alias("group_rows"), *aggregates)
    return SkewAwareLookup(aggregates_df, keys, "group_rows").join_to(df)


def transform_by_group_size(
    df: DataFrame,
    keys: list[str],
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply ``transform_small`` to groups that fit in one task and ``transform_large`` to the rest.

    Both must produce the same result for any group, but only ``transform_small`` may collect a group into a single
    task. If there are too many large groups to broadcast their keys, every group is treated as large.
    """
    spark = df.sparkSession
    large_groups_df = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > _get_limit(spark, MAX_GROUP_ROWS))
    )
    large_keys_df, metrics = materialize_with_metrics(
        large_groups_df, groups=F.count("*")
    )
    if metrics["groups"] == 0:
        return transform_small(df)
    if metrics["groups"] > _get_limit(spark, MAX_BROADCAST_ROWS):
        return transform_large(df)
    small_df, large_df = (
        df.join(F.broadcast(large_keys_df), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return transform_small(small_df).unionByName(transform_large(large_df))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count for ``row_count`` rows, or None to let Spark choose if they fit in one task.

    Spark sizes partitions by compressed bytes, up to a fixed partition count. Price data grows to many times that
    size when sorted or grouped, so large shuffles are sized by row count instead.
    """
    num_partitions = math.ceil(row_count / _get_limit(spark, MAX_TASK_ROWS))
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def repartition_and_aggregate(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a materialized DataFrame by high-cardinality keys, scaling the partition count with the row count.

    Rows are repartitioned before grouping because one split of a compact file can hold millions of keys. Only hash
    buckets that are oversized due to a hot key are pre-aggregated map-side, so no task receives all of that key's rows.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    spark = df.sparkSession
    # Double the row count because a task holds each key in both its partial and final aggregation.
    num_partitions = estimate_num_partitions(spark, 2 * df.count())
    if not num_partitions:
        return aggregate(df)
    bucket = F.pmod(F.hash(*keys), F.lit(num_partitions))
    bucket_sizes = df.groupBy(bucket).count().collect()
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes
        if size > _get_limit(spark, MAX_TASK_ROWS)
    ]
    if not hot_buckets:
        return aggregate(repartition_by_hash(df, num_partitions, *keys))
    is_hot = bucket.isin(hot_buckets)
    return aggregate(
        repartition_by_hash(df.filter(~is_hot), num_partitions, *keys)
    ).union(aggregate(df.filter(is_hot)))


def repartition_by_hash(
    df: DataFrame, partitioning: int | DateRangePartitioner | None, *keys: Column | str
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``. An integer ``partitioning`` sets the number of partitions.

    With a ``DateRangePartitioner``, rows go to the partitions for their date and gain a ``task`` column.
    Co-partitioned tables can be joined without another shuffle if that column is one of the join keys.
    """
    if isinstance(partitioning, DateRangePartitioner):
        return partitioning.with_task(df, *keys).repartitionById(
            partitioning.tasks, "task"
        )
    return (
        df.repartition(partitioning, *keys) if partitioning else df.repartition(*keys)
    )


def repartition_by_range(
    df: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Range-partition ``df`` by ``keys``, using ``num_partitions`` if given."""
    return (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size within a row as a fixed 8-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc
            + _estimate_size_bytes(element, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def _get_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
