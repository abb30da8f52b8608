"""Strategies for merging incoming rows into stored data: insert-if-absent and upsert."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.hours import hour_bit
from wattlake.scaling.skew import (
    DateRangePartitioner,
    SkewAwareLookup,
    repartition_by_hash,
    repartition_by_range,
    estimate_num_partitions,
)
from wattlake.schemas import DAY_KEY, HOUR_KEY


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), batches)


def deduplicate_by_key(
    df: DataFrame, key: list[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def keep_top_ranked_per_key(
    df: DataFrame,
    key: list[str],
    agg_func: Callable[[Column], Column],
    *order_by: Column | str,
) -> DataFrame:
    """Keep all rows tied for the top ``order_by`` value per key, as chosen by ``agg_func`` (``F.min`` or ``F.max``).

    Only the ordering columns are aggregated, and only keys with differing values are joined back. This avoids
    shuffling wide rows or collecting a whole key in one task. ``df`` is scanned twice.
    """
    sort_key = F.struct(*order_by)
    key_stats_df = df.groupBy(*key).agg(
        agg_func(sort_key).alias("winner"),
        F.count("*").alias("rivals"),
        (F.min(sort_key) != F.max(sort_key)).alias("is_contested"),
    )
    conflict_lookup = SkewAwareLookup(
        key_stats_df.filter("is_contested"), key, "rivals"
    )
    is_top_ranked = F.col("winner").isNull() | (F.col("winner") == sort_key)
    return conflict_lookup.join_to(df, "left").filter(is_top_ranked).select(*df.columns)


def keep_earliest_delivery(df: DataFrame, *order_by: str) -> DataFrame:
    """Keep all rows from the earliest delivery of each hour. ``order_by`` identifies and orders deliveries."""
    return keep_top_ranked_per_key(df, HOUR_KEY, F.min, *order_by)


def filter_new_hours(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    partitioner: DateRangePartitioner | None = None,
) -> DataFrame:
    """Return incoming rows whose series, date and hour are not yet stored. Duplicates of a new hour are kept.

    The stored side is aggregated to one hour bitmask per series and day before the join. Incoming rows already
    partitioned by series and date with ``partitioner`` are not reshuffled. Each task then holds its bitmasks in
    memory, so the partitioner must be sized for the stored rows too.
    """
    masks_df = stored_df.groupBy(*DAY_KEY).agg(
        F.bit_or(hour_bit()).alias("stored_hours")
    )
    is_new_hour = F.zeroifnull("stored_hours").bitwiseAND(hour_bit()) == 0
    join_key = DAY_KEY
    if partitioner:
        masks_df = repartition_by_hash(masks_df, partitioner, *DAY_KEY).hint(
            "shuffle_hash"
        )
        join_key = [*DAY_KEY, "task"]
    return (
        incoming_df.join(masks_df, join_key, "left")
        .filter(is_new_hour)
        .select(*incoming_df.columns)
    )


def upsert(stored_df: DataFrame, incoming_df: DataFrame, key: list[str]) -> DataFrame:
    """Upsert incoming rows into the stored rows. Both inputs must be unique on ``key``.

    Incoming values take precedence, but an existing key keeps its ``created_at``, even if null. The only shuffle
    range-partitions by key, so the result can be written without another. Both inputs are counted first so that
    the number of partitions, rather than their size, grows with the data.
    """

    def with_version(df: DataFrame, version: int) -> DataFrame:
        return df.select(*stored_df.columns, F.lit(version).alias("version"))

    def merge_column(name: str) -> Column:
        return (F.min_by if name == "created_at" else F.max_by)(name, "version").alias(
            name
        )

    union_df = with_version(stored_df, 0).union(with_version(incoming_df, 1))
    union_df = repartition_by_range(
        union_df, estimate_num_partitions(union_df.sparkSession, union_df.count()), *key
    )
    return (
        union_df.groupBy(*key)
        .agg(*(merge_column(name) for name in stored_df.columns if name not in key))
        .select(*stored_df.columns)
    )
