"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order and split into blocks of words. The source's target determines
its block quota. A binary tree recursively bisects the output shards, splitting the quotas at each node with a
multivariate hypergeometric sample. As a result, every source gets exactly its quota, shards are balanced, and blocks
are distributed as if globally shuffled, without running a global shuffle.

Each leaf is a shard that owns a range of each source's draw indices. Draws map to blocks through one permutation per
source and epoch, so shards are disjoint without coordination. Each shard then shuffles its blocks locally.

Planning uses only document sizes. Text is not shuffled until ``render_mix``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import select_texts_with_id, word_count
from wattlake.llm.kernels.arrays import (
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from wattlake.llm.kernels.drawing import multivariate_hypergeometric, permute_ranks
from wattlake.llm.passages import extract_passages
from wattlake.scaling.ranking import running_total_in_slices
from wattlake.scaling.scratch import materialize
from wattlake.scaling.skew import SkewAwareLookup

_NODES_SCHEMA = "shard long, shards long, source_no long, source_size long, words long, first_draw long, draws long"
_BLOCKS_SCHEMA = (
    "shard long, position long, source_no long, epoch long, block long, block_size long"
)
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``documents`` has ``doc_id``, ``source`` and the word counts ``size``, ``source_size`` and ``target`` (per source).
    ``pieces`` maps each document span (``doc_id``, ``start``, ``n_words``) to a word ``position`` in a ``shard``,
    and records the ``epoch`` (pass over its ``source``) in which it was sampled.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``docs``, allocated to sources by ``weights``.

    ``weights`` has columns ``source`` and ``weight``. No word is sampled more than ``max_epochs`` times; a source's
    shortfall is redistributed to the others by weight. Each source contributes its target, rounded to a whole word.
    Shards hold at most ``shard_blocks`` blocks of ``block_words`` words. The plan is deterministic for a given
    ``seed``, regardless of partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and empty texts have size 0
    and no pieces. Duplicate rows count once, and rows with a null id are dropped. Targets and the tree root are
    computed in a single task that holds one row per source.
    """
    # Wrap the source in an array to make the join key null-safe.
    source_key = F.array("source").alias("source_key")
    word_counts = select_texts_with_id(docs, "source").select(
        "doc_id", word_count("text").alias("size"), source_key
    )
    sizes = materialize(word_counts.distinct())
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weighted = totals.join(
        weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
        "source_key",
        "left",
    )
    sources = SkewAwareLookup(
        _with_targets(weighted, total_share, max_epochs), ["source_key"], "documents"
    )
    documents = sources.join_to(sizes).withColumn("source", F.col("source_key")[0])

    leaves = _split_quotas(sources.table, block_words, shard_blocks, seed)
    blocks = leaves.groupBy("shard").applyInArrow(
        lambda leaf: _sample_blocks(leaf, block_words, seed), _BLOCKS_SCHEMA
    )
    pieces = _join_documents_to_blocks(
        documents.filter(F.col("size") > 0), blocks, block_words, seed
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        materialize(pieces),
    )


def render_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the plan's pieces with their ``text``, partitioned by shard and sorted by position within each shard."""
    texts = select_texts_with_id(docs).dropDuplicates(["doc_id"])
    return (
        extract_passages(texts, plan.pieces)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code-point order, with the null source last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[index % len(cycle)])
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``source_no`` and ``target``, computed by water-filling as ``min(cap, weight * level)`` for a shared level.

    Sources saturate in order of cap-to-weight ratio. Each row computes a candidate level assuming that only the
    preceding sources are saturated. No candidate exceeds the true level and one equals it, so the maximum is exact.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_key")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    remaining_words = total_share * F.sum("source_size").over(all_rows) - F.zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    levels = sources.withColumn(
        "level", F.when(weight > 0, remaining_words / remaining_weight).otherwise(0)
    )
    return levels.select(
        *sources.columns,
        F.least(cap, weight * F.max("level").over(all_rows)).alias("target"),
        F.row_number()
        .over(Window.orderBy("source_key"))
        .cast("long")
        .alias("source_no"),
    )


def _split_quotas(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Split source quotas across shards and return the leaf nodes, with one draw range per shard and source."""
    words = F.round("target").cast("long")
    size = F.col("source_size")
    draws = F.floor(words / size) * F.ceil(size / block_words) + F.ceil(
        words % size / block_words
    )
    quotas = sources.filter(words > 0).select(
        "source_no", "source_size", words.alias("words"), draws.alias("draws")
    )
    n_shards = max(
        1, math.ceil((quotas.agg(F.sum("draws")).first()[0] or 0) / shard_blocks)
    )
    root = {
        name: F.lit(value).cast("long")
        for name, value in [("shard", 0), ("shards", n_shards), ("first_draw", 0)]
    }
    nodes = quotas.withColumns(root)
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = nodes.groupBy("shard").applyInArrow(
            lambda node: _split_node(node, seed), _NODES_SCHEMA
        )
    return nodes


def _split_node(node: pa.Table, seed: int) -> pa.Table:
    """Expand a node covering ``[shard, shard + shards)`` into its descendants, up to ``_LEVELS_PER_STAGE`` deep."""
    node = node.sort_by("source_no")
    sources = {name: node[name] for name in ("source_no", "source_size", "words")}

    def split(
        shard: int,
        n_shards: int,
        first_draw: np.ndarray,
        draws: np.ndarray,
        levels: int,
    ) -> Iterator[pa.Table]:
        if n_shards == 1 or levels == 0:
            shard_cols = {
                "shard": np.full_like(draws, shard),
                "shards": np.full_like(draws, n_shards),
            }
            yield pa.table(
                {**shard_cols, **sources, "first_draw": first_draw, "draws": draws}
            ).filter(draws > 0)
            return
        half = n_shards // 2
        rng = np.random.default_rng([seed, shard, n_shards])
        left_draws = multivariate_hypergeometric(
            rng, draws, int(draws.sum()) * half // n_shards
        )
        yield from split(shard, half, first_draw, left_draws, levels - 1)
        yield from split(
            shard + half,
            n_shards - half,
            first_draw + left_draws,
            draws - left_draws,
            levels - 1,
        )

    shard, n_shards, first_draw, draws = (
        node[name].to_numpy() for name in ("shard", "shards", "first_draw", "draws")
    )
    return pa.concat_tables(
        split(int(shard[0]), int(n_shards[0]), first_draw, draws, _LEVELS_PER_STAGE)
    )


def _sample_blocks(leaf: pa.Table, block_words: int, seed: int) -> pa.Table:
    """Return a shard's sampled blocks in random order.

    A source's partial block comes last in each epoch, and its final draw is truncated to meet the target exactly.
    """
    leaf = leaf.sort_by("source_no")
    shard = leaf["shard"][0].as_py()
    counts = leaf["draws"].to_numpy()
    order = np.random.default_rng([seed, shard, 1]).permutation(counts.sum())
    draws = concat_ranges(leaf["first_draw"].to_numpy(), counts)[order]
    row_idx = parent_indices(counts)[order]
    source_no, source_size, words = (
        leaf[name].to_numpy()[row_idx] for name in ("source_no", "source_size", "words")
    )

    epoch, rank = np.divmod(draws, -(-source_size // block_words))
    size = np.minimum(
        block_words,
        np.minimum(source_size, words - epoch * source_size) - rank * block_words,
    )
    full_blocks = source_size // block_words
    keys = splitmix64(splitmix64(splitmix64(source_no) + seed) ^ splitmix64(epoch))
    block, is_full = rank.copy(), rank < full_blocks
    block[is_full] = permute_ranks(rank[is_full], full_blocks[is_full], keys[is_full])
    shard_cols = {
        "shard": np.full_like(size, shard),
        "position": counts_to_offsets(size)[:-1],
    }
    return pa.table(
        {
            **shard_cols,
            "source_no": source_no,
            "epoch": epoch,
            "block": block,
            "block_size": size,
        }
    )


def _join_documents_to_blocks(
    documents: DataFrame, blocks: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Join documents to the sampled blocks and return the overlapping word spans."""
    shuffled = documents.select(
        "doc_id",
        "source",
        "source_no",
        "size",
        F.xxhash64("doc_id", F.lit(seed)).alias("lot"),
    )
    offsets = running_total_in_slices(
        shuffled, ["source_no"], ["lot", "doc_id"], F.col("size")
    )
    doc_start = F.col("weight_before")
    doc_end = F.col("weight_before") + F.col("size")
    block_ids = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("block_size"))
    overlaps = (
        offsets.withColumn("block", F.explode(block_ids))
        .join(blocks, ["source_no", "block"])
        .filter(start < end)
    )
    return overlaps.select(
        "shard",
        (F.col("position") + start - block_start).alias("position"),
        "doc_id",
        "source",
        "epoch",
        (start - doc_start).alias("start"),
        (end - start).alias("n_words"),
    )
