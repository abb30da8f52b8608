"""Exact Jaccard similarity self-join on word-shingle sets, using parity sketches.

1. **Sketch.** Two sets are compared in the size band of the smaller one, so each set is sketched for its own band
   and for any lower band that could contain a similar set. Identical sets are deduplicated.
2. **Prefix filter.** If similar sets differ in at most ``d`` shingles, at most ``d`` blocks of their sketches differ.
   By the pigeonhole principle, their ``d + 1`` rarest blocks must overlap. Joining on the rarest blocks therefore
   has no false negatives, and keeps boilerplate and empty blocks out of the join.
3. **Verify.** Documents that share a block are grouped into tiles of bounded size. Each pair of tiles that share a
   block is one unit of work, which prunes pairs by Hamming distance and checks the rest by exact Jaccard similarity.

Pairs are never materialized as rows: each unit returns one row per document, with its link count and a spanning edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import select_texts_with_id
from wattlake.llm.kernels.arrays import (
    mark_run_starts,
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    sort_into_groups,
)
from wattlake.llm.kernels.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_records,
    unpack_records,
)
from wattlake.llm.kernels.parity import (
    BAND_UPPER_BOUNDS,
    JaccardThreshold,
    compute_block_keys,
    compute_parity_sketches,
    compute_shingle_sets,
)
from wattlake.llm.kernels.words import split_batches_by_size
from wattlake.scaling.components import connected_components
from wattlake.scaling.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from wattlake.scaling.skew import SkewAwareLookup, with_group_aggregates

_SKETCH_KEY = ["doc_id", "band"]
_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, band long, own_band boolean, spare long, keys array<long>"
_VERIFIED_SCHEMA = "node long, neighbour long, links long"
_BLOCKS_PER_BUCKET = 500_000
# Each document counts as at least this fraction of a tile, which caps documents per tile as well as shingles.
_MIN_TILE_SHARE = 1 / 1000


@keeps_only_result
def link_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = 200_000,
    count_links: bool = True,
) -> DataFrame:
    """Link every pair of documents whose shingle sets have at least the given Jaccard ``similarity``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    has one shingle. A text that is null or has no words has no shingles and is never linked.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component, including its own) and ``n_links``. Duplicate rows count once, and rows without an id are dropped.

    Counting links requires comparing all pairs of distinct texts in a near-duplicate cluster. With ``count_links``
    disabled, pairs already known to be connected are skipped. The components are the same, but ``n_links`` is omitted.

    ``tile_shingles`` is the approximate maximum number of shingles per tile. It does not affect the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    threshold = JaccardThreshold(Fraction(similarity).limit_denominator(10_000))
    texts = select_texts_with_id(docs)
    sketches = texts.mapInArrow(
        partial(_compute_sketches, shingle_words, threshold), _SKETCHES_SCHEMA
    )
    sketches, metrics = materialize_with_metrics(sketches, blocks=F.sum(F.size("keys")))
    doc_digests = sketches.select("doc_id", "n_shingles", "digest").distinct()
    distinct_sets = doc_digests.filter(F.col("n_shingles") > 0).groupBy("digest")
    distinct_sets = materialize(
        distinct_sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    shared_blocks = _find_shared_rare_blocks(
        sketches, metrics["blocks"] or 0, distinct_sets
    )
    # The candidates grow with the corpus, so force a sort-merge join to prevent a broadcast.
    candidate_sets = (
        distinct_sets.drop("digest")
        .join(shared_blocks, "doc_id", "left_semi")
        .hint("merge")
    )
    candidates = materialize(candidate_sets.join(texts, "doc_id"))

    def verify(assignments: DataFrame) -> DataFrame:
        tile_pairs = assignments.join(candidates, "doc_id").groupBy(
            "band", "low_tile", "high_tile"
        )
        return materialize(
            tile_pairs.applyInArrow(
                lambda group: _verify_candidates(group, shingle_words, threshold),
                _VERIFIED_SCHEMA,
            )
        )

    home_groups = shared_blocks.groupBy(*_SKETCH_KEY, "n_shingles").agg(
        F.min("first").alias("home"), F.lit(False).alias("connected")
    )
    tiles = _assign_tiles(home_groups, tile_shingles)
    if count_links or tiles.filter(F.col("tiles") > 1).isEmpty():
        verified_edges = verify(_assign_candidate_tiles(shared_blocks, tiles))
    else:
        hub_edges = verify(_assign_hub_tiles(tiles))
        regrouped_tiles = _assign_tiles(
            _regroup_by_component(home_groups, hub_edges), tile_shingles
        )
        verified_edges = hub_edges.union(
            verify(_assign_candidate_tiles(shared_blocks, regrouped_tiles))
        )
    labelled = _assign_components(doc_digests, distinct_sets, verified_edges)
    return labelled if count_links else labelled.drop("n_links")


def _compute_sketches(
    shingle_words: int, threshold: JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and band, with its block ``keys`` and how many the join can skip (``spare``)."""
    for batch in split_batches_by_size(batches):
        shingles, sizes = compute_shingle_sets(batch["text"], shingle_words)
        offsets = counts_to_offsets(sizes)
        digests = pa.array(
            [
                blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets)
            ]
        )
        min_bands, own_bands = threshold.bands(sizes)
        text_idx = parent_indices(own_bands - min_bands + 1)
        bands = concat_ranges(min_bands, own_bands - min_bands + 1)
        block_counts = threshold.blocks(bands)
        keys = compute_block_keys(
            shingles[concat_ranges(offsets[text_idx], sizes[text_idx])],
            sizes[text_idx],
            block_counts,
            bands,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "n_shingles": sizes[text_idx],
                "digest": digests.take(text_idx),
                "band": bands,
                "own_band": bands == own_bands[text_idx],
                "spare": block_counts
                - threshold.max_difference(
                    np.minimum(sizes[text_idx], BAND_UPPER_BOUNDS[bands])
                )
                - 1,
                "keys": pa.ListArray.from_arrays(
                    counts_to_offsets(block_counts), keys.view(np.int64)
                ),
            }
        )


def _find_shared_rare_blocks(
    sketches: DataFrame, n_blocks: int, distinct_sets: DataFrame
) -> DataFrame:
    """Return each distinct set's rarest blocks that another set shares, with the smallest id per block as ``first``."""
    buckets = max(
        sketches.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_blocks / _BLOCKS_PER_BUCKET),
    )
    packed_blocks = sketches.select("doc_id", "band", "keys").mapInArrow(
        partial(_partition_blocks, buckets), PACKED_RECORDS_SCHEMA
    )
    duplicate_blocks = packed_blocks.groupBy("bucket").applyInArrow(
        _drop_unique_blocks, "key long, doc_id long, band long"
    )
    distinct_sketches = sketches.drop("digest", "keys").join(
        distinct_sets, "doc_id", "left_semi"
    )
    duplicate_blocks = materialize(
        duplicate_blocks.join(distinct_sketches, _SKETCH_KEY)
    )
    frequency_window = Window.partitionBy(*_SKETCH_KEY).orderBy(
        F.desc("group_rows"), "key"
    )
    ranked = with_group_aggregates(duplicate_blocks, ["key"]).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    is_candidate = (F.col("rank") > F.col("spare")) & (F.col("group_rows") > 1)
    rare_blocks = materialize(
        ranked.filter(is_candidate).drop("group_rows", "rank", "spare")
    )
    key_stats = rare_blocks.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min("doc_id").alias("first"),
        F.bool_or("own_band").alias("in_band"),
    )
    shared_keys = SkewAwareLookup(
        key_stats.filter((F.col("members") > 1) & F.col("in_band")), ["key"], "members"
    )
    return materialize(
        shared_keys.join_to(rare_blocks).select(
            "key", "doc_id", "n_shingles", "band", "first"
        )
    )


def _partition_blocks(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition blocks into packed records of (key, doc_id, band, whether the key is duplicated in its batch).

    Only one record of a duplicated key needs to reach the key's bucket. The rest are salted to avoid skew.
    """
    for batch in split_batches_by_size(
        batches, _BLOCKS_PER_BUCKET, lambda rows: rows["keys"].value_lengths()
    ):
        keys = batch["keys"].flatten().to_numpy()
        row_idx = parent_indices(batch["keys"].value_lengths().to_numpy())
        order, is_first, is_duplicate = sort_into_groups(keys)
        keys, row_idx = keys[order], row_idx[order]
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        bands = batch["band"].to_numpy()[row_idx]
        partition_keys = np.where(
            is_first, keys, keys ^ splitmix64(doc_ids).view(np.int64)
        )
        yield pack_records(
            np.column_stack([keys, doc_ids, bands, is_duplicate]),
            partition_keys % buckets,
        )


def _drop_unique_blocks(parcels: pa.Table) -> pa.Table:
    blocks = unpack_records(parcels, 4)
    order, _, is_duplicate = sort_into_groups(blocks[:, 0])
    keys, doc_ids, bands, _ = blocks[order[is_duplicate | (blocks[order, 3] == 1)]].T
    return pa.table({"key": keys, "doc_id": doc_ids, "band": bands})


def _assign_tiles(home_groups: DataFrame, tile_shingles: int) -> DataFrame:
    """Add each sketch's ``tile`` and the number of ``tiles`` in its ``home`` group.

    ``home`` is the smallest id among a document and its candidates, so most near-duplicates share a tile and are
    shuffled once. A group too large for one tile is hash-partitioned across several.
    """
    doc_weight = F.greatest(
        F.col("n_shingles"), F.lit(round(tile_shingles * _MIN_TILE_SHARE))
    )
    with_tile_counts = with_group_aggregates(
        home_groups,
        ["band", "home", "connected"],
        F.ceil(F.sum(doc_weight) / tile_shingles).alias("tiles"),
    )
    return materialize(
        with_tile_counts.withColumn(
            "tile", _tile_id(F.pmod(F.xxhash64("doc_id"), "tiles"))
        )
    )


def _tile_id(number: Column) -> Column:
    return F.xxhash64("home", "connected", number.cast("long"))


def _assign_candidate_tiles(shared_blocks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Pair each document with the tiles of documents it shares a block with, skipping those already connected to it."""
    known_component = F.when(F.col("connected"), F.array("home")).otherwise(F.array())
    tiled_blocks = shared_blocks.join(tiles, _SKETCH_KEY).select(
        "key", *_SKETCH_KEY, "tile", known_component.alias("own_circle")
    )
    other_tiles = tiled_blocks.select(
        "key", F.col("own_circle").alias("circle"), F.col("tile").alias("other")
    ).distinct()
    needs_comparison = (F.size("circle") == 0) | (
        F.col("circle") != F.col("own_circle")
    )
    with_components = tiled_blocks.join(
        other_tiles.select("key", "circle").distinct(), "key"
    ).filter(needs_comparison)
    return _materialize_assignments(
        with_components.join(other_tiles, ["key", "circle"])
    )


def _assign_hub_tiles(tiles: DataFrame) -> DataFrame:
    """Pair every tile of a multi-tile group with the first (hub) tile, connecting dense clusters with linear work."""
    hub_tile = _tile_id(F.lit(0))
    all_tiles = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), _tile_id)
    other_tiles = F.when(F.col("tile") == hub_tile, all_tiles).otherwise(
        F.array(hub_tile)
    )
    return _materialize_assignments(
        tiles.filter(F.col("tiles") > 1).withColumn("other", F.explode(other_tiles))
    )


def _materialize_assignments(assignments: DataFrame) -> DataFrame:
    tile_pair = [
        F.least("tile", "other").alias("low_tile"),
        F.greatest("tile", "other").alias("high_tile"),
    ]
    return materialize(assignments.select(*_SKETCH_KEY, "tile", *tile_pair).distinct())


def _regroup_by_component(
    home_groups: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    """Move each connected component found so far into its own ``home`` group."""
    components = _find_components(verified_edges).select(
        F.col("node").alias("doc_id"), "root"
    )
    updated_columns = {
        "home": F.coalesce("root", "home"),
        "connected": F.col("root").isNotNull(),
    }
    return materialize(
        home_groups.join(components, "doc_id", "left")
        .withColumns(updated_columns)
        .drop("root")
    )


def _verify_candidates(
    group: pa.Table, shingle_words: int, threshold: JaccardThreshold
) -> pa.Table:
    """Return each linked ``node`` in a tile or tile pair, with its link count and the smallest node it can reach."""
    group = group.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    group = group.filter(mark_run_starts(group["doc_id"].to_numpy()))
    doc_ids, copies, tiles, bands = (
        group[name].to_numpy() for name in ("doc_id", "copies", "tile", "band")
    )
    shingles, sizes = compute_shingle_sets(
        group["text"].combine_chunks(), shingle_words
    )
    sketches = compute_parity_sketches(
        shingles, sizes, threshold.blocks(bands)
    ).reshape(len(sizes), -1)
    offsets = counts_to_offsets(sizes)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    last_seen_in = np.full(len(shingle_ids), -1, dtype=np.int32)
    roots = doc_ids.copy()
    link_counts = np.zeros_like(doc_ids)

    low_tile_end = np.searchsorted(tiles, tiles[0], "right")
    high_tile_start = np.searchsorted(tiles, tiles[-1])
    for i in range(min(low_tile_end, len(sizes) - 1)):
        start = max(i + 1, high_tile_start)
        min_sizes = np.minimum(sizes[i], sizes[start:])
        distances = np.bitwise_count(sketches[start:] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        in_band = min_sizes <= BAND_UPPER_BOUNDS[bands[0]]
        candidates = start + np.flatnonzero(
            in_band & (distances <= threshold.max_difference(min_sizes))
        )
        if not len(candidates):
            continue
        last_seen_in[shingle_ids[offsets[i] : offsets[i + 1]]] = i
        is_shared = (
            last_seen_in[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == i
        )
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            threshold.is_met(
                intersection_sizes, sizes[i] + sizes[candidates] - intersection_sizes
            )
        ]
        link_counts[i] += copies[matches].sum()
        link_counts[matches] += copies[i]
        roots_to_merge = roots[np.append(matches, i)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": doc_ids, "neighbour": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_components(verified_edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and the ``root`` of its connected component."""
    roots = connected_components(
        verified_edges.filter(F.col("neighbour") < F.col("node")).drop("links")
    )
    nodes = (
        verified_edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    return nodes.withColumn("root", F.coalesce("root", "node"))


def _assign_components(
    doc_digests: DataFrame, distinct_sets: DataFrame, verified_edges: DataFrame
) -> DataFrame:
    """Label each document with its set's component and link count, including links to documents with the same set."""
    set_components = (
        distinct_sets.withColumnRenamed("doc_id", "node")
        .join(_find_components(verified_edges), "node", "left")
        .fillna({"links": 0})
    )
    n_links = F.col("links") + F.col("copies") - 1
    labelled = SkewAwareLookup(
        set_components.filter(n_links > 0), ["digest"], "copies"
    ).join_to(doc_digests, "left")
    component_id = F.coalesce("root", "node", "doc_id").alias("component_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id,
        F.coalesce(n_links, F.lit(0)).alias("n_links"),
    )
