"""Detect benchmark contamination in documents by comparing weighted shingles over sliding windows.

An item-length window slides over each document one word at a time, and matches are determined by exact weighted
shingle similarity. A window is pruned only if it cannot reach the threshold: it overlaps too little with the benchmark
as a whole, contains none of the item's rarest shingles, or overlaps too little with the item. Pruning eliminates nearly
all the work without affecting results. SimHash distance is informational only, as it can be large for similar windows.

The benchmark is broadcast in blocks of bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattlake.llm.corpus import select_texts_with_id
from wattlake.llm.kernels.arrays import (
    mark_run_starts,
    merge_spans,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from wattlake.llm.kernels.simhash import window_fingerprints
from wattlake.llm.kernels.words import split_batches_by_size, split_terms
from wattlake.scaling.ranking import running_total_in_slices
from wattlake.scaling.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)
# Longer words are rarer and more informative, up to about this many bytes.
_MAX_WORD_WEIGHT = 12
# Memory overhead of an item's index entries, in equivalent bytes of text.
_ITEM_BYTES = 100
_FILTER_BITS = 24


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find exact and near-duplicate occurrences of benchmark items (``item_id``, ``text``) in documents.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and layout. Shingles are
    weighted by the length of their words. The similarity of a window and an item is their shared weight divided by
    their mean weight (weighted Dice coefficient). Every pair with a window that reaches ``similarity`` is found.

    Returns ``doc_id``, ``item_id`` and the best window's word offset ``start``, SimHash ``distance`` and
    ``similarity``, with ties broken by the earliest window. A document shorter than an item is treated as one window.
    An item shorter than a shingle matches only a document with the same words, and text that is null or has no words
    never matches. Duplicate rows count once, and documents with a null id are dropped.

    The documents are scanned once per ``block_bytes`` of benchmark data. The block size does not affect the result.
    """
    texts = select_texts_with_id(docs)
    block_results = []
    for items in _split_benchmark(benchmark, block_bytes):
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
        search = partial(_find_leaks, broadcast_items, shingle_words, similarity)
        block_results.append(
            materialize(texts.mapInArrow(search, from_arrow_schema(_LEAKS_SCHEMA)))
        )
        broadcast_items.destroy()
    return reduce(DataFrame.union, block_results).distinct()


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, each at most ``block_bytes`` excluding its last item."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    with_offsets = running_total_in_slices(
        items, [], items.columns, F.octet_length("text") + _ITEM_BYTES
    )
    with_blocks = with_offsets.select(
        *items.columns, F.floor(F.col("weight_before") / block_bytes).alias("block")
    )
    with_blocks, metrics = materialize_with_metrics(
        with_blocks, blocks=F.collect_set("block")
    )
    for block_id in metrics["blocks"] or [0]:
        yield with_blocks.where(F.col("block") == block_id).toArrow()


def _find_leaks(
    items: Broadcast[pa.Table],
    shingle_words: int,
    similarity: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = _BenchmarkIndex(
        _Shingles(items.value["text"].combine_chunks(), shingle_words), similarity
    )
    item_ids = items.value["item_id"].to_pylist()
    for batch in split_batches_by_size(batches):
        doc_ids = batch["doc_id"].to_pylist()
        matches = index.best_matches(_Shingles(batch["text"], shingle_words))
        rows = [
            {"doc_id": doc_ids[doc], "item_id": item_ids[item], **match}
            for (doc, item), match in matches.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _LEAKS_SCHEMA)


class _Shingles:
    """Weighted shingles for a batch of texts, stored in order in flat arrays. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, size: int):
        words = split_terms(texts)
        self.hashes, self.counts = words.shingles(size)
        self.offsets = counts_to_offsets(self.counts)
        prefix_sum = counts_to_offsets(
            np.minimum(words.ends - words.starts, _MAX_WORD_WEIGHT)
        )
        starts = concat_ranges(words.offsets[:-1], self.counts)
        self.weights = (
            prefix_sum[starts + np.repeat(np.minimum(words.counts, size), self.counts)]
            - prefix_sum[starts]
        )
        self.weight_before = counts_to_offsets(self.weights)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fingerprint(self, start: int, end: int) -> int:
        return int(
            window_fingerprints(
                self.hashes, self.weights, np.array([start]), np.array([end])
            )[0]
        )

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        weights = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(),
            self.weights[start:end].tolist(),
            strict=True,
        ):
            weights[shingle] += weight
        return weights


class _BenchmarkIndex:
    """A block of benchmark items, with one inverted index of their rarest shingles per item length."""

    def __init__(self, items: _Shingles, similarity: float):
        self.items, self.similarity = items, similarity
        self.may_hold = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.may_hold[_filter_slots(items.hashes)] = True
        self.item_weights = np.diff(items.weight_before[items.offsets])
        rare_positions = self._rarest_shingles()
        rare_positions = rare_positions[np.argsort(items.hashes[rare_positions])]
        postings = items.text_at(rare_positions)
        self.by_length = {}
        for length in np.unique(items.counts[items.counts > 0]):
            min_weight = self.item_weights[items.counts == length].min()
            mask = items.counts[postings] == length
            self.by_length[length] = (
                min_weight,
                items.hashes[rare_positions[mask]],
                postings[mask],
            )

    def best_matches(self, docs: _Shingles) -> dict[tuple[int, int], dict]:
        """Return the best verified window for each matching (document index, item index) pair."""
        matches = {}
        for item, starts, ends in self._candidates(docs):
            item_span = self.items.offsets[item : item + 2]
            for doc, (similarity, start, end) in self._best_windows(
                docs, item, starts, ends
            ).items():
                word_offset = start - docs.offsets[doc]
                distance = (
                    docs.fingerprint(start, end) ^ self.items.fingerprint(*item_span)
                ).bit_count()
                matches[doc, item] = {
                    "start": word_offset,
                    "distance": distance,
                    "similarity": similarity,
                }
        return matches

    def _rarest_shingles(self) -> np.ndarray:
        """Return the positions of each item's rarest shingles, enough that any match must contain one (prefix filter).

        A window's weight is at least the shared weight, so similarity ``s`` requires sharing at least
        ``s / (2 - s)`` of the item's weight.
        """
        items = self.items
        item_indices = parent_indices(self.items.counts)
        _, shingle_ids, frequencies = np.unique(
            items.hashes, return_inverse=True, return_counts=True
        )
        frequency_order = np.lexsort((-frequencies[shingle_ids], item_indices))
        prefix_sum = (
            np.cumsum(items.weights[frequency_order])
            - items.weight_before[items.offsets[item_indices]]
        )
        return frequency_order[
            2 * prefix_sum / (prefix_sum + self.item_weights[item_indices])
            >= self.similarity
        ]

    def _candidates(
        self, docs: _Shingles
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each candidate item with the starts and ends of its candidate windows, with no false negatives."""
        in_filter = self.may_hold[_filter_slots(docs.hashes)]
        filter_hits = np.flatnonzero(in_filter)
        hit_cumsum = counts_to_offsets(docs.weights * in_filter)
        for length, (min_weight, rare_hashes, postings) in self.by_length.items():
            starts, ends = _get_covering_windows(docs, filter_hits, length)
            weights = docs.weight_before[ends] - docs.weight_before[starts]
            is_candidate = (
                2 * (hit_cumsum[ends] - hit_cumsum[starts]) / (weights + min_weight)
                >= self.similarity
            )
            positions = _get_covered_positions(starts[is_candidate], ends[is_candidate])
            posting_starts = np.searchsorted(rare_hashes, docs.hashes[positions])
            posting_counts = (
                np.searchsorted(rare_hashes, docs.hashes[positions], "right")
                - posting_starts
            )
            hits = np.flatnonzero(posting_counts)
            hits = hits[np.argsort(posting_starts[hits])]
            run_starts = np.flatnonzero(mark_run_starts(posting_starts[hits]))
            # Items with the same shingle share one positions array, to avoid holding all pairs in memory.
            positions_by_item = defaultdict(list)
            for hit, hit_positions in zip(
                hits[run_starts], np.split(positions[hits], run_starts)[1:], strict=True
            ):
                for item in set(
                    postings[
                        posting_starts[hit] : posting_starts[hit] + posting_counts[hit]
                    ].tolist()
                ):
                    positions_by_item[item].append(hit_positions)
            for item, position_arrays in positions_by_item.items():
                yield item, *_get_covering_windows(
                    docs, np.concatenate(position_arrays), length
                )

    def _best_windows(
        self, docs: _Shingles, item: int, starts: np.ndarray, ends: np.ndarray
    ) -> dict[int, tuple]:
        """Return (similarity, start, end) of the best window per matching document, preferring the earliest on ties."""
        item_start, item_end = self.items.offsets[item : item + 2]
        positions = _get_covered_positions(starts, ends)
        overlap_cumsum = counts_to_offsets(
            docs.weights[positions]
            * np.isin(docs.hashes[positions], self.items.hashes[item_start:item_end])
        )
        overlap = (
            overlap_cumsum[np.searchsorted(positions, ends)]
            - overlap_cumsum[np.searchsorted(positions, starts)]
        )
        # This bound is exact unless a window repeats a shingle more often than the item does.
        upper_bounds = (
            2
            * overlap
            / (
                docs.weight_before[ends]
                - docs.weight_before[starts]
                + self.item_weights[item]
            )
        )
        order = np.flatnonzero(upper_bounds >= self.similarity)
        order = order[np.argsort(-upper_bounds[order], kind="stable")]
        windows = (
            docs.text_at(starts[order]),
            starts[order],
            ends[order],
            upper_bounds[order],
        )
        best_by_doc = {}
        item_bag = self.items.bag(item_start, item_end)
        for doc, start, end, upper_bound in zip(
            *(column.tolist() for column in windows), strict=True
        ):
            best_score = (
                (best_by_doc[doc][0], -best_by_doc[doc][1])
                if doc in best_by_doc
                else (0, 0)
            )
            if (upper_bound, -start) > best_score:
                window_bag = docs.bag(start, end)
                similarity = (
                    2
                    * (window_bag & item_bag).total()
                    / (window_bag.total() + item_bag.total())
                )
                if similarity >= self.similarity and (similarity, -start) > best_score:
                    best_by_doc[doc] = similarity, start, end
        return best_by_doc


def _get_covered_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted positions covered by at least one window."""
    merged_starts, merged_ends = merge_spans(starts, ends)
    return concat_ranges(merged_starts, merged_ends - merged_starts)


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _get_covering_windows(
    docs: _Shingles, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all windows of ``length`` shingles that contain any of ``positions``."""
    doc_indices = docs.text_at(positions)
    min_start = docs.offsets[doc_indices]
    max_start = np.maximum(min_start, docs.offsets[doc_indices + 1] - length)
    lower, upper = merge_spans(
        np.maximum(min_start, positions - length + 1),
        np.minimum(max_start, positions) + 1,
    )
    starts = concat_ranges(lower, upper - lower)
    return starts, np.minimum(starts + length, docs.offsets[docs.text_at(starts) + 1])
