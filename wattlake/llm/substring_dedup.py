"""Exact substring deduplication using sharded Aho-Corasick automata.

1. **Find candidates.** Fingerprint every sliding window to find which passages of a document recur later, and in
   which shards of the corpus.
2. **Build automata.** Extract those passages from their first occurrence. Each shard compiles only the passages
   that recur in it, so automaton size is independent of corpus size and no document is scanned by every automaton.
3. **Match.** Scan each document with its shard's automata, which find all occurrences by exact word match. Only
   these matches are removed, so a fingerprint collision cannot cause a false removal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattlake.llm.corpus import select_texts_with_id
from wattlake.llm.kernels.arrays import (
    mark_run_starts,
    merge_spans,
    splitmix64,
    concat_ranges,
    sort_into_groups,
)
from wattlake.llm.kernels.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_records,
    unpack_records,
)
from wattlake.llm.kernels.words import WordSpans, split_batches_by_size, split_words
from wattlake.llm.passages import extract_passages
from wattlake.scaling.scratch import keeps_only_result, materialize

# Split passages at every 64th source window. This bounds their length and lets near-duplicates share passages.
_PASSAGE_WINDOWS = 64
# An automaton uses about 40 times as much memory as its passages.
_AUTOMATON_BYTES = 1 << 20
_LETTERS_PER_WORD = 3

_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Words are
    split on ASCII whitespace and compared without normalisation.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the half-open word spans ``removed``,
    and the remaining ``text`` with its original formatting. Nothing is removed from null, empty or short texts.
    Duplicate rows do not count as earlier than each other, so they all get the same result. Rows with a null id
    are dropped.

    ``shard_bytes`` is the mean text size per shard and does not affect the result.
    """
    texts = select_texts_with_id(docs)
    shards = _choose_shard_count(texts, shard_bytes)
    passages = recurring_passages(texts, window, shards)
    texts_by_shard = texts.withColumn("shard", F.pmod("doc_id", F.lit(shards))).groupBy(
        "shard"
    )
    return texts_by_shard.cogroup(passages.groupBy("shard")).applyInArrow(
        _clean_shard, from_arrow_schema(_CLEANED_SCHEMA)
    )


@keeps_only_result
def recurring_passages(texts: DataFrame, window: int, shards: int) -> DataFrame:
    """Return the ``text`` of each passage that recurs in a ``shard``, with an earlier copy's ``doc_id`` and ``start``.

    Every window in a shard that also starts earlier is covered by an occurrence of one of that shard's passages.
    """
    # Sort so that a retried task produces the same batches, since batching determines which windows are salted.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    fingerprints = sorted_texts.mapInArrow(
        partial(_fingerprint_windows, window=window, buckets=shards),
        PACKED_RECORDS_SCHEMA,
    )
    duplicates = fingerprints.groupBy("bucket").applyInArrow(
        lambda packed: _link_duplicates_to_sources(packed, shards),
        PACKED_RECORDS_SCHEMA,
    )
    passage_spans = materialize(
        duplicates.groupBy("bucket").applyInArrow(
            lambda packed: _merge_consecutive_windows(packed, window),
            "shard long, doc_id long, start long, n_words long",
        )
    )
    join_keys = ["doc_id", "start", "n_words"]
    return passage_spans.join(
        extract_passages(texts, passage_spans.select(*join_keys)), join_keys
    )


def _choose_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return a prime shard count, so that ids with a fixed stride are still distributed evenly."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    min_shards = max(
        2,
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / shard_bytes),
    )
    return next(
        n
        for n in count(min_shards)
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed (fingerprint, doc_id, start) records for every window.

    Among identical windows in a batch, only the earliest is emitted with its original fingerprint. The whole group
    is emitted with a salted fingerprint, so that a very common passage does not skew one bucket.
    """
    for batch in split_batches_by_size(batches):
        hashes, counts = split_words(batch["text"]).shingles(window, keep_short=False)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        starts = concat_ranges(0, counts)
        windows = np.column_stack([hashes.view(np.int64), doc_ids, starts])
        duplicate_idx, source_idx = _find_duplicate_windows(windows)
        windows[duplicate_idx, 0] ^= splitmix64(doc_ids[source_idx]).view(np.int64)
        salted_sources = windows[source_idx[mark_run_starts(source_idx)]]
        salted_sources[:, 0] ^= splitmix64(salted_sources[:, 1]).view(np.int64)
        windows = np.concatenate([windows, salted_sources])
        yield pack_records(windows, windows[:, 0] % buckets)


def _find_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose fingerprint occurs earlier in the corpus, and of each one's first occurrence."""
    order, is_group_start, has_duplicates = sort_into_groups(windows[:, 0])
    order = order[has_duplicates]
    is_group_start = is_group_start[has_duplicates]
    group_ids = np.cumsum(is_group_start) - 1
    order = order[np.lexsort((windows[order, 2], windows[order, 1], group_ids))]
    return order[~is_group_start], order[is_group_start][group_ids[~is_group_start]]


def _link_duplicates_to_sources(packed: pa.Table, shards: int) -> pa.Table:
    """Return a packed (doc_id, start, source doc_id, source start) record per duplicate window, keyed by its shard."""
    windows = unpack_records(packed, 3)
    duplicate_idx, source_idx = _find_duplicate_windows(windows)
    duplicates = np.hstack([windows[duplicate_idx, 1:], windows[source_idx, 1:]])
    return pa.table(pack_records(duplicates, duplicates[:, 0] % shards))


def _merge_consecutive_windows(packed: pa.Table, window: int) -> pa.Table:
    """Return a shard's distinct passages by merging windows that are consecutive in both duplicate and source."""
    duplicates = unpack_records(packed, 4)
    doc_ids, starts, source_ids, source_starts = duplicates[
        np.lexsort((duplicates[:, 1], duplicates[:, 0]))
    ].T
    row_idx = np.arange(len(starts))
    is_run_start = mark_run_starts(
        doc_ids,
        starts - row_idx,
        source_ids,
        source_starts - row_idx,
        source_starts // _PASSAGE_WINDOWS,
    )
    run_starts = np.flatnonzero(is_run_start)
    passages = {
        "shard": pa.repeat(packed["bucket"][0], len(run_starts)),
        "doc_id": source_ids[run_starts],
        "start": source_starts[run_starts],
        "n_words": np.diff(run_starts, append=len(starts)) + window - 1,
    }
    return pa.table(passages).group_by(list(passages), use_threads=False).aggregate([])


class _PhraseAutomaton:
    """An Aho-Corasick automaton over passages, with each word encoded as its vocabulary index."""

    def __init__(self, passages: pa.RecordBatch):
        # Adding a passage overwrites any with the same words, so sort descending to keep the earliest.
        passages = passages.sort_by([("doc_id", "descending"), ("start", "descending")])
        words = split_words(passages["text"])
        self.doc_ids = passages["doc_id"].to_numpy()
        self.starts = passages["start"].to_numpy()
        self.lengths = words.counts
        self.vocabulary = words.strings().unique()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx, phrase in enumerate(self._spell(words)):
            self.automaton.add_word(phrase, passage_idx)
        self.automaton.make_automaton()

    def later_copies(
        self, words: WordSpans, doc_ids: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per document, the merged word spans of matches that occur after their source passage."""
        for doc_id, encoded_text in zip(doc_ids, self._spell(words), strict=True):
            matches = np.fromiter(
                chain.from_iterable(self.automaton.iter(encoded_text)), dtype=np.int64
            )
            ends = matches[0::2] // _LETTERS_PER_WORD + 1
            passage_idx = matches[1::2]
            starts = ends - self.lengths[passage_idx]
            source_ids = self.doc_ids[passage_idx]
            is_duplicate = (source_ids < doc_id) | (
                (source_ids == doc_id) & (self.starts[passage_idx] < starts)
            )
            yield merge_spans(starts[is_duplicate], ends[is_duplicate])

    def _spell(self, words: WordSpans) -> list[str]:
        """Encode each text as a string of fixed-width word ids.

        Each digit position uses its own character range, so a match can only start at a word boundary.
        """
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        digits = np.column_stack(
            [1 + word_ids % 32, 33 + word_ids // 32 % 32, 65 + word_ids // 1024]
        )
        encoded = digits.astype("<u4").tobytes().decode("utf-32-le")
        return [
            encoded[start:end]
            for start, end in pairwise((_LETTERS_PER_WORD * words.offsets).tolist())
        ]


def _clean_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    words = split_words(docs["text"].combine_chunks())
    doc_ids = docs["doc_id"].to_pylist()
    passage_batches = split_batches_by_size(
        passages.combine_chunks().to_batches(), _AUTOMATON_BYTES
    )
    spans_by_batch = [
        list(_PhraseAutomaton(batch).later_copies(words, doc_ids))
        for batch in passage_batches
    ]
    rows = []
    for text_idx, (doc_id, *spans) in enumerate(
        zip(doc_ids, *spans_by_batch, strict=True)
    ):
        starts, ends = merge_spans(
            *np.hstack([np.empty((2, 0), dtype=np.int64), *spans])
        )
        rows.append({"doc_id": doc_id, **_remove_spans(words, text_idx, starts, ends)})
    return pa.Table.from_pylist(rows, _CLEANED_SCHEMA)


def _remove_spans(
    words: WordSpans, text_idx: int, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Remove word spans and their trailing whitespace from one text, and return it with removal statistics."""
    first_word, end_word = words.offsets[text_idx : text_idx + 2]
    text_start = words.text_starts[text_idx]
    text_end = words.text_starts[text_idx + 1] - 1
    byte_offsets = np.append(words.starts[first_word:end_word], text_end)
    retained_ranges = zip(
        [text_start, *byte_offsets[ends]],
        [*byte_offsets[starts], text_end],
        strict=True,
    )
    return {
        "n_words": end_word - first_word,
        "n_removed": (ends - starts).sum(),
        "removed": list(zip(starts.tolist(), ends.tolist(), strict=True)),
        "text": b"".join(
            words.data[start:stop] for start, stop in retained_ranges
        ).decode(errors="replace"),
    }
