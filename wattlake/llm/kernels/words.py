"""Extract words and shingles from a batch of texts directly on Arrow buffers, without creating Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattlake.llm.kernels.arrays import (
    mark_run_starts,
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)

# A batch's intermediate arrays use about 20 times as much memory as its texts.
BATCH_BYTES = 2 << 20

_NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
_TERM_BYTE_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_SHINGLE_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as byte spans of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return split_at_offsets(self.data, boundaries).take(
            2 * np.arange(len(self.starts))
        )

    def passages(self, first_words: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return the bytes of each passage, given its first word index and word count, including inner whitespace."""
        spans = zip(
            self.starts[first_words].tolist(),
            self.ends[first_words + word_counts - 1].tolist(),
            strict=True,
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        unaligned = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return unaligned[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hash_sums = splitmix64(self.read(self.starts, lengths))
        extra_chunks = (lengths - 1) // 8
        word_idx = parent_indices(extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = splitmix64(
            self.read(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
        )
        np.add.at(
            hash_sums,
            word_idx,
            splitmix64(chunk_hashes + chunk_offsets.view(np.uint64)),
        )
        return splitmix64(hash_sums + lengths.view(np.uint64))

    def shingles(
        self, size: int, keep_short: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in order, and the shingle count per text.

        With ``keep_short``, a non-empty text with fewer than ``size`` words yields one shingle of all its words.
        """
        counts = self.counts
        hashes = np.append(self.hashes(), np.zeros(size, dtype=np.uint64))
        rolling_hashes = hashes[:-size].copy()
        for shift in range(1, size):
            rolling_hashes *= _SHINGLE_BASE
            rolling_hashes += hashes[shift : shift - size]
        is_short = (counts > 0) & (counts < size) & keep_short
        short_starts = self.offsets[:-1][is_short]
        short_hashes = np.zeros(is_short.sum(), dtype=np.uint64)
        for shift in range(size):
            short_hashes = short_hashes * _SHINGLE_BASE + hashes[
                short_starts + shift
            ] * (shift < counts[is_short])
        rolling_hashes[short_starts] = short_hashes
        shingle_counts = np.maximum(counts - size + 1, is_short)
        return (
            splitmix64(
                rolling_hashes[concat_ranges(self.offsets[:-1], shingle_counts)]
            ),
            shingle_counts,
        )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, without normalization."""
    return _split_by_mask(texts, _NON_WHITESPACE_MASK)


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of Unicode letters and digits."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return _split_by_mask(
        pc.replace_substring_regex(lowercased, _NON_ASCII_SEPARATORS, " "),
        _TERM_BYTE_MASK,
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    max_size: int = BATCH_BYTES,
    get_row_sizes: Callable[[pa.RecordBatch], pa.Array] = lambda rows: pc.binary_length(
        rows["text"]
    ),
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's total row size, excluding its last row, is at most ``max_size``."""
    for batch in batches:
        row_offsets = counts_to_offsets(get_row_sizes(batch).fill_null(0).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(row_offsets // max_size)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _split_by_mask(texts: pa.Array, word_byte_mask: bytes) -> WordSpans:
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, text_starts = text_bytes(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    )
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.translate(word_byte_mask), dtype=bool), prepend=False
        )
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )
