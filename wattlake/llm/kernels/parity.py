"""Shingle sets, their parity sketches, and the size bands within which sketches are compared.

A sketch is an array of 64-bit blocks in which each shingle flips one bit. Shingles shared by two sets flip the same
bits in both, so the Hamming distance between two sketches is at most the size of the sets' symmetric difference.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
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
from wattlake.llm.kernels.words import split_words

# Maximum set size of each band.
BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(60))).astype(np.int64)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the set size bounds it implies, computed in exact integer arithmetic."""

    similarity: Fraction

    def is_met(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether pairs with these intersection and union sizes meet the threshold."""
        return (
            intersection_sizes * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any similar set."""
        return sizes * self.similarity.denominator // self.similarity.numerator - sizes

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each size, the lowest band that can contain a similar set and the band of the size itself."""
        min_sizes = -(-sizes * self.similarity.numerator // self.similarity.denominator)
        return np.searchsorted(BAND_UPPER_BOUNDS, min_sizes), np.searchsorted(
            BAND_UPPER_BOUNDS, sizes
        )

    def blocks(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's blocks per sketch: about 1.5 times the number that can differ between similar sets."""
        return 3 * self.max_difference(BAND_UPPER_BOUNDS[bands]) // 2 + 3


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and the size of each set."""
    hashes, counts = split_words(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_idx = parent_indices(counts)
    is_first = mark_run_starts(text_idx, hashes)
    return hashes[is_first], np.bincount(text_idx[is_first], minlength=len(counts))


def compute_parity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Return the sketch blocks of all sets, concatenated into one flat array."""
    return _xor_into_blocks(
        np.uint64(1) << (shingles & 63), shingles, sizes, block_counts
    )


def compute_block_keys(
    shingles: np.ndarray, sizes: np.ndarray, block_counts: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Return a join key per block that matches across two sketches unless a differing shingle hashes to the block.

    Blocks have few bits set and would often collide in a large corpus. The key therefore also includes the XOR of the
    full hashes of the block's shingles, in which shared shingles cancel out in the same way.
    """
    checksums = _xor_into_blocks(shingles, shingles, sizes, block_counts)
    return splitmix64(
        splitmix64(
            splitmix64(concat_ranges(bands << 40, block_counts))
            ^ compute_parity_sketches(shingles, sizes, block_counts)
        )
        ^ checksums
    )


def _xor_into_blocks(
    values: np.ndarray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    block_counts: np.ndarray,
) -> np.ndarray:
    offsets = counts_to_offsets(block_counts)
    block_idx = ((shingles >> 34).view(np.int64) * np.repeat(block_counts, sizes)) >> 30
    result = np.zeros(offsets[-1], dtype=np.uint64)
    np.bitwise_xor.at(result, np.repeat(offsets[:-1], sizes) + block_idx, values)
    return result
