"""SimHash fingerprints of windows (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from __future__ import annotations

import numpy as np

from wattlake.llm.kernels.arrays import merge_spans, parent_indices, concat_ranges

_BLOCKS, _BLOCK_BITS = 5, 13


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each feature window's SimHash: a bit is set if hashes with over half the window's weight have it set."""
    merged_starts, merged_ends = merge_spans(starts, ends)
    feature_idx = concat_ranges(merged_starts, merged_ends - merged_starts)
    bits = np.unpackbits(
        hashes[feature_idx].view(np.uint8).reshape(-1, 8), axis=1
    ).view(np.int8)
    prefix_sums = np.zeros((len(feature_idx) + 1, 64), dtype=np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[feature_idx, None].astype(np.int32),
        axis=0,
        out=prefix_sums[1:],
    )
    offsets = np.searchsorted(feature_idx, starts)
    return (
        np.packbits(
            prefix_sums[offsets + ends - starts] - prefix_sums[offsets] > 0, axis=1
        )
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """Finds all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into five blocks. If two differ in at most ``radius`` bits, at least one block differs in
    at most ``radius // 5`` bits. Each block is therefore indexed under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // _BLOCKS
        )
        keys = (
            _block_keys(fingerprints)[:, :, None] ^ flip_masks.astype(np.uint16)
        ).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.entries = (order // (_BLOCKS * len(flip_masks))).astype(np.int32)

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of every pair within the radius."""
        keys = _block_keys(queries).ravel()
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - starts
        query_idx = parent_indices(counts) // _BLOCKS
        entry_idx = self.entries[concat_ranges(starts, counts)]
        distances = np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
        matches = np.flatnonzero(distances <= self.radius)
        matches = matches[
            np.unique(
                query_idx[matches] * len(self.fingerprints) + entry_idx[matches],
                return_index=True,
            )[1]
        ]
        return query_idx[matches], entry_idx[matches], distances[matches]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a key per fingerprint and block: the block index followed by the block's bits."""
    block_idx = np.arange(_BLOCKS, dtype=np.uint64)
    values = (fingerprints[:, None] >> (block_idx * _BLOCK_BITS)) % (1 << _BLOCK_BITS)
    return (block_idx << _BLOCK_BITS | values).astype(np.uint16)
