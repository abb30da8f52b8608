"""Reproducible random sampling from populations too large to materialize."""

from __future__ import annotations

import numpy as np

from wattlake.llm.kernels.arrays import splitmix64

_FEISTEL_ROUNDS = 6


def multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one samples every item with equal probability, then corrects
    any shortfall or surplus the same way until the size is exact. Every step treats items uniformly, so all subsets
    are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def permute_ranks(ranks: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each rank through the pseudo-random permutation of ``range(size)`` defined by its 64-bit key.

    Uses a Feistel network over the next power of four with cycle walking: out-of-range values are permuted again.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = ranks.astype(np.uint64)
    pending = np.arange(len(ranks))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_idx) ^ right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].view(np.int64) >= sizes[pending]]
    return values.view(np.int64)
