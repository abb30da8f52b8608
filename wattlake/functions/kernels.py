"""Iterative algorithms that SQL cannot express, each applied to a bounded array grouped and sorted by Spark."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COST_TOLERANCE = 1e-12


def make_array_udf(
    kernel: Callable[[np.ndarray], dict], return_type: StructType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to each numeric array in a column."""
    arrow_type = to_arrow_type(return_type)

    def apply(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [kernel(values.values.to_numpy()) for values in arrays], arrow_type
        )

    return F.arrow_udf(apply, return_type)


def clip(values: np.ndarray, deviations: float, max_passes: int, margin: float) -> dict:
    """Apply sigma clipping. Return the number of passes that removed outliers and statistics of the retained values."""
    retained, passes = values, 0
    while passes < max_passes and len(retained) > 1:
        inliers = retained[
            np.abs(retained - retained.mean())
            <= deviations * retained.std(ddof=1) + margin
        ]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return {
        "rounds": passes,
        "kept_count": len(retained),
        "removed_count": len(values) - len(retained),
        "baseline_avg": retained.mean(),
        "baseline_std": retained.std(ddof=1) if len(retained) > 1 else None,
    }


def segment(values: np.ndarray, min_length: int, min_variance: float) -> dict:
    """Find the segmentation that minimises squared error plus a penalty of ``2 * variance * ln(n)`` per segment.

    Uses optimal partitioning (Jackson et al., 2005), iterating backwards so that ties in cost are broken by
    fewest segments, then by earliest change points.
    """
    size = len(values)
    next_boundary = np.full(size, size)
    if size >= 2 * min_length and values.var() >= min_variance:
        penalty = 2 * values.var() * np.log(size)
        centred = values - values.mean()
        prefix_sums, prefix_squares = (
            np.concatenate([[0], np.cumsum(terms)]) for terms in (centred, centred**2)
        )
        lengths = np.arange(min_length, size + 1)
        cost = np.append(np.full(size, np.inf), 0)
        segment_counts = np.zeros(size + 1, dtype=int)
        for start in range(size - min_length, -1, -1):
            min_end = start + min_length
            explained = (prefix_sums[min_end:] - prefix_sums[start]) ** 2 / lengths[
                : size + 1 - min_end
            ]
            squared_error = prefix_squares[min_end:] - prefix_squares[start] - explained
            total_costs = squared_error + penalty + cost[min_end:]
            tied_ends = min_end + np.flatnonzero(
                total_costs <= total_costs.min() * (1 + COST_TOLERANCE)
            )
            end = tied_ends[segment_counts[tied_ends].argmin()]
            next_boundary[start], cost[start], segment_counts[start] = (
                end,
                total_costs[end - min_end],
                segment_counts[end] + 1,
            )
    starts = [0]
    while next_boundary[starts[-1]] < size:
        starts.append(int(next_boundary[starts[-1]]))
    segments = np.split(values, starts[1:])
    return {
        "first": starts,
        "day_count": [len(seg) for seg in segments],
        "level": [seg.mean() for seg in segments],
    }


def plan_storage(prices_by_month: pa.ListArray, capacity: int) -> pa.ListArray:
    """Compute the minimum-cost storage schedule for each price list, buying 0 to 2 units and consuming 1 per step.

    Uses dynamic programming over storage levels. Each step is vectorised across all lists in the batch.
    """
    prices = prices_by_month.flatten().to_numpy()
    lengths = prices_by_month.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    # Minimum cost to reach each storage level, padded with an unreachable sentinel level at each end.
    costs = np.full((len(lengths), capacity + 3), np.inf)
    costs[:, 1] = 0
    best_purchase = np.zeros((len(prices), capacity + 1), dtype=np.int8)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        prev_costs = costs[active]
        price = prices[offsets[active] + step, None]
        candidate_costs = np.stack(
            [
                prev_costs[:, 2:],
                prev_costs[:, 1:-1] + price,
                prev_costs[:, :-2] + 2 * price,
            ]
        )
        best_purchase[offsets[active] + step], costs[active, 1:-1] = (
            candidate_costs.argmin(axis=0),
            candidate_costs.min(axis=0),
        )

    levels, (bought, stored) = np.zeros_like(lengths), np.zeros(
        (2, len(prices)), dtype=np.int32
    )
    for step in reversed(range(lengths.max(initial=0))):
        active = np.flatnonzero(lengths > step)
        indices = offsets[active] + step
        stored[indices], bought[indices] = (
            levels[active],
            best_purchase[indices, levels[active]],
        )
        levels[active] += 1 - bought[indices]
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([bought, stored], ["bought_mwh", "stored_mwh"]),
    )
