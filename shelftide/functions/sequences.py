"""Step-function and isotonic fits for a listing's daily time series, stored as one array per row.

Both need loops that SQL expressions don't support. Each is vectorized over the flattened arrays of an Arrow batch.
"""

import sys
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value, because it runs on Spark workers that may not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_step_function(values: Column, tolerance: float, change_cost: float) -> Column:
    """Fit a minimum-cost step function to an array, using the array's own values as candidate levels.

    A value that is at least `tolerance` from its level costs 1, and a level change costs `change_cost`. Ties are
    broken in favor of the fit that is higher at the first differing position. Arrays must not be empty.
    """
    if change_cost < 0:
        raise ValueError("change_cost must not be negative")
    change_penalty, miss_penalty = (
        Fraction(change_cost).limit_denominator(10**6).as_integer_ratio()
    )
    return _apply_array_udf(
        partial(
            _fit_step_levels,
            tolerance=tolerance,
            miss=miss_penalty,
            change=change_penalty,
        ),
        values,
    )


def cumulative_counter_increase(readings: Column, reset_share: float) -> Column:
    """Return a cumulative counter's increase at each reading, after smoothing with isotonic regression.

    A reading below `reset_share` times the previous one starts a new segment and, like the first, has a null increase.
    Each segment is replaced by its least-squares non-decreasing fit. Arrays must not be empty.
    """
    return _apply_array_udf(
        partial(_fit_isotonic_increase, reset_share=reset_share), readings
    )


def _apply_array_udf(
    fit: Callable[[np.ndarray, np.ndarray], pa.Array], arrays: Column
) -> Column:
    def fit_batch(batch: pa.Array) -> pa.Array:
        bounds = batch.offsets.to_numpy() - batch.offsets[0].as_py()
        return pa.ListArray.from_arrays(
            bounds, fit(batch.flatten().to_numpy(), bounds.astype(np.int64))
        )

    # Mark the UDF non-deterministic so Spark doesn't duplicate the call or inline it into a lambda.
    return arrow_udf(fit_batch, "array<double>").asNondeterministic()(arrays)


def _fit_step_levels(
    values: np.ndarray, bounds: np.ndarray, tolerance: float, miss: int, change: int
) -> pa.Array:
    """Fit step levels using backward dynamic programming over each array.

    Each candidate level tracks its excess cost over the best level for the remaining suffix, and its segment end.
    Arrays are sorted longest first, so those still active in an iteration always form a prefix.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    array_idx = np.repeat(np.argsort(longest_first), lengths)
    order = np.lexsort((-values, array_idx))
    order = order[
        (np.diff(array_idx[order], prepend=-1) != 0)
        | (np.diff(values[order], prepend=0) != 0)
    ]
    levels, array_idx, array_ends = (
        values[order],
        array_idx[order],
        bounds[1:][longest_first],
    )
    level_offsets = np.searchsorted(array_idx, np.arange(len(bounds)))

    excess_cost, segment_ends = np.zeros(len(levels), np.int64), array_ends[array_idx]
    best_levels = np.zeros(len(values) + 1)
    best_ends = np.zeros(len(values), np.int64)
    for offset_from_end in range(1, lengths.max(initial=0) + 1):
        pos = (
            array_ends[: np.count_nonzero(lengths >= offset_from_end)] - offset_from_end
        )
        levels, array_idx, excess_cost, segment_ends = (
            state[: level_offsets[len(pos)]]
            for state in (levels, array_idx, excess_cost, segment_ends)
        )
        should_switch = (excess_cost > change) | (
            (excess_cost == change) & (best_levels[pos + 1][array_idx] > levels)
        )
        segment_ends = np.where(should_switch, pos[array_idx] + 1, segment_ends)
        cost = np.minimum(excess_cost, change) + miss * (
            np.abs(values[pos][array_idx] - levels) >= tolerance
        )
        excess_cost = (
            cost - np.minimum.reduceat(cost, level_offsets[: len(pos)])[array_idx]
        )
        min_cost_idx = np.flatnonzero(excess_cost == 0)
        best_idx = min_cost_idx[
            np.searchsorted(min_cost_idx, level_offsets[: len(pos)])
        ]
        best_levels[pos], best_ends[pos] = levels[best_idx], segment_ends[best_idx]

    is_segment_start, pos = np.zeros(len(values) + 1, bool), bounds[:-1]
    is_segment_start[bounds] = True
    while len(pos := best_ends[pos][~is_segment_start[best_ends[pos]]]):
        is_segment_start[pos] = True
    return pa.array(best_levels[is_segment_start][np.cumsum(is_segment_start[:-1]) - 1])


def _fit_isotonic_increase(
    readings: np.ndarray, bounds: np.ndarray, reset_share: float
) -> pa.Array:
    """Pool adjacent violators (PAVA) until block means are non-decreasing, and return the increase per reading."""
    is_segment_start = readings < reset_share * np.roll(readings, 1)
    is_segment_start[bounds[:-1]] = True
    # Subtract each segment's first reading to preserve precision for small increases in a large counter.
    block_starts = np.arange(len(readings))
    block_sums = (
        readings - readings[is_segment_start][np.cumsum(is_segment_start) - 1]
    ).astype(float)
    while True:
        mean_diffs = np.diff(
            block_sums / np.diff(block_starts, append=len(readings)), prepend=0
        )
        keep_boundary = is_segment_start[block_starts] | (mean_diffs >= 0)
        if keep_boundary.all():
            return pa.array(
                np.bincount(block_starts, mean_diffs, len(readings)),
                pa.float64(),
                mask=is_segment_start,
            )
        block_starts = block_starts[keep_boundary]
        block_sums = np.add.reduceat(block_sums, np.flatnonzero(keep_boundary))
