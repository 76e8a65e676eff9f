"""Hashing and ragged-array helpers for the NumPy code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash every sliding window of `width` items, given hashes of windows of `current_width` items.

    Each pass combines two windows into one of up to twice their width.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * np.uint64(int(GOLDEN_RATIO_64) + 2 * current_width)
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view of `data` whose element `i` is the uint64 stored in bytes `i` to `i + 7`."""
    return np.ndarray((max(len(data) - 7, 0),), f"{byte_order}u8", data, strides=(1,))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + count - 1`."""
    return np.repeat(starts - group_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    bounds = [*np.flatnonzero(changes(*columns)).tolist(), len(columns[0])]
    return (slice(start, end) for start, end in pairwise(bounds))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is less than `limit`."""
    return runs(group_offsets(weights)[:-1] // limit)


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array for each query. Returns the indices and a mask of the queries that were found."""
    if not len(sorted_values):
        return np.zeros(queries.shape, np.int64), np.zeros(queries.shape, bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
