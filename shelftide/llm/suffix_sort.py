"""Deep-shallow sorting (Manzini and Ferragina, 2004) of the suffix buckets within a task.

Multikey quicksort ranks the suffixes that differ early. Those still tied at the shallow depth go into
blind (Patricia) tries, where an insertion takes one full comparison regardless of common prefix length.
Both steps are vectorized across groups, so Python loops over levels rather than suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelftide.llm.arrays import changes, sliding_uint64_view

SHALLOW_BYTES = 24
_COMPARED_BYTES = 1 << 20


def rank_suffixes(
    data: bytes,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first `depth` bytes. Ties share the lowest rank.

    `buckets` are numbered from 0, and at least `depth` bytes must follow each offset in `starts`.
    """
    shallow_depth = min(shallow_depth, depth) // 8 * 8
    ranks = _multikey_quicksort(data, starts, buckets, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and shallow_depth < depth:
        tied = tied[np.argsort(ranks[tied])]
        tries = _PatriciaTries(
            data,
            starts[tied] + shallow_depth,
            changes(ranks[tied]),
            depth - shallow_depth,
        )
        ranks[tied] += tries.ranks()
    return ranks


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank by the first `depth` bytes. Each step partitions every group three ways around an 8-byte pivot."""
    symbols = sliding_uint64_view(data, ">")
    sizes = np.bincount(buckets)
    min_rank = np.cumsum(sizes) - sizes
    sorted_depth = np.zeros(len(sizes), np.int64)
    ranks = min_rank[buckets]
    # Randomize the order so that the last member of each group is a random pivot.
    active = np.random.default_rng(0).permutation(len(starts) if depth else 0)
    group, cursor = buckets[active], starts[active]
    symbol = symbols[cursor].astype(np.uint64)
    while len(active):
        pivots = np.empty(len(min_rank), np.uint64)
        pivots[group] = symbol
        pivot = pivots[group]
        is_equal = symbol == pivot
        partition = 3 * group + 2 * (symbol > pivot) + is_equal

        sizes = np.bincount(partition, minlength=3 * len(min_rank)).reshape(-1, 3)
        min_rank = (min_rank[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        sorted_depth = (sorted_depth[:, None] + [0, 8, 0]).ravel()
        needs_sort = (sizes.ravel() > 1) & (sorted_depth < depth)

        is_pending = needs_sort[partition]
        finished = np.flatnonzero(~is_pending)
        pending = np.flatnonzero(is_pending)
        ranks[active[finished]] = min_rank[partition[finished]]
        active = active[pending]
        cursor = cursor[pending]
        symbol = symbol[pending]
        group = (np.cumsum(needs_sort) - 1)[partition[pending]]
        min_rank = min_rank[needs_sort]
        sorted_depth = sorted_depth[needs_sort]

        to_advance = np.flatnonzero(is_equal[pending])
        cursor[to_advance] += 8
        symbol[to_advance] = symbols[cursor[to_advance]]
    return ranks


class _PatriciaTries:
    """One binary Patricia trie per group of strings. A node stores only the position of the bit it tests.

    Inserting string `s` adds node `s` and leaf `~s`. `links[2 * node + bit]` is a node's child, and the root
    links are stored after the child links. `is_group_start` marks the first string of each group.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, is_group_start: np.ndarray, length: int
    ):
        count = len(starts)
        group_starts = np.flatnonzero(is_group_start)
        group = np.cumsum(is_group_start) - 1
        self.data = np.frombuffer(data, np.uint8)
        self.starts = starts
        self.length = length
        self.root = 2 * count + group
        self.links = np.concatenate([np.zeros(2 * count, np.int64), ~group_starts])
        self.tested_bit = np.zeros(count, np.int64)
        self.leaf = np.arange(count)

        # Each batch doubles the size of the tries, so that few insertions conflict on the same link.
        batch_ids = np.frexp(np.arange(count) - group_starts[group])[1]
        for batch_id in range(1, batch_ids.max() + 1):
            pending = np.flatnonzero(batch_ids == batch_id)
            while len(pending):
                pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return, for each string, the number of smaller strings in its group."""
        count = len(self.starts)
        levels = []
        slots = np.arange(2 * count, len(self.links))
        leaf_slots = np.zeros(count, np.int64)
        while len(slots):
            is_internal = self.links[slots] >= 0
            leaf_slots[~self.links[slots[~is_internal]]] = slots[~is_internal]
            left = 2 * self.links[slots[is_internal]]
            levels.append((slots[is_internal], left))
            slots = np.concatenate([left, left + 1])

        string_slots = leaf_slots[self.leaf]
        subtree_size = np.bincount(string_slots, minlength=len(self.links))
        min_rank = np.zeros(len(self.links), np.int64)
        for parent, left in reversed(levels):
            subtree_size[parent] = subtree_size[left] + subtree_size[left + 1]
        for parent, left in levels:
            min_rank[left], min_rank[left + 1] = (
                min_rank[parent],
                min_rank[parent] + subtree_size[left],
            )
        return min_rank[string_slots]

    def _insert(self, strings: np.ndarray) -> np.ndarray:
        """Insert at most one string per link, and return the conflicting strings to retry."""
        end_bit = np.full(len(strings), 8 * self.length)
        nearest = ~self.links[self._descend(strings, end_bit)]
        branch_bit = self._first_difference(strings, nearest)
        is_equal = branch_bit == end_bit
        self.leaf[strings[is_equal]] = nearest[is_equal]

        strings = strings[~is_equal]
        branch_bit = branch_bit[~is_equal]
        slots, insert_idx = np.unique(
            self._descend(strings, branch_bit), return_index=True
        )
        nodes = strings[insert_idx]
        side = self._bit(strings[insert_idx], branch_bit[insert_idx])
        self.tested_bit[nodes] = branch_bit[insert_idx]
        self.links[2 * nodes + side], self.links[2 * nodes + 1 - side] = (
            ~nodes,
            self.links[slots],
        )
        self.links[slots] = nodes
        return np.delete(strings, insert_idx)

    def _descend(self, strings: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the link at which each string reaches a leaf, or a node that tests `stop_bit` or a later bit."""
        slots = self.root[strings]
        active = np.arange(len(strings))
        while len(active):
            nodes = self.links[slots[active]]
            should_descend = (nodes >= 0) & (self.tested_bit[nodes] < stop_bit[active])
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * nodes + self._bit(
                strings[active], self.tested_bit[nodes]
            )
        return slots

    def _bit(self, strings: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self.data[self.starts[strings] + (bit >> 3)] >> (7 - (bit & 7))) & 1

    def _first_difference(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self.data, self.length)
        starts = self.starts[strings]
        other_starts = self.starts[others]
        batch_size = max(_COMPARED_BYTES // self.length, 1)
        mismatch_offset = np.empty(len(strings), np.int64)
        for batch_start in range(0, len(strings), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            mismatch_offset[batch] = (
                windows[starts[batch]] != windows[other_starts[batch]]
            ).argmax(axis=1)
        diff_bits = (
            self.data[starts + mismatch_offset]
            ^ self.data[other_starts + mismatch_offset]
        )
        return np.where(
            diff_bits,
            8 * mismatch_offset + 8 - np.frexp(diff_bits.astype(np.float32))[1],
            8 * self.length,
        )
