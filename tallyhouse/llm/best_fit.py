"""Best-fit-decreasing bin packing, using a segment tree over the bins' remaining capacity.

Based on Ding et al., "Fewer truncations improve language modeling" (ICML 2024). The tree has one
leaf per remaining-capacity value rather than per bin, so a search takes O(log capacity) steps.
"""

from collections import defaultdict

import numpy as np


class _BinCapacityTree:
    """Segment tree of bins by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``; return its id and remaining capacity, or None."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        subtree_max = self._greatest
        while node and subtree_max[node] != value:
            subtree_max[node] = value
            node, value = node // 2, max(value, subtree_max[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset. Lengths must be 1 to ``capacity``; ties keep their order."""
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_bins = _BinCapacityTree(capacity)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[index], offsets[index] = bin_id, capacity - remaining
        open_bins.put(bin_id, remaining - length)
    return bins, offsets
