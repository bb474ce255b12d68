"""Bin packing by linear grouping, using only a histogram of item lengths.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear
time" (Combinatorica 1981), with the configuration LP solved by Gilmore and Gomory's column
generation. Bins with identical contents are processed as a group, so time and memory depend on the
capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 50


class Bins(NamedTuple):
    """A group of ``count`` identical bins, each with ``free`` remaining capacity.

    ``content`` lists each bin's items in order as ``(length, multiplicity)`` pairs.
    """

    free: int
    count: int
    content: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, multiplicity: int = 1) -> "Bins":
        """Return ``count`` of these bins, each with ``multiplicity`` more items of ``length``."""
        return Bins(
            self.free - length * multiplicity,
            count,
            (*self.content, (length, multiplicity)),
        )


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 512,
    small_share: float = 1 / 3,
) -> list[Bins]:
    """Compute a packing plan from ``histogram``, which maps each length to its item count.

    Large items, those over ``small_share`` of the capacity, are split into ``groups`` groups of
    equal cardinality and rounded up to the maximum length in their group. The configuration LP is
    solved for these few sizes, and the actual lengths are substituted back in. Small items, plus
    any large items left over from fractional bins, then fill the gaps by best-fit decreasing.
    """
    large_items = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    items_by_size = _linear_groups(large_items, groups)
    sizes = np.array(list(items_by_size), np.int64)
    demands = np.array(
        [sum(count for _, count in group) for group in items_by_size.values()]
    )
    bins = []
    for multiplicity, count in _solve_configuration_lp(sizes, demands, capacity):
        bins += _fill_slots(
            np.repeat(sizes, multiplicity).tolist(),
            Bins(capacity, count),
            items_by_size,
        )
    remaining = Counter(histogram)
    for bin_group in bins:
        for length, multiplicity in bin_group.content:
            remaining[length] -= multiplicity * bin_group.count
    return _best_fit(bins, remaining, capacity)


def _linear_groups(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded-up size to the ``(length, count)`` pairs of its items, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    items_by_size = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            items_by_size[size].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return items_by_size


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP, returning ``(items per size, integer bin count)`` pairs.

    Uses the revised simplex method. Every basis is feasible, so stopping early is safe.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands slightly to avoid stalling on degenerate bases.
    solution = _matvec(
        inverse, demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    candidates = basis.astype(float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        duals = inverse.sum(axis=0)
        if _matvec(candidates, duals).max() <= 1 + _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        entering = candidates[_matvec(candidates, duals).argmax()]
        if (entering * duals).sum() <= 1 + _TOLERANCE:
            break
        direction = _matvec(inverse, entering)
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            (solution[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= direction * step
        basis[leaving], inverse[leaving], solution[leaving] = entering, pivot_row, step
    bin_counts = np.floor(solution + 0.01).astype(np.int64).tolist()
    return [
        (configuration, count)
        for configuration, count in zip(basis, bin_counts)
        if count > 0
    ]


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector without BLAS, whose threads can hang in the Spark driver."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value configuration containing each size, using dynamic programming."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(duals > _TOLERANCE):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            capacities = np.arange(start, min(start + size, capacity + 1))
            capacities = capacities[
                value[capacities - size] + duals[item]
                > value[capacities] + _TOLERANCE / 100
            ]
            value[capacities], last_item[capacities] = (
                value[capacities - size] + duals[item],
                item,
            )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


def _fill_slots(
    slot_sizes: list[int], empty_bins: Bins, items_by_size: Mapping[int, deque]
) -> list[Bins]:
    """Fill each slot in a bin group by consuming the next items rounded up to the slot's size."""
    bins = [empty_bins]
    for size in slot_sizes:
        pending = bins[::-1]
        bins = []
        item_queue = items_by_size[size]
        while pending and item_queue:
            bin_group, (length, available) = pending.pop(), item_queue.popleft()
            num_assigned = min(bin_group.count, available)
            bins.append(bin_group.adding(num_assigned, length))
            if num_assigned < bin_group.count:
                pending.append(bin_group._replace(count=bin_group.count - num_assigned))
            if num_assigned < available:
                item_queue.appendleft((length, available - num_assigned))
        bins += pending
    return bins


def _best_fit(
    bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Pack by best-fit decreasing: put each item in the fullest bin it fits, or open a new bin."""
    bins = sorted(bin_group for bin_group in bins if bin_group.content)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            bin_group = (
                bins.pop(index) if index < len(bins) else Bins(capacity, remaining)
            )
            multiplicity = min(bin_group.free // length, remaining)
            count = min(bin_group.count, remaining // multiplicity)
            insort(bins, bin_group.adding(count, length, multiplicity))
            if bin_group.content and count < bin_group.count:
                insort(bins, bin_group._replace(count=bin_group.count - count))
            remaining -= count * multiplicity
    return bins
