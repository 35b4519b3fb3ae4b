"""Bin packing by linear grouping, planned from a histogram of item lengths.

Large items are sorted, split into groups of equal cardinality and rounded up to their group's
maximum length. This leaves few enough sizes to solve a linear programme (LP) over bin
configurations. Actual items then replace the rounded ones, and the rest are packed by best fit
(Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time",
1981).

Rounding would leave every bin with a gap too small for any small item. Each slot is therefore
assigned the longest large item that fits, which consolidates free space into fewer, larger gaps.

Identical items and bins are run-length encoded, so the plan's size and cost depend on the capacity
and the number of groups, but not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Relative optimality tolerance for the LP.
_TOLERANCE = 1e-4


class Placement(NamedTuple):
    """Assigns equal-length items, from ``first_rank`` on, to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_threshold: int, n_groups: int
) -> list[Placement]:
    """Assign all items to bins, given the item count for each length from 1 to ``capacity``."""
    large_counts = {
        length: n for length, n in histogram.items() if length > large_threshold
    }
    sizes, demand = group_linearly(large_counts, n_groups)
    state = _PackingState(histogram, capacity, large_threshold)
    configurations, bin_counts = optimal_configurations(sizes, demand, capacity)
    layouts = [np.repeat(sizes, counts).tolist() for counts in configurations]
    for slots, n_bins in sorted(zip(layouts, bin_counts), reverse=True):
        state.fill(slots, int(n_bins + 1e-6))
    for length in sorted(histogram, reverse=True):
        state.best_fit(length)
    return state.placements


def group_linearly(
    histogram: Mapping[int, int], n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split items, longest first, into equal-count groups; return their max lengths and counts."""
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    ends = np.cumsum([histogram[length] for length in lengths])
    n_items = sum(histogram.values())
    starts = np.arange(0, n_items, max(1, -(-n_items // n_groups)))
    return lengths[np.searchsorted(ends, starts, "right")], np.diff(
        starts, append=n_items
    )


def optimal_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations, as counts per size, and the fractional bin count for each.

    Uses the simplex method with column generation: the entering column is the configuration with
    the highest value at the current dual prices (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to avoid stalling on degenerate pivots.
    solution = inverse @ (
        demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    for _ in range(50 * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        support = np.flatnonzero(entering)
        direction = inverse[:, support] @ entering[support]
        positive = np.flatnonzero(direction > 1e-9)
        nonzero = np.flatnonzero(abs(direction) > 1e-12)
        leaving = positive[np.argmin(solution[positive] / direction[positive])]
        step = solution[leaving] / direction[leaving]
        row = inverse[leaving] / direction[leaving]
        solution -= step * direction
        inverse[nonzero] -= np.outer(direction[nonzero], row)
        solution[leaving], inverse[leaving], basis[leaving] = step, row, entering
    return basis, np.maximum(0, inverse @ demand)


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item counts per size that maximise the total price within one bin."""
    order = np.argsort(sizes, kind="stable")
    running_max_price = np.maximum.accumulate(np.append(0, prices[order]))
    non_dominated = order[prices[order] > running_max_price[:-1]]
    weights = sizes[non_dominated]
    values = prices[non_dominated]

    # dp[capacity + c] is the best total price for capacity c; negative capacities are infeasible.
    dp = np.append(np.full(capacity, -np.inf), np.zeros(capacity + 1))
    min_weight = int(weights[0])
    windows = np.lib.stride_tricks.sliding_window_view(dp, min_weight)
    for start in range(
        capacity + min_weight, 2 * capacity - min_weight + 1, min_weight
    ):
        dp[start : start + min_weight] = (
            windows[start - weights] + values[:, None]
        ).max(axis=0)

    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while remaining >= min_weight:
        best = np.argmax(dp[capacity + remaining - weights] + values)
        counts[non_dominated[best]] += 1
        remaining -= weights[best]
    return counts


class _PackingState:
    """Tracks runs of bins as (free space, first bin, count), remaining items and placements."""

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, large_threshold: int
    ):
        self._histogram = histogram
        self._n_left = dict(histogram)
        self._large_left = sorted(
            length for length in histogram if length > large_threshold
        )
        self._capacity, self._n_bins = capacity, 0
        self._runs: list[tuple[int, int, int]] = []
        self.placements: list[Placement] = []

    def fill(self, slots: Sequence[int], n_bins: int) -> None:
        """Open bins for one configuration and replace its rounded sizes with actual items.

        Each slot gets the longest item that leaves room for the later slots. If that item was meant
        for a larger slot, the displaced item fits there, so no extra bin is ever needed.
        """
        runs = [self._open(n_bins)] if n_bins else []
        reserved = sum(slots)
        for size in slots:
            pending_runs = runs
            runs = []
            reserved = reserved - size
            for free, first_bin, count in pending_runs:
                while count and (
                    index := bisect_right(self._large_left, free - reserved)
                ):
                    length = self._large_left[index - 1]
                    n = min(count, self._n_left[length])
                    runs.append(self._place(length, 1, (free, first_bin, n)))
                    first_bin, count = first_bin + n, count - n
                    if not self._n_left[length]:
                        del self._large_left[index - 1]
                if count:
                    runs.append((free, first_bin, count))
        for run in runs:
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Pack each remaining item of this length into the fullest bin it fits, or a new bin."""
        while n_items := self._n_left[length]:
            index = bisect_left(self._runs, (length,))
            if index == len(self._runs):
                self._runs.append(self._open(-(-n_items // (self._capacity // length))))
            free, first_bin, count = self._runs.pop(index)
            per_bin = min(free // length, n_items)
            n = min(count, n_items // per_bin)
            insort(self._runs, self._place(length, per_bin, (free, first_bin, n)))
            if n < count:
                insort(self._runs, (free, first_bin + n, count - n))

    def _open(self, n_bins: int) -> tuple[int, int, int]:
        self._n_bins += n_bins
        return self._capacity, self._n_bins - n_bins, n_bins

    def _place(
        self, length: int, per_bin: int, run: tuple[int, int, int]
    ) -> tuple[int, int, int]:
        free, first_bin, count = run
        rank = self._histogram[length] - self._n_left[length]
        offset = self._capacity - free
        self.placements.append(
            Placement(length, rank, count * per_bin, first_bin, per_bin, offset)
        )
        self._n_left[length] -= count * per_bin
        return free - per_bin * length, first_bin, count
