"""SetSketch: set sketches that estimate Jaccard similarity and merge by element-wise maximum.

Each register holds floor(1 - log_b(x)), clipped to 16 bits, where x is the minimum over one
exponentially distributed hash per element (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", 2021).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tonemill.llm.arrays import GOLDEN_GAMMA, owners, splitmix64_mix

# With a base this close to 1, registers of disjoint sets collide with probability about 1/4,000.
BASE = 1.001
RATE = 20.0


def sketch(hashes: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of element hashes; an empty set gets all zeros.

    Each element generates ascending, exponentially spaced points and assigns them to random
    registers. It stops once a point exceeds every register minimum of its set, which for a large
    set happens after one point.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_idx = owners(sizes)
    last_points = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        counters = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 4, dtype=np.uint64)
        bits = splitmix64_mix(hashes + (counters * GOLDEN_GAMMA)[:, None])
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        registers = (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        np.minimum.at(
            minima.reshape(-1),
            (set_idx * n_registers + registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        hashes = hashes[active]
        set_idx = set_idx[active]
        last_points = points[-1][active]
        n_drawn += len(counters)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(np.uint16).max).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class RegisterComparison(NamedTuple):
    """Per sketch pair, counts of registers that are greater on the left, on the right, or equal."""

    n_left: np.ndarray
    n_right: np.ndarray
    n_equal: np.ndarray
    left_share: np.ndarray  # left set size divided by the sum of both set sizes

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> RegisterComparison:
        n_left = (left > right).sum(axis=1)
        n_right = (left < right).sum(axis=1)
        left_share = left_sizes / (left_sizes + right_sizes)
        return cls(n_left, n_right, left.shape[1] - n_left - n_right, left_share)

    def log_likelihood(self, jaccard: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the counts given a Jaccard similarity and both set sizes."""
        u, v = self.left_share, 1 - self.left_share
        p_left, p_right = (
            -np.log1p(-np.maximum(exclusive_share, 1e-300) * (BASE - 1) / BASE)
            / np.log(BASE)
            for exclusive_share in (u - v * jaccard, v - u * jaccard)
        )
        unequal_term = self.n_left * np.log(p_left) + self.n_right * np.log(p_right)
        return unequal_term + self.n_equal * np.log1p(-p_left - p_right)

    def ceiling(self) -> np.ndarray:
        """Return the upper bound on Jaccard similarity implied by the two set sizes."""
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        return min_share / (1 - min_share)

    def jaccard(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the log-likelihood is concave."""
        low = np.zeros(len(self.n_left))
        step = self.ceiling() / 2
        for _ in range(12):
            mid, delta = low + step, step / 64
            is_increasing = self.log_likelihood(mid + delta) > self.log_likelihood(
                mid - delta
            )
            low, step = low + step * is_increasing, step / 2
        return low + step

    def may_reach(self, threshold: float, sigmas: float) -> np.ndarray:
        """Return whether each pair's similarity could be at least ``threshold``.

        Uses a likelihood-ratio test at ``sigmas`` standard deviations.
        """
        estimate = self.jaccard()
        constrained_estimate = np.clip(threshold, estimate, self.ceiling())
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            constrained_estimate
        )
        return (self.ceiling() >= threshold - 1e-9) & (log_ratio <= sigmas**2 / 2)
