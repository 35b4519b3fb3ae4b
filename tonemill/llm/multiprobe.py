"""Multi-probe LSH with 2-stable projections for maximum inner product search.

Each table hashes a vector to the cells floor((a.x + b) / width) of several Gaussian projections. A
query also probes buckets one cell away in some projections. Probes are ordered by the query's
squared distance to the crossed cell boundaries, which ranks buckets by their probability of
containing a neighbour (Lv et al., "Multi-Probe LSH", 2007).

Inner products are reduced to distances by scaling all rows into the unit ball and mapping them onto
the unit sphere with an extra coordinate, which is zero for queries (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tonemill.llm.arrays import sizes_to_offsets, concat_ranges

_PROBE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for all tables, and the total number of buckets probed per query."""

    max_norm: float
    directions: (
        np.ndarray
    )  # coordinate x table x projection, already divided by the width
    shifts: np.ndarray  # table x projection
    multipliers: np.ndarray  # table x projection; a bucket's key is linear in its cells
    probes_per_table: int
    n_probes: int

    @classmethod
    def draw(
        cls,
        max_norm: float,
        shape: tuple[int, int, int],
        width: float,
        probes_per_table: int,
    ) -> HashFamily:
        """Sample a family of shape (dimensions, tables, projections per table) using all probes."""
        rng, (dimensions, *hash_shape) = np.random.default_rng(0), shape
        return cls(
            max_norm,
            rng.normal(0, 1 / width, (dimensions + 1, *hash_shape)),
            rng.random(hash_shape),
            rng.integers(1 << 40, size=hash_shape),
            probes_per_table,
            probes_per_table * shape[1],
        )

    def row_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        return self._keys(self._positions(augment_rows(vectors, self.max_norm)))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence across all tables, most likely bucket first."""
        positions = self._positions(augment_queries(queries))
        keys = self._keys(positions)[..., None]
        costs, cell_offsets = np.zeros(keys.shape, np.float32), (positions % 1).astype(
            np.float32
        )
        # Pruning at each step is safe: the lowest-cost perturbations extend lowest-cost prefixes.
        for k in range(positions.shape[-1]):
            offset = cell_offsets[..., k, None]
            step = self.multipliers[:, k, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=-1
            )
            keys = np.concatenate([keys, keys - step, keys + step], axis=-1)
            if costs.shape[-1] > self.probes_per_table:
                best = np.argpartition(costs, self.probes_per_table)[
                    ..., : self.probes_per_table
                ]
                costs, keys = (
                    np.take_along_axis(array, best, -1) for array in (costs, keys)
                )
        order = np.argsort(costs.reshape(len(queries), -1))[:, : self.n_probes]
        return np.take_along_axis(keys.reshape(len(queries), -1), order, -1)

    def probes_needed(
        self, queries: np.ndarray, query_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the number of probes each target's query needs to find it, or inf if not found."""
        keys = self.row_keys(targets)
        probe_counts = np.full(len(targets), np.inf)
        for i, probe_keys in enumerate(self.probes(queries)):
            order = np.argsort(probe_keys)
            idx = order[
                np.searchsorted(probe_keys, keys[query_ids == i], sorter=order)
                % len(order)
            ]
            is_hit = probe_keys[idx] == keys[query_ids == i]
            probe_counts[query_ids == i] = np.where(is_hit, idx + 1, np.inf).min(axis=1)
        return probe_counts

    def with_probes(self, n_probes: int) -> HashFamily:
        return replace(self, n_probes=n_probes)

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        return np.tensordot(augmented, self.directions, 1) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        cells = np.floor(positions).astype(np.int64) + (1 << 10)
        return np.einsum("ntp,tp->nt", cells, self.multipliers)


def augment_rows(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def augment_queries(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / abs(vectors).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def candidates(
    family: HashFamily, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Index the vectors and yield the distinct row indices in each query's probed buckets."""
    keys = family.row_keys(vectors)
    rows = np.argsort(keys, axis=None) // keys.shape[1]
    buckets, sizes = np.unique(keys, return_counts=True)
    offsets = sizes_to_offsets(sizes)

    batch_size = max(1, _PROBE_BATCH_SIZE // (keys.shape[1] * family.probes_per_table))
    for start in range(0, len(queries), batch_size):
        for probe_keys in family.probes(queries[start : start + batch_size]):
            idx = np.searchsorted(buckets, probe_keys) % len(buckets)
            idx = idx[buckets[idx] == probe_keys]
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[rows[concat_ranges(offsets[idx], sizes[idx])]] = True
            yield np.flatnonzero(is_candidate)
