"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return result


def split_evenly(offsets: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each row into the fewest near-equal chunks of at most ``max_size`` values.

    Returns the chunk offsets into the values and the row offsets into the chunks. An empty row
    produces one empty chunk.
    """
    sizes = np.diff(offsets)
    n_chunks = np.maximum(1, -(-sizes // max_size))
    row_idx = owners(n_chunks)
    starts = (
        offsets[row_idx]
        + concat_ranges(0, n_chunks) * sizes[row_idx] // n_chunks[row_idx]
    )
    return np.append(starts, offsets[-1]), sizes_to_offsets(n_chunks)


def slices_within_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield row slices with total size at most ``budget``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


# 2**64 divided by the golden ratio: an odd multiplier for rolling hashes and seed sequences.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
