"""An FM-index over a sequence of integer symbols, with vectorized construction and search.

The Burrows-Wheeler transform is stored in a wavelet tree, whose rank queries drive backward search.
The suffix array is sampled at regular text positions; other positions are recovered by LF-mapping
back to a sample (Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000).
"""

from __future__ import annotations

import numpy as np

from tonemill.llm.arrays import sizes_to_offsets, run_start_mask


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = self._words[word_idx] & (self._bit(positions) - np.uint64(1))
        return self._before[word_idx] + np.bitwise_count(lower_bits)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition of zeros before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A pointerless wavelet tree for symbol rank queries, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for depth in range((n_symbols - 1).bit_length()):
            bits = symbols & (1 << depth) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self.n_smaller = sizes_to_offsets(np.bincount(symbols, minlength=n_symbols))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for depth, level in enumerate(self._levels):
            positions = level.descend(positions, symbols & (1 << depth) != 0)
        return positions - self.n_smaller[symbols]

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable sort of the symbols (LF-mapping)."""
        for level in self._levels:
            positions = level.descend(positions, level.at(positions))
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel.

    Uses prefix doubling: suffixes are first sorted by as many symbols as fit in one integer, then
    the prefix length is doubled for tied suffixes until no ties remain.
    """
    n = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = min(n, 63 // symbol_bits)
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: n - shift] |= text[shift:]

    order = np.arange(n)
    rank = np.empty(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = suffixes = order[tied][by_key]
        is_first = run_start_mask(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        unresolved = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied = tied[unresolved]
        suffixes = suffixes[unresolved]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FMIndex:
    """An index for exact pattern matching in a text of symbols from 1 to ``n_symbols - 1``."""

    def __init__(self, text: np.ndarray, n_symbols: int, sample_every: int = 16):
        terminated = np.append(text, 0).astype(np.int32)
        order = suffix_array(terminated)
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[order - 1], n_symbols)
        is_sampled = order % sample_every == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index row and match count of each pattern (a slice of ``symbols``)."""
        rows = np.tile(np.array([[0], [self._size]]), len(starts))
        active, n_consumed = np.arange(len(starts)), 0
        while len(active):
            n_consumed += 1
            symbol = symbols[starts[active] + lengths[active] - n_consumed]
            ranks = self._transform.rank(symbol, rows[:, active])
            rows[:, active] = self._transform.n_smaller[symbol] + ranks
            active = active[(ranks[0] < ranks[1]) & (lengths[active] > n_consumed)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each index row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._transform.sorted_place(rows[~sampled])
            steps += 1
        return positions
