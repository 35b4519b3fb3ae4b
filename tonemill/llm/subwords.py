"""Split texts into word windows, and represent words as bags of hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    reduce_rows,
    split_evenly,
)
from tonemill.llm.words import NON_ALPHANUMERIC, split_words, slice_texts_by_size


@dataclass(frozen=True)
class Windows:
    """Full texts split into word windows. A text without words has one empty window."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray  # vocabulary index of each word
    cuts: np.ndarray  # window offsets into the words
    bounds: np.ndarray  # text offsets into the windows

    @classmethod
    def of(cls, texts: pa.Array, window_words: int) -> Windows:
        vocabularies, codes, counts = [], [], []
        for text_slice in slice_texts_by_size(texts):
            words = split_words(texts[text_slice], NON_ALPHANUMERIC)
            codes.append(words.codes + sum(map(len, vocabularies)))
            vocabularies.append(words.vocabulary)
            counts.append(words.counts)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        window_offsets, text_offsets = split_evenly(
            sizes_to_offsets(np.concatenate(counts)), window_words
        )
        merged_codes = merged.indices.to_numpy()[np.concatenate(codes)]
        return cls(merged.dictionary, merged_codes, window_offsets, text_offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over each window."""
        return reduce_rows(np.add, word_values[self.codes], self.cuts)


@dataclass(frozen=True)
class NgramBuckets:
    """The hash buckets of each word's n-grams, in a flat array with offsets."""

    buckets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of n-grams in each word."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class NgramHasher:
    """A feature hasher for character n-grams, defined by an n-gram range and a bucket count."""

    shortest: int
    longest: int
    bucket_bits: int

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= min(3, self.longest):
            raise ValueError("the shortest n-grams must have 1 to 3 characters")

    @property
    def n_buckets(self) -> int:
        return 1 << self.bucket_bits

    def counts(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return the number of n-grams that ``apply`` produces for each word."""
        padded_lengths = pc.utf8_length(words).to_numpy().astype(np.int32) + 2
        return sum(
            np.maximum(0, padded_lengths - n + 1)
            for n in range(self.shortest, self.longest + 1)
        )

    def apply(self, words: pa.LargeStringArray) -> NgramBuckets:
        """Hash the n-grams of each lowercased word, space-padded at both ends to mark affixes."""
        space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
        padded_words = pc.binary_join_element_wise(
            space, pc.utf8_lower(words), space, empty
        )
        lengths = pc.utf8_length(padded_words).to_numpy()
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(padded_words)], padded_words), empty
        )
        padded_text = joined[0].as_py() + " " * self.longest
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)

        n_chars = lengths.sum()
        sizes = np.arange(self.shortest, self.longest + 1)
        buckets = np.empty((n_chars, len(sizes)), np.int32)
        rolling_hash = np.zeros(n_chars, np.uint64)
        for size in range(1, self.longest + 1):
            rolling_hash ^= rolling_hash >> np.uint64(29)
            rolling_hash += code_points[size - 1 : size - 1 + n_chars]
            rolling_hash *= GOLDEN_GAMMA
            if size >= self.shortest:
                buckets[:, size - self.shortest] = rolling_hash >> np.uint64(
                    64 - self.bucket_bits
                )

        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_chars)
        return NgramBuckets(
            buckets[remaining_chars[:, None] >= sizes],
            sizes_to_offsets(self.counts(words)),
        )
