"""Split Arrow batches of text into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tonemill.llm.arrays import sizes_to_offsets, slices_within_budget

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Bytes of text processed per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in their original order."""

    data: bytes  # the texts in UTF-8, each followed by a space
    text_starts: np.ndarray  # byte offsets of the texts in data
    starts: np.ndarray  # start offset of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # offsets of the texts in the word sequence
    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.LargeStringArray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts into words on ASCII ``separators``, which must include the space character.

    ``lower`` only affects A-Z. A null text has no words.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    padded = pc.binary_join_element_wise(binary_texts, empty, space)
    text_starts = sizes_to_offsets(get_byte_lengths(padded))
    data = padded.buffers()[2][: text_starts[-1]].to_pybytes() if len(texts) else b""
    if lower:
        data = data.lower()

    word_mask = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    word_boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    word_data = pa.py_buffer(data.translate(None, separators))
    offsets = pa.py_buffer(sizes_to_offsets(ends - starts))
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), offsets, word_data
    ).dictionary_encode()
    bounds = np.searchsorted(word_boundaries, text_starts) // 2
    codes = encoded.indices.to_numpy()
    return Words(data, text_starts, starts, ends, bounds, codes, encoded.dictionary)


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_texts_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Group texts into one or more slices of up to ``max_bytes``; larger texts get their own."""
    return list(
        slices_within_budget(get_byte_lengths(texts) + _ROW_BYTES, max_bytes)
    ) or [slice(0, 0)]
