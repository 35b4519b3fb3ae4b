"""Vectorised suffix matching and replacement for arrays of words."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffixes are compared as 64-bit integers, which limits them to eight bytes.
_TAIL_LENGTH = 8
_IS_VOWEL = bytes(letter in b"aeiou" for letter in range(256))


@dataclass(frozen=True, eq=False)
class WordBufferView:
    """A view of selected words in a shared byte buffer, where a space precedes each word.

    ``turns`` is the cumulative count of consonant/vowel transitions at each letter, so it is odd at
    vowels. Words are modified in place and must not grow beyond their original length.
    """

    letters: np.ndarray
    turns: np.ndarray
    spaces: np.ndarray
    ends: np.ndarray
    chosen: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> WordBufferView:
        """Create a view of all words in a non-empty string array without nulls."""
        _, offsets, data = pc.binary_join_element_wise("", tokens, " ").buffers()
        bounds = (
            np.frombuffer(offsets, np.int32, len(tokens) + 1).astype(np.intp)
            + _TAIL_LENGTH
        )
        letters = np.frombuffer(
            bytearray(b" " * _TAIL_LENGTH + data.to_pybytes()), np.uint8
        )
        transitions = np.diff(_vowel_mask(letters), prepend=False).cumsum(
            dtype=np.int32
        )
        return cls(
            letters, transitions, bounds[:-1], bounds[1:] - 1, np.arange(len(tokens))
        )

    def __getitem__(self, selection: np.ndarray) -> WordBufferView:
        return replace(self, chosen=self.chosen[selection])

    def to_arrow(self) -> pa.Array:
        offsets = np.column_stack([self.spaces, self.ends]).astype(np.int32) + 1
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.letters)]
        words_and_gaps = pa.Array.from_buffers(pa.string(), offsets.size - 1, buffers)
        return words_and_gaps.take(2 * self.chosen)

    def length(self) -> np.ndarray:
        return self._place(0) - self.spaces[self.chosen]

    def endings(self, *suffixes: str) -> list[np.ndarray]:
        """Return one boolean mask per suffix, marking the words that end with it."""
        windows = np.ndarray(
            len(self.letters) - _TAIL_LENGTH + 1, "<u8", self.letters, strides=(1,)
        )
        tails = windows[self._place(_TAIL_LENGTH - 1)]
        by_length = {
            n: tails >> np.uint64(8 * (_TAIL_LENGTH - n))
            for n in set(map(len, suffixes))
        }
        return [
            by_length[len(s)] == np.uint64(int.from_bytes(s.encode(), "little"))
            for s in suffixes
        ]

    def end_in(self, *suffixes: str) -> np.ndarray:
        return reduce(np.logical_or, self.endings(*suffixes))

    def end_in_double_consonant(self) -> np.ndarray:
        last_letter = self.letter_at(0)
        return (
            (last_letter == self.letter_at(1)) & (last_letter < 128) & ~self.vowel_at(0)
        )

    def letter_at(self, offset_from_end: int) -> np.ndarray:
        """Return each word's byte at the offset (0 = last). Non-ASCII bytes count as consonants."""
        return self.letters[self._place(offset_from_end)]

    def vowel_at(self, offset_from_end: int) -> np.ndarray:
        return self.turns[self._place(offset_from_end)] % 2 == 1

    def have_vowel(self, suffix_length: int | np.ndarray) -> np.ndarray:
        """Check whether each word has a vowel, excluding the last ``suffix_length`` letters."""
        return self._n_turns(suffix_length) > 0

    def measure(self, suffix_length: int = 0) -> np.ndarray:
        """Return Porter's measure, the number of vowel-consonant pairs, excluding the suffix."""
        return self._n_turns(suffix_length) // 2

    def change_ending(
        self, suffix_length: int | np.ndarray, replacement: str = ""
    ) -> None:
        self.ends[self.chosen] -= suffix_length
        for letter in replacement.encode():
            transitions = self.turns[self._place(0)] + (
                self.vowel_at(0) != _IS_VOWEL[letter]
            )
            self.ends[self.chosen] += 1
            self.letters[self._place(0)] = letter
            self.turns[self._place(0)] = transitions

    def _place(self, offset_from_end: int | np.ndarray) -> np.ndarray:
        return self.ends[self.chosen] - offset_from_end

    def _n_turns(self, suffix_length: int | np.ndarray) -> np.ndarray:
        return (
            self.turns[self._place(suffix_length)]
            - self.turns[self.spaces[self.chosen]]
        )


def _vowel_mask(letters: np.ndarray) -> np.ndarray:
    """Mark vowels: a, e, i, o, u, and y after a consonant. Consecutive y's therefore alternate."""
    is_vowel = np.frombuffer(bytearray(letters).translate(_IS_VOWEL), bool)
    y_idx = np.flatnonzero(letters == ord("y"))
    before_run = np.maximum.accumulate(
        np.where(letters[y_idx - 1] == ord("y"), 0, y_idx - 1)
    )
    after_consonant = ~is_vowel[before_run] & (letters[before_run] != ord(" "))
    is_vowel[y_idx] = after_consonant == ((y_idx - before_run) % 2 == 1)
    return is_vowel
