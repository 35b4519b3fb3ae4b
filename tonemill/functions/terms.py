"""Term extraction over Arrow batches: tokenisation, stop-word removal and stemming.

Training, evaluation and scoring share this preprocessing. Each distinct token is stemmed once per
batch, so stemming needs neither a token shuffle nor a dictionary that grows with the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tonemill.functions.arrow import arrow_column, group_into_lists, count_pairs, shared
from tonemill.functions.porter import porter_stems
from tonemill.functions.tokens import tokens
from tonemill.settings import ASCII_WORD, TextRules

# Translation table that lowercases ASCII word characters and maps all other bytes to a space.
_WORD_CHARACTERS = string.ascii_letters + string.digits + "_"
_WORD_BYTE_TABLE = bytes(
    b if chr(b) in _WORD_CHARACTERS else ord(" ") for b in range(256)
).lower()

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_CHARS_WITH_ASCII_LOWERCASE = (
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "\N{KELVIN SIGN}",
)


class TermOccurrences(NamedTuple):
    """Dictionary-encoded terms in text order: occurrence i is terms[codes[i]] in row rows[i]."""

    rows: np.ndarray
    codes: np.ndarray
    terms: pa.Array


def _tokenize_ascii(texts: pa.Array) -> pa.ListArray:
    """Apply the default tokenisation using a byte table, several times faster than a regex."""
    texts = texts.fill_null("")
    for letter in _CHARS_WITH_ASCII_LOWERCASE:
        if letter.encode() in texts.buffers()[-1].to_pybytes():
            texts = pc.replace_substring(texts, letter, letter.lower())
    _, offsets, data = texts.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_WORD_BYTE_TABLE)),
    ]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


def _stem_words(words: pa.Array, stemmer: str) -> pa.Array:
    strings = words.cast(pa.string())
    return (
        strings
        if stemmer == "none"
        else porter_stems(strings, extended=stemmer == "extended")
    )


def prepare_text_input(text: Column | str, rules: TextRules) -> Column | str:
    """Return the input for ``find_terms``: raw text, or tokens if a custom pattern is set."""
    return (
        text if rules.token_pattern == ASCII_WORD else tokens(text, rules.token_pattern)
    )


def find_terms(batch: pa.Array, rules: TextRules) -> TermOccurrences:
    """Apply the text rules to one batch of ``prepare_text_input`` output."""
    token_lists = batch if pa.types.is_list(batch.type) else _tokenize_ascii(batch)
    words = token_lists.flatten().dictionary_encode()
    stems = _stem_words(words.dictionary, rules.stemmer).dictionary_encode()
    is_excluded = pc.is_in(
        words.dictionary, pa.array(["", *rules.stop_words])
    ).to_numpy(False)
    word_codes = words.indices.to_numpy()
    valid_idx = np.flatnonzero(~is_excluded[word_codes])
    rows = pc.list_parent_indices(token_lists).to_numpy()[valid_idx]
    return TermOccurrences(
        rows, stems.indices.to_numpy()[word_codes[valid_idx]], stems.dictionary
    )


def stem(token: Column | str, stemmer: str = "porter") -> Column:
    """Stem a lowercase token, preserving nulls."""
    rules = TextRules(stemmer=stemmer)

    def stem_tokens(batch: pa.Array) -> pa.Array:
        words = batch.dictionary_encode()
        return _stem_words(words.dictionary, rules.stemmer).take(words.indices)

    return arrow_column(stem_tokens, "string", token)


def terms(text: Column | str, rules: TextRules) -> Column:
    """Extract terms in order, including duplicates. Null text yields an empty array."""

    def extract_terms(batch: pa.Array) -> pa.Array:
        occurrences = find_terms(batch, rules)
        return group_into_lists(
            occurrences.rows, occurrences.terms.take(occurrences.codes), len(batch)
        )

    return arrow_column(extract_terms, "array<string>", prepare_text_input(text, rules))


def term_frequencies(
    text: Column | str,
    rules: TextRules,
    vocabularies: Mapping[str, pa.Array] | None = None,
) -> Column:
    """Return a (term, tf) struct for each distinct term, where tf is its count in the text.

    Each entry in ``vocabularies`` adds a membership flag named after that vocabulary.
    """
    shared_vocabularies = shared(dict(vocabularies)) if vocabularies else None

    def count_terms(batch: pa.Array) -> pa.Array:
        occurrences = find_terms(batch, rules)
        rows, codes, counts = count_pairs(occurrences.rows, occurrences.codes)
        columns = {"term": occurrences.terms.take(codes), "tf": pa.array(counts)}
        if shared_vocabularies:
            for name, vocabulary in shared_vocabularies.value.items():
                columns[name] = pc.is_in(occurrences.terms, vocabulary).take(codes)
        return group_into_lists(
            rows, pa.record_batch(columns).to_struct_array(), len(batch)
        )

    flags_ddl = "".join(f", {name}: boolean" for name in vocabularies or ())
    return_type = f"array<struct<term: string, tf: int{flags_ddl}>>"
    return arrow_column(count_terms, return_type, prepare_text_input(text, rules))
