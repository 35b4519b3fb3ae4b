"""Tokenize documents with a given tokenizer and chunk the token ids to a maximum length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tonemill.functions.arrow import shared
from tonemill.llm.arrays import sizes_to_offsets, owners, concat_ranges
from tonemill.llm.frames import flat_map_batches, returning_memory
from tonemill.llm.words import split_words, slice_texts_by_size

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_BYTES = 1 << 17
_WHITESPACE_PROBE = " It's  a\tTest,\n\nof 12\vkinds \r\nof\fspacing: été ! "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of up to ``max_tokens``.

    Returns one row per chunk: doc_id, piece (zero-based chunk index), start (token offset), length,
    ids and ids_crc32 (checksum of the ids as little-endian 32-bit integers). Null or empty text
    yields one chunk containing only ``eos_id``. Duplicate rows yield duplicate chunks, and other
    columns are ignored. ``tokenizer_file`` must be in the ``tokenizers`` library's format; it is
    read on the driver and broadcast to the executors.
    """
    definition = shared(Path(tokenizer_file).read_text(encoding="utf-8"))

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for text_slice in slice_texts_by_size(batch["text"], _SLICE_BYTES):
            with returning_memory():
                ids, offsets = encoder.encode(batch["text"][text_slice])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<i4")
            sizes = np.diff(offsets) + 1
            n_chunks = -(-sizes // max_tokens)
            doc_idx = owners(n_chunks)
            chunk_idx = concat_ranges(0, n_chunks)
            lengths = np.minimum(max_tokens, sizes[doc_idx] - chunk_idx * max_tokens)
            chunk_offsets = sizes_to_offsets(lengths)
            checksums = map(zlib.crc32, np.split(ids, chunk_offsets[1:])[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][text_slice].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "ids": pa.ListArray.from_arrays(chunk_offsets, ids),
                    "ids_crc32": pa.array(checksums, pa.int64()),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids array<int>, ids_crc32 long"
    return flat_map_batches(documents.select("doc_id", "text"), chunk_batch, schema)


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace.

    The cache stops growing at a fixed size, by which point it contains the most common words.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        per_word_ids = [
            token for word in _WHITESPACE_PROBE.split() for token in self._ids_of(word)
        ]
        self._drops_spacing = per_word_ids == self._ids_of(_WHITESPACE_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        if not self._drops_spacing:
            ids = pa.array(
                map(self._ids_of, texts.fill_null("").to_pylist()), self._ids.type
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = split_words(texts, lower=False)
        ids = self._recall(words.vocabulary).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, tokenizing any cache misses."""
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._tokenize(misses[s])
            for s in slice_texts_by_size(misses, _ENCODE_BATCH_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process so that its cache is reused across tasks."""
    return Encoder(definition)
