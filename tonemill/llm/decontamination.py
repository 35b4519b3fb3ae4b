"""Detect and remove benchmark contamination in a training corpus, using an FM-index per shard.

Each task builds a word-level index for each shard of its documents and searches it for every
benchmark n-gram. Matching is exact rather than hash-based. The corpus is never shuffled unless the
benchmark is too large to search in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    encode,
    flatten,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tonemill.functions.arrow import group_into_lists, count_pairs, shared
from tonemill.llm.arrays import sizes_to_offsets, run_start_mask, owners, concat_ranges
from tonemill.llm.fm_index import FMIndex
from tonemill.llm.frames import (
    map_text_batches,
    filter_by_annotations,
    temp_column_name,
    with_struct_fields,
)
from tonemill.llm.words import NON_ALPHANUMERIC, Words, split_words
from tonemill.runtime import materialise, union_all

# Index symbols: the document separator, a benchmark word missing from the shard, then word codes.
_BORDER, _ABSENT, _FIRST_WORD = 1, 2, 3
_SPANS_SCHEMA = (
    "array<struct<first_word:long, end_word:long, first_byte:long, end_byte:long>>"
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """N-gram length, corpus bytes per index shard, and benchmark bytes per search pass."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    benchmark_block_bytes: int = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The added columns replace any existing columns with the same names:

    - ``n_words``, and ``n_hit``: the number of words covered by any matching n-gram;
    - ``item_ids``: the distinct ids of items with a matching n-gram, as sorted strings;
    - ``spans``: the runs of matched words, as half-open word and UTF-8 byte ranges.

    A null text has no words. Duplicate documents get identical results; duplicate items count
    once. An item with a null id still produces matches, but is omitted from ``item_ids``.
    """
    blocks = _split_benchmark(benchmark, settings.benchmark_block_bytes)
    annotated = with_struct_fields(
        documents, _search_benchmark_block(blocks[0], settings)
    )
    if len(blocks) > 1:
        annotated = _search_remaining_blocks(
            annotated, documents.select("text"), blocks[1:], settings
        )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word
    )
    return annotated.withColumn("n_hit", n_hit)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving the other rows unchanged."""
    annotate = partial(find_contamination, benchmark=benchmark, settings=settings)
    return filter_by_annotations(documents, annotate, size("spans") == 0)


def remove_spans(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Remove the spans reported by ``find_contamination`` from the text, preserving nulls."""
    starts = concat(array(lit(0)), transform(spans, lambda span: span.end_byte))
    stops = transform(spans, lambda span: span.first_byte)
    stops = concat(stops, array(octet_length(text)))
    utf8 = encode(text, "UTF-8")
    parts = zip_with(
        starts, stops, lambda a, b: substring(utf8, a + 1, b - a).cast("string")
    )
    return when(isnotnull(text), array_join(parts, ""))


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a set of benchmark items, stored as ranges over the items' word codes."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray  # each n-gram's index into item_ids, or -1 for a null id
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkNgrams:
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        ngram_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx = owners(ngram_counts)
        ids = items["item_id"].unique().drop_null().sort()
        return cls(
            words.vocabulary,
            words.codes,
            starts=concat_ranges(words.bounds[:-1], ngram_counts),
            lengths=np.minimum(words.counts, window_words).astype(np.int32)[item_idx],
            items=pc.index_in(items["item_id"], ids).fill_null(-1).to_numpy()[item_idx],
            item_ids=ids,
        )

    def search_shard(self, texts: pa.Array) -> pa.StructArray:
        """Index a shard and return each text's word count, matching item ids and match spans."""
        words = split_words(texts, NON_ALPHANUMERIC)
        shard = np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _BORDER)
        index = FMIndex(shard, _FIRST_WORD + len(words.vocabulary))
        shard_codes = pc.index_in(self.vocabulary, words.vocabulary).fill_null(
            _ABSENT - _FIRST_WORD
        )
        symbols = (shard_codes.to_numpy() + _FIRST_WORD)[self.codes]
        first_row, counts = index.search(symbols, self.starts, self.lengths)

        # Identical n-grams match the same index rows, so deduplicate them before locating.
        matched = np.flatnonzero(counts)
        _, unique_idx, inverse = np.unique(
            first_row[matched] << 32 | self.lengths[matched], True, True
        )
        unique_idx = matched[unique_idx]
        positions = index.locate(
            concat_ranges(first_row[unique_idx], counts[unique_idx])
        )
        ngram_idx = owners(counts[unique_idx])
        doc_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )

        has_id = self.items[matched] >= 0
        item_ngrams, items, _ = count_pairs(
            inverse[has_id], self.items[matched][has_id]
        )
        n_items = np.bincount(item_ngrams, minlength=len(unique_idx))
        pair_docs, pair_ngrams, _ = count_pairs(doc_idx, ngram_idx)
        items = items[
            concat_ranges(sizes_to_offsets(n_items)[pair_ngrams], n_items[pair_ngrams])
        ]
        pair_docs, items, _ = count_pairs(pair_docs.repeat(n_items[pair_ngrams]), items)
        return pa.StructArray.from_arrays(
            [
                words.counts,
                group_into_lists(pair_docs, self.item_ids.take(items), len(texts)),
                _merge_match_spans(
                    words,
                    doc_idx,
                    positions - doc_idx,
                    self.lengths[unique_idx][ngram_idx],
                ),
            ],
            ["n_words", "item_ids", "spans"],
        )


def _merge_match_spans(
    words: Words, doc_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of spans per document."""
    order = np.argsort(starts)
    doc_idx, starts, max_end = (
        doc_idx[order],
        starts[order],
        np.maximum.accumulate((starts + lengths)[order]),
    )
    is_new_span = run_start_mask(doc_idx) | (starts > np.roll(max_end, 1))
    doc_idx = doc_idx[is_new_span]
    starts = starts[is_new_span]
    ends = max_end[np.roll(is_new_span, -1)]
    word_offset = words.bounds[doc_idx]
    byte_offset = words.text_starts[doc_idx]
    spans = {
        "first_word": starts - word_offset,
        "end_word": ends - word_offset,
        "first_byte": words.starts[starts] - byte_offset,
        "end_byte": words.ends[ends - 1] - byte_offset,
    }
    return group_into_lists(
        doc_idx, pa.record_batch(spans).to_struct_array(), len(words.counts)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark and hash-partition it into blocks small enough to broadcast."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    block_id = pmod(xxhash64(*items.columns), lit(n_blocks))
    return [items.where(block_id == i) for i in range(n_blocks)]


def _search_benchmark_block(
    block: DataFrame, settings: DecontaminationSettings
) -> Column:
    broadcast_ngrams = shared(
        _BenchmarkNgrams.of(block.toArrow(), settings.window_words)
    )

    def search_shard(texts: pa.Array) -> pa.StructArray:
        return broadcast_ngrams.value.search_shard(texts)

    return_type = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"
    return map_text_batches(
        search_shard, return_type, "text", max_bytes=settings.shard_bytes
    )


def _search_remaining_blocks(
    annotated: DataFrame,
    texts: DataFrame,
    blocks: list[DataFrame],
    settings: DecontaminationSettings,
) -> DataFrame:
    """Search the blocks sequentially, keeping only matches, and merge them into ``annotated``."""
    digest = sha2("text", 256)

    def find_matches(block: DataFrame) -> DataFrame:
        contaminated = with_struct_fields(
            texts, _search_benchmark_block(block, settings)
        ).where(size("spans") > 0)
        block_matches = contaminated.select(digest.alias("digest"), "item_ids", "spans")
        return materialise(block_matches.distinct(), "hits")

    join_key = temp_column_name()
    ids = temp_column_name()
    spans = temp_column_name()
    matches = (
        union_all(map(find_matches, blocks))
        .groupBy(col("digest").alias(join_key))
        .agg(
            flatten(collect_list("item_ids")).alias(ids),
            flatten(collect_list("spans")).alias(spans),
        )
    )
    merged = {
        "item_ids": array_sort(array_union("item_ids", coalesce(ids, "item_ids"))),
        "spans": _merge_sorted_spans(
            array_sort(array_union("spans", coalesce(spans, "spans")))
        ),
    }
    return (
        annotated.join(matches, digest == col(join_key), "left")
        .withColumns(merged)
        .drop(join_key, ids, spans)
    )


def _merge_sorted_spans(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField(
            "end_byte", greatest(last.end_byte, span.end_byte)
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sorted_spans, array().cast(_SPANS_SCHEMA), merge_span)
