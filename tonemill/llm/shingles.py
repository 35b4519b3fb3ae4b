"""Word shingle sets for measuring text similarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tonemill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    run_start_mask,
    owners,
    concat_ranges,
    reduce_rows,
    splitmix64_mix,
)
from tonemill.llm.frames import flat_map_batches
from tonemill.llm.words import split_words, slice_texts_by_size

_SHINGLES_PER_BUCKET = 1 << 18


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit hashes, in a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def n_common(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        sets = np.split(self.hashes, self.bounds[1:])
        sizes = (
            len(np.intersect1d(sets[a], sets[b], True))
            for a, b in zip(left_idx, right_idx)
        )
        return np.fromiter(sizes, np.int64, len(left_idx))

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of each set, made of two 64-bit hash sums."""
        hash_arrays = (self.hashes, splitmix64_mix(self.hashes + GOLDEN_GAMMA))
        return np.column_stack(
            [reduce_rows(np.add, hashes, self.bounds) for hashes in hash_arrays]
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words yields one shingle. A null text or one without words yields none.
    """
    words = split_words(texts)
    counts, padding = words.counts, width - 1
    # Zero-pad each text so that a short one still fills a complete shingle.
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.codes)) + padding * owners(counts)
    padded[positions] = words.vocabulary_hashes()[words.codes]
    rolling_hash = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        rolling_hash *= GOLDEN_GAMMA
        rolling_hash += padded[shift : shift + len(rolling_hash)]

    n_shingles = np.maximum(counts - padding, counts > 0)
    hashes = splitmix64_mix(
        rolling_hash[
            concat_ranges(
                words.bounds[:-1] + padding * np.arange(len(texts)), n_shingles
            )
        ]
    )
    offsets = sizes_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][n_shingles > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


def count_exclusive_shingles(
    documents: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Count the shingles unique to each document as (doc_id, n_private), omitting zero counts.

    The ``n_shingles`` shingles of all documents are hash-partitioned into buckets of bounded size.
    Each slice of texts is deduplicated before the shuffle, so common shingles do not cause skew.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, n_shingles // _SHINGLES_PER_BUCKET)

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for text_slice in slice_texts_by_size(batch["text"], 4 << 20):
            sets = build_shingle_sets(batch["text"][text_slice], width)
            hashes, first_idx, doc_freq = np.unique(
                sets.hashes, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"][text_slice].take(
                pa.array(owners(sets.sizes)[first_idx], mask=doc_freq > 1)
            )
            buckets, starts = np.unique(
                (hashes >> 32) * n_buckets >> 32, return_index=True
            )
            offsets = np.append(starts, len(hashes))
            lists = (
                pa.ListArray.from_arrays(offsets, v)
                for v in (hashes.view(np.int64), doc_ids)
            )
            yield pa.record_batch(
                [buckets.view(np.int64), *lists], ["lot", "hashes", "owners"]
            )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        hashes = pc.list_flatten(bucket["hashes"]).to_numpy()
        doc_ids = pc.list_flatten(bucket["owners"])
        _, first_idx, occurrences = np.unique(
            hashes, return_index=True, return_counts=True
        )
        counts = doc_ids.take(first_idx[occurrences == 1]).drop_null().value_counts()
        return pa.table({"tally": pa.ListArray.from_arrays([0, len(counts)], counts)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    bucket_schema = f"lot long, hashes array<long>, owners array<{id_type}>"
    grouped = flat_map_batches(
        documents.select("doc_id", "text"), partition_shingles, bucket_schema
    ).groupBy("lot")
    bucket_counts = grouped.applyInArrow(
        count_exclusive, f"tally array<struct<values:{id_type}, counts:long>>"
    )
    partial_counts = bucket_counts.select(inline("tally")).toDF("doc_id", "n_private")
    return partial_counts.groupBy("doc_id").agg(F.sum("n_private").alias("n_private"))
