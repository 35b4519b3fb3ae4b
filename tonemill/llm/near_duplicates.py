"""Near-duplicate detection using SetSketch LSH banding, a likelihood test and exact verification.

1. Sketch every text. Documents with identical shingle sets are represented by the lowest doc_id.
2. Assign representatives that match on a full band of registers to the same bucket.
3. Compare each representative with the leaders of its buckets. This connects a group of near
   duplicates with work linear in its size, however large it is.
4. In buckets that still contain multiple groups, compare the cross-group pairs. A small bucket
   produces a bounded number of pairs.
5. Large buckets are neither capped nor expanded into pair rows. Those with the same largest group
   are merged into a candidate set (the ``crowd`` column). A member's exclusive shingles bound its
   overlap with any other member, which prunes most candidates that collide only because of a
   shared passage. The rest are compared in place, in tiles of bounded size.

Each comparison first estimates similarity from the two sketches. Pairs that may meet the threshold
are then verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tonemill.llm.arrays import (
    GOLDEN_GAMMA,
    owners,
    concat_ranges,
    slices_within_budget,
)
from tonemill.llm.components import connected_components, extended, map_nodes_to_roots
from tonemill.llm.frames import flat_map_batches, map_text_batches, with_struct_fields
from tonemill.llm.set_sketch import RegisterComparison, sketch
from tonemill.llm.shingles import count_exclusive_shingles, build_shingle_sets
from tonemill.runtime import broadcast_if_small, materialise

_PAIR_BATCH_SIZE = 1 << 14
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``min_percent``.

    With the defaults, the false negative rate is below one in ten million at the threshold, and
    lower for more similar pairs. Buckets with at least ``crowded_from`` members count as large,
    and each tile compares two blocks of ``block_size``; neither setting affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 64
    registers_per_band: int = 5
    sigmas: float = 5.5
    block_size: int = 128
    crowded_from: int = 32

    def is_enough(
        self, n_common: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        """Return whether the given intersection and set sizes meet the Jaccard threshold."""
        return 100 * n_common >= self.min_percent * (n_left + n_right - n_common)


def near_duplicate_groups(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    ``component_id`` is the lowest doc_id in the connected component, and ``kept`` flags that
    document. Rows with a null id, null text or no words are never linked and always kept. Duplicate
    input rows produce duplicate output rows. Other columns are ignored. Shingles are compared as
    64-bit hashes.
    """
    sketches = materialise(_compute_sketches(documents, settings), "sketches")
    eligible = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    exact_duplicates = materialise(_find_exact_duplicates(eligible), "copies")
    duplicate_ids = broadcast_if_small(
        exact_duplicates.select(col("node").alias("doc_id"))
    )
    representatives = eligible.join(duplicate_ids, "doc_id", "anti")
    members = materialise(_bucket_members(representatives, settings), "buckets")

    ids = broadcast_if_small(
        materialise(members.select("doc_id").distinct(), "suspects")
    )
    texts = materialise(
        documents.select("doc_id", "text").join(ids, "doc_id", "semi"), "texts"
    )
    registers = eligible.select("doc_id", "n_shingles", "registers").join(
        ids, "doc_id", "semi"
    )

    leader_pairs = _filter_pairs_by_sketch(
        _pairs_with_leaders(members), registers, settings
    )
    groups = connected_components(_verify_pairs(leader_pairs, texts, settings))
    unresolved = _find_multi_group_buckets(members, groups)
    is_large = col("n_members") >= settings.crowded_from
    cross_group_pairs = _pairs_in_small_buckets(
        unresolved.where(~is_large), registers, settings
    )
    edges = _verify_pairs(cross_group_pairs, texts, settings).select(
        "left_group", "right_group"
    )
    candidates = _large_bucket_members(
        unresolved.where(is_large), registers, texts, settings
    )
    groups = extended(
        groups,
        connected_components(
            _link_groups_in_large_buckets(candidates, settings).union(edges)
        ),
    )

    labels = materialise(extended(exact_duplicates, groups), "groups")
    singletons = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    is_root = col("doc_id").eqNullSafe(col("component_id"))
    return map_nodes_to_roots(singletons, "component_id", labels).withColumn(
        "kept", is_root
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the rows with the lowest doc_id in each near-duplicate group, preserving all columns."""
    duplicates = (
        near_duplicate_groups(documents, settings).where(~col("kept")).select("doc_id")
    )
    duplicates = broadcast_if_small(materialise(duplicates, "dropped"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "anti"
    )


def _compute_sketches(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, settings.shingle_words)
        registers = sketch(
            sets.hashes, sets.sizes, settings.bands * settings.registers_per_band
        )
        return pa.StructArray.from_arrays(
            [sets.sizes, _as_binary(sets.fingerprints()), _as_binary(registers)],
            ["n_shingles", "fingerprint", "registers"],
        )

    schema = "n_shingles long, fingerprint binary, registers binary"
    sketch_struct = map_text_batches(sketch_texts, schema, "text")
    return with_struct_fields(documents.select("doc_id", "text"), sketch_struct).drop(
        "text"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return (node, root) for each document with the same shingle set as a lower doc_id."""
    fingerprints = sketches.select("fingerprint", col("doc_id").alias("node"))
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    repeated = materialise(id_ranges.where(col("root") != col("last")), "repeated")
    duplicates = fingerprints.join(repeated, "fingerprint").where(
        col("node") != col("root")
    )
    return duplicates.groupBy("node").agg(F.min("root").alias("root"))


def _bucket_members(sketches: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return (bucket, band, doc_id, leaders) for buckets with more than one document.

    Each bucket has two leaders: the lowest doc_id and the document with the fewest shingles. The
    latter is the most similar to all other members when they collide because of a shared passage.
    """
    n_bytes = 2 * settings.registers_per_band
    band = explode(sequence(lit(0), lit(settings.bands - 1)))
    values = substring("registers", col("band") * n_bytes + 1, n_bytes)
    entries = sketches.withColumn("band", band).withColumn(
        "bucket", xxhash64("band", values)
    )

    summary = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        min_by("doc_id", "n_shingles").alias("smallest"),
    )
    collisions = materialise(
        summary.where(col("first") != col("last")).drop("last"), "shared"
    )
    members = entries.join(broadcast_if_small(collisions), "bucket")
    return members.select(
        "bucket", "band", "doc_id", F.array("first", "smallest").alias("leaders")
    )


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each document with the leader of each kind that it shares the most buckets with."""
    pairs = members.select("doc_id", posexplode("leaders").alias("kind", "leader"))
    counts = pairs.where(col("doc_id") != col("leader")).groupBy(*pairs.columns).count()
    top_leaders = counts.groupBy("doc_id", "kind").agg(
        max_by("leader", "count").alias("leader")
    )
    cols = least("doc_id", "leader").alias("left"), greatest("doc_id", "leader").alias(
        "right"
    )
    return materialise(top_leaders.select(*cols).distinct(), "pairs")


def _find_multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of multi-group buckets, along with each bucket's ``largest`` group."""
    labelled = members.select("bucket", "band", "doc_id", col("doc_id").alias("group"))
    labelled = map_nodes_to_roots(labelled, "group", groups)
    group_sizes = labelled.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        max_by("group", "count").alias("largest"),
        F.sum("count").alias("n_members"),
        count("*").alias("n_groups"),
    )
    multi_group_buckets = materialise(bucket_stats.where(col("n_groups") > 1), "mixed")
    return labelled.join(multi_group_buckets, "bucket")


def _pairs_in_small_buckets(
    members: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return cross-group candidate pairs, emitting each only from its first matching band."""

    def search_buckets(buckets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = buckets["members"].value_lengths().to_numpy()
        rows = pa.RecordBatch.from_struct_array(buckets["members"].flatten())
        band = buckets["band"].to_numpy().repeat(sizes)
        ends = np.cumsum(sizes).repeat(sizes)
        for pairs in _generate_candidate_pairs(
            rows, np.arange(len(rows)) + 1, ends, settings
        ):
            is_first_band = pairs.first_band == band[pairs.left]
            sides = pairs.left[is_first_band], pairs.right[is_first_band]
            columns = [
                rows[name].take(side) for name in ("doc_id", "group") for side in sides
            ]
            yield pa.record_batch(
                columns, ["left", "right", "left_group", "right_group"]
            )

    max_common = col("n_shingles").alias("max_common")
    member_list = collect_list(
        struct("doc_id", "group", "n_shingles", max_common, "registers")
    )
    member_sketches = members.join(sketches, "doc_id")
    buckets = member_sketches.groupBy("bucket", "band").agg(
        member_list.alias("members")
    )
    id_type = members.schema["doc_id"].dataType.simpleString()
    schema = f"`left` {id_type}, `right` {id_type}, left_group {id_type}, right_group {id_type}"
    return flat_map_batches(buckets, search_buckets, schema)


def _large_bucket_members(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return candidate set members that could still match, with sketch, text and ``max_common``."""
    memberships = members.groupBy("doc_id", "group").agg(
        collect_set("largest").alias("crowds")
    )
    documents = materialise(
        memberships.join(sketches, "doc_id").join(texts, "doc_id"), "crowded"
    )
    total_shingles = documents.agg(F.sum("n_shingles")).first()[0] or 0
    exclusive = count_exclusive_shingles(
        documents, settings.shingle_words, total_shingles
    )
    max_common = col("n_shingles") - coalesce("n_private", lit(0))
    bounded = documents.join(exclusive, "doc_id", "left").withColumn(
        "max_common", max_common
    )
    eligible = bounded.where(
        100 * col("max_common") >= settings.min_percent * col("n_shingles")
    )
    columns = ("doc_id", "group", "n_shingles", "max_common", "registers", "text")
    return materialise(
        eligible.select(explode("crowds").alias("crowd"), *columns), "crowds"
    )


def _link_groups_in_large_buckets(
    candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return (left, right) edges between groups with a verified match within a candidate set.

    Each candidate set is hash-partitioned into blocks. Blocks of its largest group are numbered
    last and are never compared with each other.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        (rows,) = tile.sort_by("block").combine_chunks().to_batches()
        block = rows["block"].to_numpy()
        row_indices = np.arange(len(rows))
        starts = np.maximum(row_indices + 1, np.searchsorted(block, block[-1]))
        ends = np.where(block == block[0], len(rows), starts)
        a, b, _ = map(
            np.concatenate,
            zip(*_generate_candidate_pairs(rows, starts, ends, settings)),
        )
        is_match = _meets_threshold(rows["text"], a, b, settings)
        edges = pa.table(
            [rows["group"].take(side[is_match]) for side in (a, b)], ["left", "right"]
        )
        return edges.group_by(edges.column_names, use_threads=False).aggregate([])

    in_largest = col("group") == col("crowd")
    weight = greatest(octet_length("text") / _BLOCK_BYTES, lit(1 / settings.block_size))
    block_counts = candidates.groupBy("crowd").agg(
        ceil(F.sum(when(~in_largest, weight))).alias("n_other"),
        ceil(F.sum(when(in_largest, weight).otherwise(0))).alias("n_own"),
    )
    n_other = col("n_other")
    n_largest = col("n_own")
    id_hash = xxhash64("doc_id")
    block = when(in_largest, n_other + pmod(id_hash, n_largest)).otherwise(
        pmod(id_hash, n_other)
    )
    n_tiles = when(in_largest, n_other).otherwise(n_other + n_largest)
    id_type = candidates.schema["group"].dataType.simpleString()
    return (
        candidates.join(materialise(block_counts.where(n_other > 0), "blocks"), "crowd")
        .withColumn("block", block)
        .withColumn("met", explode(sequence(lit(0), n_tiles - 1)))
        .groupBy("crowd", least("block", "met"), greatest("block", "met"))
        .applyInArrow(search_tile, f"`left` {id_type}, `right` {id_type}")
    )


class _CandidatePairs(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    first_band: np.ndarray


def _generate_candidate_pairs(
    rows: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    settings: NearDuplicateSettings,
) -> Iterator[_CandidatePairs]:
    """Yield cross-group pairs in each row's range that share a band and may meet the threshold."""
    group = rows["group"].dictionary_encode().indices.to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    max_common = rows["max_common"].to_numpy()
    registers = _as_matrix(rows["registers"])
    bands = _hash_bands(registers, settings.registers_per_band)
    n_pairs = ends - starts
    for batch in slices_within_budget(n_pairs, _PAIR_BATCH_SIZE):
        a, b = batch.start + owners(n_pairs[batch]), concat_ranges(
            starts[batch], n_pairs[batch]
        )
        max_overlap = np.minimum(max_common[a], max_common[b])
        is_eligible = (group[a] != group[b]) & settings.is_enough(
            max_overlap, sizes[a], sizes[b]
        )
        a, b = a[is_eligible], b[is_eligible]
        matches = bands[a] == bands[b]
        a, b, first_band = (
            array[matches.any(axis=1)] for array in (a, b, matches.argmax(axis=1))
        )
        is_candidate = _may_meet_threshold(
            registers[a], registers[b], sizes[a], sizes[b], settings
        )
        yield _CandidatePairs(
            a[is_candidate], b[is_candidate], first_band[is_candidate]
        )


def _hash_bands(registers: np.ndarray, registers_per_band: int) -> np.ndarray:
    """Hash each band to a single integer, which is cheaper to compare than its registers."""
    hashes = np.zeros(
        (len(registers), registers.shape[1] // registers_per_band), np.uint64
    )
    for offset in range(registers_per_band):
        hashes *= GOLDEN_GAMMA
        hashes += registers[:, offset::registers_per_band]
    return hashes


def _filter_pairs_by_sketch(
    pairs: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep pairs whose sketches indicate that they may meet the similarity threshold."""

    def is_candidate(left: pa.Array, right: pa.Array, *sizes: pa.Array) -> pa.Array:
        n_left, n_right = (array.to_numpy() for array in sizes)
        return pa.array(
            _may_meet_threshold(
                _as_matrix(left), _as_matrix(right), n_left, n_right, settings
            )
        )

    inputs = (
        "left_registers",
        "right_registers",
        "left_n_shingles",
        "right_n_shingles",
    )
    return _filter_pairs_by_documents(
        pairs, sketches, map_text_batches(is_candidate, "boolean", *inputs)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold."""

    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([left, right]).fill_null("").dictionary_encode()
        left_idx, right_idx = encoded.indices.to_numpy().reshape(2, -1)
        return pa.array(
            _meets_threshold(encoded.dictionary, left_idx, right_idx, settings)
        )

    return _filter_pairs_by_documents(
        pairs, texts, map_text_batches(is_match, "boolean", "left_text", "right_text")
    )


def _filter_pairs_by_documents(
    pairs: DataFrame, documents: DataFrame, condition: Column
) -> DataFrame:
    """Filter pairs by their documents' columns, which are prefixed with left_ and right_."""
    joined = pairs
    for side in ("left", "right"):
        names = [
            side if name == "doc_id" else f"{side}_{name}" for name in documents.columns
        ]
        joined = joined.join(documents.toDF(*names), side)
    return joined.where(condition).select(pairs.columns)


def _may_meet_threshold(
    left: np.ndarray,
    right: np.ndarray,
    n_left: np.ndarray,
    n_right: np.ndarray,
    settings: NearDuplicateSettings,
) -> np.ndarray:
    comparison = RegisterComparison.of(left, right, n_left, n_right)
    return comparison.may_reach(settings.min_percent / 100, settings.sigmas)


def _meets_threshold(
    texts: pa.Array,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    settings: NearDuplicateSettings,
) -> np.ndarray:
    """Check exact Jaccard similarity against the threshold for each pair of text indices."""
    unique_idx, (a, b) = np.unique(np.stack([left_idx, right_idx]), return_inverse=True)
    sets = build_shingle_sets(texts.take(unique_idx), settings.shingle_words)
    return settings.is_enough(sets.n_common(a, b), sets.sizes[a], sets.sizes[b])


def _as_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def _as_matrix(registers: pa.Array) -> np.ndarray:
    buffer = b"".join(registers.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, "<u2").reshape(len(registers), -1)
