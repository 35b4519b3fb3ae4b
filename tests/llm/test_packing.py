import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows
from tonemill.errors import UsageError
from tonemill.llm import queries
from tonemill.llm.linear_grouping import (
    group_linearly,
    optimal_configurations,
    plan_packing,
)
from tonemill.llm.packing import PackingSettings, assemble_sequences, pack
from tonemill.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from tonemill.runtime import create_small_dataframe

PIECES_SCHEMA = "doc_id long, piece int, length long"
TOKENIZER_EDGE_CASES = [
    "it's <|endoftext|>x 12",
    "e ́ é ΟΔΟΣ İ",
    "a b\x1fc\x85   d\v",
    "!",
]


def validate_and_count_bins(placements, capacity):
    """Assert that (bin, offset, length) placements are contiguous and fit; return the bin count."""
    end_offsets = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == end_offsets[bin_id] and offset + length <= capacity
        end_offsets[bin_id] += length
    return len(end_offsets)


def expand_placements(plan):
    return [
        (p.first_bin + k // p.per_bin, p.offset + k % p.per_bin * p.length, p.length)
        for p in plan
        for k in range(p.n_items)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30)),
    st.integers(0, 60),
    st.integers(1, 40),
)
def test_plan_places_each_item_exactly_once(histogram, large_threshold, n_groups):
    placements = expand_placements(
        plan_packing(histogram, 60, large_threshold, n_groups)
    )
    assert Counter(length for _, _, length in placements) == histogram
    assert validate_and_count_bins(placements, 60) <= sum(histogram.values())


def test_configuration_lp_finds_optimum_that_best_fit_misses():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    best_fit_bins, five_group_bins, fifty_group_bins = (
        validate_and_count_bins(
            expand_placements(plan_packing(histogram, 100, large_threshold, n_groups)),
            100,
        )
        for large_threshold, n_groups in ((100, 1), (20, 5), (20, 50))
    )
    assert (best_fit_bins, five_group_bins) == (1_100, 900)
    assert (
        fifty_group_bins <= 905
    ), "rounding a fractional solution down may cost a few bins"


def test_linear_grouping_uses_equal_counts_and_max_length_per_group():
    sizes, counts = group_linearly({9: 1, 7: 5, 6: 1, 4: 3}, n_groups=4)
    assert (sizes.tolist(), counts.tolist()) == ([9, 7, 6, 4], [3, 3, 3, 1])


def test_rounding_slack_is_not_lost_to_fragmentation():
    rng = random.Random(0)
    histogram = Counter(
        40 + int(rng.lognormvariate(6, 1)) % 2_008 for _ in range(20_000)
    )
    n_bins = validate_and_count_bins(
        expand_placements(plan_packing(histogram, 2_048, 512, 256)), 2_048
    )
    assert n_bins * 2_048 < 1.002 * sum(histogram.elements())


def test_configuration_lp_meets_demand_with_minimum_bins():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97.0, 610, 395, 211])
    configurations, bin_counts = optimal_configurations(sizes, demand, 100)
    assert (
        bin_counts @ configurations == pytest.approx(demand)
        and max(configurations @ sizes) <= 100
    )
    assert bin_counts.sum() == pytest.approx(452.25)


def test_plan_for_trillions_of_items_is_compact_with_low_padding():
    histogram = {length: 10**12 // (length + 300) for length in range(1, 2_049)}
    plan = plan_packing(histogram, 2_048, 512, 256)
    n_bins = max(p.first_bin + p.n_items // p.per_bin for p in plan)
    assert len(plan) < 10_000 and n_bins * 2_048 < 1.001 * sum(
        k * n for k, n in histogram.items()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        random_text(random.Random(0), 20_000),
    ] * 2
    path = get_tokenizer_path(name)
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 64)):
            chunk = token_ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, chunk_index, start, len(chunk), chunk, checksum))
    df = with_conflicting_columns(documents(spark, texts), "ids piece")
    assert rows(tokenize_into_chunks(df, path, 64, 0)) == expected


def test_pack_handles_skewed_lengths_duplicates_and_null_ids(spark):
    rng = random.Random(0)
    input_rows = [
        (k, 0, rng.choice([100, 30, rng.randint(1, 100)])) for k in range(900)
    ]
    input_rows += [(None, None, 30), (5, 0, 7)] * 20
    df = with_conflicting_columns(
        create_small_dataframe(spark, input_rows, PIECES_SCHEMA),
        "offset rank lot count before",
    )
    packed_df, repacked_df = (
        pack(df.repartition(n), PackingSettings(100)) for n in (1, 5)
    )
    assert Counter(rows(packed_df, "doc_id", "piece", "length")) == Counter(input_rows)
    n_bins = validate_and_count_bins(
        rows(packed_df, "sequence_id", "offset", "length"), 100
    )
    assert n_bins <= 1.03 * sum(length for *_, length in input_rows) / 100
    assert rows(packed_df) == rows(repacked_df)
    assert set(rows(packed_df, "rank", "lot")) == {("theirs", "theirs")}


def test_assemble_sequences_concatenates_chunks_in_offset_order(spark):
    texts = [random_text(random.Random(k), k) for k in range(30)]
    chunks_df = tokenize_into_chunks(
        documents(spark, texts), get_tokenizer_path(queries.TOKENIZER), 32, 0
    )
    packed_df = pack(chunks_df, PackingSettings(32))
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        )


@pytest.mark.parametrize("length", [None, 0, 2_049])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(UsageError, match="1 pieces"):
        pack(create_small_dataframe(spark, [(1, 0, length), (2, 0, 5)], PIECES_SCHEMA))


def test_empty_corpus_produces_no_sequences(spark):
    assert pack(queries.sequence_pieces(documents(spark, []))).collect() == []


def test_sample_corpus_padding_is_under_one_percent(spark, sample_tables):
    placements = rows(
        queries.packed_sequences(spark, sample_tables),
        "sequence_id",
        "offset",
        "length",
    )
    assert validate_and_count_bins(placements, 2_048) * 2_048 < 1.01 * sum(
        length for *_, length in placements
    )
