import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, rows
from tonemill.llm import queries, queries_sql
from tonemill.llm.decontamination import (
    DecontaminationSettings,
    find_contamination,
    remove_spans,
)
from tonemill.llm.fm_index import FMIndex, suffix_array
from tonemill.runtime import create_small_dataframe

SYMBOLS = st.integers(1, 3)


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=30), st.integers(1, 20), st.lists(SYMBOLS, min_size=1)
)
def test_fm_index_finds_all_occurrences_in_repetitive_text(unit, n_repeats, pattern):
    text = unit * n_repeats
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda k: terminated_text[k:]
    )
    assert suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    index = FMIndex(np.array(text, np.int32), n_symbols=5, sample_every=7)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [k for k in range(len(text)) if text[k : k + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items):
    """Return the word count, matched word spans, matched word count and matched item ids."""
    words, hit_positions, matched_ids = split_words(text), set(), set()
    for item_id, item in items:
        item = split_words(item)
        n = min(10, len(item))
        ngrams = {tuple(item[k : k + n]) for k in range(len(item) - n + 1) if n}
        for k in range(len(words)):
            if tuple(words[k : k + n]) in ngrams:
                hit_positions |= set(range(k, k + n))
                matched_ids |= {str(item_id)} - {"None"}
    starts, ends = (
        [k for k in sorted(hit_positions) if k + step not in hit_positions]
        for step in (-1, 1)
    )
    return (
        len(words),
        [(a, b + 1) for a, b in zip(starts, ends)],
        len(hit_positions),
        sorted(matched_ids),
    )


def benchmark(spark, items):
    return create_small_dataframe(spark, items, queries.SCHEMAS["benchmark"])


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (k, random_text(rng, n))
        for k, n in zip((9, 10, 100, 2, None, 7), (30, 10, 9, 1, 12, 45))
    ]
    items += [
        items[0],
        (11, items[0][1]),
        (5, None),
        (6, "?!"),
        (8, "Été x"),
        (12, "na " * 12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Été, X",
        "été x",
        "na " * 50,
        random_text(rng, 30_000) + " " + items[1][1],
    ]
    for _, item in items[:6] * 10:
        excerpt = item.split()[rng.choice([0, 0, 1, 8]) :][
            : rng.choice([9, 10, 11, 50])
        ]
        texts.append(
            " ".join(
                [random_text(rng, rng.randint(0, 5)), "-_\n".join(excerpt).upper()] * 2
            )
        )
    # An item split across two adjacent documents must not match either one.
    texts += [" ".join(items[1][1].split()[:5]), " ".join(items[1][1].split()[5:])]

    df = create_small_dataframe(
        spark, list(enumerate(texts)) * 2, "doc_id long, text string"
    )
    config = DecontaminationSettings(
        shard_bytes=20_000, benchmark_block_bytes=block_bytes
    )
    df = with_conflicting_columns(df, "spans n_hit digest")
    actual = find_contamination(df, benchmark(spark, items), config)
    actual = actual.withColumn("rest", remove_spans()).collect()
    assert len(actual) == 2 * len(texts)
    for row in actual:
        spans = [span[:2] for span in row.spans]
        assert (
            row.n_words,
            spans,
            row.n_hit,
            row.item_ids,
        ) == brute_force_contamination(row.text, items)
        assert (
            len(split_words(row.rest)) == row.n_words - row.n_hit
            and row.digest == "theirs"
        )
        assert row.n_hit or row.rest == row.text


def test_remove_spans_uses_byte_offsets_of_original_text(spark):
    docs_df = documents(spark, ["Ça: ONE, two! é"])
    benchmark_df = benchmark(spark, [(1, "one two")])
    result_df = find_contamination(docs_df, benchmark_df)
    assert rows(result_df.select(remove_spans().alias("rest"))) == [("Ça: ! é",)]


def test_empty_inputs_produce_no_matches(spark):
    assert (
        collect_by_id(
            find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
        )[0].n_hit
        == 0
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_tables):
    actual = queries.benchmark_overlap(spark, sample_tables).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(actual, run_sql(sample_tables, queries_sql.BENCHMARK_OVERLAP))
