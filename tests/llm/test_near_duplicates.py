import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, rows
from tonemill import runtime
from tonemill.llm import queries, queries_sql
from tonemill.llm.components import connected_components
from tonemill.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tonemill.llm.set_sketch import RegisterComparison, merge, sketch
from tonemill.runtime import create_small_dataframe

SETTINGS = NearDuplicateSettings()


def brute_force_groups(texts):
    shingles = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles.append(
            {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, bool(words)))}
        )
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (k, len(shingles[k]), group_ids[k], group_ids[k] == k)
        for k in range(len(texts))
    ]


def make_near_duplicate_corpus():
    """Build a corpus of exact duplicates and near duplicates on both sides of the threshold.

    It also includes a long chain of overlapping texts and a set of texts that share one passage.
    """
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS) * 2
    for n_words in (3, 30, 120):
        base_words = random_text(rng, n_words).split()
        texts += [" ".join(base_words), "\n".join(base_words).upper()]
        for _ in range(40):
            edit_positions = rng.sample(range(n_words), rng.randint(0, min(4, n_words)))
            texts.append(
                " ".join(
                    random_text(rng, 1) if k in edit_positions else w
                    for k, w in enumerate(base_words)
                )
            )
    chain_words = random_text(rng, 500).split()
    shared_passage = random_text(rng, 60)
    texts += [" ".join(chain_words[k : k + 80]) for k in range(0, 400, 9)]
    texts += [
        f"{random_text(rng, rng.randint(7, 25))} {shared_passage}" for _ in range(80)
    ]
    texts += ["a b c d e f g h", "a b c d e f g", "a b c d e f", "É e", "é e"]
    long_text = random_text(rng, 60_000)
    texts += [long_text, f"{long_text} the end"]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    settings = NearDuplicateSettings(block_size=8, crowded_from=12)
    groups_df = near_duplicate_groups(documents(spark, texts), settings)
    assert rows(groups_df) == brute_force_groups(texts)


def test_query_matches_reference_sql_without_broadcast_joins(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_JOIN_BROADCAST_BYTES", 0)
    actual = queries.near_duplicates(spark, sample_tables).toArrow()
    assert_same_table(actual, run_sql(sample_tables, queries_sql.NEAR_DUPLICATES))


def test_preserves_null_ids_repeated_rows_and_conflicting_columns(spark):
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    df = create_small_dataframe(spark, input_rows, "doc_id long, text string")
    df = with_conflicting_columns(df, "kept component_id registers left root")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (k, "theirs") for k in (None, 1, 1, 3, 4)
    ]


def test_empty_corpus_has_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


def test_shuffled_path_and_star_graph_each_form_one_component(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, k) for k in range(200, 300)), (7, 7)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "`left` long, `right` long")
    )
    expected = [(k, 0) for k in range(1, 100)] + [
        (k, 200) for k in [*range(201, 300), 999]
    ]
    assert rows(components_df) == expected


def sketches(*sets, n_registers=SETTINGS.bands * SETTINGS.registers_per_band):
    return sketch(np.concatenate(sets), np.array(list(map(len, sets))), n_registers)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(1 << 63, size=3_000).astype(np.uint64)
    small, large, union, empty = sketches(
        elements[:3], elements[1:], elements, elements[:0]
    )
    assert (merge(small, large) == union).all() and (merge(empty, small) == small).all()


@pytest.mark.parametrize("n_common", [0, 300, 860, 1_000])
def test_jaccard_estimate_is_close_to_true_similarity(n_common):
    elements = (
        np.random.default_rng(n_common).integers(1 << 63, size=2_000).astype(np.uint64)
    )
    right_elements = elements[1_000 - n_common :][:1_000]
    left, right = sketches(elements[:1_000], right_elements, n_registers=4_096)
    sizes = np.array([1_000])
    estimate = RegisterComparison.of(left[None], right[None], sizes, sizes).jaccard()
    assert estimate == pytest.approx(n_common / (2_000 - n_common), abs=0.02)


def test_pairs_at_threshold_share_a_band_and_pass_likelihood_test():
    elements = (
        np.random.default_rng(0).integers(1 << 63, size=(3_000, 8)).astype(np.uint64)
    )
    left = sketches(*elements[:, :7])
    right = sketches(*elements[:, 1:])
    sizes = np.full(3_000, 7)
    assert (
        (left == right).reshape(3_000, SETTINGS.bands, -1).all(axis=2).any(axis=1).all()
    )
    assert (
        RegisterComparison.of(left, right, sizes, sizes)
        .may_reach(0.75, SETTINGS.sigmas)
        .all()
    )
