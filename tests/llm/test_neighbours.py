import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import rows
from tonemill.llm import queries
from tonemill.llm.multiprobe import HashFamily, candidates
from tonemill.llm.neighbours import NeighbourSettings, nearest_neighbours
from tonemill.runtime import create_small_dataframe


def embeddings(spark, input_rows):
    return create_small_dataframe(
        spark, input_rows, queries.SCHEMAS["embeddings"]
    ).repartition(3)


def recall(result_rows, vectors, k):
    """Assert that scores and ordering are correct, then return recall@k against brute force."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    hits = []
    for query_id in range(0, len(vectors), 20):
        query_rows = [row for row in result_rows if row[0] == query_id]
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row[1] for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == pytest.approx(
            [scores[row[2]] for row in query_rows], rel=1e-12
        )
        hits += np.isin(
            [row[2] for row in query_rows], np.argsort(-scores, kind="stable")[:k]
        ).tolist()
    return np.mean(hits)


def clustered(rng, n):
    return rng.normal(size=(30, 24))[rng.integers(30, size=n)] + 0.2 * rng.normal(
        size=(n, 24)
    )


@pytest.mark.parametrize("kind", ["clustered", "unequal norms", "a third are copies"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(0)
    vectors = (
        clustered(rng, 3_000) if kind == "clustered" else rng.normal(size=(3_000, 24))
    )
    if kind == "unequal norms":
        vectors *= rng.lognormal(0, 1, (3_000, 1))
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    settings = NeighbourSettings(
        tuning_queries=64, shard_values=30_000, block_values=2_000
    )
    result_df = nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, settings)
    assert recall(rows(result_df), vectors, 10) >= 0.9


def test_query_recall_is_at_least_90_percent(spark, sample_tables):
    input_rows = rows(
        queries.table(spark, sample_tables, "embeddings"), "vec_id", "embedding"
    )
    result_rows = rows(queries.similar_embeddings(spark, sample_tables))
    assert recall(result_rows, [vector for _, vector in input_rows], 20) >= 0.9


def test_probes_start_with_query_buckets_and_prune_most_rows():
    vectors = clustered(np.random.default_rng(1), 2_000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    family = HashFamily.draw(1.0, (24, 4, 10), width=1.0, probes_per_table=16)
    first_probes = family.probes(vectors[:5])[:, :4]
    query_buckets = family.row_keys(vectors[:5])
    assert (np.sort(first_probes) == np.sort(query_buckets)).all()
    n_candidates_4_probes, n_candidates_64_probes = (
        sum(map(len, candidates(family.with_probes(n), vectors, vectors[:50])))
        for n in (4, 64)
    )
    assert n_candidates_4_probes < n_candidates_64_probes < 0.1 * 50 * 2_000


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    input_rows = [
        (0, [1.0, 0.0]),
        (1, [-9.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, input_rows * 2 + list(enumerate(invalid_vectors, 10)))
    df = with_conflicting_columns(df, "id vector shard score rank")
    result_df = nearest_neighbours(df, df.where("vec_id = 0 or vec_id >= 10"), 5)
    assert rows(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -9.0)]


def test_ranks_scores_in_double_precision(spark):
    input_rows = [(0, [1.0, 1.0]), *((k, [1.0, k * 2.0**-40]) for k in range(1, 200))]
    df = embeddings(spark, input_rows)
    result_df = nearest_neighbours(df, df.where("vec_id = 0"), 3)
    assert rows(result_df, "rank", "vec_id") == [(1, 199), (2, 198), (3, 197)]


def test_empty_and_single_row_tables_have_no_neighbours(spark):
    df = embeddings(spark, [(0, [1.0])])
    for vectors_df, queries_df in ((df, df), (df.limit(0), df), (df, df.limit(0))):
        result_df = nearest_neighbours(vectors_df, queries_df, 3)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.collect() == []
        )
