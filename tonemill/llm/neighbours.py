"""Approximate nearest neighbour search by inner product, using a sharded multiprobe LSH index.

Rows are hash-partitioned into shards by id, so duplicate vectors do not create a hot bucket, and
queries are partitioned into blocks. Each task indexes one shard, probes it with one block and
reranks the candidates by exact score. The top results are then merged across shards, with a local
merge in each task before the shuffle. Memory per task is bounded by the shard and block sizes.

The index is tuned automatically. A brute-force search gives the ground truth for a sample of the
queries, and the most selective hash functions that reach the target recall are chosen.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tonemill.llm.arrays import owners, concat_ranges
from tonemill.llm.multiprobe import (
    HashFamily,
    candidates,
    augment_queries,
    augment_rows,
)
from tonemill.runtime import materialise, ship_package, create_small_dataframe


@dataclass(frozen=True)
class NeighbourSettings:
    """Index size and target recall. Recall is measured on a sample of ``tuning_queries`` queries.

    The hash bucket width is ``relative_width`` times the typical distance to a true neighbour.
    """

    recall: float = 0.95
    tuning_queries: int = 128
    tables: int = 16
    probes_per_table: int = 64
    max_projections: int = 24
    relative_width: float = 2.5
    shard_values: int = 1 << 20
    block_values: int = 1 << 22


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return each query's approximate top k as (query_id, rank, vec_id, score); rank 1 is best.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    exact inner product in double precision, and ties go to the smaller id. Self-matches are
    excluded, and a query gets fewer than k results only if there are not enough rows. Rows with a
    null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate ids keep only their best score.
    """
    search = _NeighbourSearch.over(
        _filter_valid_vectors(vectors), _filter_valid_vectors(queries), k, settings
    )
    if search is None:
        schema = "query_id long, rank int, vec_id long, score double"
        return create_small_dataframe(vectors.sparkSession, [], schema)
    neighbours = materialise(
        search.run(search.queries, search.n_queries, search.tuned()), "neighbours"
    )

    # A query in a sparse region may get fewer than k candidates. Fall back to exact search for it.
    complete_ids = neighbours.where(col("rank") == k).select(
        col("query_id").alias("id")
    )
    fallback_queries = materialise(
        search.queries.join(complete_ids, "id", "anti"), "unserved"
    )
    if not (n_fallback := fallback_queries.count()):
        return neighbours
    complete = neighbours.join(
        complete_ids.withColumnRenamed("id", "query_id"), "query_id", "semi"
    )
    return complete.unionByName(search.run(fallback_queries, n_fallback, None))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    renamed = vectors.select(col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    return renamed.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """The rows and queries of a search as (id, vector), with their summary statistics."""

    rows: DataFrame
    queries: DataFrame
    k: int
    settings: NeighbourSettings
    n_rows: int
    n_queries: int
    dimensions: int
    max_norm: float

    @classmethod
    def over(
        cls, rows: DataFrame, queries: DataFrame, k: int, settings: NeighbourSettings
    ) -> _NeighbourSearch | None:
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        size_aggs = count("*"), F.max(size("vector"))
        n_rows, row_dims, max_norm = rows.agg(*size_aggs, F.max(norm)).first()
        n_queries, query_dims = queries.agg(*size_aggs).first()
        if not n_rows or not n_queries:
            return None
        dimensions = max(row_dims, query_dims)
        return cls(rows, queries, k, settings, n_rows, n_queries, dimensions, max_norm)

    def tuned(self) -> HashFamily | None:
        """Return the most selective hash family that reaches the target recall, or None."""
        settings = self.settings
        sample = (
            self.queries.orderBy(xxhash64("id"))
            .limit(settings.tuning_queries)
            .toArrow()
        )
        exact = self.run(
            self.rows.sparkSession.createDataFrame(sample), len(sample), None
        )
        exact = self.rows.join(broadcast(exact), col("id") == col("vec_id")).toArrow()
        if not len(exact):
            return None
        queries, targets = (
            _to_matrix(table["vector"], self.dimensions) for table in (sample, exact)
        )
        query_idx = (
            exact["query_id"].to_numpy()[:, None] == sample["id"].to_numpy()
        ).argmax(axis=1)

        diffs = augment_queries(queries)[query_idx] - augment_rows(
            targets, self.max_norm
        )
        width = settings.relative_width * max(
            0.01, np.quantile(np.linalg.norm(diffs, axis=1), 0.9)
        )
        best = None
        low = 0
        high = settings.max_projections + 1
        while high - low > 1:
            shape = self.dimensions, settings.tables, (low + high) // 2
            family = HashFamily.draw(
                self.max_norm, shape, width, settings.probes_per_table
            )
            probe_counts = family.probes_needed(queries, query_idx, targets)
            n_probes = np.quantile(probe_counts, settings.recall, method="higher")
            if np.isfinite(n_probes):
                best = family.with_probes(max(int(n_probes), settings.tables))
                low = shape[2]
            else:
                high = shape[2]
        return best

    def run(
        self, queries: DataFrame, n_queries: int, family: HashFamily | None
    ) -> DataFrame:
        """Return each query's top k LSH candidates, or its exact top k if ``family`` is None."""
        k = self.k
        dimensions = self.dimensions
        spark = self.rows.sparkSession
        n_shards = self.n_rows * dimensions // self.settings.shard_values + 1
        n_blocks = n_queries * dimensions // self.settings.block_values + 1

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(shard, block, dimensions, k, family)

        ship_package(spark)
        by_shard = ("shard", n_shards)
        by_block = ("block", n_blocks)
        shards = _partition_and_replicate(self.rows, by_shard, by_block).groupBy(
            "shard", "block"
        )
        blocks = _partition_and_replicate(queries, by_block, by_shard).groupBy(
            "shard", "block"
        )
        output_schema = "query_id long, vec_id long, score double"
        scored = shards.cogroup(blocks).applyInArrow(search_tile, output_schema)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = scored.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _partition_and_replicate(
    df: DataFrame, partition_by: tuple[str, int], replicate_by: tuple[str, int]
) -> DataFrame:
    """Hash-partition rows by id and replicate them to every partition of the other side."""
    return df.select(
        col("id").alias("id"),
        col("vector").alias("vector"),
        pmod(F.hash("id"), lit(partition_by[1])).alias(partition_by[0]),
        explode(sequence(lit(0), lit(replicate_by[1] - 1))).alias(replicate_by[0]),
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, dimensions: int, k: int, family: HashFamily | None
) -> pa.Table:
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    vectors = _to_matrix(shard["vector"], dimensions)
    queries = _to_matrix(block["vector"], dimensions)
    top_n = k + len(ids) - len(np.unique(ids))
    all_rows = repeat(np.arange(len(ids)))
    candidate_rows = (
        candidates(family, vectors, queries) if family and len(ids) else all_rows
    )

    scaled_vectors = (vectors / abs(vectors).max(initial=0)).astype(np.float32)
    results = [(ids[:0], ids[:0], np.empty(0))]
    for query_id, query, rows in zip(query_ids, queries, candidate_rows):
        rows = _prune_candidates(scaled_vectors, rows, query, top_n + 1)
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top_idx = np.lexsort((ids[rows], -scores))[:top_n]
        results.append(
            (np.full(len(top_idx), query_id), ids[rows[top_idx]], scores[top_idx])
        )

    # Rows with the same id share a partition, so deduplicating pairs here makes them globally unique.
    key_columns = ["query_id", "vec_id"]
    table = pa.table(
        [np.concatenate(arrays) for arrays in zip(*results)], [*key_columns, "score"]
    )
    deduplicated = table.group_by(key_columns, use_threads=False).aggregate(
        [("score", "max")]
    )
    return deduplicated.rename_columns({"score_max": "score"})


def _prune_candidates(
    scaled_vectors: np.ndarray, rows: np.ndarray, query: np.ndarray, top_n: int
) -> np.ndarray:
    """Return the candidates that could rank in the top ``top_n``, using float32 scores.

    No component of ``scaled_vectors`` exceeds 1 in magnitude, which bounds the rounding error.
    Candidates within that error of the cutoff are kept.
    """
    if len(rows) <= top_n:
        return rows
    scaled_query = (query / abs(query).max()).astype(np.float32)
    scores = np.einsum("ij,j->i", scaled_vectors.take(rows, axis=0), scaled_query)
    error_bound = (len(query) + 2) * np.finfo(np.float32).eps * abs(scaled_query).sum()
    return rows[scores >= np.partition(scores, -top_n)[-top_n] - 2 * error_bound]


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), dimensions))
    matrix[owners(sizes), concat_ranges(0, sizes)] = lists.flatten().to_numpy()
    return matrix
