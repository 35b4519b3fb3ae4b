"""Connected components of an edge list, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tonemill.runtime import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (left, right) edges, return (node, root) for every non-root node.

    The root is the smallest node in the component. Each iteration attaches every node to its
    smallest neighbour and contracts the resulting trees, so the iteration count is logarithmic in
    component size. Neighbours are aggregated before each shuffle, so high-degree nodes do not
    become hot keys.
    """
    edges = materialise(_normalize_edges(input_edges), "edges")
    labels = None
    while True:
        parents = edges.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        roots = _compress_paths(parents)
        labels = roots if labels is None else extended(labels, roots)
        contracted = map_nodes_to_roots(
            map_nodes_to_roots(edges, "left", roots), "right", roots
        )
        edges = materialise(_normalize_edges(contracted), "edges")
        if edges.isEmpty():
            return labels


def map_nodes_to_roots(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias("old"), col("root").alias("new"))
    joined = df.join(mapping, col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def extended(labels: DataFrame, root_labels: DataFrame) -> DataFrame:
    """Remap the roots in ``labels`` through ``root_labels``, then append ``root_labels``."""
    return map_nodes_to_roots(labels, "root", root_labels).unionByName(root_labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("left") != col("right"))
    smaller = least("left", "right")
    larger = greatest("left", "right")
    return without_self_loops.select(smaller.alias("left"), larger.alias("right"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve every node of a forest to its root by pointer jumping, halving depths each step."""
    parents = materialise(parents, "forest")
    while True:
        updated = map_nodes_to_roots(
            parents.withColumn("before", col("root")), "root", parents
        )
        updated = materialise(updated, "forest")
        parents = updated.drop("before")
        if updated.where(col("root") != col("before")).isEmpty():
            return parents
