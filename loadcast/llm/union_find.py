"""Union-find, both distributed over an edge DataFrame and in memory for a single task's edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.frames import skew_safe_join, staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of the same orderable type. Each round attaches every root to its
    smallest neighbour, compresses the paths, and keeps only edges between different trees. The root
    count at least halves every two rounds. All steps are aggregations and joins, so no component is
    ever collected, and each round is staged to shared storage.
    """
    edges = edges.toDF("high", "low")
    roots = edges.toDF("node", "root").limit(0)
    while True:
        oriented_edges = edges.selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
        edges = staged(oriented_edges.filter("high != low").distinct(), "links")
        if edges.isEmpty():
            return roots
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        parents = _compress_paths(parents)
        roots = _replace_with_parents(roots, "root", parents).unionByName(parents)
        edges = _replace_with_parents(
            _replace_with_parents(edges, "high", parents), "low", parents
        )


def union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's trees in ``parents`` in place, leaving every node pointing at its root."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, which halves path lengths each iteration."""
    while True:
        grandparents = _replace_with_parents(
            parents.withColumn("parent", F.col("root")), "root", parents
        )
        grandparents = staged(grandparents, "hooks")
        parents = grandparents.select("node", "root")
        if grandparents.filter("root != parent").isEmpty():
            return parents


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = skew_safe_join(df, parents.toDF(column, "above"), column, how="left")
    return joined.withColumn(column, F.coalesce("above", column)).select(df.columns)
