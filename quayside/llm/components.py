"""Distributed connected components for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from quayside.operators.joins import estimate_hot_keys, salted_join
from quayside.session import checkpoint_rows


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges in memory and return each node's root (smallest connected node)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _with_min_parent(
    edges: DataFrame, join_key: str, hot_keys: dict[int, int]
) -> DataFrame:
    """Add the minimum parent of each edge's ``join_key`` endpoint as the ``least`` column.

    The join is null-safe only to force a reshuffle of both sides, which lets Spark split skewed partitions.
    """
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return salted_join(edges, min_parents, [join_key], nulls_match=True, hot=hot_keys)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    nodes = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    return (
        nodes.groupBy("node")
        .agg(expr("sum(is_child) > 0 AND count(*) > 1 AS inner"))
        .where("inner")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two numeric columns. This alternates the large-star and small-star operations of Kiveris et al.,
    "Connected components in MapReduce and beyond" (2014), which never increase the edge count and converge in a few
    iterations even on long chains. Neighbours are aggregated with ``min`` rather than collected, and high-degree nodes
    are salted.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = checkpoint_rows(directed_edges.where("node != parent").distinct())
    while not _is_star_forest(edges):
        hot_keys = estimate_hot_keys(
            edges.selectExpr("explode(array(node, parent)) AS node"), ["node"]
        )
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        large_star = _with_min_parent(edges, "parent", hot_keys).select(
            "node", coalesce("least", "parent").alias("parent")
        )
        # Small-star: connect each node and its other parents to its smallest parent.
        child = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        joined = _with_min_parent(checkpoint_rows(large_star), "node", hot_keys)
        edges = checkpoint_rows(
            joined.select(child.alias("node"), col("least").alias("parent")).distinct()
        )
    return edges.withColumnRenamed("parent", "root")
