"""Connected components, computed locally within a task or distributed across the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.scratch import Store, temporary_tables
from chicane.operators.frames import lookup_join

EDGE_SCHEMA = "node bigint, other bigint"


class UnionFind:
    """Vectorized union-find over n items, using O(n) memory regardless of the number of edges."""

    def __init__(self, n: int) -> None:
        self._roots = np.arange(n)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def spanning_links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return a spanning forest (fewer than n edges), with items mapped to their ``nodes``."""
        root_nodes = nodes[self._roots]
        is_non_root = nodes != root_nodes
        return pa.record_batch(
            {"node": nodes[is_non_root], "other": root_nodes[is_non_root]}
        )


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until only stars remain.
    Adjacency lists are never collected: each step is a min aggregation and a join.
    """
    oriented_edges = input_edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    with temporary_tables() as store_step:
        edges = store_step(oriented_edges.where("high != low").distinct())
        while not _has_converged(edges):
            edges = store_step(_small_star(_large_star(edges)).distinct())
        return store(edges.toDF("node", "root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], "left")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").count() == 0
