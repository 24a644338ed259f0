"""Task-local and distributed connected components for graphs with high-degree nodes."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.tables import store
from crossledger.storage.workspace import materialize


def find_local_components(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest node in each node's component. ``is_adjacent`` tests one node against an array of nodes.

    Nodes are only tested against unvisited nodes, so a dense component needs about one test per node.
    """
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            adjacent_mask = is_adjacent(stack.pop(), unvisited)
            roots[unvisited[adjacent_mask]] = root
            stack.extend(unvisited[adjacent_mask])
            unvisited = unvisited[~adjacent_mask]
    return roots


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` linked to a different ``neighbour`` with its ``root``, the smallest node in its component.

    Each iteration hooks nodes to their smallest neighbours and halves the paths (Liu and Tarjan, 2019), until
    every component is a star. The edge count never grows. Adjacency lists are never collected: minima use partial
    aggregation, and both sides of each join are materialized so that adaptive execution can split skewed partitions.

    Each iteration's edges are written to a table. A checkpoint would inherit the size estimate of the iteration's
    joins, a product whose digit count triples every iteration, until query planning alone runs out of memory.
    """
    edges = store(
        _orient_edges(edges_df, F.col("node"), F.col("neighbour"), F.lit(True)), "links"
    )
    while edges.where("moved").count():
        parents = materialize(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        neighbour_parents = parents.select(
            F.col("node").alias("neighbour"), F.col("parent").alias("beyond")
        )
        joined = edges.join(parents.hint("merge"), "node").join(
            neighbour_parents.hint("merge"), "neighbour", "left"
        )
        is_non_parent_edge = F.col("neighbour") != F.col("parent")
        new_src = F.when(is_non_parent_edge, F.col("parent")).otherwise(F.col("node"))
        changed = is_non_parent_edge | F.col("beyond").isNotNull()
        edges = store(
            _orient_edges(joined, new_src, F.coalesce("beyond", "neighbour"), changed),
            "links",
        )
    return find_star_roots(edges)


def find_star_roots(edges_df: DataFrame) -> DataFrame:
    """Return the same result as ``find_roots`` for edges in which every ``neighbour`` is already a root."""
    roots = (
        edges_df.select(F.col("neighbour").alias("node"))
        .distinct()
        .withColumn("root", F.col("node"))
    )
    return edges_df.select("node", F.col("neighbour").alias("root")).unionByName(roots)


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    edges = df.where(src != dst).select(*endpoints, changed.alias("moved"))
    return edges.groupBy("node", "neighbour").agg(F.max("moved").alias("moved"))
