"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

See "Connected Components in MapReduce and Beyond". The number of iterations grows with the logarithm
of the number of nodes, regardless of the graph's diameter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossledger.storage.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable from it.

    ``input_edges`` has undirected ``node`` and ``neighbour`` pairs; an isolated node has a self-loop.
    All neighbours of a node are shuffled to one task, so merge high-degree nodes beforehand to avoid skew.
    """
    edges = input_edges
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    self_loops = _symmetrize_edges(input_edges).select(
        "node", F.col("node").alias("neighbour")
    )
    return (
        self_loops.unionByName(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    smallest = F.least("node", F.min("neighbour").over(Window.partitionBy("node")))
    neighbourhoods = _symmetrize_edges(edges).withColumn("smallest", smallest)
    return neighbourhoods.where("neighbour > node").selectExpr(
        "neighbour AS node", "smallest AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. Edges point from larger to smaller nodes."""
    neighbourhoods = edges.withColumn(
        "smallest", F.min("neighbour").over(Window.partitionBy("node"))
    )
    source = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return neighbourhoods.select(
        source.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.where("smallest < node AND degree > 1").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
