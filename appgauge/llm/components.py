"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    named_struct,
    when,
)

from appgauge.execution import materialize
from appgauge.operators.skew import join_group_aggregates


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node. A component's root is its smallest node.

    ``edge_list`` must have two node columns. The edge count never grows, a path graph converges in
    a logarithmic number of iterations, and the edges of high-degree nodes are spread across tasks.
    Each iteration is materialized in the shared folder.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("peer")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "root")


def _edge(node: Column | str, peer: Column | str) -> Column:
    return named_struct(lit("node"), node, lit("peer"), peer)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(inline(array(_edge("node", "peer"), _edge("peer", "node"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    node_stats = nodes.agg(count("*").alias("degree"), F.min("peer").alias("smallest"))
    return node_stats.filter(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = join_group_aggregates(
        _symmetrize_edges(edges), ["node"], "peer", F.min("peer").alias("smallest")
    )
    return neighbours.filter(col("peer") > col("node")).select(
        col("peer").alias("node"), least("node", "smallest").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = join_group_aggregates(
        edges, ["node"], "peer", F.min("peer").alias("smallest")
    )
    src_node = when(col("peer") == col("smallest"), col("node")).otherwise(col("peer"))
    return neighbours.select(
        src_node.alias("node"), col("smallest").alias("peer")
    ).distinct()
