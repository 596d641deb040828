"""Distributed connected components, for graphs that need not fit on one machine.

Implements the connect, shortcut and alter scheme of Liu and Tarjan (2019). Each node takes its
smallest neighbour as its parent. Edges to parents then move to the grandparent, and all others to
the parents of both endpoints, so each iteration halves path lengths without adding edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.session import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns, in either order. Self-loops, duplicates and nulls are ignored.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    edges = checkpoint(_orient_edges(edges, *map(F.col, edges.columns)))
    while True:
        # Materialize both sides so that adaptive execution can split joins skewed by hub nodes.
        parents = checkpoint(
            edges.groupBy(node).agg(
                F.min(root).alias("parent"), F.count("*").alias("degree")
            )
        )
        root_parents = parents.select(node.alias("root"), parent.alias("above"))
        is_forest = parents.filter(F.col("degree") > 1).isEmpty()
        if is_forest and edges.join(root_parents, "root", "left_semi").isEmpty():
            return edges
        joined = edges.join(parents, "node").join(root_parents, "root", "left")
        new_src = F.when(root == parent, node).otherwise(parent)
        edges = checkpoint(_orient_edges(joined, new_src, F.coalesce("above", root)))


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return df.filter(src != dst).select(*endpoints).distinct()
