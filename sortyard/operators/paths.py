"""All-pairs shortest paths in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.session import checkpoint

# Maximum ratio of known paths to edges at which the paths are reused to expand the frontier.
_STEPS_PER_EDGE = 64


def hop_counts(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return the shortest path length (``hops``) from each node to every other reachable node.

    Runs a breadth-first search from all nodes at once until the frontier is empty. While few paths
    are known, the frontier expands by whole paths, doubling the depth on each iteration. After
    that the stride stays fixed, which avoids a quadratic join on dense graphs.
    """
    src = F.col(source_col)
    dst = F.col(target_col)
    hops = F.col("hops")
    distinct_edges = edges.select(source_col, target_col).filter(src != dst).distinct()
    paths = step_paths = checkpoint(distinct_edges.withColumn("hops", F.lit(1)))
    max_step_paths = _STEPS_PER_EDGE * paths.count()
    depth = stride = 1
    while True:
        frontier = paths.filter(hops == depth).select(source_col, dst.alias("via"))
        extensions = step_paths.select(
            src.alias("via"), target_col, (hops + depth).alias("hops")
        )
        new_paths = frontier.join(extensions, "via").drop("via").filter(src != dst)
        paths = checkpoint(
            paths.unionByName(new_paths)
            .groupBy(source_col, target_col)
            .agg(F.min(hops).alias("hops"))
        )
        depth += stride
        path_count, frontier_size = paths.agg(
            F.count("*"), F.count_if(hops == depth)
        ).first()
        if not frontier_size:
            return paths
        if path_count <= max_step_paths:
            step_paths, stride = paths, depth
