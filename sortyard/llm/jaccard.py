"""Near-duplicate clustering: connected components of an exact Jaccard self-join on word shingles.

Candidate groups are split into tiles of bounded size. Each tile compares sketches, verifies the
shingle sets and keeps only a spanning forest of the edges. Members connected to their group's
leader are marked ``settled``, so a million near duplicates take linear work. Only unsettled
members are also compared across tiles. To get the similar pairs themselves, use ``jaccard_links``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.circles import (
    SHINGLE_WORDS,
    THRESHOLD,
    CandidateGroups,
    index_range,
    map_tiles,
    assign_group_partition,
    count_group_partitions,
)
from sortyard.llm.components import find_connected_components
from sortyard.llm.frames import mark_bloom_matches, anti_join
from sortyard.llm.parity import JaccardThreshold
from sortyard.session import checkpoint

# The first pass replicates only the leader, so small tiles spread a large group at almost no cost.
_FOLLOWERS_PER_TILE = 64

_EDGE_SCHEMA = "leader bigint, doc_id bigint, root bigint"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's smallest id).

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or one shingle of all its words if it has fewer.
    Documents are linked, transitively, if their Jaccard similarity is at least ``threshold``.

    A null or blank text has an empty set and matches nothing. A null id matches nothing and has
    a null component. Rows that share an id are treated as one document with the links of all its
    texts. Other columns are ignored, and an empty input returns no rows.
    """
    sketches, roots = _cluster_documents(
        documents, shingle_words, JaccardThreshold(threshold)
    )
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the full rows with the smallest id in each cluster from ``cluster_near_duplicates``."""
    _, roots = _cluster_documents(documents, shingle_words, JaccardThreshold(threshold))
    return anti_join(documents, {"node": documents["doc_id"]}, roots)


def _cluster_documents(
    documents: DataFrame, shingle_words: int, similarity: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the ``root`` of each ``node`` connected to a smaller id."""
    groups = CandidateGroups(documents, shingle_words, similarity)
    shingle_sets = checkpoint(groups.sets_of(groups.members).drop("digest"))
    group_edges = _build_group_edges(groups.members, shingle_sets, similarity)
    edges = group_edges.union(groups.copies.select("doc_id", "root"))
    return groups.sketches, find_connected_components(edges)


def _build_group_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Build edges from ``doc_id`` to ``root`` that connect the similar documents in each group."""
    is_leader = F.col("doc_id") == F.col("leader")
    is_settled = F.col("settled")
    spark = members.sparkSession
    num_partitions = F.col("parts")
    required_partitions = F.greatest(
        count_group_partitions(spark, ~is_leader),
        F.ceil(F.count("*") / _FOLLOWERS_PER_TILE),
    )
    partition_counts = checkpoint(
        members.groupBy("leader").agg(required_partitions.alias("parts"))
    )
    members_with_counts = members.join(partition_counts, "leader")
    tile_ids = F.when(is_leader, index_range(num_partitions)).otherwise(
        F.array(assign_group_partition(num_partitions))
    )
    assignments = members_with_counts.withColumns(
        {"tile": F.explode(tile_ids), "settled": is_leader}
    )
    edges = checkpoint(_find_tile_roots(assignments, shingle_sets, similarity))
    if partition_counts.filter(num_partitions > 1).isEmpty():
        return edges.select("doc_id", "root")

    # Partitions of unsettled members are numbered first. Each is paired once with every partition.
    split_members = (
        members_with_counts.filter(num_partitions > 1)
        .join(edges, ["leader", "doc_id"])
        .select(
            "leader",
            "doc_id",
            "weight",
            (F.col("root") == F.col("leader")).alias("settled"),
        )
    )
    open_parts = F.col("open_parts")
    closed_parts = F.col("closed_parts")
    partition_counts = split_members.groupBy("leader").agg(
        count_group_partitions(spark, ~is_settled).alias("open_parts"),
        count_group_partitions(spark, is_settled).alias("closed_parts"),
    )
    partition_id = F.when(
        is_settled, open_parts + assign_group_partition(closed_parts)
    ).otherwise(assign_group_partition(open_parts))
    paired_partitions = index_range(
        F.when(is_settled, open_parts).otherwise(open_parts + closed_parts)
    )
    pending_members = checkpoint(
        split_members.join(
            checkpoint(partition_counts.filter(open_parts > 0)), "leader"
        )
    )
    tile_id = F.greatest(partition_id, "met") * open_parts + F.least(
        partition_id, "met"
    )
    assignments = pending_members.withColumn(
        "met", F.explode(paired_partitions)
    ).withColumn("tile", tile_id)
    shingle_sets = (
        mark_bloom_matches(shingle_sets, pending_members.select("doc_id"))
        .filter("sieved")
        .drop("sieved")
    )
    return edges.union(_find_tile_roots(assignments, shingle_sets, similarity)).select(
        "doc_id", "root"
    )


def _find_tile_roots(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Find each unsettled member's ``root`` within its tile, which is the leader if reachable."""

    def connect_tile(tile: list[dict]) -> Iterator[dict]:
        leader = tile[0]["leader"]
        num_settled = sum(row["settled"] for row in tile)
        doc_ids = [leader] * num_settled + [row["doc_id"] for row in tile[num_settled:]]
        shingles = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
        labels = similarity.connect(shingles, num_settled)
        for doc_id, label in zip(doc_ids[num_settled:], labels[num_settled:]):
            yield {"leader": leader, "doc_id": doc_id, "root": doc_ids[label]}

    tile_rows = assignments.select("leader", "tile", "doc_id", "settled").join(
        shingle_sets, "doc_id"
    )
    return map_tiles(tile_rows, F.col("settled"), connect_tile, _EDGE_SCHEMA)
