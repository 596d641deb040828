"""Exact Jaccard similarity self-join on word shingles, returning pairs or match counts.

Identical shingle sets form an equivalence class, and only its representative is joined, so exact
duplicates add linear work. Two representatives may share several candidate groups, but are
verified only in the first. Each pair is therefore found exactly once and can be counted locally.

A large cluster of distinct but mutually similar texts produces quadratically many pairs. That work
is distributed over tiles of bounded size; ``jaccard`` avoids it when only clusters are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial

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
    shingle_set_weight,
)
from sortyard.llm.parity import JaccardThreshold
from sortyard.operators.joins import salted_join
from sortyard.session import checkpoint

_PAIR_SCHEMA = "first_id bigint, second_id bigint, n_common bigint, similarity double"
_COUNT_SCHEMA = "digest binary, n_similar bigint"


class JaccardJoin:
    """Self-join of ``documents`` on a shingle set similarity of at least ``threshold``.

    Shingling matches ``jaccard.cluster_near_duplicates``, and texts are never truncated. A row
    with a null id, or a null or blank text, has no class and no matches. Rows with a duplicate id
    are matched like any others, whether or not their texts differ, so one id can represent several
    classes. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ) -> None:
        self._similarity = JaccardThreshold(threshold)
        self._circles = CandidateGroups(documents, shingle_words, self._similarity)
        self._classes = checkpoint(
            self._circles.linkable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("n_rows"),
                shingle_set_weight(F.max("n_shingles")),
            )
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id with the same shingles."""
        return self._per_row(self._classes).select("doc_id", "class_id")

    def pairs(self) -> DataFrame:
        """Return one row per pair of similar classes.

        The columns are ``first_id`` (the smaller id), ``second_id``, ``n_common`` (the number of
        shared shingles) and ``similarity``.
        """
        return self._map_tiles(_emit_similar_pairs, _PAIR_SCHEMA)

    def link_counts(self) -> DataFrame:
        """Return ``membership`` plus ``n_links``, the number of other similar or identical rows."""
        counts = self._map_tiles(_count_similar_pairs, _COUNT_SCHEMA)
        totals = counts.groupBy("digest").agg(F.sum("n_similar").alias("n_similar"))
        rows = self._per_row(checkpoint(self._classes.join(totals, "digest", "left")))
        link_count = F.zeroifnull(F.col("n_rows") - 1) + F.zeroifnull("n_similar")
        return rows.select("doc_id", "class_id", link_count.alias("n_links"))

    def _per_row(self, classes: DataFrame) -> DataFrame:
        digest = F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")
        rows = self._circles.sketches.select("doc_id", digest)
        class_lookup = classes.withColumnRenamed("doc_id", "class_id")
        return salted_join(rows, class_lookup, ["digest"], "left")

    def _map_tiles(
        self, tile_fn: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        tile_fn = partial(tile_fn, similarity=self._similarity)
        return map_tiles(self._seats, F.col("part") < F.col("met"), tile_fn, schema)

    @cached_property
    def _seats(self) -> DataFrame:
        """Member shingle sets, replicated to pair their ``part`` with each group partition ``met``."""
        # Candidate groups only pair different ids, so classes sharing an id need their own group.
        shared_id_groups = (
            self._classes.groupBy("doc_id")
            .agg(F.count("*").alias("classes"), F.sum("weight").alias("weight"))
            .filter(F.col("classes") > 1)
            .select(F.col("doc_id").alias("leader"), "doc_id", "weight")
        )
        members = checkpoint(
            shared_id_groups.union(
                self._circles.members.select(shared_id_groups.columns)
            )
            .groupBy("leader", "doc_id")
            .agg(F.max("weight").alias("weight"))
        )
        # A document has at most one leader per key, so its text length bounds the collected list.
        leaders = members.groupBy("doc_id").agg(
            F.collect_list("leader").alias("leaders")
        )
        member_sets = checkpoint(
            self._circles.sets_of(members)
            .join(leaders, "doc_id")
            .dropDuplicates(["doc_id", "digest"])
            .join(self._classes.drop("weight"), ["doc_id", "digest"])
        )
        num_parts = F.col("parts")
        required_parts = count_group_partitions(members.sparkSession, F.lit(True))
        partition_counts = checkpoint(
            members.groupBy("leader").agg(required_parts.alias("parts"))
        )
        return (
            salted_join(members, partition_counts, ["leader"])
            .join(member_sets, "doc_id")
            .withColumn(
                "met_at", F.filter("leaders", lambda other: other < F.col("leader"))
            )
            .withColumns(
                {
                    "part": assign_group_partition(num_parts),
                    "met": F.explode(index_range(num_parts)),
                }
            )
            .withColumn(
                "tile", F.greatest("part", "met") * num_parts + F.least("part", "met")
            )
            .drop("leaders", "weight", "parts")
        )


def _find_similar_pairs(
    tile: list[dict], similarity: JaccardThreshold
) -> tuple[list[np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Return a tile's shingle sets and its similar pairs, within one partition or across two."""
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
    earlier_groups = [np.array(row["met_at"], np.int64) for row in tile]
    is_single_partition = tile[0]["part"] == tile[0]["met"]
    split_index = (
        None if is_single_partition else sum(row["part"] < row["met"] for row in tile)
    )
    return sets, similarity.links(sets, earlier_groups, split_index)


def _emit_similar_pairs(
    tile: list[dict], similarity: JaccardThreshold
) -> Iterator[dict]:
    sets, matches = _find_similar_pairs(tile, similarity)
    for i, match_indices, overlaps in matches:
        for j, overlap in zip(match_indices.tolist(), overlaps.tolist()):
            first_id, second_id = sorted((tile[i]["doc_id"], tile[j]["doc_id"]))
            jaccard = overlap / (len(sets[i]) + len(sets[j]) - overlap)
            yield {
                "first_id": first_id,
                "second_id": second_id,
                "n_common": overlap,
                "similarity": jaccard,
            }


def _count_similar_pairs(
    tile: list[dict], similarity: JaccardThreshold
) -> Iterator[dict]:
    class_sizes = np.array([row["n_rows"] for row in tile])
    counts = np.zeros_like(class_sizes)
    _, matches = _find_similar_pairs(tile, similarity)
    for i, match_indices, _ in matches:
        counts[i] += class_sizes[match_indices].sum()
        counts[match_indices] += class_sizes[i]
    for row_index in np.flatnonzero(counts):
        yield {"digest": tile[row_index]["digest"], "n_similar": counts[row_index]}
