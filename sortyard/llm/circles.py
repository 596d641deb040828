"""Candidate generation for an exact Jaccard self-join, using a pigeonhole join on parity sketches.

1. Each document emits some blocks of its sketch as blocking keys. Identical sets are deduplicated.
2. Keys that occur once are dropped, as are each document's most frequent keys, provided no similar
   pair can lose its last shared key. This prunes boilerplate and most documents.
3. Each key gets a random leader, and documents with the same leader form a candidate group.
   Every similar pair falls in at least one group, without any pairs being enumerated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortyard.limits import Limit
from sortyard.llm.arrays import to_binary_array
from sortyard.llm.frames import (
    Columns,
    arrow_schema,
    map_blocks,
    mark_bloom_matches,
    ensure_parallelism,
    materialize,
)
from sortyard.llm.parity import JaccardThreshold, shingle_sets
from sortyard.llm.texts import Texts
from sortyard.operators.ordered import annotate, key_count, first_value
from sortyard.session import checkpoint, parallelism

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate cap on shingles per side of a tile. Each document counts as at least _MIN_SET_WEIGHT.
TILE_SHINGLES = Limit("spark.sortyard.llm.tileShingles", 1 << 19)
_MIN_SET_WEIGHT = 512

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, shared_keys int, keys array<bigint>"
_SHINGLE_SET_SCHEMA = "doc_id bigint, digest binary, shingles binary"
_ROWS_PER_BATCH = 10_000


class CandidateGroups:
    """Groups of documents in which every pair of similar shingle sets shares at least one group.

    Attributes:
        sketches: each row's ``doc_id``, ``n_shingles`` and the ``digest`` of its shingle set.
        linkable: the sketches with a non-null id and at least one shingle.
        copies: each linkable ``doc_id`` and its ``root``, the smallest id with an identical set.
        members: each group's ``leader`` with the ``doc_id`` and ``weight`` of the roots in it.
    """

    def __init__(
        self, documents: DataFrame, shingle_words: int, similarity: JaccardThreshold
    ) -> None:
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        texts = documents.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        self._texts = ensure_parallelism(texts)
        self._shingle_words = shingle_words
        sketch_fn = partial(
            _compute_sketches, shingle_words=shingle_words, similarity=similarity
        )
        self.sketches = materialize(
            map_blocks(self._texts, sketch_fn, _SKETCH_SCHEMA), "sketches"
        )
        self.linkable = self.sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        # Materialize both sides so that adaptive execution can split a skewed join.
        roots = checkpoint(
            self.linkable.groupBy("digest").agg(F.min("doc_id").alias("root"))
        )
        copies = self.linkable.join(roots.hint("merge"), "digest").drop(
            "digest", "keys"
        )
        self.copies = checkpoint(copies)
        # If an id maps to several sets, their keys are mixed together and none can be pruned.
        shared_keys = F.when(F.count("*") == 1, F.min("shared_keys")).otherwise(1)
        representatives = (
            self.copies.filter(F.col("doc_id") == F.col("root"))
            .groupBy("doc_id")
            .agg(
                shared_keys.alias("shared_keys"),
                shingle_set_weight(F.max("n_shingles")),
            )
        )
        groups = _circles(_select_blocking_keys(self.linkable, representatives))
        self.members = checkpoint(groups.join(representatives, "doc_id"))

    def sets_of(self, members: DataFrame) -> DataFrame:
        """Return the ``shingles`` and their ``digest`` for each distinct text of each member id."""
        member_ids = members.select("doc_id")
        member_texts = (
            mark_bloom_matches(self._texts, member_ids)
            .filter("sieved")
            .join(member_ids, "doc_id", "left_semi")
        )
        shingle_fn = partial(_compute_shingles, shingle_words=self._shingle_words)
        return map_blocks(member_texts.distinct(), shingle_fn, _SHINGLE_SET_SCHEMA)


def shingle_set_weight(n_shingles: Column) -> Column:
    """Return the tile capacity used by a set of ``n_shingles`` shingles."""
    return F.greatest(n_shingles, F.lit(_MIN_SET_WEIGHT)).alias("weight")


def count_group_partitions(spark: SparkSession, condition: Column) -> Column:
    """Count the partitions (tile sides) needed for a group's members that match ``condition``."""
    limit = TILE_SHINGLES.of(spark)
    return F.ceil(
        F.sum(F.when(condition, F.least("weight", F.lit(limit))).otherwise(0)) / limit
    )


def assign_group_partition(num_partitions: Column) -> Column:
    """Hash a member to one of its group's partitions."""
    return F.pmod(F.xxhash64("leader", "doc_id"), num_partitions)


def index_range(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)


def map_tiles(
    assignments: DataFrame,
    sort_first: Column,
    func: Callable[[list[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each ``leader`` and ``tile``, and return its output rows.

    Within a tile, rows matching ``sort_first`` come first, with ties ordered by ``doc_id``.
    """
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        tiles = groupby(rows, itemgetter("leader", "tile"))
        output_rows = (row for _, tile in tiles for row in func(list(tile)))
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        assignments.repartition(parallelism(assignments.sparkSession), "leader", "tile")
        .sortWithinPartitions("leader", "tile", sort_first.desc(), "doc_id")
        .mapInArrow(map_partition, ddl)
    )


def _compute_sketches(
    batch: pa.RecordBatch, shingle_words: int, similarity: JaccardThreshold
) -> Columns:
    offsets, shingles = shingle_sets(Texts(batch["text"]), shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": _digests(offsets, shingles),
        "shared_keys": similarity.shared_keys(np.diff(offsets)),
        "keys": pa.LargeListArray.from_arrays(
            *similarity.block_keys(offsets, shingles)
        ),
    }


def _compute_shingles(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    sets = shingle_sets(Texts(batch["text"]), shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "digest": _digests(*sets),
        "shingles": to_binary_array(*sets),
    }


def _digests(offsets: np.ndarray, shingles: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]


def _select_blocking_keys(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Select the blocking keys needed to find every similar pair.

    A similar pair shares at least ``shared_keys`` keys, so its rarest shared key is not among the
    ``shared_keys - 1`` most frequent keys of either document.
    """
    keys = sketches.select("doc_id", F.explode("keys").alias("key"))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("uses"), "key")
    return checkpoint(
        annotate(keys, ["key"], ["doc_id"], uses=key_count("doc_id"))
        .filter(F.col("uses") > 1)
        .join(representatives.hint("merge"), "doc_id")
        .withColumn("place", F.dense_rank().over(frequency_window))
        .filter(F.col("place") >= F.col("shared_keys"))
        .select("doc_id", "key")
    )


def _circles(keys: DataFrame) -> DataFrame:
    """Build candidate groups: each ``leader`` plus the documents that have a key it leads."""
    hashed = keys.withColumn("draw", F.xxhash64("doc_id"))
    return (
        annotate(hashed, ["key"], ["draw"], leader=first_value("doc_id"))
        .filter(F.col("leader") != F.col("doc_id"))
        .select("leader", F.explode(F.array("leader", "doc_id")).alias("doc_id"))
        .distinct()
    )
