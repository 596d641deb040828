"""Benchmark decontamination using word-level Wu-Manber search (Wu and Manber, 1994).

The patterns are the benchmark's windows: every word n-gram of an item, or the whole item if it is
shorter. The search inspects only the last few words at a cursor. A shift table gives how far the
cursor can advance without missing a match. When the shift is zero, a hash of those words selects
a bucket of windows, and each is compared with the text word by word.

The corpus is not shuffled. Tables are built for ``shard_bytes`` of the benchmark at a time, and
each machine memory-maps them once for all its workers. Each pass over the corpus searches up to
``SHARDS_PER_PASS`` shards, which bounds mapped memory; a larger benchmark takes more passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.limits import Limit
from sortyard.llm.arrays import (
    expand_ranges,
    merge_ranges,
    splitmix64,
    lengths_to_offsets,
)
from sortyard.llm.frames import (
    ROW_KEY,
    Columns,
    to_record_batch,
    apply_text_udf,
    row_key,
    ensure_parallelism,
    anti_join,
)
from sortyard.llm.mapped import MemoryMapped
from sortyard.llm.texts import Spans, Texts, byte_class
from sortyard.operators.joins import estimate_size_bytes
from sortyard.session import checkpoint

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
SHARDS_PER_PASS = Limit("spark.sortyard.llm.shardsPerPass", 16)

# After lower-casing, words consist of digits, ASCII letters and any non-ASCII bytes.
_WORD_BYTE_CLASS = rb"[0-9a-z\x80-\xff]"
_BLOCK_WORDS = 3
# Each segment of this many words has its own cursor, and all cursors advance in lockstep.
_LANE_WORDS = 128
_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_ITEM_REFERENCE_SCHEMA = pa.schema({"holder": pa.int64(), "item_id": pa.string()})


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search each document for the windows of ``benchmark``, which has ``item_id`` and ``text``.

    Returns one row per row of ``documents``, including duplicates: ``doc_id``, ``n_words``,
    ``hit_words`` (the sorted, zero-based positions of the words covered by any match) and
    ``item_ids`` (the items with a matching window, as sorted strings).

    Null and empty texts have no words, in either table. An item with a null id produces hits but
    is not listed. A null ``doc_id`` is passed through, and other columns are ignored. An empty
    benchmark matches nothing.
    """
    match_columns, prior_hits = _search_benchmark(
        documents, benchmark, window_words, shard_bytes
    )
    texts = ensure_parallelism(documents.select("doc_id", "text"))
    result = texts.withColumns({**match_columns, **row_key(texts)})
    if prior_hits is not None:
        array_columns = ("hit_words", "item_ids")
        aggregations = (
            F.flatten(F.collect_set(name)).alias(f"more_{name}")
            for name in array_columns
        )
        result = result.join(
            prior_hits.groupBy(ROW_KEY).agg(*aggregations), ROW_KEY, "left"
        )
        result = result.withColumns(
            {
                name: F.coalesce(
                    F.sort_array(F.array_union(name, f"more_{name}")), name
                )
                for name in array_columns
            }
        )
    return result.select("doc_id", *match_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, preserving all columns."""
    match_columns, prior_hits = _search_benchmark(
        documents, benchmark, window_words, shard_bytes
    )
    clean = documents.filter(F.size(match_columns["hit_words"]) == 0)
    return clean if prior_hits is None else anti_join(clean, row_key(clean), prior_hits)


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> tuple[dict[str, Column], DataFrame | None]:
    """Return the column expressions for one pass, and the checkpointed hits of any other passes."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = checkpoint(items.distinct())
    num_shards = max(1, math.ceil(estimate_size_bytes(items) / shard_bytes))
    num_passes = math.ceil(num_shards / SHARDS_PER_PASS.of(spark))

    def build_shard(shard_id: int) -> MemoryMapped[BenchmarkWindows]:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        return MemoryMapped(
            spark,
            BenchmarkWindows(shard_items.toArrow(), window_words),
            "benchmark-windows",
        )

    def build_match_columns(pass_index: int) -> dict[str, Column]:
        shards = [
            build_shard(shard_id)
            for shard_id in range(pass_index, num_shards, num_passes)
        ]
        return apply_text_udf(
            spark,
            lambda texts: search(texts, map(MemoryMapped.load, shards)),
            _MATCH_SCHEMA,
        )

    def find_hits(pass_index: int) -> DataFrame:
        result = documents.withColumns(
            {**build_match_columns(pass_index), **row_key(documents)}
        )
        # Filter after the checkpoint, or Spark runs the search for both the filter and the output.
        return checkpoint(result.select(*ROW_KEY, "hit_words", "item_ids")).filter(
            F.size("hit_words") > 0
        )

    prior_hits = [find_hits(pass_index) for pass_index in range(1, num_passes)]
    return build_match_columns(0), (
        reduce(DataFrame.union, prior_hits) if prior_hits else None
    )


class WuManber:
    """Search tables for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            16 << len(patterns).bit_length(), min(max_shift, 255), np.uint8
        )
        for shift in reversed(range(max_shift)):
            block = patterns[:, : self.length - shift][:, -self._block :]
            self._shifts[self._slots(block)] = min(shift, 255)
        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._buckets = keys[self._by_bucket]

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern ids of all matches in ``words``."""
        starts = [np.empty(0, np.int64)]
        pattern_ids = [np.empty(0, np.int32)]
        if len(words) >= self.length:
            windows = sliding_window_view(words, self.length)
            positions = self._stops(windows)
            keys = self._bucket_keys(windows[positions])
            entry, end = (
                np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
            )
            while (pending := entry < end).any():
                positions = positions[pending]
                entry = entry[pending]
                end = end[pending]
                candidates = self._by_bucket[entry]
                is_match = (self._patterns[candidates] == windows[positions]).all(
                    axis=1
                )
                starts.append(positions[is_match])
                pattern_ids.append(candidates[is_match])
                entry = np.where(is_match, end, entry + 1)
        return np.concatenate(starts), np.concatenate(pattern_ids)

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the positions of the windows that the shift table cannot rule out."""
        cursors = np.arange(0, len(windows), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks).view(np.int64) & (len(self._shifts) - 1)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        # Many windows share a suffix, so combine the suffix hash with the prefix hash.
        return splitmix64(_hash_rows(windows[:, -self._block :])) + _hash_rows(
            windows[:, : self._block]
        )


class BenchmarkWindows:
    """An index of item windows, with tables per length so that short items don't slow the rest."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        spans, words = _split_words(Texts(items["text"].combine_chunks()))
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )
        word_counts = np.diff(spans.offsets)
        lengths = np.minimum(word_counts, window_words)
        self._searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            selected = np.flatnonzero(lengths == length)
            window_counts = word_counts[selected] - length + 1
            windows = sliding_window_view(encoded.indices.to_numpy(), length)
            windows = windows[expand_ranges(spans.offsets[selected], window_counts)]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            source_items = np.repeat(item_indices[selected], window_counts)[
                np.argsort(pattern_ids)
            ]
            self._searches.append(
                (
                    WuManber(patterns),
                    lengths_to_offsets(np.bincount(pattern_ids)),
                    source_items,
                )
            )

    def occurrences(
        self, words: pa.DictionaryArray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
        """Yield the matched ranges of ``words`` and the (text, item) pairs for each window length."""
        # Hashing the block's few distinct words is cheaper than hashing the whole vocabulary.
        dict_indices = (
            pc.index_in(self._vocabulary, words.dictionary).fill_null(-1).to_numpy()
        )
        word_ids = np.full(len(words.dictionary), -1, np.int32)
        word_ids[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        word_ids = word_ids[words.indices.to_numpy()]
        for matcher, offsets, source_items in self._searches:
            starts, pattern_ids = matcher.occurrences(word_ids)
            in_one_text = (
                text_indices[starts] == text_indices[starts + matcher.length - 1]
            )
            starts = starts[in_one_text]
            pattern_ids = pattern_ids[in_one_text]
            matched_texts, pattern_ids = np.unique(
                [text_indices[starts], pattern_ids], axis=1
            )
            counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            items = source_items[expand_ranges(offsets[pattern_ids], counts)]
            item_refs = np.unique(
                (np.repeat(matched_texts, counts) << 32 | items)[items >= 0]
            )
            columns = {
                "holder": item_refs >> 32,
                "item_id": self._item_ids.take(item_refs % 2**32),
            }
            yield starts, starts + matcher.length, to_record_batch(
                columns, _ITEM_REFERENCE_SCHEMA
            )


def search(texts: Texts, shards: Iterable[BenchmarkWindows]) -> Columns:
    """Match each text against the windows of all ``shards``. Texts are tokenized only once."""
    spans, words = _split_words(texts)
    words = words.dictionary_encode()
    text_indices = spans.owners
    matches = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            pa.record_batch([[], []], _ITEM_REFERENCE_SCHEMA),
        )
    ]
    for shard in shards:
        matches += shard.occurrences(words, text_indices)
    starts, ends, item_refs = zip(*matches)
    starts, ends = merge_ranges(np.concatenate(starts), np.concatenate(ends))
    hits = expand_ranges(starts, ends - starts)
    item_refs = pa.Table.from_batches(item_refs).group_by(
        _ITEM_REFERENCE_SCHEMA.names, use_threads=False
    )
    item_refs = item_refs.aggregate([]).sort_by(
        [(name, "ascending") for name in _ITEM_REFERENCE_SCHEMA.names]
    )
    return {
        "n_words": np.diff(spans.offsets),
        "hit_words": pa.LargeListArray.from_arrays(
            np.searchsorted(hits, spans.offsets),
            hits - spans.offsets[text_indices[hits]],
        ),
        "item_ids": pa.LargeListArray.from_arrays(
            np.searchsorted(item_refs["holder"].to_numpy(), np.arange(len(texts) + 1)),
            item_refs["item_id"].combine_chunks(),
        ),
    }


def _split_words(texts: Texts) -> tuple[Spans, pa.Array]:
    texts.fold_ascii()
    return texts.split(byte_class(_WORD_BYTE_CLASS).take(texts.data))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = splitmix64(hashes + column.astype(np.uint64))
    return hashes
