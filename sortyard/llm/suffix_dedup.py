"""Exact substring deduplication using a suffix array built on a prefix-free parse.

1. Parse texts into phrases and count triggers using one narrow row per phrase. No repeat starts in
   a phrase with a unique trigger, so only the repetitive part of the corpus is ever sorted.
2. Bucket the remaining phrases by trigger. Within a bucket, combine the sorted dictionary and the
   sorted parse to order all suffixes. A suffix equal to its neighbour is a repeat.
3. Salt triggers too frequent for one bucket into slices, then merge their distinct suffixes.
4. Join the repeated ranges back to their documents and remove them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.limits import SLICE_ROWS
from sortyard.llm.arrays import (
    to_binary_array,
    expand_ranges,
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    slice_by_size,
)
from sortyard.llm.frames import (
    BLOCK_BYTES,
    ROW_KEY,
    Columns,
    arrow_schema,
    to_record_batch,
    map_blocks,
    row_key,
    ensure_parallelism,
    materialize,
    text_or_empty,
)
from sortyard.llm.prefix_free import PrefixFreeParser
from sortyard.llm.texts import Spans, Texts
from sortyard.operators.ordered import annotate, key_count
from sortyard.session import checkpoint, parallelism

MIN_BYTES = 200

_ROW_KEY_SCHEMA = "row_id bigint, row_tag int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PARSED_SCHEMA = f"{_ROW_KEY_SCHEMA}, phrases array<struct<trigger: bigint, at: int, lead: int>>, spans {_SPANS_TYPE}"
_OCCURRENCE_SCHEMA = (
    f"{_ROW_KEY_SCHEMA}, trigger bigint, at int, slices int, lead binary, sequel binary"
)
_REPEAT_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, end int, trigger bigint, suffix binary"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte
    offsets, and the remaining bytes as ``kept``. A span may split a multi-byte character. Matches
    may overlap or be in the same document, but never cross document boundaries. All occurrences
    are removed, including the first.

    Null text is treated as empty. Duplicate rows count as duplicate text. Ids may be null or shared
    by different texts, other columns are ignored, and empty input gives empty output.
    """
    parsing = PrefixFreeParser(min_bytes)
    texts = ensure_parallelism(
        documents.select("doc_id", text_or_empty(documents).alias("text"))
    )
    texts = texts.withColumns(row_key(texts)).withColumn(
        "text", F.col("text").cast("binary")
    )
    parsed = materialize(
        map_blocks(texts, partial(_parse_phrases, parsing=parsing), _PARSED_SCHEMA),
        "phrases",
    )
    # Both joins below reuse one shuffle of the corpus, which accounts for most of the data written.
    texts = texts.withColumn("text", _compress_text(F.col("text")))
    spans = (
        _find_repeated_ranges(texts, _find_shared_phrases(parsed), parsing)
        .union(parsed.select(*ROW_KEY, F.inline("spans")))
        .transform(_per_row, F.struct("start", "end"), "spans")
    )
    return _map_compressed(
        texts.join(spans.hint("merge"), ROW_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _compress_text(text: Column) -> Column:
    """Compress text with Zstandard.

    It shrinks prose far more than the shuffle codec, which has no entropy coding.
    """

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor().compress, texts.to_pylist()), pa.binary()
        )

    return compress(text)


def _map_compressed(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each block like ``map_blocks``, decompressing ``text`` first."""
    schema = arrow_schema(ddl)

    def decompress_and_apply(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            frames, other_columns = batch["text"].to_pylist(), batch.drop_columns(
                "text"
            )
            sizes = np.array([zstandard.frame_content_size(frame) for frame in frames])
            for block in slice_by_size(sizes, BLOCK_BYTES):
                texts = pa.array(map(decompress, frames[block]), pa.large_binary())
                yield to_record_batch(
                    func(other_columns[block].append_column("text", texts)), schema
                )

    return rows.mapInArrow(decompress_and_apply, ddl)


def _per_row(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect the distinct values per row key. The row's text length bounds the set size."""
    return rows.groupBy(ROW_KEY).agg(F.collect_set(value).alias(name))


def _parse_phrases(batch: pa.RecordBatch, parsing: PrefixFreeParser) -> Columns:
    texts = Texts(batch["text"])
    phrases, repeated_spans = parsing.collapse(texts, parsing.phrases(texts))
    return {
        **{name: batch[name] for name in ROW_KEY},
        "phrases": to_list_array(
            np.searchsorted(phrases.at, texts.offsets),
            trigger=phrases.trigger,
            at=phrases.at - texts.starts[texts.owners(phrases.at)],
            lead=phrases.lead,
        ),
        "spans": _to_relative_spans(texts, repeated_spans),
    }


def _find_shared_phrases(parsed: DataFrame) -> DataFrame:
    """Return each row's ``phrases`` with a non-unique trigger, and its salt count (``slices``)."""
    phrases = parsed.select(*ROW_KEY, F.inline("phrases"))
    num_slices = F.ceil(F.col("uses") / SLICE_ROWS.of(parsed.sparkSession)).cast("int")
    return checkpoint(
        annotate(phrases, ["trigger"], ["row_id", "at"], uses=key_count("at"))
        .filter(F.col("uses") > 1)
        .transform(
            _per_row,
            F.struct("trigger", "at", "lead", num_slices.alias("slices")),
            "phrases",
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, shared_phrases: DataFrame, parsing: PrefixFreeParser
) -> DataFrame:
    """Return the repeated ranges (``start``, ``end``) that begin in ``shared_phrases``."""
    spark = texts.sparkSession
    stats = shared_phrases.agg(
        F.sum(F.size("phrases")), F.max(F.array_max("phrases.slices"))
    )
    num_phrases, max_slices = stats.fillna(0).first()
    num_buckets = max(
        8 * parallelism(spark), math.ceil(4 * num_phrases / SLICE_ROWS.of(spark))
    )
    salt = F.pmod(F.xxhash64("row_id", "at"), "slices")
    bucket = F.pmod(F.xxhash64("trigger", salt), F.lit(num_buckets))
    schema = arrow_schema(_REPEAT_SCHEMA)

    def sort_bucket(occurrences: pa.Table) -> pa.Table:
        batch = pa.concat_batches(occurrences.to_batches())
        return pa.Table.from_batches(
            [
                to_record_batch(columns, schema)
                for columns in _find_bucket_repeats(batch, parsing)
            ]
        )

    candidates = texts.join(shared_phrases.hint("merge"), ROW_KEY)
    repeats = (
        _map_compressed(
            candidates,
            partial(_extract_occurrences, parsing=parsing),
            _OCCURRENCE_SCHEMA,
        )
        .withColumn("bucket", bucket)
        .repartition(parallelism(spark), "bucket")
        .groupBy("bucket")
        .applyInArrow(sort_bucket, _REPEAT_SCHEMA)
    )
    if max_slices > 1:
        # Each slice emits a suffix once, so no window partition exceeds the number of slices.
        is_confirmed = F.col("suffix").isNull()
        null_salt = F.when(is_confirmed, F.xxhash64("row_id", "start"))
        suffix_count = F.count("*").over(
            Window.partitionBy("trigger", "suffix", null_salt)
        )
        repeats = repeats.withColumn("reports", suffix_count).filter(
            is_confirmed | (F.col("reports") > 1)
        )
    return repeats.select(*ROW_KEY, "start", "end")


def _extract_occurrences(batch: pa.RecordBatch, parsing: PrefixFreeParser) -> Columns:
    """Return one row per candidate phrase, with the bytes on both sides of its trigger."""
    texts = Texts(batch["text"])
    phrases = batch["phrases"].flatten()
    text_indices = batch["phrases"].value_parent_indices().to_numpy()
    positions = texts.starts[text_indices] + phrases.field("at").to_numpy()
    end = np.minimum(positions + parsing.depth, texts.ends[text_indices])
    return {
        **{name: batch[name].take(text_indices) for name in ROW_KEY},
        **{name: phrases.field(name) for name in ("trigger", "at", "slices")},
        "lead": _extract_substrings(
            texts, positions - phrases.field("lead").to_numpy(), positions
        ),
        "sequel": _extract_substrings(texts, positions + parsing.window, end),
    }


def _find_bucket_repeats(
    batch: pa.RecordBatch, parsing: PrefixFreeParser
) -> list[Columns]:
    """Return a bucket's repeated ranges, plus each distinct ``suffix`` of its salted triggers."""
    triggers = batch["trigger"].to_numpy()
    positions = batch["at"].to_numpy()
    is_salted = batch["slices"].to_numpy() > 1

    def build_ranges(
        rows: np.ndarray, first_distance: np.ndarray, last_distance: np.ndarray
    ) -> dict:
        keys = {name: batch[name].take(rows) for name in ROW_KEY}
        return {
            **keys,
            "start": positions[rows] - first_distance,
            "end": positions[rows] - last_distance + parsing.depth,
        }

    # Every suffix of a phrase contains its trigger, so the repeated ones form one contiguous range.
    max_distance = np.full(len(positions), -1)
    min_distance = np.full(len(positions), parsing.depth)
    candidates = []
    for distance, rows, is_run_start in parsing.suffix_order(
        triggers, batch["lead"], batch["sequel"]
    ):
        repeated = rows[~(is_run_start & np.roll(is_run_start, -1))]
        max_distance[repeated] = distance
        min_distance[repeated] = np.minimum(min_distance[repeated], distance)
        if len(distinct_rows := rows[is_run_start & is_salted[rows]]):
            contexts = zip(
                *(
                    batch[name].take(distinct_rows).to_pylist()
                    for name in ("lead", "sequel")
                )
            )
            suffixes = [
                (left + right)[len(left) - distance :][: parsing.reach]
                + distance.to_bytes(4)
                for left, right in contexts
            ]
            suffix_keys = {
                "trigger": triggers[distinct_rows],
                "suffix": pa.array(suffixes),
            }
            candidates.append(
                build_ranges(distinct_rows, distance, distance) | suffix_keys
            )
    rows = np.flatnonzero(max_distance >= 0)
    null_keys = dict.fromkeys(("trigger", "suffix"), pa.nulls(len(rows)))
    return [
        build_ranges(rows, max_distance[rows], min_distance[rows]) | null_keys,
        *candidates,
    ]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts(batch["text"])
    spans = batch["spans"].flatten()
    text_starts = texts.starts[batch["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        text_starts + spans.field(name).to_numpy() for name in ("start", "end")
    )
    removed = texts.spans(*merge_ranges(starts, ends))
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[texts.ends] = False
    keep_mask[expand_ranges(removed.starts, removed.lengths)] = False
    sizes = texts.ends - texts.starts
    output_offsets = (
        lengths_to_offsets(sizes) - lengths_to_offsets(removed.lengths)[removed.offsets]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "spans": _to_relative_spans(texts, removed),
        "kept": to_binary_array(output_offsets, texts.data[keep_mask]),
    }


def _to_relative_spans(texts: Texts, spans: Spans) -> pa.Array:
    text_starts = texts.starts[spans.owners]
    return to_list_array(
        spans.offsets, start=spans.starts - text_starts, end=spans.ends - text_starts
    )


def _extract_substrings(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return to_binary_array(
        lengths_to_offsets(ends - starts),
        texts.data[expand_ranges(starts, ends - starts)],
    )
