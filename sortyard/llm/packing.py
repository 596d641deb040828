"""Pack tokenized documents into training sequences with minimal padding.

Each document is split into full-length pieces and one shorter tail. Only the histogram of piece
sizes, which has at most ``capacity`` entries, is collected to the driver, where packing is planned
with the minimum bin slack heuristic. Each piece is then assigned a slot by its rank among pieces
of the same size. Texts are tokenized once, and only the tails are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortyard.limits import SLICE_ROWS
from sortyard.llm.arrays import to_binary_array, expand_ranges, lengths_to_offsets
from sortyard.llm.bin_slack import SLOT_SCHEMA, Slot, plan_slots
from sortyard.llm.frames import (
    arrow_schema,
    to_record_batch,
    ensure_parallelism,
    materialize,
    iter_text_blocks,
)
from sortyard.llm.tokens import TOKEN_DTYPE, shared_encoder
from sortyard.operators.joins import lookup_join
from sortyard.session import checkpoint, ship_package

MAX_SLACK = 2

_MIN_SALT_BUCKETS = 16
_BLOCK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id bigint, start bigint, size bigint, doc_tokens bigint, number bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence (both contiguous from
    0), and its ``ids`` as little-endian uint32. Every token belongs to exactly one piece.

    A null or empty text yields only ``eos_id``, and a long text spans multiple sequences. Duplicate
    rows are packed separately, a null ``doc_id`` is passed through, other columns are ignored, and
    empty input produces empty output.

    Args:
        documents: rows of ``doc_id`` and ``text``.
        tokenizer_path: path to a ``tokenizers`` definition file on the driver.
        capacity: maximum number of tokens per sequence.
        eos_id: token id appended to each document.
        max_slack: maximum padding in any sequence except the last. Tails are split again where
            needed to meet this limit; pass ``capacity`` to never split them.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("the capacity must be positive and the slack not negative")
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = materialize(
        _tokenize_and_split(documents, tokenizer_json, capacity, eos_id), "token-pieces"
    )
    histogram = dict(pieces.groupBy("size").count().collect())
    plan = plan_slots(histogram, capacity, max_slack)
    slots = pa.Table.from_pylist([*map(Slot._asdict, plan)], arrow_schema(SLOT_SCHEMA))
    tail_counts = [count for size, count in histogram.items() if size < capacity]
    num_buckets = _MIN_SALT_BUCKETS + max(tail_counts, default=0) // SLICE_ROWS.of(
        spark
    )

    rank_in_slot = F.col("rank") - F.col("first_rank")
    length = F.col("length")
    skip = F.col("skip")
    sequence_delta = F.call_function("div", rank_in_slot, F.col("per_sequence"))
    return (
        _rank_pieces_by_size(pieces, capacity, num_buckets)
        .join(F.broadcast(spark.createDataFrame(slots)), "size")
        .filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "doc_id",
            (F.col("start") + skip).alias("start"),
            length,
            "doc_tokens",
            (F.col("first_sequence") + sequence_delta).alias("sequence_id"),
            (
                F.col("first_offset") + rank_in_slot % F.col("per_sequence") * length
            ).alias("offset"),
            F.substring(
                "ids", skip * TOKEN_DTYPE.itemsize + 1, length * TOKEN_DTYPE.itemsize
            ).alias("ids"),
        )
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    documents: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and split documents. Full pieces get a 1-based ``number`` within each ``task``."""
    ship_package(documents.sparkSession)
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_full_pieces = 0
        for batch in batches:
            for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                offsets, ids = shared_encoder(tokenizer_json).encode(
                    batch["text"][block]
                )
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                starts = expand_ranges(0, piece_counts) * capacity
                sizes = np.minimum(token_counts[doc_indices] - starts, capacity)
                piece_numbers = num_full_pieces + np.cumsum(sizes == capacity)
                num_full_pieces = piece_numbers[-1]
                columns = {
                    "doc_id": batch["doc_id"][block].take(doc_indices),
                    "start": starts,
                    "size": sizes,
                    "doc_tokens": token_counts[doc_indices],
                    "number": piece_numbers,
                    "ids": to_binary_array(
                        lengths_to_offsets(sizes), np.insert(ids, offsets[1:], eos_id)
                    ),
                }
                yield to_record_batch(columns, schema)

    texts = ensure_parallelism(
        documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA).withColumn(
        "task", F.spark_partition_id()
    )


def _rank_pieces_by_size(
    pieces: DataFrame, capacity: int, num_buckets: int
) -> DataFrame:
    """Add each piece's 0-based ``rank`` among pieces of the same size.

    To avoid skew on common sizes, pieces are numbered within salt buckets (``lane``), then offset
    by the row count of the preceding buckets. A full piece's bucket is the task that numbered it.
    """
    is_full = F.col("size") == capacity
    keys = ["size", "lane"]
    salt = F.when(is_full, F.col("task")).otherwise(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))
    )
    salted = pieces.withColumn("lane", salt)
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("lane"))
    preceding_count = (running_count - F.col("count")).alias("before")
    bucket_offsets = checkpoint(
        salted.groupBy(keys).count().select(*keys, preceding_count)
    )
    # A total ordering keeps ranks deterministic across task retries.
    bucket_window = Window.partitionBy(keys).orderBy("doc_id", "start", "ids")
    tails = salted.filter(~is_full).withColumn(
        "number", F.row_number().over(bucket_window)
    )
    full_pieces = lookup_join(
        salted.filter(is_full), bucket_offsets.filter(is_full), keys
    )
    ranked = full_pieces.unionByName(tails.join(bucket_offsets.hint("merge"), keys))
    return ranked.withColumn("rank", F.col("before") + F.col("number") - 1)
