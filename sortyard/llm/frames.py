"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sortyard.limits import Limit
from sortyard.llm.arrays import slice_by_size
from sortyard.llm.texts import Texts
from sortyard.operators.joins import fits_broadcast
from sortyard.session import scratch_folder, ship_package

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Tasks process this much text at a time (or one larger text), regardless of Spark's batch size.
BLOCK_BYTES = 1 << 20
_BYTES_PER_ROW = 16

ROW_KEY = ["row_id", "row_tag"]

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
BLOOM_FILTER_WORDS = Limit("spark.sortyard.llm.sieveWords", 1 << 20)


def fold_ascii(text: Column) -> Column:
    """Lower-case A to Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_or_empty(documents: DataFrame) -> Column:
    return F.coalesce(documents["text"], F.lit(""))


def row_key(documents: DataFrame) -> dict[str, Column]:
    """Return a non-null, two-column numeric key that identifies a row by its id and text."""
    text = text_or_empty(documents)
    return dict(
        zip(ROW_KEY, [F.coalesce(documents["doc_id"], F.xxhash64(text)), F.hash(text)])
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to keep the cluster busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage. Unlike a checkpoint, it allows column pruning."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def mark_bloom_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``sieved`` column, which is false only if no row of ``keys`` has the same values.

    Broadcasts a Bloom filter of ``BLOOM_FILTER_WORDS`` words, so ``df`` is never shuffled. The
    false positive rate grows with the number of keys, reaching 1% at three keys per word.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 12) % BLOOM_FILTER_WORDS.of(
        df.sparkSession
    )
    bit_positions = (F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6))
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    ).select(
        *df.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("sieved")
    )


def anti_join(
    df: DataFrame, keys: Mapping[str, Column], excluded: DataFrame
) -> DataFrame:
    """Drop rows whose ``keys`` match the same-named columns of ``excluded``, a materialized table."""
    excluded = excluded.select(*(F.col(name).alias(name) for name in keys))
    conditions = [value == excluded[name] for name, value in keys.items()]
    strategy = "broadcast" if fits_broadcast(excluded) else "merge"
    return df.join(excluded.hint(strategy), conditions, "left_anti")


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split an Arrow text column into blocks of bounded size.

    Unused memory is released to the OS after the last block. Otherwise Arrow would retain it in
    the idle workers that Spark keeps alive, leaving the executor's later stages short of memory.
    """
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    yield from slice_by_size(sizes + _BYTES_PER_ROW, block_bytes)
    pa.default_memory_pool().release_unused()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema.names).cast(
        schema
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[Texts], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> dict[str, Column]:
    """Compute the ``ddl`` columns by applying ``func`` to ``text``. No other column leaves the JVM."""
    ship_package(spark)
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def process_texts(texts: pa.Array) -> pa.Array:
        outputs = (
            func(Texts(texts[block])) for block in iter_text_blocks(texts, block_bytes)
        )
        return pa.concat_arrays(
            [to_record_batch(columns, schema).to_struct_array() for columns in outputs]
        )

    result = process_texts(F.make_valid_utf8("text"))
    return {name: result[name] for name in schema.names}


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded block of ``df``, which must have a ``text`` column."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                yield to_record_batch(func(batch[block]), schema)

    return df.mapInArrow(map_texts, ddl)
