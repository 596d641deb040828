"""Flag the rows of a large table by integer id, using broadcast bitmaps to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.limits import BROADCAST_BYTES
from sortyard.operators.joins import lookup_join
from sortyard.session import scratch_folder

# A block is a bitmap of 4,096 consecutive keys, stored as 64 words of 64 bits.
_WORD_SHIFT = 6
_BLOCK_SHIFT = 12
_BLOCK_WORDS = 1 << (_BLOCK_SHIFT - _WORD_SHIFT)
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 64


def with_flag(rows: DataFrame, flags: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Left-join ``flags``, which has one boolean ``flag_col`` value per bigint ``key``.

    Ids are mostly consecutive, so bitmaps need about one bit per id and can be broadcast when the
    equivalent table is far too large. If the bitmaps also exceed the limit, the join runs once
    and is materialized. Either way, the result can be read repeatedly without a shuffle.
    """
    flags = _materialize_to_parquet(flags.select(key, flag_col).dropna())
    block_count = flags.select(_block(key), flag_col).distinct().count()
    if block_count * _BLOCK_BYTES > BROADCAST_BYTES.of(rows.sparkSession):
        return _materialize_to_parquet(
            lookup_join(rows, flags, [key], "left").select(*rows.columns, flag_col)
        )
    bitmaps = _materialize_to_parquet(_build_bitmaps(flags, key, flag_col))
    flagged = rows.withColumn("_block", _block(key))
    is_set = F.get("_words", _word_index(key)).bitwiseAND(_bit_mask(key)) != 0
    for name, predicate in (
        ("_is_true", F.col(flag_col)),
        ("_is_false", ~F.col(flag_col)),
    ):
        flagged = flagged.join(
            F.broadcast(bitmaps.filter(predicate).drop(flag_col)), "_block", "left"
        )
        flagged = flagged.withColumn(name, is_set).drop("_words")
    flag_value = F.when(F.col("_is_true"), True).when(F.col("_is_false"), False)
    return flagged.select(*rows.columns, flag_value.alias(flag_col))


def _build_bitmaps(flags: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Build a ``_words`` bitmap of the keys for each ``_block`` and ``flag_col`` value."""
    words = (
        flags.withColumn("_block", _block(key))
        .repartition("_block")
        .groupBy("_block", flag_col, _word_index(key).alias("_word"))
        .agg(F.bit_or(_bit_mask(key)).alias("_bits"))
    )
    sparse_words = F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
        "_words"
    )
    word_indices = F.sequence(F.lit(0), F.lit(_BLOCK_WORDS - 1))
    dense_words = F.transform(
        word_indices,
        lambda index: F.coalesce(F.try_element_at("_words", index), F.lit(0)),
    )
    return (
        words.groupBy("_block", flag_col)
        .agg(sparse_words)
        .withColumn("_words", dense_words)
    )


def _block(key: str) -> Column:
    return F.shiftright(key, _BLOCK_SHIFT)


def _word_index(key: str) -> Column:
    return F.shiftright(key, _WORD_SHIFT).bitwiseAND(_BLOCK_WORDS - 1).cast("int")


def _bit_mask(key: str) -> Column:
    bit_index = F.col(key).bitwiseAND((1 << _WORD_SHIFT) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Unlike a checkpoint, Parquet is compressed."""
    path = scratch_folder(rows.sparkSession, "flags")
    rows.write.format("parquet").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
