"""A Bloom filter stored as a table, so it can exceed a single machine's memory.

This is a blocked filter (Putze, Sanders and Singler, 2007): all bits for a value are in one 64-bit
word, so building takes one aggregation and probing takes one equi-join. At 16 bits per value, the
false positive rate is about 0.4%.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.numbers import floor_div
from sortyard.operators.latest import high_water_mark

# ``words`` holds consecutive filter words, starting at index ``first_word``.
FILTER_SCHEMA = "first_word bigint, words array<bigint>"

_VALUES_PER_WORD = 4
_BITS_SET_PER_VALUE = 6
_WORDS_PER_ROW = 64


def _word_index(value: Column, word_count: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(word_count))


def _bit_mask(value: Column) -> Column:
    digest = F.xxhash64(F.lit("mask"), value)
    mask = F.lit(0)
    for index in range(_BITS_SET_PER_VALUE):
        bit_index = F.shiftrightunsigned(digest, 6 * index).bitwiseAND(63)
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask


def build_filter(rows: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over ``column``, using about two bytes per distinct value."""
    value = F.col(column)
    distinct_count = rows.agg(F.approx_count_distinct(value)).first()[0]
    word_count = _WORDS_PER_ROW * max(
        1, math.ceil(distinct_count / _VALUES_PER_WORD / _WORDS_PER_ROW)
    )
    zero_words = rows.sparkSession.range(word_count).select("id", F.lit(0))
    words = (
        rows.select(
            _word_index(value, word_count).alias("word"), _bit_mask(value).alias("bits")
        )
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    first_word = floor_div(F.col("word"), _WORDS_PER_ROW) * _WORDS_PER_ROW
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return words.groupBy(first_word.alias("first_word")).agg(
        sorted_words["bits"].alias("words")
    )


def probe_filter(
    rows: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if the value is definitely absent from the filter.

    ``rows`` should be deduplicated on ``column``.
    """
    word_count = high_water_mark(bloom_filter, F.col("first_word") + F.size("words"))
    words = bloom_filter.select("first_word", F.posexplode("words")).select(
        (F.col("first_word") + F.col("pos")).alias("_word"), F.col("col").alias("_bits")
    )
    value, mask = F.col(column), F.col("_mask")
    return (
        rows.withColumns(
            {"_word": _word_index(value, word_count), "_mask": _bit_mask(value)}
        )
        .join(words, "_word")
        .select(
            *rows.columns, (F.col("_bits").bitwiseAND(mask) == mask).alias(output_col)
        )
    )
