"""Exact rank statistics that do not require a whole group to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.operators.ordered import annotate, key_count, row_number, running_sum


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute an integer column's ``median`` per key, averaging the middle two for even counts."""
    ranked = annotate(
        df, keys, [value_col, id_col], _rank=row_number(), _size=key_count(value_col)
    )
    is_middle = (2 * F.col("_rank") - F.col("_size")).between(0, 2)
    return ranked.filter(is_middle).groupBy(*keys).agg(F.avg(value_col).alias("median"))


def count_finished_predecessors(
    df: DataFrame,
    position_col: str,
    finished_at_col: str,
    as_of_col: str,
    row_count: int,
) -> DataFrame:
    """For each row, count the rows at lower positions that had finished by its ``as_of_col``.

    ``position_col`` numbers the rows from 1 to ``row_count``. A null ``finished_at_col`` means the
    row never finished. Returns ``position_col`` and ``finished``.

    At the highest bit where two positions differ, the lower has 0 and the higher has 1. For each
    bit, rows are therefore partitioned by their higher bits, and a running sum over time gives each
    1-bit (query) row the number of finished 0-bit rows. Every pair is counted once, and each input
    row expands to about ``log2(row_count)`` rows.
    """
    position, bit = F.col(position_col), F.col("bit")
    is_query = F.getbit(position, bit) == 1
    bit_events = (
        df.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit((row_count >> 1).bit_length())))
        )
        .select(
            position_col,
            bit,
            F.call_function("shiftright", position, bit + 1).alias("higher_bits"),
            is_query.alias("asks"),
            F.when(is_query, F.col(as_of_col))
            .otherwise(F.col(finished_at_col))
            .alias("at"),
        )
        .filter(F.col("at").isNotNull())
    )
    running_counts = annotate(
        bit_events,
        ["bit", "higher_bits"],
        ["at", "asks", position_col],
        longest=row_count,
        finished=running_sum((~F.col("asks")).cast("int")),
    )
    return (
        running_counts.filter("asks")
        .groupBy(position_col)
        .agg(F.sum("finished").alias("finished"))
    )
