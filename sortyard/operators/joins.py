"""Equi-joins that handle key skew on the large side.

Spark's adaptive skew handling only applies when both sides come directly from a shuffle, which
is not the case for a typical lookup table that was just aggregated by the join key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from sortyard.functions.numbers import constant_array, count_at_most
from sortyard.limits import BROADCAST_BYTES
from sortyard.operators.skew import key_hash, sample_slice_boundaries

_ROW_BYTES = 32
_FIELD_BYTES = 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the hash table size of ``rows``, measuring variable-length fields from the data."""
    row_size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_size += (
                F.zeroifnull(F.octet_length(F.to_json(field.name))) * _FIELD_BYTES
            )
    return rows.agg(F.sum(row_size)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast limit."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES.of(rows.sparkSession)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``rows``, or return it unchanged if they can't be broadcast.

    Spark cannot broadcast the left side of a left join. A broadcast semi-join beforehand still
    avoids shuffling the full table.
    """
    lookup_keys = rows.select(*keys)
    # Check the row limit first: it stops after a few partitions, while sizing needs a full scan.
    max_rows = BROADCAST_BYTES.of(rows.sparkSession) // _ROW_BYTES
    if not (
        lookup_keys.select().offset(max_rows).isEmpty() and fits_broadcast(lookup_keys)
    ):
        return table
    return table.join(F.broadcast(lookup_keys), list(keys), "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, choosing the strategy by its estimated size.

    The table is broadcast if it fits the limit, which avoids shuffling ``rows``. Otherwise this
    falls back to ``salted_join``; see that function for the arguments.
    """
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, where)
    return salted_join(rows, table, keys, how, where=where)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join two large DataFrames, salting the hot keys in ``rows`` to spread them across tasks.

    Only the table rows for hot keys are replicated, once per salt value.

    Args:
        rows: the side that may be skewed. Its salt is derived from a hash of each row.
        table: the side with few rows per key.
        keys: the join keys.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        where: an additional join condition.
        like: a DataFrame with the same key distribution as ``rows`` that is cheaper to sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would repeat the replicated rows")
    boundary_counts = Counter(
        boundary[0]
        for boundary in sample_slice_boundaries(rows if like is None else like, keys)
    )
    if not boundary_counts:
        return _join(rows, table, keys, how, where)
    hot_key_hashes = sorted(boundary_counts)
    salt_counts = constant_array([boundary_counts[key] + 1 for key in hot_key_hashes])
    hot_key_salt_count = F.get(
        salt_counts, count_at_most(hot_key_hashes, key_hash(keys)) - 1
    )
    salt_count = F.when(
        key_hash(keys).isin(hot_key_hashes), hot_key_salt_count
    ).otherwise(1)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), salt_count)
    )
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return _join(salted_rows, replicated_table, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return rows.join(table, list(keys), how)
    aliases = {key: f"_table_{key}" for key in keys}
    for key, alias in aliases.items():
        where &= F.col(key) == F.col(alias)
    return rows.join(table.withColumnsRenamed(aliases), where, how).drop(
        *aliases.values()
    )
