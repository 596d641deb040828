"""Detect skewed keys that are too large for one task and compute their slice boundaries.

Sampling only affects how rows are partitioned across tasks, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sortyard.limits import SLICE_ROWS
from sortyard.session import checkpoint, parallelism

# Use several slices per task to balance the load when slices hash to the same task.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a bigint. Collisions only affect partitioning."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def as_integer(df: DataFrame, column_name: str) -> Column:
    """Convert a timestamp, integer or boolean column to a bigint, preserving sort order."""
    if isinstance(df.schema[column_name].dataType, TimestampType):
        return F.unix_micros(column_name)
    return F.col(column_name).cast("bigint")


def sort_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a global sort key: the key hash followed by the ``order_by`` values."""
    return F.array(key_hash(keys), *(as_integer(df, name) for name in order_by))


def sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> list[list[int]]:
    """Return ascending sort keys that split each skewed key into slices of roughly equal size.

    Keys that fit in one slice are not split. Slice size grows with the input, so the number of
    boundaries is limited by cluster parallelism regardless of row count. Scans ``df`` once.
    """
    spark = df.sparkSession
    sort_key_col = F.col("point")
    stride = min(_SAMPLES_PER_SLICE, SLICE_ROWS.of(spark))
    sample = df.sample(stride / SLICE_ROWS.of(spark), seed=0)
    sample = checkpoint(sample.select(sort_key(df, keys, order_by).alias("point")))
    sample_count = sample.count()
    if sample_count <= stride:
        return []
    target_count = stride * _SLICES_PER_TASK * parallelism(spark)
    rank = F.row_number().over(
        Window.partitionBy(sort_key_col[0]).orderBy(sort_key_col)
    )
    return (
        sample.sample(min(target_count / sample_count, 1.0), seed=1)
        .withColumn("rank", rank)
        .filter(F.col("rank") % stride == 0)
        .agg(F.sort_array(F.collect_list(sort_key_col)))
        .first()[0]
    )
