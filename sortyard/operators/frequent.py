"""Find heavy hitters: values that account for at least a given fraction of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.operators.joins import lookup_join
from sortyard.session import checkpoint, parallelism

# This many counters per possible heavy hitter keeps the sketch error below half the threshold.
_COUNTERS_PER_VALUE = 8


def heavy_hitters(rows: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return non-null values with a frequency of at least ``1 / one_in`` and their exact ``count``.

    A global heavy hitter must also be one in at least one shard of the input. Each shard is
    reduced to a fixed-size frequent-items sketch to find candidates, and only those are counted
    exactly. The long tail of rare values is never shuffled.
    """
    values = rows.select(column)
    shard_id = F.spark_partition_id() % parallelism(rows.sparkSession)
    sketch_params = (F.lit(2 * one_in), F.lit(_COUNTERS_PER_VALUE * one_in))
    candidates = checkpoint(
        values.groupBy(shard_id)
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k", F.col(column), *sketch_params).alias("top"),
        )
        .select("rows", F.inline("top"))
        .filter(F.col("count") * one_in >= F.col("rows"))
        .select(F.col("item").alias(column))
        .distinct()
    )
    counts = (
        lookup_join(values, candidates, [column], "left_semi").groupBy(column).count()
    )
    return counts.filter(F.col("count") * one_in >= values.count())
