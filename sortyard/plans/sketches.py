"""Approximate aggregations using mergeable sketches whose size is independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import SECOND, duration_micros, micros_between, utc_date

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def distinct_parcels_by_depot(updates: DataFrame, window_days: int = 21) -> DataFrame:
    """Estimate distinct parcels per depot for each UTC date and its trailing ``window_days``.

    The log is aggregated once into one sketch per depot and date. Rolling counts include the date
    itself and are computed by merging those sketches.
    """
    group_keys = ["logistics_point_id", "update_date"]
    # Hash the barcode first: HLL sketches ignore empty strings, but an empty barcode must count.
    sketch = F.hll_sketch_agg(F.xxhash64("serial_number"), _REGISTER_BITS)
    is_same_day = F.col("days_later") == 0
    return (
        updates.withColumn("update_date", utc_date("updated_at"))
        .groupBy(group_keys)
        .agg(F.count("*").alias("updates"), sketch.alias("sketch"))
        .withColumn("parcels", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("update_date", F.date_add("update_date", "days_later"))
        .groupBy(group_keys)
        .agg(
            F.max(F.when(is_same_day, F.col("updates"))).alias("update_count"),
            F.max(F.when(is_same_day, F.col("parcels"))).alias("parcels_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("merged"),
        )
        .filter(F.col("update_count").isNotNull())
        .withColumn(f"parcels_{window_days}d", F.greatest("merged", "parcels_day"))
        .drop("merged")
    )


def ingest_lag(updates: DataFrame) -> DataFrame:
    """Estimate percentiles of event-to-ingestion lag, in seconds, per UTC ingestion date."""
    lag_seconds = micros_between("updated_at", "created_at") / duration_micros(SECOND)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    estimates = F.percentile_approx(lag_seconds, probabilities, _RANK_ACCURACY)
    return updates.groupBy(utc_date("created_at").alias("landed_date")).agg(
        F.count("*").alias("update_count"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(_PERCENTILES)
        ),
        F.max(lag_seconds).alias("max_seconds"),
    )
