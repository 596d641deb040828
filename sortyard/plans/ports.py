"""Sorter port throughput metrics, computed from the scan log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import HOUR, time_bucket_index, utc_date
from sortyard.session import checkpoint


def daily_throughput(scans: DataFrame) -> DataFrame:
    """Compute scan count, distinct parcels, peak hour and daily share per UTC date and port."""
    group_keys = ["scan_date", "port"]
    dated_scans = scans.withColumn("scan_date", utc_date("created_at"))
    hour = (
        F.pmod(time_bucket_index("created_at", HOUR), F.lit(24))
        .cast("int")
        .alias("hour")
    )
    volumes = checkpoint(
        dated_scans.groupBy(*group_keys, hour)
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("scans"),
            F.max_by("hour", F.struct("count", -F.col("hour"))).alias("peak_hour"),
            F.max("count").alias("peak_scans"),
        )
    )
    parcel_counts = dated_scans.groupBy(group_keys).agg(
        F.count_distinct("serial_number").alias("parcels")
    )
    daily_totals = volumes.groupBy("scan_date").agg(F.sum("scans").alias("day_scans"))
    share = (F.col("scans") / F.col("day_scans")).alias("day_share")
    return (
        volumes.join(parcel_counts, group_keys)
        .join(daily_totals, "scan_date")
        .select(*group_keys, "scans", "parcels", "peak_hour", "peak_scans", share)
    )
