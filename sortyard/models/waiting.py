"""Estimate how long announced parcels take to reach the sorter, for tuning the age limit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import DAY, timestamp_literal, whole_units_between
from sortyard.operators.ordered import SlicedWindow, remaining_sum, running_sum
from sortyard.plans.parcels import first_updates, with_first_scan
from sortyard.session import checkpoint

_DEPOT_COL = "logistics_point_id"


def estimate_survival_curve(
    updates: DataFrame, scans: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate the fraction of parcels ``still_waiting`` by first depot and whole ``day`` of age.

    Uses the Kaplan-Meier estimator. A parcel that is unscanned at ``as_of`` may still arrive, so
    it counts as ``at_risk`` up to its current age and is then ``censored``. Days with no scanned
    or censored parcels are omitted.
    """
    cutoff = timestamp_literal(as_of)
    parcels = checkpoint(first_updates(updates.filter(F.col("updated_at") <= cutoff)))
    age_days = whole_units_between(
        "first_seen", F.coalesce("first_scan", cutoff), DAY
    ).alias("day")
    daily_counts = checkpoint(
        with_first_scan(parcels, scans.filter(F.col("created_at") <= cutoff))
        .groupBy(_DEPOT_COL, age_days)
        .agg(F.count("*").alias("parcels"), F.count("first_scan").alias("scanned"))
    )
    window = SlicedWindow(daily_counts, [_DEPOT_COL], ["day"])
    scanned = F.col("scanned")
    at_risk = F.col("at_risk")
    # Compute the cumulative product as a sum of logs. Only a depot's last factor can be 0.
    curve = window.annotate(
        window.annotate(daily_counts, at_risk=remaining_sum("parcels")),
        log_share=running_sum(F.log1p(-scanned / at_risk)),
    )
    return curve.select(
        _DEPOT_COL,
        "day",
        at_risk,
        scanned,
        (F.col("parcels") - scanned).alias("censored"),
        F.when(scanned < at_risk, F.exp("log_share"))
        .otherwise(0.0)
        .alias("still_waiting"),
    )
