"""Estimate the risk that a newly announced parcel is a ghost, i.e. never reaches the sorter."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal, shift
from sortyard.operators.joins import lookup_join
from sortyard.plans.parcels import first_updates, with_first_scan
from sortyard.plans.state import PARCEL
from sortyard.rules import DEFAULT_RETENTION
from sortyard.session import checkpoint

_DEPOT_COL = "logistics_point_id"

# Prior strength, in parcels, for shrinking each depot's rate towards the global rate.
_DEPOT_PRIOR = 5.0

# Ridge penalty that limits the effect of rare barcode formats on the log-odds.
_FORMAT_PENALTY = 5.0


def barcode_format(barcode: Column | str) -> Column:
    """Replace every digit with 9, giving a pattern that identifies senders and misprints."""
    return F.translate(barcode, "012345678", "9" * 9)


def ghost_risk(
    updates: DataFrame,
    scans: DataFrame,
    train_before: datetime,
    horizon: timedelta = DEFAULT_RETENTION.max_age,
) -> DataFrame:
    """Predict the probability that a parcel is not scanned within ``horizon``.

    Only parcels first seen at or after ``train_before`` are scored.

    The model is additive in log-odds and uses only a parcel's first update: the smoothed ghost
    rate of its depot, plus a correction for its barcode format from one regularised Newton step.
    """
    parcels = checkpoint(first_updates(updates))
    parcels = parcels.withColumn("format", barcode_format("serial_number"))
    is_training = F.col("first_seen") < timestamp_literal(train_before)
    training_counts = _aggregate_training_counts(
        parcels.filter(is_training), scans, train_before, horizon
    )

    parcel_count = F.col("parcels")
    ghost_count = F.col("ghosts")
    rate = F.col("depot_rate")
    global_rate = training_counts.agg(
        F.coalesce((F.sum(ghost_count) + 1) / (F.sum(parcel_count) + 2), F.lit(0.5))
    ).first()[0]
    smoothed_rate = (F.sum(ghost_count) + _DEPOT_PRIOR * global_rate) / (
        F.sum(parcel_count) + _DEPOT_PRIOR
    )
    depot_rates = training_counts.groupBy(_DEPOT_COL).agg(
        smoothed_rate.alias("depot_rate")
    )
    newton_step = F.sum(ghost_count - parcel_count * rate) / (
        F.sum(parcel_count * rate * (1 - rate)) + _FORMAT_PENALTY
    )
    format_corrections = (
        lookup_join(training_counts, depot_rates, [_DEPOT_COL])
        .groupBy("format")
        .agg(newton_step.alias("correction"))
    )

    scored = lookup_join(
        parcels.filter(~is_training), depot_rates, [_DEPOT_COL], "left"
    )
    scored = lookup_join(scored, checkpoint(format_corrections), ["format"], "left")
    log_odds = F.log(rate / (1 - rate)) + F.col("correction")
    return scored.fillna({"depot_rate": global_rate, "correction": 0.0}).select(
        *PARCEL, "first_seen", (1 / (1 + F.exp(-log_odds))).alias("ghost_risk")
    )


def _aggregate_training_counts(
    parcels: DataFrame, scans: DataFrame, train_before: datetime, horizon: timedelta
) -> DataFrame:
    """Count ``parcels`` and ``ghosts`` per depot and barcode format."""
    training_scans = scans.filter(
        F.col("created_at") < shift(timestamp_literal(train_before), horizon)
    )
    is_scanned_in_time = F.col("first_scan") <= shift("first_seen", horizon)
    return checkpoint(
        with_first_scan(parcels, training_scans)
        .groupBy(_DEPOT_COL, "format")
        .agg(
            F.count("*").alias("parcels"),
            (F.count("*") - F.count_if(is_scanned_in_time)).alias("ghosts"),
        )
    )
