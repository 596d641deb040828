"""Parcel-level reports: depot stays and anomalies in updates and scans."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import DAY, timestamp_literal, shift, whole_units_between
from sortyard.operators.joins import salted_join
from sortyard.operators.latest import earliest_per_key, latest_per_key
from sortyard.operators.ordered import (
    SlicedWindow,
    lead,
    key_count,
    lag,
    row_number,
    running_max,
)
from sortyard.plans.state import (
    PARCEL,
    UPDATE_ORDER,
    Batch,
    latest_updates_per_batch,
    is_aged,
    filter_recent_batches,
)
from sortyard.rules import DEFAULT_RETENTION, Retention

# Event-time ordering of a parcel's updates, regardless of the batch they arrived in.
EVENT_ORDER = ("updated_at", "id")


def first_updates(updates: DataFrame) -> DataFrame:
    """Return each parcel's earliest event time (``first_seen``) and its depot at that time."""
    events = updates.select(*PARCEL, *EVENT_ORDER, "logistics_point_id")
    earliest = earliest_per_key(events, PARCEL, EVENT_ORDER)
    return earliest.drop("id").withColumnRenamed("updated_at", "first_seen")


def with_first_scan(parcels: DataFrame, scans: DataFrame) -> DataFrame:
    """Add ``first_scan``: each parcel's earliest scan at or after ``first_seen``, if any."""
    is_since_first_seen = F.col("created_at") >= F.col("first_seen")
    first_scans = (
        salted_join(scans, parcels, PARCEL, "left_semi", where=is_since_first_seen)
        .groupBy(*PARCEL)
        .agg(F.min("created_at").alias("first_scan"))
    )
    return parcels.join(first_scans, "serial_number", "left")


def depot_stays(updates: DataFrame) -> DataFrame:
    """Return each parcel's successive depot stays as validity intervals in event time."""
    window = SlicedWindow(updates, PARCEL, EVENT_ORDER)
    depot = F.col("logistics_point_id")
    row_num = F.col("row")
    arrivals = window.annotate(
        window.with_slices(updates.select(*PARCEL, *EVENT_ORDER, depot)),
        came_from=lag(depot),
        row=row_number(),
        rows=key_count("id"),
    ).filter(~depot.eqNullSafe(F.col("came_from")))
    stays = window.annotate(
        arrivals, stay_no=row_number(), next_stay=lead(F.struct("updated_at", row_num))
    )
    return stays.select(
        *PARCEL,
        "stay_no",
        depot,
        F.col("updated_at").alias("valid_from"),
        F.col("next_stay.updated_at").alias("valid_to"),
        (F.coalesce("next_stay.row", F.col("rows") + 1) - row_num).alias(
            "update_count"
        ),
    )


def overwrites_by_older_events(updates: DataFrame) -> DataFrame:
    """Find out-of-order updates, where a batch overwrote a parcel's state with an older event."""
    num_batches = updates.select("job_ref").distinct().count()
    window = SlicedWindow(updates, PARCEL, ["job_ref"], longest=num_batches)
    current = F.struct("job_ref", "updated_at", "numeration")
    previous = F.col("replaced")
    return (
        window.annotate(latest_updates_per_batch(updates), replaced=lag(current))
        .filter(F.col("updated_at") < previous["updated_at"])
        .select(
            *PARCEL,
            "job_ref",
            "updated_at",
            previous["job_ref"].alias("previous_job"),
            previous["updated_at"].alias("previous_updated_at"),
            (F.col("numeration") != previous["numeration"]).alias("code_changed"),
        )
    )


def find_duplicate_updates(updates: DataFrame) -> DataFrame:
    """Find updates that were ingested more than once with identical content."""
    return (
        updates.groupBy(
            *PARCEL, "logistics_point_id", "logistics_point_name", "updated_at"
        )
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.count_distinct("job_ref").alias("batches"),
            F.min("job_ref").alias("first_job"),
            F.max("job_ref").alias("last_job"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_id",
            *PARCEL,
            "updated_at",
            "copies",
            "batches",
            "first_job",
            "last_job",
        )
    )


def _carried_with_last_scan(
    updates: DataFrame, scans: DataFrame, batch: Batch
) -> DataFrame:
    """Return the latest update and scan as of ``batch`` for each parcel not in that batch."""
    visible_updates = updates.filter(F.col("job_ref") <= batch.job_ref)
    events = visible_updates.select(*PARCEL, *UPDATE_ORDER, "logistics_point_id")
    last_scans = (
        scans.filter(F.col("created_at") <= timestamp_literal(batch.as_of))
        .groupBy(*PARCEL)
        .agg(F.max("created_at").alias("last_scan"))
    )
    carried = latest_per_key(events, PARCEL, UPDATE_ORDER).filter(
        F.col("job_ref") != batch.job_ref
    )
    return carried.join(last_scans, "serial_number", "left")


def find_ghost_parcels(
    updates: DataFrame,
    scans: DataFrame,
    batch: Batch,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Find parcels that had aged out by ``batch`` without ever being scanned at the sorter."""
    as_of = timestamp_literal(batch.as_of)
    idle_days = (
        whole_units_between("updated_at", as_of, DAY).cast("int").alias("idle_days")
    )
    return (
        _carried_with_last_scan(updates, scans, batch)
        .filter(is_aged(as_of, retention.max_age) & F.col("last_scan").isNull())
        .select(*PARCEL, "job_ref", "logistics_point_id", "updated_at", idle_days)
    )


def find_reactivated_parcels(
    updates: DataFrame,
    scans: DataFrame,
    batch: Batch,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Find sorted parcels that are active at ``batch`` only because their scan window expired."""
    as_of = timestamp_literal(batch.as_of)
    scan_window_end = shift("last_scan", retention.scan_window)
    was_sorted = F.col("updated_at") <= F.col("last_scan")
    updates = filter_recent_batches(updates, batch, retention.max_age)
    scans = scans.filter(F.col("created_at") >= shift(as_of, -retention.max_age))
    return (
        _carried_with_last_scan(updates, scans, batch)
        .filter(
            was_sorted & (scan_window_end < as_of) & ~is_aged(as_of, retention.max_age)
        )
        .select(
            *PARCEL,
            "updated_at",
            "last_scan",
            scan_window_end.alias("returned_after"),
            shift("updated_at", retention.max_age).alias("expires_after"),
        )
    )


def scan_bursts(
    scans: DataFrame, max_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find recirculating parcels: runs of two or more scans at most ``max_gap`` apart."""
    window = SlicedWindow(scans, PARCEL, ["created_at", "id"])
    scanned_at = F.col("created_at")
    prev_within_gap = (scanned_at <= shift("before", max_gap)).eqNullSafe(True)
    next_within_gap = (F.col("after") <= shift(scanned_at, max_gap)).eqNullSafe(True)
    with_adjacent = window.annotate(
        window.with_slices(scans), before=lag(scanned_at), after=lead(scanned_at)
    )
    burst_scans = with_adjacent.filter(prev_within_gap | next_within_gap)
    return (
        window.annotate(
            burst_scans, first_scan=running_max(F.when(~prev_within_gap, scanned_at))
        )
        .groupBy(*PARCEL, "first_scan")
        .agg(
            F.max(scanned_at).alias("last_scan"),
            F.count("*").alias("scans"),
            F.count_distinct("port").alias("distinct_ports"),
            F.max(F.when(~next_within_gap, F.col("port"))).alias("last_port"),
        )
    )
