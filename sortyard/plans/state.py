"""Parcel state: the latest update per parcel and the set of active parcels.

Batches do not need to be merged sequentially. Carried-over rows are never modified and eviction
only filters a parcel out, so the state after any batch is each parcel's latest update so far,
filtered by age and recent scans. This takes one aggregation and one anti-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.text import depot_code
from sortyard.functions.times import as_utc, from_epoch_micros, timestamp_literal, shift
from sortyard.operators.joins import lookup_join
from sortyard.operators.latest import high_water_mark, latest_per_key, low_water_mark
from sortyard.operators.ordered import annotate, remaining_min
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.session import checkpoint

PARCEL = ("serial_number",)

# Batch order takes precedence over event time; insertion order breaks any remaining ties.
UPDATE_ORDER = ("job_ref", "updated_at", "id")

_MIN_JOB_ID = -(2**63)


class Batch(NamedTuple):
    """A batch id and the reference time for its snapshot's age and scan rules."""

    job_ref: int
    as_of: datetime


def get_queue_time(jobs: DataFrame, job_ref: int) -> datetime | None:
    """Return the time a job was queued, or None if it is not in the job table."""
    job = (
        jobs.filter(F.col("id") == job_ref).select(F.unix_micros("created_at")).first()
    )
    return None if job is None else from_epoch_micros(job[0])


def get_latest_batch(
    updates: DataFrame, jobs: DataFrame, as_of: datetime | None = None
) -> Batch:
    """Return the latest batch in a raw log. ``as_of`` defaults to the batch's queue time.

    An empty log is treated as batch 0, whose snapshot is always empty.
    """
    job_ref = high_water_mark(updates, "job_ref")
    if job_ref is None:
        return Batch(0, as_of or from_epoch_micros(0))
    as_of = as_of or get_queue_time(jobs, job_ref)
    if as_of is None:
        raise LookupError(f"batch {job_ref} is not in the job table")
    return Batch(job_ref, as_of)


def batch_watermarks(updates: DataFrame) -> DataFrame:
    """Checkpoint the max ``updated_at`` per batch as a compact log summary for planning."""
    return checkpoint(
        updates.groupBy("job_ref").agg(F.max("updated_at").alias("updated_at"))
    )


def to_state_rows(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Project raw updates to the state columns, extracting the depot code from the depot name."""
    return updates.select(
        *PARCEL, *UPDATE_ORDER, depot_code().alias("numeration"), *extra_cols
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest state of each parcel from a raw log."""
    return latest_per_key(to_state_rows(updates), PARCEL, UPDATE_ORDER)


def latest_updates_per_batch(updates: DataFrame) -> DataFrame:
    """Return the latest update by event time and the update count per batch and parcel."""
    keys = ["job_ref", "serial_number"]
    columns = ["id", "logistics_point_id", "numeration", "updated_at"]
    projected = updates.withColumn("numeration", depot_code()).select(*keys, *columns)
    latest = latest_per_key(
        projected, keys, ["updated_at", "id"], update_count=F.count("*")
    )
    return latest.select(*keys, *columns, "update_count")


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Return each parcel's row from the latest stored snapshot that contains it."""
    return latest_per_key(snapshots.drop("created_at"), PARCEL, ["job_ref", "id"])


def latest_snapshot_rows_before(snapshots: DataFrame, version: int) -> DataFrame:
    """Return each parcel's latest row before snapshot ``version``, flagging parcels also in it."""
    job_ref = F.col("job_ref")
    row = F.struct("job_ref", "id", "numeration", "updated_at")
    return (
        snapshots.filter(job_ref <= version)
        .groupBy("serial_number")
        .agg(
            F.max(F.when(job_ref < version, row)).alias("row"),
            F.bool_or(job_ref == version).alias("in_newest"),
        )
        .filter(F.col("row").isNotNull())
        .select(
            "serial_number",
            "row.job_ref",
            "row.numeration",
            "row.updated_at",
            "in_newest",
        )
    )


def is_aged(as_of: Column, max_age: timedelta) -> Column:
    """Return whether ``updated_at`` is more than ``max_age`` before ``as_of``."""
    return F.col("updated_at") < shift(as_of, -max_age)


def is_recent_scan(as_of: Column, scan_window: timedelta) -> Column:
    """Return whether a scan is in the ``scan_window`` ending at ``as_of``, evicting its parcel.

    Scans after ``as_of`` are ignored so that replays are deterministic.
    """
    return F.col("created_at").between(shift(as_of, -scan_window), as_of)


def filter_recent_batches(
    df: DataFrame, batch: Batch, max_age: timedelta, watermarks: DataFrame | None = None
) -> DataFrame:
    """Filter updates or state rows to the batches that can affect the snapshot of ``batch``.

    Rows are kept from the first batch with a row within ``max_age``. Earlier rows have expired and
    cannot supersede an unexpired row, so years of log reduce to a few weeks, plus however far rows
    are future-dated. Both filters support Parquet file skipping. Pass the ``batch_watermarks`` of
    ``df`` as ``watermarks``, if available, to save one pass over the data.
    """
    job_ref = F.col("job_ref")
    may_be_active = (job_ref == batch.job_ref) | ~is_aged(
        timestamp_literal(batch.as_of), max_age
    )
    candidates = (df if watermarks is None else watermarks).filter(may_be_active)
    return df.filter(job_ref >= low_water_mark(candidates, job_ref))


def active_parcels(
    state: DataFrame,
    scans: DataFrame,
    batch: Batch,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Filter the latest ``state`` to the rows in the snapshot of ``batch``.

    Rows from the batch itself are always retained. Carried-over rows are evicted if they have
    expired or the parcel was recently scanned at any port.
    """
    as_of = timestamp_literal(batch.as_of)
    is_carried_over = F.col("job_ref") != batch.job_ref
    recently_scanned = (
        scans.filter(is_recent_scan(as_of, retention.scan_window))
        .select(F.col("serial_number").alias("scanned"))
        .distinct()
    )
    return state.filter(~(is_carried_over & is_aged(as_of, retention.max_age))).join(
        recently_scanned,
        is_carried_over & (F.col("serial_number") == F.col("scanned")),
        "left_anti",
    )


def build_snapshot_from_log(
    updates: DataFrame,
    scans: DataFrame,
    batch: Batch,
    retention: Retention = DEFAULT_RETENTION,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Build the snapshot for the latest ``batch`` of a raw log, without any prior state."""
    state = latest_updates(
        filter_recent_batches(updates, batch, retention.max_age, watermarks)
    )
    return active_parcels(state, scans, batch, retention)


def preview_evictions(
    state: DataFrame,
    scans: DataFrame,
    as_of: datetime,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Evaluate the scan and age eviction rules at ``as_of`` for each parcel in ``state``."""
    scan_stats = (
        scans.filter(is_recent_scan(timestamp_literal(as_of), retention.scan_window))
        .groupBy("serial_number")
        .agg(F.count("*").alias("recent_scans"), F.max("created_at").alias("last_scan"))
    )
    is_expired = is_aged(timestamp_literal(as_of), retention.max_age)
    return state.join(scan_stats, "serial_number", "left").select(
        "serial_number",
        "updated_at",
        F.zeroifnull("recent_scans").alias("recent_scans"),
        "last_scan",
        is_expired.alias("is_aged"),
        (F.col("last_scan").isNull() & ~is_expired).alias("is_kept"),
    )


def get_batches_as_of(
    updates: DataFrame, jobs: DataFrame, timestamps: Sequence[datetime]
) -> list[Batch | None]:
    """Return the highest-id ingested batch queued at or before each timestamp, or None."""
    ingested_ids = updates.select(F.col("job_ref").alias("id")).distinct()
    batch = F.struct("id", F.unix_micros("created_at"))
    agg_exprs = [
        F.max(F.when(F.col("created_at") <= timestamp_literal(ts), batch))
        for ts in timestamps
    ]
    latest_batches = jobs.join(ingested_ids, "id", "left_semi").agg(*agg_exprs).first()
    return [row and Batch(row[0], from_epoch_micros(row[1])) for row in latest_batches]


def snapshots_as_of(
    updates: DataFrame,
    jobs: DataFrame,
    scans: DataFrame,
    timestamps: Sequence[datetime],
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Return point-in-time snapshots for a small number of ``timestamps``.

    Each timestamp adds two aggregates to a single pass over updates and scans, so neither is read
    or shuffled more than once. To get all snapshots, use ``history.snapshot_runs``.
    """
    if not timestamps:
        raise ValueError("give at least one time")
    batches = [
        batch or Batch(_MIN_JOB_ID, as_utc(ts))
        for ts, batch in zip(
            timestamps, get_batches_as_of(updates, jobs, timestamps), strict=True
        )
    ]
    snapshot_exprs = []
    for ts, batch in zip(timestamps, batches, strict=True):
        taken_at = timestamp_literal(batch.as_of)
        visible_update = F.when(
            F.col("job_ref") <= batch.job_ref, F.struct(*UPDATE_ORDER, "numeration")
        )
        snapshot_exprs.append(
            F.struct(
                timestamp_literal(ts).alias("as_of"),
                F.lit(batch.job_ref).cast("bigint").alias("snapshot_job"),
                taken_at.alias("taken_at"),
                F.max(visible_update).alias("state"),
                F.count_if(is_recent_scan(taken_at, retention.scan_window)).alias(
                    "scans"
                ),
            )
        )
    job_refs, batch_times = zip(*batches, strict=True)
    scan_start = timestamp_literal(min(batch_times) - retention.scan_window)
    scan_end = timestamp_literal(max(batch_times))
    updates = updates.filter(F.col("job_ref") <= max(job_refs))
    scans = scans.filter(F.col("created_at").between(scan_start, scan_end))
    is_retained = (F.col("scans") == 0) & ~is_aged(F.col("taken_at"), retention.max_age)
    return (
        to_state_rows(updates)
        .unionByName(
            scans.select("serial_number", "created_at"), allowMissingColumns=True
        )
        .groupBy("serial_number")
        .agg(F.array(snapshot_exprs).alias("views"))
        .select("serial_number", F.inline("views"))
        .select("*", "state.*")
        .filter((F.col("job_ref") == F.col("snapshot_job")) | is_retained)
        .select("as_of", "serial_number", "snapshot_job", "numeration", "updated_at")
    )


def with_late_flag(updates: DataFrame) -> DataFrame:
    """Add ``is_late``, which is true for rows inserted after a row from a newer batch.

    Only the minimum id of each batch is needed, which avoids sorting the full log.
    """
    first_ids = checkpoint(
        updates.groupBy("job_ref").agg(F.min("id").alias("first_id"))
    )
    # Emit each batch's first id and then a null, so the second row's min covers only later batches.
    lookahead_rows = first_ids.select(
        "job_ref",
        F.posexplode(F.array("first_id", F.lit(None))).alias("step", "first_id"),
    )
    late_thresholds = (
        annotate(
            lookahead_rows,
            [],
            ["job_ref", "step"],
            overtaken_at=remaining_min("first_id"),
        )
        .filter(F.col("step") == 1)
        .select("job_ref", "overtaken_at")
    )
    is_late = F.coalesce(F.col("id") > F.col("overtaken_at"), F.lit(False))
    flagged = lookup_join(updates, late_thresholds, ["job_ref"]).withColumn(
        "is_late", is_late
    )
    return flagged.drop("overtaken_at")


def state_with_and_without_late_rows(updates: DataFrame) -> DataFrame:
    """Return each parcel's state with late rows (``true_state``) and without (``old_state``)."""
    row = F.struct(*UPDATE_ORDER, depot_code().alias("numeration"))
    return (
        with_late_flag(updates)
        .groupBy("serial_number")
        .agg(
            F.max(row).alias("true_state"),
            F.max(F.when(~F.col("is_late"), row)).alias("old_state"),
        )
    )
