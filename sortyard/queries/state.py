"""Parcel state queries: merge batches and read current and historical snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.jobs import archiving, merging, splitting
from sortyard.operators.latest import high_water_mark
from sortyard.plans import history, state
from sortyard.queries.defaults import EVICTION_TIME, NOW, WEEKLY_NOONS
from sortyard.session import scratch_folder
from sortyard.sources.store import Store, create_scratch_store
from sortyard.sources.tables import read_table, read_tables

_REPLAY_TABLES = ("ingest_raw", "job_queue", "scan_log")


def latest_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch, keeping the latest update per parcel by event time."""
    return state.latest_updates_per_batch(read_table(spark, data_dir, "ingest_raw"))


def latest_prior_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return each parcel's last stored row before snapshot ``version`` (default: the latest)."""
    snapshots = read_table(spark, data_dir, "ingest_acc")
    if version is None:
        version = high_water_mark(snapshots, "job_ref") or 0
    return state.latest_snapshot_rows_before(snapshots, version)


def eviction_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EVICTION_TIME
) -> DataFrame:
    """Report which stored parcels the scan and age retention rules would evict at ``as_of``."""
    snapshots, scans = read_tables(spark, data_dir, "ingest_acc", "scan_log")
    return state.preview_evictions(state.latest_snapshot_rows(snapshots), scans, as_of)


def merge_state(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Merge the next batch with the stored snapshots and return the newly appended snapshot."""
    store = create_scratch_store(spark, data_dir, "ingest_acc", *_REPLAY_TABLES)
    origin = F.when(F.col("source_job") == F.col("job_ref"), "new").otherwise("carried")
    return merging.merge_next_batch(store, now).select(
        "job_ref", "serial_number", "numeration", "updated_at", origin.alias("origin")
    )


def drain_backlog(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Merge all landed batches and return each parcel's state with an ``is_active`` flag."""
    store = create_scratch_store(spark, data_dir, "ingest_acc", *_REPLAY_TABLES)
    snapshot = merging.merge_batches(store, now)
    active_parcels = snapshot.select("serial_number", F.lit(True).alias("is_active"))
    return (
        store.state.read()
        .select(
            "serial_number",
            F.col("job_ref").alias("source_job"),
            "numeration",
            "updated_at",
        )
        .join(active_parcels, "serial_number", "left")
        .fillna({"is_active": False})
    )


def repair_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches that arrived out of order and return the parcels whose state was corrected."""
    corrected = merging.repair_late_batches(
        create_scratch_store(spark, data_dir, "ingest_raw")
    )
    columns = ("job_ref", "updated_at", "numeration")
    return corrected.select(
        "serial_number",
        *(F.col(f"true_state.{name}") for name in columns),
        *(F.col(f"old_state.{name}").alias(f"old_{name}") for name in columns),
    )


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every snapshot from the raw log and scans, run-length encoded across batches."""
    return archiving.replay_history(
        create_scratch_store(spark, data_dir, *_REPLAY_TABLES)
    )


def compact_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored full snapshots losslessly by run-length encoding them across batches."""
    return archiving.compact_snapshots(
        create_scratch_store(spark, data_dir, "ingest_acc")
    )


def state_as_of(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = WEEKLY_NOONS
) -> DataFrame:
    """Return the point-in-time snapshot for each of ``times``."""
    return state.snapshots_as_of(*read_tables(spark, data_dir, *_REPLAY_TABLES), times)


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, expired, scan-suppressed and carried-forward parcels at each batch."""
    return history.phase_counts(*read_tables(spark, data_dir, *_REPLAY_TABLES))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored snapshots to a change feed of added, changed, removed and re-added parcels."""
    return history.snapshots_to_change_feed(read_table(spark, data_dir, "ingest_acc"))


def archive_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the store into rows routing still needs and an archive; return the retained rows."""
    folder = scratch_folder(spark, "split")
    return splitting.split_store(
        Store(spark, data_dir), f"{folder}/store", f"{folder}/archive"
    )
