"""Operational reports on parcels, depots and sorter ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortyard.operators.paths import hop_counts
from sortyard.plans import depots, lookups, misreads, parcels, ports
from sortyard.plans.state import get_latest_batch
from sortyard.sources.tables import read_table, read_tables


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where a later batch overwrote a parcel's state with an older event."""
    return parcels.overwrites_by_older_events(read_table(spark, data_dir, "ingest_raw"))


def duplicate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate updates in the raw log and the batches that contain them."""
    return parcels.find_duplicate_updates(read_table(spark, data_dir, "ingest_raw"))


def ghost_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that expired from the state without ever being scanned."""
    updates, jobs, scans = read_tables(
        spark, data_dir, "ingest_raw", "job_queue", "scan_log"
    )
    return parcels.find_ghost_parcels(updates, scans, get_latest_batch(updates, jobs))


def resurfaced_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find already sorted parcels that are active again only because their scan window expired."""
    updates, jobs, scans = read_tables(
        spark, data_dir, "ingest_raw", "job_queue", "scan_log"
    )
    return parcels.find_reactivated_parcels(
        updates, scans, get_latest_batch(updates, jobs)
    )


def parcel_depot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's depot history as event-time validity intervals."""
    return parcels.depot_stays(read_table(spark, data_dir, "ingest_raw"))


def scan_recirculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of repeated scans that indicate a parcel is recirculating on the sorter."""
    return parcels.scan_bursts(read_table(spark, data_dir, "scan_log"))


def misrouted_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans that routed a parcel to a port not mapped to its depot code at scan time."""
    return lookups.find_misrouted_scans(
        *read_tables(spark, data_dir, "scan_log", "ingest_raw", "sort_map")
    )


def misread_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown barcode in the lookup requests to the most likely known barcode."""
    return misreads.suggest_barcode_corrections(
        *read_tables(spark, data_dir, "lookup_requests", "ingest_raw")
    )


def port_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's daily scans, distinct parcels, peak hour and share of daily volume."""
    return ports.daily_throughput(read_table(spark, data_dir, "scan_log"))


def depot_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List depot names and codes as they appear in the feed, showing renames and shared codes."""
    return depots.directory(read_table(spark, data_dir, "ingest_raw"))


def depot_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parcel move counts and transit times per origin and destination depot."""
    return depots.move_statistics(read_table(spark, data_dir, "ingest_raw"))


def depot_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depots reachable from each depot over regular lanes, with minimum hop counts."""
    lanes = depots.regular_lanes(read_table(spark, data_dir, "ingest_raw"))
    return hop_counts(lanes, *depots.LANE)
