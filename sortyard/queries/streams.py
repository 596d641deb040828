"""Streaming queries that process all available files and then stop.

Tables and the checkpoint are written to ``folder``, which defaults to a new scratch folder.
Rerunning a query with the same folder resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.plans.lookups import announced_refreshes
from sortyard.plans.maps import get_latest_version
from sortyard.plans.routes import assign_routes
from sortyard.plans.state import latest_updates
from sortyard.session import scratch_folder
from sortyard.sources.responses import UPDATE_COLUMNS
from sortyard.sources.store import Store
from sortyard.sources.tables import read_tables, stream_table
from sortyard.streaming.ingest import FeedIngestion, HourlyLatest, StateMerge
from sortyard.streaming.routes import LookupResponder, RouteRefresh
from sortyard.streaming.scans import PortLoad, UpdateScanMatch
from sortyard.streaming.service import RoutingService
from sortyard.streaming.silence import ChannelInactivityMonitor, DepotInactivityMonitor


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest each incoming response atomically and exactly once, and return the raw log."""
    responses = stream_table(spark, data_dir, "feed_responses")
    landed = FeedIngestion(
        responses, Store(spark, _resolve_stream_folder(spark, folder))
    ).run()
    return landed.select(
        "response_id", F.col("pos").cast("int"), "job_ref", *UPDATE_COLUMNS
    )


def stream_hourly_latest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain each parcel's latest update per event-time hour without dropping late data."""
    return HourlyLatest(
        stream_table(spark, data_dir, "ingest_raw"),
        _resolve_stream_folder(spark, folder),
    ).run()


def stream_merge_state(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Merge incoming updates into the parcel state and return the latest published snapshot."""
    store = Store(
        spark,
        _resolve_stream_folder(spark, folder),
        data_dir,
        ("job_queue", "scan_log"),
    )
    active_parcels = StateMerge(
        stream_table(spark, data_dir, "ingest_raw"), store
    ).run()
    source_job = F.col("job_ref").alias("source_job")
    return active_parcels.select(
        "serial_number", source_job, "numeration", "updated_at"
    )


def stream_refresh_routes(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Reroute all parcels on each new snapshot or map version and return the final routes."""
    snapshots, maps = (
        stream_table(spark, data_dir, name) for name in ("ingest_acc", "sort_map")
    )
    served_routes = RouteRefresh(
        snapshots, maps, Store(spark, _resolve_stream_folder(spark, folder))
    ).run()
    return served_routes.select("serial_number", "derivation", "map_job", "port")


def stream_lookup(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Resolve incoming lookups against the routes of all known parcels and log hits as scans."""
    updates, maps, notifications = read_tables(
        spark, data_dir, "ingest_raw", "sort_map", "notifications"
    )
    results = LookupResponder(
        stream_table(spark, data_dir, "lookup_requests"),
        assign_routes(latest_updates(updates), get_latest_version(maps)),
        announced_refreshes(notifications),
        Store(spark, _resolve_stream_folder(spark, folder)),
    ).run()
    return results.drop("requested_at")


def stream_silence(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Sessionize notifications by channel and flag sessions closed by the inactivity timeout."""
    notifications = stream_table(spark, data_dir, "notifications")
    return ChannelInactivityMonitor(
        notifications, _resolve_stream_folder(spark, folder)
    ).run()


def stream_depot_silence(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Track gaps in each depot's updates that exceed the inactivity threshold."""
    return DepotInactivityMonitor(
        stream_table(spark, data_dir, "ingest_raw"),
        _resolve_stream_folder(spark, folder),
    ).run()


def stream_update_scan_match(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Join each update to its parcel's first scan within one day after the update."""
    updates, scans = (
        stream_table(spark, data_dir, name) for name in ("ingest_raw", "scan_log")
    )
    return UpdateScanMatch(updates, scans, _resolve_stream_folder(spark, folder)).run()


def stream_port_load(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Count scans and distinct parcels per port in one-hour windows sliding every 15 minutes."""
    return PortLoad(
        stream_table(spark, data_dir, "scan_log"), _resolve_stream_folder(spark, folder)
    ).run()


def stream_routing_service(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Run the full pipeline as one stream and return each parcel's state, served port and hits."""
    inherited_tables = ("ingest_raw", "ingest_acc", "sort_map", "scan_log")
    store = Store(
        spark, _resolve_stream_folder(spark, folder), data_dir, inherited_tables
    )
    streams = (stream_table(spark, data_dir, name) for name in RoutingService.INPUTS)
    return RoutingService(*streams, store).run()


def _resolve_stream_folder(spark: SparkSession, folder: str) -> str:
    return folder or scratch_folder(spark, "stream")
