"""Queries on route maps and the parcel routes derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sortyard.jobs import routing, runs
from sortyard.plans import maps, routes
from sortyard.plans.state import (
    latest_updates,
    get_latest_batch,
    build_snapshot_from_log,
)
from sortyard.queries.defaults import NOW
from sortyard.session import scratch_folder
from sortyard.sources.feeds import TableFeed
from sortyard.sources.store import Store, create_scratch_store
from sortyard.sources.tables import read_table, read_tables


def route_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sorter port to each active parcel using the raw log, scans and latest map."""
    served_routes = runs.route_parcels(spark, data_dir, scratch_folder(spark, "routes"))
    return served_routes.select("serial_number", "numeration", "port")


def cold_start(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Bootstrap a store from the latest map and the feed's last two hours; return its routes."""
    store = create_scratch_store(spark, data_dir)
    records, map_entries = read_tables(spark, data_dir, "feed_records", "sort_map")
    route_map = maps.to_payload(maps.get_latest_version(map_entries))
    served_routes = runs.cold_start(store, TableFeed(records), route_map, now)
    parcels = store.state.read().select("serial_number", "job_ref", "numeration")
    return parcels.join(served_routes.select("serial_number", "port"), "serial_number")


def ingest_to_routes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest fetched responses into the raw log, merge them into the state and publish routes."""
    store = create_scratch_store(spark, data_dir, "ingest_raw", "sort_map")
    served_routes = runs.responses_to_routes(
        store, read_table(spark, data_dir, "feed_responses"), now
    )
    parcels = store.state.read().drop("id")
    return parcels.join(served_routes.select("serial_number", "port"), "serial_number")


def parse_route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each queued map version into entries and flag whether the version is valid."""
    jobs = read_table(spark, data_dir, "job_queue")
    map_results = Store(spark, data_dir).maps.results()
    return maps.version_entries(maps.pending_versions(jobs, map_results))


def preview_route_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each queued map version for changed, added and removed routes of active parcels."""
    updates, jobs, scans, map_entries = read_tables(
        spark, data_dir, "ingest_raw", "job_queue", "scan_log", "sort_map"
    )
    active_parcels = build_snapshot_from_log(
        updates, scans, get_latest_batch(updates, jobs)
    )
    pending = maps.pending_versions(jobs, Store(spark, data_dir).maps.results())
    return maps.preview_publication(
        pending, maps.get_latest_version(map_entries), active_parcels
    )


def publish_route_map(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Store the valid queued map versions and reroute every known parcel using the latest."""
    store = create_scratch_store(spark, data_dir, "job_queue", "sort_map", "ingest_raw")
    routing.store_pending_maps(store, now)
    rerouted = routing.reroute_known_parcels(store)
    return rerouted.select("serial_number", "numeration", "map_job", "port")


def derive_routes(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Log every candidate port for each stored parcel, with references to its source rows."""
    store = create_scratch_store(spark, data_dir, "ingest_acc", "sort_map")
    return routing.derive_routes(store, now).select(
        "acc_ref", "sortmap_ref", "serial_number", "port", "state_job", "map_job"
    )


def refresh_routes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Refresh the served routes if they are out of date and return the change for each parcel."""
    store = create_scratch_store(
        spark, data_dir, "ingest_acc", "sort_map", "derived_cache"
    )
    previous_routes = routing.get_served_routes(store)
    return routes.route_changes(previous_routes, routing.refresh_routes(store, now))


def current_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes loaded at startup: the latest port per barcode in the route log."""
    return routes.logged_routes(read_table(spark, data_dir, "derived_cache"))


def served_port_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the route log into validity intervals for each barcode's port."""
    return routes.port_periods(read_table(spark, data_dir, "derived_cache"))


def route_parcels_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the routes served after all batches and maps, including leftover outdated ports."""
    served_routes = routing.rebuild_routes(
        create_scratch_store(spark, data_dir, "ingest_raw", "sort_map")
    )
    return served_routes.select(
        "serial_number", "derivation", "map_job", "port", "is_leftover"
    )


def route_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each served route's lineage and flag routes the latest inputs no longer produce."""
    return routes.lineage(
        *read_tables(spark, data_dir, "derived_cache", "ingest_acc", "sort_map")
    )


def route_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report depot codes that are missing, mapped to multiple ports or unused in the latest map."""
    updates, map_entries = read_tables(spark, data_dir, "ingest_raw", "sort_map")
    return maps.code_coverage(
        latest_updates(updates), maps.get_latest_version(map_entries)
    )


def map_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each port change between consecutive map versions, with the parcels it rerouted."""
    return maps.change_impact(*read_tables(spark, data_dir, "sort_map", "ingest_raw"))
