"""Serving queries for scanners and downstream systems: lookups, range requests and exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal
from sortyard.jobs import serving
from sortyard.plans import feedback, lookups
from sortyard.plans.feed import range_request_results
from sortyard.plans.maps import get_latest_version
from sortyard.plans.routes import logged_routes
from sortyard.queries.defaults import EXPORT_TIMES, FEED_RANGE_FROM, FEED_RANGE_TO
from sortyard.schemas import STORE_TABLES
from sortyard.session import scratch_folder, run_concurrently
from sortyard.sources.commits import empty_dataframe
from sortyard.sources.store import create_scratch_store
from sortyard.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all lookups against the served routes, unless stale, and log hits as scans."""
    requests, route_log, notifications = read_tables(
        spark, data_dir, "lookup_requests", "derived_cache", "notifications"
    )
    with_freshness = lookups.with_freshness(
        requests, lookups.announced_refreshes(notifications)
    )
    return serving.answer_lookups(
        create_scratch_store(spark, data_dir), with_freshness, logged_routes(route_log)
    )


def freshness_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest route refresh and its remaining TTL as of each lookup."""
    requests, notifications = read_tables(
        spark, data_dir, "lookup_requests", "notifications"
    )
    request_times = requests.select("request_id", "requested_at").distinct()
    return lookups.with_freshness(
        request_times, lookups.announced_refreshes(notifications)
    ).select("request_id", "last_refresh", "expires_at", "is_stale", "remaining_ms")


def stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when routes were stale, with the lookups rejected during each."""
    requests, notifications = read_tables(
        spark, data_dir, "lookup_requests", "notifications"
    )
    return lookups.refusal_periods(requests, lookups.announced_refreshes(notifications))


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve past lookups against the updates and map as of request time, with miss reasons."""
    tables = read_tables(spark, data_dir, "lookup_requests", "ingest_raw", "sort_map")
    return lookups.answers_as_of(*tables)


def scan_feedback_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lookups, logging each hit as a scan that hides its parcel from later lookups."""
    requests, updates, jobs, maps = read_tables(
        spark, data_dir, "lookup_requests", "ingest_raw", "job_queue", "sort_map"
    )
    results = feedback.replay_lookups(requests, updates, jobs, get_latest_version(maps))
    serving.log_hits(create_scratch_store(spark, data_dir), results, "replay")
    return results.select(
        "request_id", "snapshot_job", F.isnotnull("port").alias("is_hit"), "port"
    )


def routes_export(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = EXPORT_TIMES
) -> DataFrame:
    """Export the routes as JSON at each of ``times`` and read back the successful exports."""
    route_log, notifications = read_tables(
        spark, data_dir, "derived_cache", "notifications"
    )
    routes = logged_routes(route_log)
    refreshes = lookups.announced_refreshes(notifications)
    all_exports = empty_dataframe(
        spark, "as_of timestamp, serial_number string, port int"
    )
    for as_of in times:
        try:
            export_df = serving.export_routes(
                routes, refreshes, as_of, scratch_folder(spark, "routes")
            )
        except serving.ExportRefused as exc:
            logger.warning("No export at %s: %s", as_of, exc)
        else:
            all_exports = all_exports.unionByName(
                export_df.withColumn("as_of", timestamp_literal(as_of))
            )
    return all_exports


def table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored table to JSON, validate the files against it and return their totals."""
    folder = scratch_folder(spark, "tables")

    def export_table(name: str) -> DataFrame:
        return serving.export_table(spark, data_dir, name, f"{folder}/{name}")

    return reduce(DataFrame.union, run_concurrently(spark, export_table, STORE_TABLES))


def serve_feed_range(
    spark: SparkSession,
    data_dir: str,
    date_from: str | None = FEED_RANGE_FROM,
    date_to: str | None = FEED_RANGE_TO,
) -> DataFrame:
    """Export the feed's changes between two timestamps as JSON and read them back."""
    records = read_table(spark, data_dir, "feed_records")
    return serving.export_feed_range(
        records, date_from, date_to, scratch_folder(spark, "range")
    )


def range_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed range request and summarize the records it would return."""
    return range_request_results(
        *read_tables(spark, data_dir, "api_requests", "feed_records")
    )
