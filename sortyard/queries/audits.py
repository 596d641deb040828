"""Audit queries for input data quality, store integrity and pipeline progress."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.jobs.landing import get_completed_jobs
from sortyard.plans import audits, feed, validation, windows
from sortyard.queries.defaults import NOW
from sortyard.sources.store import Store
from sortyard.sources.tables import read_table, read_tables

_LINKED_TABLES = ("job_queue", "ingest_raw", "ingest_acc", "sort_map", "derived_cache")


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations in feed records, API requests and bulk loads."""
    records, requests, loads, jobs = read_tables(
        spark, data_dir, "feed_records", "api_requests", "bulk_loads", "job_queue"
    )
    return (
        validation.record_violations(records)
        .union(validation.request_violations(requests))
        .union(validation.load_violations(loads, jobs))
    )


def ingest_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's timeouts, errors, invalid response bodies, retries and failed fetches."""
    return feed.fetch_statistics(read_table(spark, data_dir, "feed_responses"))


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps in the queued and loaded ingest windows."""
    return windows.coverage(
        read_table(spark, data_dir, "job_queue"), *_loads(spark, data_dir)
    )


def incomplete_batches(
    spark: SparkSession,
    data_dir: str,
    job_type: str | None = None,
    before: int | None = None,
) -> DataFrame:
    """List jobs without a result, oldest first, optionally filtered by type or ``id < before``."""
    jobs, updates = read_tables(spark, data_dir, "job_queue", "ingest_raw")
    if job_type is not None:
        jobs = jobs.filter(F.col("job_type") == job_type)
    if before is not None:
        jobs = jobs.filter(F.col("id") < before)
    return audits.backlog(jobs, _load_job_completions(spark, data_dir), updates)


def derivation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the high-water marks and whether routes were up to date when each job arrived."""
    jobs = read_table(spark, data_dir, "job_queue")
    results = read_tables(spark, data_dir, "ingest_acc", "sort_map", "derived_cache")
    return audits.status_at_arrival(
        jobs, _load_job_completions(spark, data_dir), *results
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken references, duplicate keys, short codes and out-of-order writes."""
    return audits.integrity_report(*read_tables(spark, data_dir, *_LINKED_TABLES))


def store_status(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Report store health: the ingest resume point, each stage's latest job and any lag."""
    jobs, _, snapshots, maps, route_log = read_tables(spark, data_dir, *_LINKED_TABLES)
    notifications = read_table(spark, data_dir, "notifications")
    refreshes = audits.inferred_refreshes(route_log, snapshots, maps, notifications)
    store = Store(spark, data_dir)
    results = (log.results() for log in (store.updates, store.snapshots, store.maps))
    return audits.store_status(
        jobs, *results, refreshes, get_completed_jobs(store), now
    )


def unlanded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source with the raw log, returning each missing record and the reason."""
    tables = read_tables(spark, data_dir, "feed_records", "ingest_raw", "job_queue")
    return feed.find_missing_records(*tables, *_loads(spark, data_dir))


def _loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    store = Store(spark, data_dir)
    return [store.updates.results(), store.snapshots.results()]


def _load_job_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    results = (
        store.snapshots.results(),
        store.maps.results(),
        store.merged_batches.read(),
    )
    return audits.job_completions(*results)
