"""Ingestion queries: split time ranges into windows, fetch the feed and append to the raw log."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.jobs import landing, queueing, runs
from sortyard.operators.joins import lookup_join, prefilter_by_keys
from sortyard.operators.latest import low_water_mark
from sortyard.operators.ordered import annotate, row_number
from sortyard.operators.ranges import with_range_count
from sortyard.plans import feed, windows
from sortyard.plans.state import PARCEL, latest_updates
from sortyard.queries.defaults import NOW
from sortyard.session import checkpoint
from sortyard.sources.feeds import TableFeed
from sortyard.sources.fetching import DEFAULT_POLICY, FetchPolicy
from sortyard.sources.file_feed import FileFeed
from sortyard.sources.responses import UPDATE_COLUMNS, parse_by_job
from sortyard.sources.store import create_scratch_store
from sortyard.sources.tables import read_table

logger = logging.getLogger(__name__)


def split_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each requested time range into ingest windows at hour boundaries."""
    return windows.requested_windows(read_table(spark, data_dir, "api_requests"))


def relative_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous-hour, startup and backfill ranges relative to each request."""
    return windows.relative_ranges(read_table(spark, data_dir, "api_requests"))


def enqueue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue ingest and backfill requests as numbered jobs and record rejected requests."""
    store = create_scratch_store(spark, data_dir, "job_queue")
    jobs = queueing.queue_requests(store, read_table(spark, data_dir, "api_requests"))
    job_id = F.col("id").alias("job_id")
    return jobs.select(job_id, "request_id", "date_from", "date_to", "window_type")


def ingest_requests(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the requested ranges and return each record with the latest job that covers it."""
    store = create_scratch_store(spark, data_dir, "job_queue")
    source = TableFeed(read_table(spark, data_dir, "feed_records"))
    outcomes = runs.ingest_requests(
        store, source, read_table(spark, data_dir, "api_requests"), now
    )
    jobs = store.jobs.own.read().withColumnRenamed("id", "job_ref")
    bounds = ("date_from", "date_to")
    # Jobs with the same window share an outcome, and only the latest one has rows.
    latest_jobs = jobs.groupBy(*bounds).agg(
        F.max("job_ref").alias("job_ref"),
        F.max_by("request_id", "job_ref").alias("request_id"),
        F.count("*").alias("jobs"),
    )
    is_accepted = F.col("status") == landing.ACCEPTED
    accepted = checkpoint(
        latest_jobs.join(outcomes.filter(is_accepted), "job_ref", "left_semi")
    )
    landed = store.updates.own.read().selectExpr(
        "pos AS record_id", "job_ref", *UPDATE_COLUMNS
    )
    with_counts = with_range_count(
        landed, accepted, "updated_at", *bounds, "job_count", copies="jobs"
    )
    return lookup_join(
        with_counts, accepted.select("job_ref", "request_id"), ["job_ref"]
    ).select(
        "record_id",
        "job_ref",
        "request_id",
        F.col("job_count").cast("bigint"),
        *UPDATE_COLUMNS,
    )


def dispatch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a worker message for each ingest job, with window bounds in the feed's time zone."""
    return windows.worker_messages(read_table(spark, data_dir, "job_queue"))


def windowed_source(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read every queued window from the feed's files, with a timeout and retries."""
    store = create_scratch_store(spark, data_dir, "job_queue")
    source = FileFeed(read_table(spark, data_dir, "feed_records").inputFiles(), policy)
    fetch_result = source.fetch(windows.job_windows(store.jobs.read()))
    landing.report_failures(store, fetch_result)
    record_id = F.col("pos").alias("record_id")
    return fetch_result.records.select(
        "job_ref", record_id, "serial_number", "updated_at"
    )


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode response bodies into elements as text, with an error row for each invalid body."""
    return feed.explode_response_bodies(read_table(spark, data_dir, "feed_responses"))


def normalize_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record with its depot code and its timestamp in UTC and local time."""
    return feed.normalize_records(read_table(spark, data_dir, "feed_records"))


def unnest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each bulk load's parallel arrays into rows and flag whether the load is complete."""
    return feed.bulk_load_rows(read_table(spark, data_dir, "bulk_loads"))


def ingest_feed_batches(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the jobs whose responses are all usable and valid, and return the raw log."""
    store = create_scratch_store(spark, data_dir)
    landing.land_jobs(
        store, parse_by_job(read_table(spark, data_dir, "feed_responses")), now
    )
    pos = F.col("pos").cast("int")
    return store.updates.own.read().select("job_ref", "fetch_id", pos, *UPDATE_COLUMNS)


def raw_append(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Append the complete bulk loads of known jobs to the raw log and return the new rows."""
    store = create_scratch_store(spark, data_dir, "job_queue")
    landing.land_bulk_loads(store, read_table(spark, data_dir, "bulk_loads"), now)
    pos = F.col("pos").cast("int")
    return store.updates.own.read().select("load_id", pos, "job_ref", *UPDATE_COLUMNS)


def hourly_ingest(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Ingest the previous full hour and return its rows, numbered in source order."""
    store = create_scratch_store(spark, data_dir, "job_queue")
    runs.ingest_previous_hour(
        store, TableFeed(read_table(spark, data_dir, "feed_records")), now
    )
    batch = annotate(store.updates.own.read(), ["job_ref"], ["pos"], seq=row_number())
    return batch.select("job_ref", "seq", *UPDATE_COLUMNS)


def restart_catchup(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the hours missed since the last queued window and return each job's outcome."""
    store = create_scratch_store(spark, data_dir, "job_queue")
    try:
        runs.catch_up(
            store, TableFeed(read_table(spark, data_dir, "feed_records")), now
        )
    except queueing.RecoveryNeeded as exc:
        logger.error("Recovery is needed: %s", exc)
    landed_counts = store.updates.own.read().groupBy("job_ref").count()
    return (
        store.jobs.own.read()
        .withColumnRenamed("id", "job_ref")
        .join(store.outcomes.read(), "job_ref")
        .join(landed_counts, "job_ref", "left")
        .select(
            F.col("job_ref").alias("job_id"),
            "date_from",
            "date_to",
            "window_type",
            F.col("row_count").alias("rows_fetched"),
            "status",
            F.zeroifnull("count").alias("rows_landed"),
        )
    )


def fill_coverage_gaps(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest the hours that were skipped or never loaded and return the outcome of each."""
    store = create_scratch_store(
        spark, data_dir, "job_queue", "ingest_raw", "ingest_acc"
    )
    return runs.fill_gaps(
        store, TableFeed(read_table(spark, data_dir, "feed_records")), now
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    offset_days: int = 1,
    now: datetime = NOW,
) -> DataFrame:
    """Backfill past days and return the upserted parcels with their previous event times."""
    store = create_scratch_store(spark, data_dir, "job_queue", "ingest_raw")
    source = TableFeed(read_table(spark, data_dir, "feed_records"))
    first_job_id = low_water_mark(
        runs.backfill(store, source, days, offset_days, now), "job_ref"
    )
    backfilled = store.state.read().filter(F.col("job_ref") >= first_job_id).drop("id")
    prior_state = latest_updates(
        prefilter_by_keys(store.updates.inherited(), backfilled, PARCEL)
    )
    replaced = prior_state.select(
        *PARCEL, F.col("updated_at").alias("replaced_updated_at")
    )
    return backfilled.join(replaced, "serial_number", "left")
