"""Pipeline entry points that compose the other jobs, run manually or by a scheduler."""

from __future__ import annotations

import hashlib
import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.times import DAY, HOUR, MILLISECOND, as_utc, truncate_datetime
from sortyard.jobs import landing, merging, queueing, routing
from sortyard.plans import state
from sortyard.plans.maps import get_latest_version
from sortyard.plans.windows import job_windows, loaded_jobs
from sortyard.rules import DEFAULT_RETENTION, STARTUP_LOOKBACK, Retention
from sortyard.session import checkpoint
from sortyard.sources.feeds import Feed, TableFeed
from sortyard.sources.responses import parse_by_job
from sortyard.sources.saved import SavedResponseFeed
from sortyard.sources.store import Store

logger = logging.getLogger(__name__)


def ingest_previous_hour(store: Store, feed: Feed, now: datetime) -> DataFrame:
    """Queue, fetch and land the last full hour before ``now``, and return the job."""
    end = truncate_datetime(now, HOUR)
    return _ingest_pending_jobs(
        store, feed, queueing.queue_range(store, end - HOUR, end, now, "hourly"), now
    )


def ingest_range(
    store: Store, feed: Feed, start: datetime, end: datetime, now: datetime
) -> DataFrame:
    """Queue, fetch and land the hours from ``start`` to ``end``, and return their jobs."""
    if as_utc(start) >= as_utc(end):
        raise ValueError("the range must start before it ends")
    return _ingest_pending_jobs(
        store, feed, queueing.queue_range(store, start, end, now), now
    )


def fill_gaps(store: Store, feed: Feed, now: datetime) -> DataFrame:
    """Queue, fetch and land the hours that were skipped or never loaded, and return their jobs."""
    return _ingest_pending_jobs(store, feed, queueing.queue_gaps(store, now), now)


def catch_up(store: Store, feed: Feed, now: datetime) -> DataFrame:
    """Queue, fetch and land the hours missed during downtime, and return their jobs.

    Raises ``RecoveryNeeded`` if the job table has no resume point.
    """
    start = queueing.get_resume_point(store)
    catch_up_jobs = store.jobs.own.read().limit(0)
    if start < truncate_datetime(now, MILLISECOND):
        catch_up_jobs = queueing.queue_range(store, start, now, now, "catch-up")
    return _ingest_pending_jobs(store, feed, catch_up_jobs, now)


def backfill(
    store: Store,
    feed: Feed,
    days: int,
    offset_days: int,
    now: datetime,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Ingest and merge ``days`` of data ending ``offset_days`` before ``now``, and return the jobs.

    The new batches have the highest ids, so their records overwrite a parcel's state even if the
    records are older. A negative offset is treated as zero.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    end = as_utc(now) - max(offset_days, 0) * DAY
    queued_jobs = queueing.queue_range(store, end - days * DAY, end, now, "backfill")
    jobs = _ingest_pending_jobs(store, feed, queued_jobs, now)
    merging.merge_batches(store, now, retention=retention)
    return jobs


def ingest_requests(
    store: Store, feed: Feed, requests: DataFrame, now: datetime
) -> DataFrame:
    """Queue, fetch and land the time windows for new ingest and backfill requests.

    Returns the outcomes of the pending jobs. Refused requests are recorded in the store.
    Requested windows may overlap, so each record from a table feed is landed only once.
    """
    queueing.queue_requests(store, requests)
    if isinstance(feed, TableFeed):
        return landing.fetch_overlapping_jobs(store, feed, now)
    return landing.fetch_pending_jobs(store, feed, now)


def replay_files(store: Store, responses_dir: str, now: datetime) -> DataFrame:
    """Replay saved responses for all ingest jobs that have no loaded rows.

    Returns the job outcomes. Unusable files and elements are recorded in the store.
    """
    feed = SavedResponseFeed(store.spark, responses_dir)
    problems = store.feed_problems.replace(feed.problems())
    for problem, count in problems.groupBy("problem").count().collect():
        logger.warning("Not replayed (%s): %d", problem, count)
    loaded = loaded_jobs(store.updates.results(), store.snapshots.results())
    windows = checkpoint(
        job_windows(store.jobs.read()).join(loaded, "job_ref", "left_anti")
    )
    return landing.land_jobs(store, feed.fetch(windows), now, outcomes_first=True)


def cold_start(
    store: Store,
    feed: Feed,
    route_map: DataFrame,
    now: datetime,
    lookback: timedelta = STARTUP_LOOKBACK,
) -> DataFrame:
    """Bootstrap an empty store from a ``route_map`` payload and the feed's most recent hours.

    Returns the initial served routes. On an initialized store, this only completes pending work.
    """
    store.create()
    queueing.queue_map(store, route_map, now, "first-map")
    if not queueing.has_ingest_jobs(store):
        queueing.queue_range(store, as_utc(now) - lookback, now, now, "start")
    landing.fetch_pending_jobs(store, feed, now)
    return advance(store, now)


def advance(
    store: Store,
    now: datetime,
    *,
    through: int | None = None,
    retention: Retention | None = DEFAULT_RETENTION,
    scope: routing.Scope = routing.Scope.HISTORY,
) -> DataFrame:
    """Apply queued maps and landed batches to the routes, optionally up to job ``through``.

    Routes are derived once, after all other writes. Returns the served routes.
    """
    routing.store_pending_maps(store, now, through)
    merging.merge_batches(store, now, through=through, retention=retention)
    routing.refresh_routes(store, now, scope)
    return routing.get_served_routes(store)


def responses_to_routes(store: Store, responses: DataFrame, now: datetime) -> DataFrame:
    """Land fetched responses, then publish and return routes for all known parcels of any age."""
    landing.land_jobs(store, parse_by_job(responses), now)
    return advance(store, now, retention=None, scope=routing.Scope.ACTIVE)


def route_parcels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Compute and return the route of every active parcel directly from the raw log.

    The snapshot is always recomputed. If the snapshot and map contents are unchanged since the
    last run, only output missing after an interrupted run is written.

    Args:
        spark: the Spark session.
        input_dir: directory containing the raw log, job table, scans and route maps.
        output_dir: destination for the snapshot, candidate ports and served routes, in that order.
        as_of: reference time for parcel age and scans; defaults to the latest batch's time.
        retention: how long a parcel is excluded after a scan, and the maximum parcel age.
    """
    store = Store(
        spark,
        output_dir,
        input_dir,
        ("ingest_raw", "job_queue", "scan_log", "sort_map"),
    )
    updates = store.updates.read()
    scans = store.scans.read()
    watermarks = state.batch_watermarks(updates)
    batch = state.get_latest_batch(watermarks, store.jobs.read(), as_of)
    active_parcels = checkpoint(
        state.build_snapshot_from_log(updates, scans, batch, retention, watermarks)
    )
    content_hash = _digest(batch, active_parcels, get_latest_version(store.maps.read()))
    if not merging.get_latest_snapshot(store).version.endswith(content_hash):
        version = f"run-{len(store.snapshots.own.commits()) + 1}-{content_hash}"
        merging.write_snapshot(
            store, active_parcels, batch.job_ref, version, batch.as_of
        )
    routing.refresh_routes(store, batch.as_of, routing.Scope.ACTIVE)
    return routing.get_served_routes(store)


def _digest(batch: state.Batch, *tables: DataFrame) -> str:
    """Return a content hash of the batch and tables that is independent of row order."""
    row_hashes = reduce(
        DataFrame.union, (df.select(F.xxhash64("*")) for df in tables)
    ).toDF("hash")
    checksum = row_hashes.agg(F.sum(F.col("hash").cast("decimal(20)"))).first()[0]
    return hashlib.sha256(repr((batch, checksum)).encode()).hexdigest()[:16]


def _ingest_pending_jobs(
    store: Store, feed: Feed, jobs: DataFrame, now: datetime
) -> DataFrame:
    """Fetch all pending windows, retrying failed ones, and return ``jobs`` with their outcomes."""
    landing.fetch_pending_jobs(store, feed, now)
    windows = jobs.select(
        F.col("id").alias("job_ref"), "date_from", "date_to", "window_type"
    )
    return windows.join(store.outcomes.read(), "job_ref", "left")
