"""Enqueue jobs in the job table, assigning sequential ids after the current maximum."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import (
    MILLISECOND,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
    truncate_datetime,
)
from sortyard.operators.latest import high_water_mark
from sortyard.plans import windows
from sortyard.schemas import MAP_JOB
from sortyard.session import checkpoint
from sortyard.sources.store import Store


class RecoveryNeeded(RuntimeError):
    """The job table has no ingest resume point, so a manual backfill is required."""


def get_next_job_id(store: Store) -> int:
    """Return the next job id. Ingest jobs and map versions share one sequence."""
    return (high_water_mark(store.jobs.read(), "id") or 0) + 1


def queue_range(
    store: Store, start: datetime, end: datetime, now: datetime, purpose: str = "range"
) -> DataFrame:
    """Queue one ingest job per hour from ``start`` to ``end``, and return those jobs.

    Idempotent: repeating a call with the same range and ``purpose`` returns the existing jobs.
    """
    start = truncate_datetime(start, MILLISECOND)
    end = truncate_datetime(end, MILLISECOND)
    time_range = store.spark.range(1, numPartitions=1).select(
        F.lit(get_next_job_id(store)).alias("id"),
        timestamp_literal(start).alias("date_from"),
        timestamp_literal(end).alias("date_to"),
    )
    label = f"{purpose}-{epoch_micros(start)}-{epoch_micros(end)}"
    return store.jobs.append(
        windows.to_job_rows(windows.hourly_windows(time_range)), label, now
    )


def queue_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Queue the time windows for ingest and backfill requests, and return the new jobs.

    Requests that already have jobs are skipped. Invalid requests are recorded in
    ``store.refused_requests`` with the reason.
    """
    requested_ranges = windows.requested_work(requests.distinct())
    requested_ranges = checkpoint(store.jobs.own.unseen(requested_ranges, "request_id"))
    is_refused = F.col("reason").isNotNull()
    store.refused_requests.upsert(requested_ranges.filter(is_refused))
    numbered_windows = windows.numbered_windows(
        requested_ranges.filter(~is_refused),
        ["requested_at", "request_id"],
        get_next_job_id(store),
        cut=F.col("is_backfill"),
    )
    jobs = windows.to_job_rows(numbered_windows).withColumnRenamed(
        "requested_at", "created_at"
    )
    return store.jobs.append(jobs)


def queue_gaps(store: Store, now: datetime) -> DataFrame:
    """Queue past hours not covered by any loaded window, and return the new jobs.

    Windows queued in this store count as loaded: they were either fetched, possibly without
    results, or are still pending. This ensures that a gap is never queued twice.
    """
    own_jobs = store.jobs.own.read().select(F.col("id").alias("job_ref"))
    coverage = windows.coverage(
        store.jobs.read(), store.updates.results(), store.snapshots.results(), own_jobs
    )
    start = F.col("span_from")
    end = F.least("span_to", timestamp_literal(truncate_datetime(now, MILLISECOND)))
    gaps = coverage.filter((F.col("loaded_windows") == 0) & (start < end)).select(
        start, start.alias("date_from"), end.alias("date_to")
    )
    numbered_windows = windows.numbered_windows(
        checkpoint(gaps), ["span_from"], get_next_job_id(store)
    )
    return store.jobs.append(windows.to_job_rows(numbered_windows), now=now)


def queue_map(
    store: Store, route_map: DataFrame, now: datetime, label: str = ""
) -> DataFrame:
    """Queue a route map version from a single row with a JSON ``payload``, and return the job."""
    job = route_map.withColumns(
        {"id": F.lit(get_next_job_id(store)), "job_type": F.lit(MAP_JOB)}
    )
    return store.jobs.append(job, label, now)


def has_ingest_jobs(store: Store) -> bool:
    """Return whether any ingest job has ever been queued."""
    return not windows.ingest_jobs(store.jobs.read()).isEmpty()


def get_resume_point(store: Store) -> datetime:
    """Return the end of the most recently queued window, whether or not it was fetched."""
    end_micros = high_water_mark(
        windows.last_window_end(store.jobs.read()), F.unix_micros("date_to")
    )
    if end_micros is None:
        raise RecoveryNeeded("the last ingest job is missing or has no readable dateTo")
    return from_epoch_micros(end_micros)
