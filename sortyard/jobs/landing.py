"""Validate fetched changes and land them in the raw log atomically and exactly once.

The unit of atomicity is a job, a single response or a bulk load. Each unit's outcome is recorded
in the store, along with the reason if it did not land.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import MILLISECOND, timestamp_literal, duration_micros
from sortyard.operators.joins import lookup_join, salted_join
from sortyard.operators.ranges import range_totals, with_greatest_range
from sortyard.plans.feed import bulk_load_rows
from sortyard.plans.validation import with_job_check
from sortyard.plans.windows import job_windows
from sortyard.session import checkpoint
from sortyard.sources.feeds import Feed, TableFeed, to_successful_units
from sortyard.sources.responses import (
    FETCH_FAILURES,
    FetchResult,
    record_rejection_reason,
    parse_by_response,
)
from sortyard.sources.store import Store

logger = logging.getLogger(__name__)

# Outcome statuses. Only FAILED is retryable.
LANDED = "landed"
# The job is valid, but records also fetched by a newer job in the same run land under the newer id.
ACCEPTED = "accepted"
EMPTY = "empty"
REJECTED = "rejected"
FAILED = "failed"


def validate_delivery(
    fetch_result: FetchResult, unit_col: str = "job_ref"
) -> DataFrame:
    """Return the ``status``, ``reason`` and ``row_count`` of each unit in a fetch result.

    A unit is marked failed if the source returned no usable response. It is rejected if it was not
    eligible for fetching, or if any of its records has a missing or unparseable field.
    """
    record_stats = fetch_result.records.groupBy(unit_col).agg(
        F.count("*").alias("row_count"), F.min(record_rejection_reason()).alias("flaw")
    )
    return _assign_status(fetch_result.units, record_stats, unit_col, LANDED)


def _assign_status(
    units: DataFrame, record_stats: DataFrame, unit_col: str, good: str
) -> DataFrame:
    reason = F.coalesce("failure", "flaw")
    status = (
        F.when(F.col("failure").isin(*FETCH_FAILURES), FAILED)
        .when(reason.isNotNull(), REJECTED)
        .when(F.isnull("row_count"), EMPTY)
        .otherwise(good)
    )
    return units.join(record_stats, unit_col, "left").select(
        *units.drop("failure").columns,
        status.alias("status"),
        reason.alias("reason"),
        F.zeroifnull("row_count").alias("row_count"),
    )


def log_outcomes(outcomes: DataFrame, units: str) -> set[str]:
    """Log the count of ``units`` by status and reason, and return the distinct statuses."""
    status_counts = outcomes.groupBy("status", "reason").count().collect()
    for status, reason, count in status_counts:
        if reason is None:
            logger.info("%s %s: %d", status.capitalize(), units, count)
        else:
            logger.warning("%s %s (%s): %d", status.capitalize(), units, reason, count)
    return {row.status for row in status_counts}


def land_jobs(
    store: Store,
    fetch_result: FetchResult,
    now: datetime,
    *,
    outcomes_first: bool = False,
) -> DataFrame:
    """Append the records of valid jobs to the raw log; record and return every job's outcome.

    The caller's completion marker must be written last, so that the next run can finish an
    interrupted one. That marker is the outcome by default, or the rows with ``outcomes_first``.
    """
    if not outcomes_first:
        return store.outcomes.upsert(
            _land_delivery(store, fetch_result, "job_ref", "jobs", now)
        )
    outcomes = store.outcomes.upsert(validate_delivery(fetch_result))
    log_outcomes(outcomes, "jobs")
    _append_to_raw_log(
        store,
        fetch_result.records,
        outcomes.filter(F.col("status") == LANDED),
        "job_ref",
        now,
    )
    return outcomes


def land_responses(
    store: Store, responses: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Land each unprocessed response independently; record and return the outcomes.

    The ingestion timestamp is ``now`` if given, otherwise the time each response was received.
    """
    elapsed_micros = F.zeroifnull("elapsed_ms").cast("bigint") * duration_micros(
        MILLISECOND
    )
    received_at = F.timestamp_micros(F.unix_micros("started_at") + elapsed_micros)
    new_responses = store.response_outcomes.unseen(responses.distinct(), "response_id")
    new_responses = new_responses.withColumn(
        "created_at", received_at if now is None else timestamp_literal(now)
    )
    outcomes = _land_delivery(
        store, parse_by_response(new_responses), "response_id", "responses", now
    )
    return store.response_outcomes.append(outcomes)


def land_bulk_loads(store: Store, loads: DataFrame, now: datetime) -> DataFrame:
    """Land each bulk load that is complete and belongs to an ingest job; return the outcomes."""
    failure = F.when(~F.col("has_ingest_job"), "unknown_job").alias("failure")
    fetch_result = FetchResult(
        units=with_job_check(loads, store.jobs.read()).select("load_id", failure),
        records=bulk_load_rows(loads).withColumn("fetch_id", F.col("job_ref")),
    )
    return store.load_outcomes.upsert(
        _land_delivery(store, fetch_result, "load_id", "bulk loads", now)
    )


def report_failures(store: Store, fetch_result: FetchResult) -> DataFrame:
    """Record and return the outcomes of jobs whose fetch failed, without landing the other jobs."""
    failed_jobs = fetch_result.units.filter(F.col("failure").isNotNull())
    outcomes = store.outcomes.upsert(
        validate_delivery(FetchResult(failed_jobs, fetch_result.records.limit(0)))
    )
    log_outcomes(outcomes, "jobs")
    return outcomes


def fetch_pending_jobs(store: Store, feed: Feed, now: datetime) -> DataFrame:
    """Fetch and land the windows queued in this store that have no outcome yet, or that failed."""
    windows = _get_pending_windows(store)
    if windows.isEmpty():
        return store.outcomes.read().limit(0)
    return land_jobs(store, feed.fetch(windows), now)


def fetch_overlapping_jobs(store: Store, feed: TableFeed, now: datetime) -> DataFrame:
    """Like ``fetch_pending_jobs``, but land each record once, under its newest valid job.

    Duplicates from older jobs would always be superseded in a merge. Row counts and validation use
    cumulative sums, so the cost is linear in jobs and records regardless of window overlap.
    Overlapping backfills produce identical hourly windows, so only the newest job per window is
    validated and its outcome is propagated to the others.
    """
    jobs = _get_pending_windows(store)
    bounds = ("date_from", "date_to")
    if jobs.isEmpty():
        return store.outcomes.read().limit(0)
    windows = checkpoint(jobs.groupBy(*bounds).agg(F.max("job_ref").alias("job_ref")))
    records = checkpoint(feed.records_near(windows))
    invalid_records = records.filter(record_rejection_reason().isNotNull())
    errors = (
        invalid_records.groupBy("updated_at")
        .agg(F.min(record_rejection_reason()))
        .toDF("first_at", "flaw")
    )
    counts, first_errors = (
        range_totals(df, windows, "updated_at", "job_ref", *bounds)
        for df in (records, invalid_records)
    )
    first_errors = lookup_join(checkpoint(first_errors), errors, ["first_at"])
    record_stats = counts.select("job_ref", F.col("points").alias("row_count")).join(
        first_errors.select("job_ref", "flaw"), "job_ref", "left"
    )
    statuses = _assign_status(
        to_successful_units(windows), record_stats, "job_ref", ACCEPTED
    )
    window_outcomes = checkpoint(windows.join(statuses, "job_ref"))
    outcomes = checkpoint(_propagate_outcomes_by_window(jobs, window_outcomes))
    log_outcomes(outcomes, "jobs")
    accepted_windows = window_outcomes.filter(F.col("status") == ACCEPTED).select(
        "job_ref", *bounds
    )
    assigned_records = with_greatest_range(
        records, accepted_windows, "updated_at", *bounds, "job_ref"
    )
    _append_to_raw_log(
        store,
        assigned_records.withColumn("fetch_id", F.col("job_ref")),
        accepted_windows,
        "job_ref",
        now,
    )
    return store.outcomes.upsert(outcomes)


def get_completed_jobs(store: Store) -> DataFrame:
    """Return the jobs with any status other than FAILED, including those that returned no rows."""
    return store.job_statuses().filter(F.col("status") != FAILED)


def _get_pending_windows(store: Store) -> DataFrame:
    completed_jobs = store.outcomes.read().filter(F.col("status") != FAILED)
    return checkpoint(
        job_windows(store.jobs.own.read()).join(completed_jobs, "job_ref", "left_anti")
    )


def _propagate_outcomes_by_window(
    jobs: DataFrame, window_outcomes: DataFrame
) -> DataFrame:
    """Join each job to the outcome of its time window."""
    # Use a struct as a null-safe join key, so that unparseable (null) bounds also match.
    window_key = F.struct("date_from", "date_to").alias("window")
    outcomes = window_outcomes.select(window_key, "status", "reason", "row_count")
    return salted_join(jobs.select("job_ref", window_key), outcomes, ["window"]).drop(
        "window"
    )


def _land_delivery(
    store: Store,
    fetch_result: FetchResult,
    unit_col: str,
    units: str,
    now: datetime | None,
) -> DataFrame:
    outcomes = checkpoint(validate_delivery(fetch_result, unit_col))
    log_outcomes(outcomes, units)
    _append_to_raw_log(
        store,
        fetch_result.records,
        outcomes.filter(F.col("status") == LANDED),
        unit_col,
        now,
    )
    return outcomes


def _append_to_raw_log(
    store: Store,
    records: DataFrame,
    valid_units: DataFrame,
    unit_col: str,
    now: datetime | None,
) -> None:
    # Deduplicate against the raw log itself, in case a run stopped before recording its outcomes.
    # Ignore rows landed under a different unit type, even if they reference the same job.
    new_units = store.updates.own.unseen(
        valid_units.select(unit_col), unit_col, among=F.col("unit") == unit_col
    )
    if not new_units.isEmpty():
        new_records = lookup_join(
            records, new_units, [unit_col], "left_semi"
        ).withColumn("unit", F.lit(unit_col))
        # Raw log ids break ties between updates, so they must be assigned in source order.
        store.updates.append(
            new_records.orderBy("job_ref", "fetch_id", unit_col, "pos"), now=now
        )
