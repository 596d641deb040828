"""Parse ingest windows from jobs and requests, and plan new windows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import with_pushdown_barrier
from sortyard.functions.payloads import parse_json_object
from sortyard.functions.times import (
    HOUR,
    MILLISECOND,
    days_before,
    floor_timestamp,
    format_iso,
    parse_iso,
    shift,
    whole_units_between,
)
from sortyard.operators.ordered import annotate, lead, running_sum
from sortyard.operators.ranges import count_hour_windows, split_hours
from sortyard.rules import FEED_ZONE, STARTUP_LOOKBACK
from sortyard.schemas import INGEST_JOB, WINDOW_FIELDS
from sortyard.session import checkpoint


def ingest_jobs(jobs: DataFrame) -> DataFrame:
    """Filter the job table to ingest jobs, each of which requests a window of the feed."""
    return jobs.filter(F.col("job_type") == INGEST_JOB)


def _parse_payloads(jobs: DataFrame) -> DataFrame:
    window = parse_json_object("payload", WINDOW_FIELDS).alias("window")
    return ingest_jobs(jobs).select("id", "payload", window)


def job_windows(jobs: DataFrame) -> DataFrame:
    """Return each ingest job's ``date_from`` and ``date_to``, null if missing or unparseable."""
    bounds = with_pushdown_barrier(
        date_from=parse_iso(F.col("window.dateFrom")),
        date_to=parse_iso(F.col("window.dateTo")),
    )
    return _parse_payloads(jobs).select(F.col("id").alias("job_ref"), bounds)


def last_window_end(jobs: DataFrame) -> DataFrame:
    """Return one row with the last queued ingest job's ``date_to``, or null if it has none."""
    return job_windows(jobs).agg(F.max_by("date_to", "job_ref").alias("date_to"))


def worker_messages(jobs: DataFrame, time_zone: str = FEED_ZONE) -> DataFrame:
    """Build the worker message for each ingest job, with its bounds formatted for the source."""
    window = F.col("window")
    return _parse_payloads(jobs).select(
        F.col("id").alias("job_id"),
        window["dateFrom"].alias("date_from"),
        window["dateTo"].alias("date_to"),
        window["type"].alias("window_type"),
        format_iso(parse_iso(window["dateFrom"]), time_zone).alias("local_from"),
        format_iso(parse_iso(window["dateTo"]), time_zone).alias("local_to"),
        F.format_string('{"job_id":%d,"data":%s}', "id", "payload").alias("message"),
    )


def to_job_rows(windows: DataFrame) -> DataFrame:
    """Convert windows to job table rows by adding ``job_type`` and a JSON ``payload``."""
    field_values = (
        format_iso("date_from"),
        format_iso("date_to"),
        F.col("window_type"),
    )
    payload = F.struct(*map(Column.alias, field_values, WINDOW_FIELDS))
    return windows.withColumns(
        {"job_type": F.lit(INGEST_JOB), "payload": F.to_json(payload)}
    )


def requested_windows(requests: DataFrame) -> DataFrame:
    """Split each request's time range at hour boundaries."""
    bounds = {name: parse_iso(F.col(name)) for name in ("date_from", "date_to")}
    ranges = requests.select("request_id", with_pushdown_barrier(**bounds)).distinct()
    return split_hours(ranges, *bounds).select(
        "request_id", "window_from", "window_to", "window_type"
    )


def _apply_day_offset(timestamp: Column) -> Column:
    return days_before(timestamp, F.greatest("offset_days", F.lit(0)))


def _backfill_start(end: Column) -> Column:
    days = F.col("backfill_days")
    return F.when(days > 0, days_before(end, days))


def relative_ranges(requests: DataFrame) -> DataFrame:
    """Compute the hourly, startup and backfill ranges relative to each request's time."""
    as_of = F.col("as_of")
    hour_to = floor_timestamp("as_of", HOUR)
    return (
        requests.select("request_id", "backfill_days", "offset_days", "requested_at")
        .distinct()
        .withColumn(
            "as_of", _apply_day_offset(floor_timestamp("requested_at", MILLISECOND))
        )
        .select(
            "request_id",
            as_of,
            shift(hour_to, -HOUR).alias("hour_from"),
            hour_to.alias("hour_to"),
            shift(as_of, -STARTUP_LOOKBACK).alias("startup_from"),
            _backfill_start(as_of).alias("backfill_from"),
            whole_units_between(as_of, shift(hour_to, HOUR), MILLISECOND).alias(
                "ms_to_next_hour"
            ),
        )
    )


def requested_work(requests: DataFrame) -> DataFrame:
    """Return each request with its ingest range or its rejection ``reason``."""
    is_ingest, is_backfill = (
        F.col("endpoint").eqNullSafe(name) for name in ("ingest", "preload")
    )
    end = _apply_day_offset(F.col("requested_at"))
    start = _backfill_start(end)
    rejection_reason = (
        F.when(~is_ingest & ~is_backfill, "endpoint_queues_nothing")
        .when(F.col("requested_at").isNull(), "no_request_time")
        .when(is_backfill & start.isNull(), "bad_days")
    )
    return requests.select(
        "request_id",
        "requested_at",
        is_backfill.alias("is_backfill"),
        F.when(is_backfill, start)
        .otherwise(parse_iso(F.col("date_from")))
        .alias("date_from"),
        F.when(is_backfill, end)
        .otherwise(parse_iso(F.col("date_to")))
        .alias("date_to"),
        rejection_reason.alias("reason"),
    )


def hourly_windows(ranges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split ranges into hourly windows, numbered consecutively from each range's ``id``."""
    return split_hours(ranges, "date_from", "date_to").select(
        (F.col("id") + F.col("piece")).alias("id"),
        *keep,
        F.col("window_from").alias("date_from"),
        F.col("window_to").alias("date_to"),
        "window_type",
    )


def numbered_windows(
    ranges: DataFrame, order_by: Sequence[str], first_id: int, cut: Column | bool = True
) -> DataFrame:
    """Build windows from ``ranges``, assigning consecutive ids by ``order_by`` and then time.

    Ranges are split into hourly windows where ``cut`` is true and left intact otherwise. Window
    counts are known before splitting, so only the ranges need to be sorted, not their windows.
    """
    should_split = F.col("is_cut")
    window_count = F.when(
        should_split, count_hour_windows(F.col("date_from"), F.col("date_to"))
    ).otherwise(1)
    with_offsets = annotate(
        ranges.withColumn("is_cut", F.lit(cut)),
        [],
        order_by,
        end=running_sum(window_count),
    )
    start_id = (F.col("end") - window_count + first_id).alias("id")
    numbered = checkpoint(
        with_offsets.select(start_id, *order_by, "date_from", "date_to", should_split)
    )
    unsplit_windows = numbered.filter(~should_split).drop("is_cut")
    split_windows = hourly_windows(numbered.filter(should_split), keep=order_by)
    return split_windows.unionByName(unsplit_windows, allowMissingColumns=True)


def loaded_jobs(*results: DataFrame) -> DataFrame:
    """Return the distinct ``job_ref`` values across all ``results``."""
    return reduce(DataFrame.union, (df.select("job_ref") for df in results)).distinct()


def coverage(jobs: DataFrame, *results: DataFrame) -> DataFrame:
    """Split the timeline into intervals by the number of queued and loaded windows covering them.

    A window is loaded if its job has rows in any of ``results``. Windows are treated as half-open,
    ``[start, end)``. An interval with no window is a gap; one with several is fetched repeatedly.
    """
    loaded = loaded_jobs(*results)
    delta = F.col("step")
    changes = checkpoint(
        job_windows(jobs)
        .filter(F.col("date_from") < F.col("date_to"))
        .join(loaded.withColumn("is_loaded", F.lit(1)), "job_ref", "left")
        .select(
            "is_loaded",
            F.stack(F.lit(2), "date_from", F.lit(1), "date_to", F.lit(-1)).alias(
                "at", "step"
            ),
        )
        .groupBy(F.col("at").alias("span_from"))
        .agg(
            F.sum(delta).alias("queued"),
            F.sum(delta * F.zeroifnull("is_loaded")).alias("loaded"),
        )
        .filter((F.col("queued") != 0) | (F.col("loaded") != 0))
    )
    intervals = annotate(
        changes,
        [],
        ["span_from"],
        span_to=lead("span_from"),
        queued_windows=running_sum("queued"),
        loaded_windows=running_sum("loaded"),
    )
    return intervals.filter(F.col("span_to").isNotNull()).drop("queued", "loaded")
