"""Views of the upstream feed and its fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import with_pushdown_barrier
from sortyard.functions.payloads import is_json_array, parse_json_objects
from sortyard.functions.text import depot_code
from sortyard.functions.times import MILLISECOND, floor_timestamp, format_iso, parse_iso
from sortyard.operators.joins import prefilter_by_keys, salted_join
from sortyard.operators.ranges import range_totals, with_range_count
from sortyard.plans.windows import job_windows, loaded_jobs
from sortyard.rules import FEED_ZONE
from sortyard.schemas import FEED_FIELDS
from sortyard.sources.feeds import parse_record_timestamps
from sortyard.sources.responses import (
    BAD_BODY,
    HTTP_ERROR,
    NO_ANSWER,
    UPDATE_COLUMNS,
    record_rejection_reason,
    response_failure_reason,
)

_BULK_LISTS = ("serial_numbers", "point_ids", "point_names", "update_times")


def explode_response_bodies(responses: DataFrame) -> DataFrame:
    """Explode JSON array bodies into unvalidated string rows; other bodies yield one error row."""
    body, element = F.col("body"), F.col("element")
    null_fields = F.struct(
        *(F.lit(None).cast("string").alias(name) for name in FEED_FIELDS)
    )
    elements = F.when(F.col("is_error"), F.array(null_fields)).otherwise(
        parse_json_objects(body, FEED_FIELDS)
    )
    return (
        responses.select("response_id", "body")
        .distinct()
        .withColumn("is_error", ~is_json_array(body))
        .select(
            "response_id", "is_error", F.posexplode(elements).alias("pos", "element")
        )
        .select(
            "response_id",
            F.when(F.col("is_error"), -1).otherwise(F.col("pos")).alias("pos"),
            "is_error",
            element["serialNumber"].alias("serial_number"),
            element["logisticsPointId"].alias("point_id_text"),
            element["logisticsPointName"].alias("logistics_point_name"),
            element["updatedAt"].alias("updated_text"),
        )
    )


def fetch_statistics(responses: DataFrame) -> DataFrame:
    """Count responses by failure type, fetches by outcome, and elements received for each job."""
    failure = F.col("failure")
    first_success = F.col("taken")
    failure_reasons = {
        "timeouts": NO_ANSWER,
        "http_errors": HTTP_ERROR,
        "bad_bodies": BAD_BODY,
    }
    # Reduce bodies to their array length first to avoid shuffling them.
    attempts = (
        responses.withColumn("failure", response_failure_reason())
        .withColumn("elements", F.when(failure.isNull(), F.json_array_length("body")))
        .select("job_ref", "fetch_id", "attempt", "response_id", "failure", "elements")
        .distinct()
    )
    successful_attempt = F.when(
        failure.isNull(), F.struct("attempt", "response_id", "elements")
    )
    fetches = attempts.groupBy("job_ref", "fetch_id").agg(
        F.count("*").alias("responses"),
        *(
            F.count_if(failure == reason).alias(name)
            for name, reason in failure_reasons.items()
        ),
        F.max("attempt").alias("attempts"),
        F.min(successful_attempt).alias("taken"),
    )
    return fetches.groupBy("job_ref").agg(
        *(F.sum(name).alias(name) for name in ("responses", *failure_reasons)),
        F.count("*").alias("fetches"),
        F.count_if(F.col("attempts") > 1).alias("retried_fetches"),
        F.count_if(first_success.isNull()).alias("failed_fetches"),
        F.sum(F.zeroifnull(first_success["elements"])).alias("elements"),
    )


def normalize_records(records: DataFrame, time_zone: str = FEED_ZONE) -> DataFrame:
    """Return feed records with their depot code, parsed timestamp and local ISO time string."""
    return parse_record_timestamps(records).select(
        "record_id",
        "serial_number",
        "logistics_point_id",
        depot_code().alias("numeration"),
        "updated_at",
        format_iso("updated_at", time_zone).alias("local_text"),
    )


def bulk_load_rows(loads: DataFrame) -> DataFrame:
    """Zip the parallel arrays of each load into rows, padding shorter arrays with nulls.

    ``can_load`` is true if the entire load has no nulls. It is computed before the arrays are
    exploded to avoid a shuffle.
    """
    array_cols = [
        F.coalesce(F.col(source_col), F.array()).alias(name)
        for source_col, name in zip(_BULK_LISTS, UPDATE_COLUMNS, strict=True)
    ]
    max_length = F.greatest(*(F.size(name) for name in UPDATE_COLUMNS))
    min_non_null_count = F.least(
        *(F.size(F.array_compact(name)) for name in UPDATE_COLUMNS)
    )
    return (
        loads.select("load_id", "job_ref", *array_cols)
        .withColumn(
            "can_load",
            F.col("job_ref").isNotNull() & (min_non_null_count == max_length),
        )
        .select(
            "load_id",
            "job_ref",
            "can_load",
            F.posexplode(F.arrays_zip(*UPDATE_COLUMNS)).alias("pos", "update"),
        )
        .select("load_id", "pos", "job_ref", "update.*", "can_load")
    )


def range_request_results(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the status, record count and time span for each request to the ``data`` endpoint."""
    date_from = F.col("date_from")
    date_to = F.col("date_to")
    has_bounds = (date_from != "") & (date_to != "")
    ranges = (
        requests.filter(F.col("endpoint") == "data")
        .select(
            "request_id",
            F.when(has_bounds, "ok").otherwise("refused").alias("status"),
            with_pushdown_barrier(start=parse_iso(date_from), end=parse_iso(date_to)),
        )
        .distinct()
    )
    totals = range_totals(
        parse_record_timestamps(records),
        ranges,
        "updated_at",
        "request_id",
        "start",
        "end",
    )
    return ranges.join(totals, "request_id", "left").select(
        "request_id",
        "status",
        F.zeroifnull("points").alias("record_count"),
        "first_at",
        "last_at",
    )


def find_missing_records(
    records: DataFrame, updates: DataFrame, jobs: DataFrame, *job_outputs: DataFrame
) -> DataFrame:
    """Return source records whose content is missing from the raw log, each with a ``cause``.

    The cause determines the fix. ``invalid`` records have a missing field or unparseable timestamp
    and must be corrected upstream. ``never_queued`` and ``never_loaded`` records can be recovered
    by backfilling the gaps. ``missed`` records were published after their window was loaded.
    As in ``coverage``, a window is loaded if its job has rows in any of ``job_outputs``.
    """
    parsed_records = parse_record_timestamps(records)
    windows = job_windows(jobs)
    loaded_windows = windows.join(loaded_jobs(*job_outputs), "job_ref", "left_semi")
    landed_updates = (
        prefilter_by_keys(updates, records, ["serial_number"])
        .select(*UPDATE_COLUMNS)
        .withColumn("updated_at", floor_timestamp("updated_at", MILLISECOND))
        .distinct()
    )
    missing = salted_join(parsed_records, landed_updates, UPDATE_COLUMNS, "left_anti")
    for name, ranges in (("queued", windows), ("loaded", loaded_windows)):
        missing = with_range_count(
            missing, ranges, "updated_at", "date_from", "date_to", name
        )
    cause = (
        F.when(record_rejection_reason().isNotNull(), "invalid")
        .when(F.col("queued") == 0, "never_queued")
        .when(F.col("loaded") == 0, "never_loaded")
        .otherwise("missed")
    )
    return missing.select(
        "record_id", "serial_number", "updated_at", cause.alias("cause")
    )
