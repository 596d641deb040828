"""Row-level validation rules for input tables, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import parse_iso
from sortyard.operators.joins import lookup_join
from sortyard.schemas import INGEST_JOB

ENDPOINTS = ("ingest", "preload", "data")


def find_violations(
    df: DataFrame, table_name: str, id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row for each rule that an input row violates.

    ``rules`` maps each violation name to the condition that a valid row must satisfy. A condition
    that evaluates to null counts as a violation.
    """
    violations = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_col).alias("row_id"),
        F.explode(F.array(violations)).alias("rule"),
    ).filter(F.col("rule").isNotNull())


def record_violations(records: DataFrame) -> DataFrame:
    """Find feed records with a null required field or an unparseable timestamp."""
    rules = {
        "null_serial_number": F.col("serial_number").isNotNull(),
        "null_point_id": F.col("logistics_point_id").isNotNull(),
        "null_point_name": F.col("logistics_point_name").isNotNull(),
        "bad_time": parse_iso(F.col("updated_text")).isNotNull(),
    }
    return find_violations(records, "feed_records", "record_id", rules)


def request_violations(requests: DataFrame) -> DataFrame:
    """Find duplicate requests and requests with an invalid endpoint or backfill day count."""
    endpoint = F.col("endpoint")
    rules = {
        "bad_endpoint": endpoint.isin(*ENDPOINTS),
        "bad_days": ~endpoint.eqNullSafe("preload") | (F.col("backfill_days") >= 1),
        "duplicate_id": F.col("count") == 1,
    }
    request_counts = requests.groupBy("request_id", "endpoint", "backfill_days").count()
    return find_violations(request_counts, "api_requests", "request_id", rules)


def with_job_check(loads: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each ``load_id`` with ``has_ingest_job``, true if it references an ingest job."""
    job_types = jobs.select(F.col("id").alias("job_ref"), "job_type")
    joined = lookup_join(
        loads.select("load_id", "job_ref"), job_types, ["job_ref"], "left"
    )
    return joined.select(
        "load_id", F.col("job_type").eqNullSafe(INGEST_JOB).alias("has_ingest_job")
    )


def load_violations(loads: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find bulk loads that do not reference an ingest job."""
    rules = {"unknown_job": F.col("has_ingest_job")}
    return find_violations(with_job_check(loads, jobs), "bulk_loads", "load_id", rules)
