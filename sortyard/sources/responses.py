"""The feed's wire format: logged HTTP responses whose bodies are JSON arrays of changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.numbers import parse_integer
from sortyard.functions.payloads import is_json_array, parse_json_objects
from sortyard.functions.times import parse_iso
from sortyard.schemas import FEED_FIELDS
from sortyard.session import checkpoint

# Failure reasons for unusable responses.
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
FETCH_FAILURES = (NO_ANSWER, HTTP_ERROR, BAD_BODY)

# Raw log column names for the feed's fields. All must be non-null for a row to be ingested.
UPDATE_COLUMNS = (
    "serial_number",
    "logistics_point_id",
    "logistics_point_name",
    "updated_at",
)

_LINEAGE_COLS = ("job_ref", "fetch_id", "response_id")


class FetchResult(NamedTuple):
    """The result of fetching a set of work units, which are jobs or individual responses.

    Attributes:
        units: one row per unit, with a ``failure`` reason that is null on success.
        records: the unvalidated changes, ordered within their job by ``fetch_id`` and ``pos``.
            They are materialized, so rereading them does not query the source again.
    """

    units: DataFrame
    records: DataFrame


def record_rejection_reason() -> Column:
    """Return a rejection reason naming the record's first missing or unparseable field, if any."""
    return F.coalesce(
        *(F.when(F.isnull(name), f"bad_{name}") for name in UPDATE_COLUMNS)
    )


def response_failure_reason() -> Column:
    """Return the response's failure reason, or null if it is usable."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), NO_ANSWER)
        .when(~status.between(200, 299), HTTP_ERROR)
        .when(~is_json_array(F.col("body")), BAD_BODY)
    )


def first_usable_responses(responses: DataFrame) -> DataFrame:
    """Return each fetch's earliest usable ``body``, or else its last attempt's ``failure``."""
    failure = F.col("failure")
    usable_response = F.when(
        failure.isNull(), F.struct("attempt", "response_id", "body")
    )
    return (
        responses.withColumn("failure", response_failure_reason())
        .groupBy("job_ref", "fetch_id")
        .agg(
            F.min(usable_response).alias("taken"),
            F.max_by(failure, F.struct("attempt", "response_id")).alias("failure"),
        )
        .select(
            "job_ref",
            "fetch_id",
            "taken.response_id",
            "taken.body",
            F.when(F.col("taken").isNull(), failure).alias("failure"),
        )
    )


def parse_by_job(responses: DataFrame) -> FetchResult:
    """Parse responses by job. A job fails if any of its fetches has no usable response."""
    return _build_fetch_result(first_usable_responses(responses), ["job_ref"])


def parse_by_response(responses: DataFrame) -> FetchResult:
    """Parse each response as its own unit. Responses must be distinct and have ``created_at``."""
    classified = responses.withColumn("failure", response_failure_reason())
    return _build_fetch_result(classified, ["response_id", "job_ref", "created_at"])


def parse_bodies(bodies: DataFrame, unit_keys: list[str]) -> FetchResult:
    """Parse bodies without HTTP metadata, each as its own unit identified by ``unit_keys``."""
    classified = bodies.withColumn(
        "failure", F.when(~is_json_array(F.col("body")), BAD_BODY)
    )
    return _build_fetch_result(classified, unit_keys, origin=unit_keys)


def _build_fetch_result(
    bodies: DataFrame, unit_keys: list[str], origin: Sequence[str] = _LINEAGE_COLS
) -> FetchResult:
    elements = F.when(
        F.col("failure").isNull(), parse_json_objects(F.col("body"), FEED_FIELDS)
    )
    origin = list(dict.fromkeys([*origin, *unit_keys, "failure"]))
    element = F.col("element")
    parsed = checkpoint(
        bodies.select(
            *origin, F.posexplode_outer(elements).alias("pos", "element")
        ).select(
            *origin,
            "pos",
            element["serialNumber"].alias("serial_number"),
            parse_integer(element["logisticsPointId"], "bigint").alias(
                "logistics_point_id"
            ),
            element["logisticsPointName"].alias("logistics_point_name"),
            parse_iso(element["updatedAt"]).alias("updated_at"),
        )
    )
    return FetchResult(
        units=parsed.groupBy(unit_keys).agg(F.min("failure").alias("failure")),
        records=parsed.filter(F.col("pos").isNotNull()).drop("failure"),
    )
