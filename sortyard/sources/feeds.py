"""The upstream parcel change feed, backed by the live HTTP service or a table of its records.

All feeds treat both window bounds as inclusive. See ``file_feed`` and ``saved`` for two more feeds.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from datetime import UTC, datetime
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.evaluation import with_pushdown_barrier
from sortyard.functions.times import DAY, timestamp_literal, parse_iso, shift, utc_date
from sortyard.operators.ranges import range_join
from sortyard.session import checkpoint
from sortyard.sources.fetching import (
    DEFAULT_POLICY,
    FetchPolicy,
    Request,
    fetch_windows,
)
from sortyard.sources.responses import UPDATE_COLUMNS, FetchResult, parse_by_job

# Failure reason for a job with a missing or unparseable window bound. It is never fetched.
BAD_WINDOW = "bad_window"

# A single task loads and parses each body. Windows whose response exceeds this limit are bisected.
MAX_BODY_BYTES = 256 << 20

_LAST_ISO_DAY = datetime(9999, 12, 31, tzinfo=UTC)


class Feed(Protocol):
    """The source interface used by the ingest jobs."""

    def fetch(self, windows: DataFrame) -> FetchResult:
        """Fetch the changes for each window (``job_ref``, ``date_from``, ``date_to``)."""


def parse_record_timestamps(records: DataFrame) -> DataFrame:
    """Replace ``updated_text`` with a parsed ``updated_at``, which is null if parsing fails."""
    parsed = with_pushdown_barrier(updated_at=parse_iso(F.col("updated_text")))
    return records.select("*", parsed).drop("updated_text")


def records_between(records: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the records from ``start`` to ``end`` inclusive, with parsed timestamps.

    A record's local date is within a day of its UTC date, so a string comparison can filter out
    most records before parsing. That predicate can also be pushed down to Parquet to skip files.
    """
    first_day = utc_date(shift(start, -DAY)).cast("string")
    last_day = utc_date(
        F.least(shift(end, DAY), timestamp_literal(_LAST_ISO_DAY))
    ).cast("string")
    in_date_range = F.col("updated_text").between(
        first_day, F.concat(last_day, F.lit("T24"))
    )
    return parse_record_timestamps(records.filter(in_date_range)).filter(
        F.col("updated_at").between(start, end)
    )


class TableFeed:
    """A DataFrame-backed feed that serves all windows with a single range join."""

    def __init__(self, records: DataFrame) -> None:
        self._records = records

    def fetch(self, windows: DataFrame) -> FetchResult:
        valid_windows = filter_valid_windows(windows)
        matched = range_join(
            self.records_near(valid_windows),
            valid_windows,
            "updated_at",
            "date_from",
            "date_to",
        )
        records = matched.selectExpr(
            "job_ref", "job_ref AS fetch_id", "pos", *UPDATE_COLUMNS
        )
        return FetchResult(to_successful_units(windows), checkpoint(records))

    def records_near(self, windows: DataFrame) -> DataFrame:
        """Return parsed records in the overall range of ``windows``, with their source ``pos``."""
        records = records_between(self._records, *get_window_bounds(windows))
        return records.withColumnRenamed("record_id", "pos")


class HttpFeed:
    """The live feed: ``GET url?dateFrom=...&dateTo=...`` returns a JSON array of changes."""

    def __init__(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        policy: FetchPolicy = DEFAULT_POLICY,
    ) -> None:
        self.request = http_request(url, headers or {})
        self._policy = policy

    def fetch(self, windows: DataFrame) -> FetchResult:
        units, records = parse_by_job(
            fetch_windows(filter_valid_windows(windows), self.request, self._policy)
        )
        return FetchResult(with_bad_windows(units, windows), records)


def http_request(url: str, headers: Mapping[str, str]) -> Request:
    """Build a request function that sends the window bounds to ``url`` as query parameters."""
    url_prefix = url + ("&" if "?" in url else "?")
    request_headers = dict(headers)

    def send_request(date_from: str, date_to: str, timeout: float) -> tuple[int, str]:
        query = urllib.parse.urlencode({"dateFrom": date_from, "dateTo": date_to})
        request = urllib.request.Request(url_prefix + query)
        for name, value in request_headers.items():
            # Credentials must not be forwarded on a redirect to another host.
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                body = response.read(MAX_BODY_BYTES + 1)
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)
        if len(body) > MAX_BODY_BYTES:
            return HTTPStatus.REQUEST_ENTITY_TOO_LARGE.value, "ask for a shorter window"
        return response.status, body.decode()

    return send_request


def filter_valid_windows(windows: DataFrame) -> DataFrame:
    """Return the windows whose ``job_ref`` and bounds are all non-null."""
    return windows.select("job_ref", "date_from", "date_to").dropna()


def get_window_bounds(windows: DataFrame) -> list[Column]:
    """Return the earliest start and latest end of ``windows`` as timestamp literals."""
    bounds = windows.agg(
        F.min(F.unix_micros("date_from")), F.max(F.unix_micros("date_to"))
    ).first()
    return [F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds]


def with_bad_windows(units: DataFrame, windows: DataFrame) -> DataFrame:
    """Append a ``BAD_WINDOW`` failure to ``units`` for each window with a null bound."""
    invalid_windows = windows.filter(
        F.col("date_from").isNull() | F.col("date_to").isNull()
    )
    return units.unionByName(
        invalid_windows.select("job_ref", F.lit(BAD_WINDOW).alias("failure"))
    )


def to_successful_units(windows: DataFrame) -> DataFrame:
    """Build ``FetchResult.units`` for a source where every valid window succeeds."""
    successful_units = filter_valid_windows(windows).select(
        "job_ref", F.lit(None).cast("string").alias("failure")
    )
    return with_bad_windows(successful_units, windows)
