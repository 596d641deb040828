"""Fetch windows from an upstream source in parallel, with timeouts and retries."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from http import HTTPStatus
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import format_iso, from_epoch_micros
from sortyard.rules import FEED_ZONE
from sortyard.schemas import get_schema
from sortyard.session import checkpoint, parallelism, ship_package
from sortyard.sources.commits import conform_to_schema
from sortyard.sources.responses import response_failure_reason

logger = logging.getLogger(__name__)

# Called on an executor with both bounds as strings and a timeout in seconds. Returns (status, body).
Request = Callable[[str, str, float], tuple[int, str]]

_RESPONSE_SCHEMA = (
    "job_ref bigint, fetch_id bigint, first_ms bigint, last_ms bigint, "
    "started double, elapsed_ms int, http_status int, body string"
)


@dataclass(frozen=True)
class FetchPolicy:
    """Request and retry settings for a source.

    Attributes:
        timeout: the time limit for a single attempt.
        delays: the backoff before each retry; its length sets the maximum number of retries.
        zone: the time zone used to format window bounds.
        concurrency: the maximum number of concurrent requests; defaults to cluster parallelism.
    """

    timeout: timedelta = timedelta(seconds=30)
    delays: tuple[timedelta, ...] = tuple(
        timedelta(minutes=minutes) for minutes in (1, 2, 4, 8, 16)
    )
    zone: str = FEED_ZONE
    concurrency: int | None = None

    def bounds(self) -> list[Column]:
        """Format the window bounds as ``local_from`` and ``local_to`` in the source's time zone."""
        suffixes = ("from", "to")
        return [
            format_iso(f"date_{suffix}", self.zone).alias(f"local_{suffix}")
            for suffix in suffixes
        ]

    def local_time(self, epoch_ms: int) -> str:
        """Format a window split point as an ISO 8601 string in the source's time zone."""
        local_dt = from_epoch_micros(1000 * epoch_ms).astimezone(ZoneInfo(self.zone))
        return local_dt.isoformat(timespec="milliseconds").replace("+00:00", "Z")

    def tasks(self, requests: DataFrame) -> int:
        return self.concurrency or parallelism(requests.sparkSession)

    def attempt(self, func: Callable, *args: object) -> object:
        """Call ``func`` and propagate its result or exception, or raise ``TimeoutError``."""
        future: Future = Future()

        def run() -> None:
            try:
                future.set_result(func(*args))
            except Exception as error:
                future.set_exception(error)

        # Socket timeouts reset on every byte, so use a thread to enforce an overall deadline.
        threading.Thread(target=run, daemon=True).start()
        return future.result(self.timeout.total_seconds())

    def in_waves(
        self,
        requests: DataFrame,
        fetch_fn: Callable[[DataFrame], DataFrame],
        is_failed: Column,
    ) -> list[DataFrame]:
        """Run ``fetch_fn`` on all requests, retry failures in rounds, and return each round's rows.

        Responses must include their request columns. Backoff happens on the driver, so no executor
        sleeps and the total wait is independent of the number of failed requests. Each round is
        checkpointed, so using the result never queries the source again.
        """
        ship_package(requests.sparkSession)
        rounds = [checkpoint(fetch_fn(requests))]
        for delay in self.delays:
            requests = rounds[-1].where(is_failed).select(requests.columns)
            if requests.isEmpty():
                break
            _wait(delay)
            rounds.append(checkpoint(fetch_fn(requests)))
        return rounds


DEFAULT_POLICY = FetchPolicy()


def fetch_windows(
    windows: DataFrame, request: Request, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Send one request per window, and return every attempt as a ``feed_responses`` row.

    A window with an oversized response is bisected until the responses fit, without consuming a
    retry. Each sub-window is a separate fetch, with fetch IDs in chronological order.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for job_ref, fetch_id, start, *rest in batch.itertuples(index=False):
                for first_ms, *response in _fetch_with_bisection(
                    request, policy, start, *rest
                ):
                    yield pd.DataFrame(
                        [(job_ref, fetch_id + (first_ms - start), first_ms, *response)]
                    )

    def send_requests(requests: DataFrame) -> DataFrame:
        start = F.timestamp_millis("first_ms")
        end = F.timestamp_millis("last_ms")
        with_timestamps = requests.withColumns({"date_from": start, "date_to": end})
        formatted = with_timestamps.select(*requests.columns, *policy.bounds())
        repartitioned = formatted.repartition(
            policy.tasks(requests), "job_ref", "fetch_id"
        )
        return repartitioned.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)

    requests = windows.select(
        "job_ref",
        F.col("job_ref").alias("fetch_id"),
        F.unix_millis("date_from").alias("first_ms"),
        F.unix_millis("date_to").alias("last_ms"),
    )
    rounds = policy.in_waves(
        requests, send_requests, response_failure_reason().isNotNull()
    )
    attempt_dfs = (
        df.withColumn("attempt", F.lit(n)) for n, df in enumerate(rounds, start=1)
    )
    attempts = reduce(DataFrame.unionByName, attempt_dfs).withColumns(
        {
            "response_id": F.xxhash64("job_ref", "fetch_id", "attempt", "started"),
            "started_at": F.timestamp_seconds("started"),
        }
    )
    return conform_to_schema(attempts, get_schema("feed_responses"))


def _fetch_with_bisection(
    request: Request,
    policy: FetchPolicy,
    start: int,
    end: int,
    local_from: str,
    local_to: str,
) -> Iterator[tuple]:
    """Yield responses in order, covering each millisecond from ``start`` to ``end`` once."""
    formatted_bounds = {start: local_from, end: local_to}
    pending = [(start, end)]
    while pending:
        first_ms, last_ms = pending.pop()
        started_at = time.time()
        try:
            bounds = [
                formatted_bounds.get(bound) or policy.local_time(bound)
                for bound in (first_ms, last_ms)
            ]
            status, body = policy.attempt(
                request, *bounds, policy.timeout.total_seconds()
            )
        except Exception as error:
            status, body = None, repr(error)
        if status == HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
            if first_ms < last_ms:
                mid_ms = (first_ms + last_ms) // 2
                pending += [(mid_ms + 1, last_ms), (first_ms, mid_ms)]
                continue
            # Fail the remaining range at once to avoid flooding a source that rejects everything.
            last_ms, pending = end, []
        yield first_ms, last_ms, started_at, int(
            (time.time() - started_at) * 1000
        ), status, body


def _wait(delay: timedelta) -> None:
    logger.warning("Some windows are unanswered; asking again in %s", delay)
    time.sleep(delay.total_seconds())
