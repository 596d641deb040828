"""Test fetch windows that exceed the response size limit, using a fake feed and synthetic data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from sortyard.functions.times import MILLISECOND
from sortyard.jobs.landing import validate_delivery
from sortyard.sources.feeds import HttpFeed
from sortyard.sources.fetching import FetchPolicy
from tests.support.frames import assert_rows, make_df
from tests.support.sorter import day


def fetch_hour(spark, request_fn):
    feed = HttpFeed(
        "https://feed.invalid/data", policy=FetchPolicy(delays=(timedelta(0),))
    )
    feed.request = request_fn
    schema = "job_ref bigint, date_from timestamp, date_to timestamp"
    return feed.fetch(make_df(spark, schema, [(1, day(0), day(0, 1))]))


def test_oversized_window_is_bisected_and_returns_each_change_once(spark, tmp_path):
    timestamps = [
        day(0) + ms * MILLISECOND for ms in (0, 1, 2, 1_800_000, 1_800_001, 3_600_000)
    ]
    depot = {"logisticsPointId": 1, "logisticsPointName": "101"}

    def size_limited_request(date_from, date_to, timeout):
        start, end = map(datetime.fromisoformat, (date_from, date_to))
        assert start.utcoffset() and end.utcoffset()
        changes = [
            {"serialNumber": str(i), "updatedAt": ts.isoformat(), **depot}
            for i, ts in enumerate(timestamps)
            if start <= ts <= end
        ]
        if len(changes) > 1:
            return 413, "too large"
        if start == timestamps[4] and not (tmp_path / "failed").exists():
            (tmp_path / "failed").touch()
            return 503, "try again"
        return 200, json.dumps(changes)

    delivery = fetch_hour(spark, size_limited_request)
    assert_rows(validate_delivery(delivery), [(1, "landed", None, 6)])
    sorted_rows = delivery.records.orderBy("fetch_id", "pos").collect()
    assert [row.serial_number for row in sorted_rows] == list("012345")
    assert (tmp_path / "failed").exists()


def test_request_count_is_bounded_when_source_always_returns_413(spark, tmp_path):
    def reject_request(date_from, date_to, timeout):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write("x")
        return 413, "too large"

    assert_rows(
        validate_delivery(fetch_hour(spark, reject_request)),
        [(1, "failed", "http_error", 0)],
    )
    assert (tmp_path / "calls").stat().st_size < 50
