"""Test fetching from the upstream feed. Requests are stubbed, so no test opens a connection."""

from __future__ import annotations

import io
import json
import time
import urllib.error
from datetime import timedelta
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sortyard.jobs.landing import validate_delivery, report_failures
from sortyard.plans.windows import job_windows
from sortyard.sources import fetching
from sortyard.sources.feeds import HttpFeed, TableFeed, http_request
from sortyard.sources.fetching import FetchPolicy, fetch_windows
from sortyard.sources.file_feed import FileFeed, open_parquet
from sortyard.sources.store import Store
from tests.support.frames import make_arrow_table, assert_rows, make_df, parse_utc
from tests.support.sorter import day

WINDOWS_SCHEMA = "job_ref bigint, date_from timestamp, date_to timestamp"
URL = "https://feed.invalid/data"
ONE_QUICK_RETRY = FetchPolicy(timeout=timedelta(seconds=2), delays=(timedelta(0),))


def test_default_policy_makes_six_attempts_with_exponential_backoff(spark):
    windows_df = make_df(
        spark,
        WINDOWS_SCHEMA,
        [(1, parse_utc("2024-10-27T00:00"), parse_utc("2024-10-27T01:00"))],
    )

    def echo_request(date_from, date_to, timeout):
        return 503, f"{date_from} {date_to} {timeout}"

    with mock.patch.object(fetching, "_wait") as mock_wait:
        attempts_df = fetch_windows(windows_df, echo_request)
    assert [call.args[0] / timedelta(minutes=1) for call in mock_wait.mock_calls] == [
        1,
        2,
        4,
        8,
        16,
    ]
    expected_body = "2024-10-27T02:00:00.000+02:00 2024-10-27T02:00:00.000+01:00 30.0"
    assert_rows(
        attempts_df,
        [(attempt, expected_body) for attempt in range(1, 7)],
        "attempt",
        "body",
    )


def test_retries_only_failed_windows(spark, tmp_path):
    record_fields = {
        "serialNumber": "A",
        "logisticsPointId": 1,
        "logisticsPointName": "101",
    }

    def flaky_request(date_from, date_to, timeout):
        hour = date_from[11:13]
        with open(tmp_path / hour, "a") as call_log:
            is_retry = call_log.tell() > 0
            call_log.write("x")
        if hour == "03" and not is_retry:
            raise ConnectionResetError
        if hour == "04":
            return 200, "{}"
        if hour == "05":
            time.sleep(2 * timeout)
        return 200, json.dumps([{**record_fields, "updatedAt": date_from}])

    feed = HttpFeed(URL, policy=ONE_QUICK_RETRY)
    feed.request = flaky_request
    hourly_windows = [(hour, day(0, hour), day(0, hour + 1)) for hour in range(4)]
    delivery = feed.fetch(
        make_df(spark, WINDOWS_SCHEMA, [*hourly_windows, (4, None, day(1))])
    )

    assert_rows(
        delivery.records, [(0, day(0)), (1, day(0, 1))], "job_ref", "updated_at"
    )
    assert_rows(
        validate_delivery(delivery).drop("row_count"),
        [
            (0, "landed", None),
            (1, "landed", None),
            (2, "failed", "bad_body"),
            (3, "failed", "no_answer"),
            (4, "rejected", "bad_window"),
        ],
    )
    call_counts = {file.name: file.stat().st_size for file in tmp_path.iterdir()}
    assert call_counts == {"02": 1, "03": 2, "04": 2, "05": 2}


def test_http_request_passes_bounds_headers_and_timeout():
    response = io.BytesIO('["Ж"]'.encode())
    response.status = 200
    # Dummy token, not a real credential.
    request_fn = http_request(f"{URL}?depot=all", {"Authorization": "Bearer made-up"})
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert request_fn("10:00+02:00", "11:00+02:00", 30.0) == (200, '["Ж"]')
    (sent_request,) = mock_urlopen.call_args.args
    bounds = "dateFrom=10%3A00%2B02%3A00&dateTo=11%3A00%2B02%3A00"
    assert sent_request.full_url == f"{URL}?depot=all&{bounds}"
    assert sent_request.get_header("Authorization") == "Bearer made-up"
    assert mock_urlopen.call_args.kwargs == {"timeout": 30.0}


def test_http_error_is_returned_as_response():
    http_error = urllib.error.HTTPError(URL, 429, "Too Many Requests", {}, None)
    with mock.patch("urllib.request.urlopen", side_effect=http_error):
        assert http_request(URL, {})("from", "to", 30.0) == (429, "Too Many Requests")


def test_oversized_response_body_returns_413(monkeypatch):
    monkeypatch.setattr("sortyard.sources.feeds.MAX_BODY_BYTES", 2)
    with mock.patch("urllib.request.urlopen", return_value=io.BytesIO(b"[1]")):
        assert http_request(URL, {})("from", "to", 30.0)[0] == 413


def write_record_file(path, timestamps, first_id=0) -> str:
    rows = [
        (record_id, "A", 1, "101", ts)
        for record_id, ts in enumerate(timestamps, first_id)
    ]
    pq.write_table(make_arrow_table("feed_records", rows), path, row_group_size=2)
    return str(path)


def test_table_and_file_feeds_support_any_window_length(spark, tmp_path):
    min_ts = "0001-01-01T00:00:00Z"
    max_ts = "9999-12-31T23:59:59.999Z"
    old_ts = "1800-06-01T12:00:00Z"
    recent_ts = "2024-10-27T02:30:00+01:00"
    invalid_timestamps = [
        None,
        None,
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01",
        "soon",
    ]
    file = write_record_file(
        tmp_path / "records", [min_ts, old_ts, recent_ts, max_ts, *invalid_timestamps]
    )
    bounds = [(min_ts, max_ts), (old_ts, old_ts), (recent_ts, max_ts), (max_ts, min_ts)]
    bounds += [("0000-01-01T00:00:00+14:00", old_ts)]
    jobs = [
        (job_ref, "ingest", json.dumps({"dateFrom": start, "dateTo": end}), day(0))
        for job_ref, (start, end) in enumerate(bounds)
    ]
    expected = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (2, 2), (2, 3), (4, 0), (4, 1)]

    for feed in (TableFeed(spark.read.parquet(file)), FileFeed([file])):
        delivery = feed.fetch(job_windows(make_df(spark, "job_queue", jobs)))
        assert_rows(delivery.records, expected, "job_ref", "pos")


def test_file_read_errors_and_timeouts_are_retried_then_reported(spark, tmp_path):
    names = ["sound", "flaky", "stalled", "damaged"]
    files = [
        write_record_file(tmp_path / name, [day(10 * i).isoformat()], first_id=i)
        for i, name in enumerate(names)
    ]
    with open(files[3], "r+b") as corrupt_file:
        corrupt_file.write(b"PAR1 corrupted data, made up for the test")

    def flaky_open(file):
        with open(f"{file}.opened", "a") as call_log:
            prior_opens = call_log.tell()
            call_log.write("x")
        # Each file is opened once to list its row groups, and then once per attempt.
        if file.endswith("flaky") and prior_opens == 1:
            raise ConnectionResetError
        if file.endswith("stalled") and prior_opens:
            time.sleep(5)
        return open_parquet(file)

    windows = [(i, day(10 * i), day(10 * i, 1)) for i in range(4)]
    windows += [(4, day(0), day(10)), (5, day(0), day(20))]
    policy = FetchPolicy(
        timeout=timedelta(seconds=2), delays=(timedelta(0),), concurrency=1
    )
    feed = FileFeed(files, policy, flaky_open)
    delivery = feed.fetch(make_df(spark, WINDOWS_SCHEMA, windows))

    assert_rows(delivery.records, [(0, 0), (1, 1), (4, 0), (4, 1)], "job_ref", "pos")
    failures_df = report_failures(Store(spark, str(tmp_path / "store")), delivery)
    assert_rows(
        failures_df, [(job_ref, "failed", "no_answer", 0) for job_ref in (2, 3, 5)]
    )
    assert [(tmp_path / f"{name}.opened").stat().st_size for name in names] == [
        2,
        3,
        3,
        3,
    ]


def test_unopenable_file_fails_any_window(spark, tmp_path):
    files = [
        write_record_file(tmp_path / "sound", [day(0).isoformat()]),
        str(tmp_path / "missing"),
    ]
    delivery = FileFeed(files, ONE_QUICK_RETRY).fetch(
        make_df(spark, WINDOWS_SCHEMA, [(1, day(0), day(1))])
    )
    assert_rows(validate_delivery(delivery), [(1, "failed", "no_answer", 0)])


def test_timeout_excludes_parsing_of_large_row_group(spark, tmp_path):
    num_rows = 2_000_000
    file = str(tmp_path / "large")
    timestamps = np.datetime64("2024-01-01T00:00:00") + np.arange(num_rows)
    repeated_rows = make_arrow_table("feed_records", [(0, "A", 1, "101", None)]).take(
        np.zeros(num_rows, int)
    )
    columns = dict(zip(repeated_rows.column_names, repeated_rows.columns))
    columns |= {
        "record_id": np.arange(num_rows),
        "updated_text": timestamps.astype("U19"),
    }
    pq.write_table(pa.table(columns), file, row_group_size=num_rows)
    windows_df = make_df(
        spark,
        WINDOWS_SCHEMA,
        [(1, parse_utc("2024-01-01T00:00"), parse_utc("2024-01-01T00:01"))],
    )
    delivery = FileFeed([file], ONE_QUICK_RETRY).fetch(windows_df)
    assert_rows(validate_delivery(delivery), [(1, "landed", None, 61)])
