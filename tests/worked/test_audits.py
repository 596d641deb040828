from __future__ import annotations

import json

import pytest

from sortyard.queries import audits, ingest
from tests.support.frames import assert_rows, collect_records
from tests.support.rows import (
    TICK,
    batch,
    make_map_version,
    minute,
    numbered,
    update,
    window,
)
from tests.support.sorter import day


def test_derivation_status_uses_results_as_of_job_arrival(given):
    run = given(
        job_queue=numbered(
            make_map_version(day(0)), batch(day(1) - TICK), batch(day(2)), batch(day(3))
        ),
        sort_map=numbered((1, "N", 0, day(1))),
        ingest_acc=numbered(
            (2, "A", "N", day(0), day(2)), (3, "A", "N", day(0), day(3))
        ),
        derived_cache=numbered((2, 1, "A", 0, day(3))),
    )
    assert_rows(
        run(audits.derivation_status),
        [
            (1, False, 0, 0, 0, 0, 0, "current"),
            (2, False, 1, 0, 0, 0, 0, "pending"),
            (3, True, 0, 2, 1, 0, 0, "behind"),
            (4, True, 0, 3, 1, 3, 1, "current"),
        ],
    )


@pytest.mark.parametrize(
    ("queued", "status"),
    [
        (window(day(0), day(1)), "unfetched"),
        (window(day(1), day(0)), "serving"),
        (make_map_version(day(0), N=1), "pending_map"),
        (make_map_version(day(0), N=None), "serving"),
    ],
)
def test_store_is_not_serving_while_valid_job_is_pending(given, queued, status):
    ts = day(0)
    run = given(
        job_queue=numbered(make_map_version(ts, N=0), window(day(-1), ts), queued),
        sort_map=numbered((1, "N", 0, ts)),
        ingest_acc=numbered((2, "A", "N", ts, ts)),
        derived_cache=numbered((1, 1, "A", 0, ts)),
        notifications=numbered(("load_cache", ts)),
    )
    assert_rows(run(audits.store_status, minute(80)), [(status,)], "status")


def test_window_coverage_is_consistent_with_missing_record_causes(given):
    window_bounds = [(0, 1), (1, 2), (1.5, 3), (4, 5), (9, 8)]
    timestamps = [day(n).isoformat() for n in (0.5, 0.6, 1.2, 2.5, 3.5)]
    records = [("A", 1, "101", ts) for ts in [*timestamps, "soon"]]
    run = given(
        job_queue=numbered(
            *(window(day(start), day(end)) for start, end in window_bounds)
        ),
        ingest_raw=numbered(update(1, "A", day(0.5))),
        ingest_acc=numbered((2, "B", "101", day(0), day(0))),
        feed_records=numbered(*records, ("A", 1, None, timestamps[0])),
    )
    intervals = [
        (0, 1.5, 1, 1),
        (1.5, 2, 2, 1),
        (2, 3, 1, 0),
        (3, 4, 0, 0),
        (4, 5, 1, 0),
    ]
    expected = [(day(start), day(end), *counts) for start, end, *counts in intervals]
    assert_rows(run(audits.window_coverage), expected)
    causes = ["missed", "missed", "never_loaded", "never_queued", "invalid", "invalid"]
    assert_rows(
        run(audits.unlanded_records), enumerate(causes, start=2), "record_id", "cause"
    )


def test_validation_reports_row_once_per_violated_rule(given):
    requests = [("preload", 0), ("preload", 1), ("Ingest", None), ("data", -1)]
    requests = numbered(
        *((endpoint, None, None, days, None, None) for endpoint, days in requests)
    )
    run = given(
        feed_records=numbered(
            ("", 0, "", "2024-02-29T00:00:00"), (None, None, None, "2024-02-30")
        ),
        api_requests=requests + requests[:1],
        job_queue=numbered(batch(day(0)), make_map_version(day(0))),
        bulk_loads=numbered(*((job_ref, [], [], [], []) for job_ref in (1, 2, None))),
    )
    record_rules = (
        "null_serial_number",
        "null_point_id",
        "null_point_name",
        "bad_time",
    )
    assert_rows(
        run(audits.validate_rows),
        [
            *(("feed_records", 2, rule) for rule in record_rules),
            ("api_requests", 1, "bad_days"),
            ("api_requests", 1, "duplicate_id"),
            ("api_requests", 3, "bad_endpoint"),
            ("bulk_loads", 2, "unknown_job"),
            ("bulk_loads", 3, "unknown_job"),
        ],
    )


def test_counts_elements_only_from_first_valid_response_per_fetch(given):
    attempts = [
        (1, 1, None, None),
        (1, 2, 300, "[1]"),
        (1, 3, 299, "[1, {}]"),
        (1, 4, 200, "[1]"),
    ]
    attempts += [(2, 1, 200, "[1"), (3, 1, 200, "[]")]
    responses = numbered(
        *(
            (fetch, 7, attempt, day(0), 5, *response)
            for fetch, attempt, *response in attempts
        )
    )
    run = given(feed_responses=responses + responses[:3])
    assert_rows(run(audits.ingest_job_outcomes), [(7, 6, 1, 1, 1, 3, 1, 1, 2)])


def test_relative_windows_at_and_just_before_hour_boundary(given):
    request_params = [(2, 1, day(5)), (0, -1, day(5) - TICK), (1, 1, None)]
    run = given(
        api_requests=numbered(*(("data", None, None, *row) for row in request_params))
    )
    just_before_hour = day(5) - 1000 * TICK
    assert_rows(
        run(ingest.relative_windows),
        [
            (1, day(4), day(4, -1), day(4), day(4, -2), day(2), 3_600_000),
            (
                2,
                just_before_hour,
                day(5, -2),
                day(5, -1),
                day(5, -2) - 1000 * TICK,
                None,
                1,
            ),
            (3, *[None] * 6),
        ],
    )


def test_dispatch_message_uses_utc_offset_in_effect_at_each_bound(given):
    payload = {
        "dateFrom": "2024-10-27T00:00:00.9999",
        "dateTo": "2024-10-27T01:00:00Z",
        "Type": 1,
    }
    run = given(
        job_queue=numbered(
            ("ingest", json.dumps(payload), day(0)), make_map_version(day(0))
        )
    )
    (message,) = collect_records(run(ingest.dispatch_messages))
    assert (message.date_from, message.window_type) == (payload["dateFrom"], None)
    assert message.local_from == "2024-10-27T02:00:00.999+02:00"
    assert message.local_to == "2024-10-27T02:00:00.000+01:00"
    assert json.loads(message.message) == {"job_id": 1, "data": payload}
