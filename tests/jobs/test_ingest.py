from __future__ import annotations

import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sortyard.jobs import landing, queueing, runs
from sortyard.queries import ingest
from sortyard.sources.responses import FetchResult, parse_by_job
from sortyard.sources.store import Store
from tests.support.frames import assert_rows, make_df, write_tables
from tests.support.rows import numbered, update, window
from tests.support.sorter import day, make_feed
from tests.support.stops import run_with_injected_failures


def make_change_record(barcode: str, **overrides) -> dict:
    defaults = {
        "serialNumber": barcode,
        "logisticsPointId": 1,
        "logisticsPointName": "101",
    }
    return {**defaults, "updatedAt": day(0).isoformat(), **overrides}


def responses(spark, *attempts: tuple):
    """Build a feed_responses DataFrame from (job, fetch, attempt, status, body) tuples."""
    rows = [
        (response_id, fetch_id, job_ref, attempt, day(0), 5, status, json.dumps(body))
        for response_id, (job_ref, fetch_id, attempt, status, body) in enumerate(
            attempts
        )
    ]
    return make_df(spark, "feed_responses", rows)


def test_job_lands_atomically_or_reports_failure_reason(spark, store, caplog):
    responses_df = responses(
        spark,
        (1, 1, 1, 503, [make_change_record("under an error status")]),
        (1, 1, 2, 200, [make_change_record("A"), make_change_record("A")]),
        (1, 2, 1, 200, [make_change_record("B", logisticsPointId="7")]),
        (
            2,
            3,
            1,
            200,
            [
                make_change_record("beside a bad time"),
                make_change_record("C", updatedAt="soon"),
            ],
        ),
        (3, 4, 1, 200, [make_change_record("beside a failed fetch")]),
        (3, 5, 1, None, None),
        (4, 6, 1, 200, []),
        (5, 7, 1, 200, {}),
    )
    landing.land_jobs(store, parse_by_job(responses_df), day(0))

    landed = store.updates.read().orderBy("id").select("job_ref", "serial_number")
    assert [tuple(row) for row in landed.collect()] == [(1, "A"), (1, "A"), (1, "B")]
    assert_rows(
        store.outcomes.read(),
        [
            (1, "landed", None, 3),
            (2, "rejected", "bad_updated_at", 2),
            (3, "failed", "no_answer", 1),
            (4, "empty", None, 0),
            (5, "failed", "bad_body", 0),
        ],
    )
    assert "bad_updated_at" in caplog.text


def test_failed_window_is_retried_on_next_run(spark, store):
    feed = make_feed(spark, ("A", "101", day(0, 0.5)), ("B", "101", day(0, 1.5)))

    class UnreachableFeed:
        def fetch(self, windows):
            units, records = feed.fetch(windows)
            return FetchResult(
                units.withColumn("failure", F.lit("no_answer")), records.limit(0)
            )

    outcomes = runs.ingest_previous_hour(store, UnreachableFeed(), day(0, 1))
    assert_rows(outcomes, [(1, "failed")], "job_ref", "status")
    runs.ingest_previous_hour(store, feed, day(0, 2.9))
    assert_rows(store.updates.read(), [(1, "A"), (2, "B")], "job_ref", "serial_number")


def test_update_on_hour_boundary_lands_in_both_windows(spark, store):
    feed = make_feed(spark, ("A", "101", day(0, 1)))
    runs.ingest_range(store, feed, day(0, 0.25), day(0, 2), now=day(1))
    assert_rows(store.updates.read(), [(1, "A"), (2, "A")], "job_ref", "serial_number")
    first_job = store.jobs.read().filter("id = 1").first()
    assert (first_job.job_type, json.loads(first_job.payload)) == (
        "ingest",
        {
            "dateFrom": "2024-10-01T00:15:00.000Z",
            "dateTo": "2024-10-01T01:00:00.000Z",
            "type": "leading",
        },
    )


def test_catch_up_requires_valid_end_time_on_last_window(spark, sorter):
    with pytest.raises(queueing.RecoveryNeeded):
        runs.catch_up(sorter.store, make_feed(spark), day(1))
    queueing.queue_range(sorter.store, day(0), day(0, 1), day(1))
    assert queueing.get_resume_point(sorter.store) == day(0, 1)
    sorter.queue(day(1))
    with pytest.raises(queueing.RecoveryNeeded):
        runs.catch_up(sorter.store, make_feed(spark), day(1))


def test_empty_time_range_is_rejected(spark, store):
    with pytest.raises(ValueError, match="days"):
        runs.backfill(store, make_feed(spark), days=0, offset_days=0, now=day(1))
    with pytest.raises(ValueError, match="range"):
        runs.ingest_range(store, make_feed(spark), day(1), day(1), now=day(1))


def test_requests_are_queued_after_existing_jobs_or_rejected_with_reason(
    spark, tmp_path
):
    store = Store(
        spark, write_tables(tmp_path, job_queue=[(7, "sort_map", "[]", day(0))])
    )
    requests = [
        (1, "preload", None, None, 1, None, day(2)),
        (2, "ingest", day(0).isoformat(), "soon", None, None, day(1)),
        (3, "preload", None, None, 0, None, day(1)),
        (4, "data", None, None, None, None, day(1)),
        (5, "ingest", None, None, None, None, None),
    ]
    queueing.queue_requests(store, make_df(spark, "api_requests", requests * 2))

    hourly_jobs = [(job_id, 1) for job_id in range(9, 33)]
    assert_rows(store.jobs.own.read(), [(8, 2), *hourly_jobs], "id", "request_id")
    assert_rows(store.jobs.read().filter("id <= 7"), [(7, "sort_map", "[]", day(0))])
    assert_rows(
        store.refused_requests.read(),
        [(3, "bad_days"), (4, "endpoint_queues_nothing"), (5, "no_request_time")],
    )


def test_bulk_load_is_rejected_for_mismatched_array_lengths_or_unknown_job(
    spark, sorter
):
    job_ref = sorter.queue(day(0))
    loads = [
        (1, job_ref, ["A"], [1], ["101"], [day(0)]),
        (2, job_ref, ["B", "C"], [1], ["101", "101"], [day(0), day(0)]),
        (3, job_ref + 1, ["D"], [1], ["101"], [day(0)]),
        (4, job_ref, None, [], None, None),
    ]
    outcomes = landing.land_bulk_loads(
        sorter.store, make_df(spark, "bulk_loads", loads), day(0)
    )
    assert_rows(
        outcomes.drop("row_count"),
        [
            (1, "landed", None),
            (2, "rejected", "bad_logistics_point_id"),
            (3, "rejected", "unknown_job"),
            (4, "empty", None),
        ],
    )
    assert_rows(sorter.store.updates.read(), [("A",)], "serial_number")


def test_rows_from_other_sources_do_not_mark_job_as_fetched(spark, store):
    queueing.queue_range(store, day(0), day(0, 1), day(0, 1))
    load = (1, 1, ["loaded"], [1], ["101"], [day(0)])
    feed = make_feed(spark, *((barcode, "101", day(0, 0.5)) for barcode in "ABC"))
    for _ in range(2):
        landing.land_bulk_loads(store, make_df(spark, "bulk_loads", [load]), day(1))
        landing.land_responses(
            store, responses(spark, (1, 1, 1, 200, [make_change_record("streamed")]))
        )
        landing.fetch_pending_jobs(store, feed, day(1))
    assert_rows(store.outcomes.read(), [(1, "landed", None, 3)])
    assert_rows(
        store.updates.read(), zip(["loaded", "streamed", *"ABC"]), "serial_number"
    )


def test_overlapping_requests_land_each_record_once_under_latest_valid_job(
    spark, store
):
    day_ranges = [(0, 2), (1, 2), (1, 3), (5, 6), (2, 1)]
    params = [
        ("ingest", day(start).isoformat(), day(end).isoformat())
        for start, end in day_ranges
    ]
    params += [("preload", None, None)]
    requests = make_df(
        spark, "api_requests", numbered(*((*row, 0, 0, day(9)) for row in params))
    )
    feed = make_feed(
        spark, ("A", "101", day(0)), ("B", "101", day(2)), (None, "101", day(3))
    )
    assert_rows(
        runs.ingest_requests(store, feed, requests, day(9)),
        [
            (1, "accepted", None, 2),
            (2, "accepted", None, 1),
            (3, "rejected", "bad_serial_number", 2),
            (4, "empty", None, 0),
            (5, "empty", None, 0),
        ],
    )
    assert_rows(store.updates.read(), [("A", 1), ("B", 2)], "serial_number", "job_ref")
    assert_rows(store.refused_requests.read(), [(6, "bad_days")])


def test_window_shared_by_multiple_jobs_is_validated_once(either_spark, tmp_path):
    spark = either_spark
    store = Store(either_spark, str(tmp_path))
    day0, day1, day2 = (day(offset).isoformat() for offset in range(3))
    expected = {
        (day0, day1): ("accepted", None, 2),
        (day1, day2): ("rejected", "bad_serial_number", 2),
        (day2, day0): ("empty", None, 0),
        (day0, None): ("rejected", "bad_window", 0),
        (None, "soon"): ("rejected", "bad_window", 0),
    }
    windows = list(expected) * 20
    requests = numbered(*(("ingest", *bounds, 0, 0, day(9)) for bounds in windows))
    feed = make_feed(
        spark, ("A", "101", day(0)), ("B", "101", day(1)), (None, "101", day(2))
    )
    with mock.patch.object(
        landing, "range_totals", wraps=landing.range_totals
    ) as totals_spy:
        outcomes = runs.ingest_requests(
            store, feed, make_df(spark, "api_requests", requests), day(9)
        )
    assert_rows(outcomes, numbered(*(expected[bounds] for bounds in windows)))
    assert_rows(
        store.updates.read(), [("A", 96), ("B", 96)], "serial_number", "job_ref"
    )
    assert {call.args[1].count() for call in totals_spy.call_args_list} == {
        len(expected)
    }


def test_job_count_includes_overlapping_jobs_and_ignores_duplicate_requests(
    spark, tmp_path
):
    backfills = numbered(
        *(("preload", None, None, 1, 0, day(1, hour)) for hour in (0, 0, 1))
    )
    timestamps = [day(0, 0.5).isoformat(), day(0, 2).isoformat(), None]
    records = numbered(*(("A", 1, "101", ts) for ts in timestamps))
    tables = {
        "api_requests": [*backfills, backfills[0]],
        "feed_records": [*records, records[0]],
    }
    result = ingest.ingest_requests(spark, write_tables(tmp_path, **tables))
    expected = [(1, 25, 2, 2), (1, 25, 2, 2), (2, 50, 3, 6)]
    assert_rows(result, expected, "record_id", "job_ref", "request_id", "job_count")


def test_replay_files_processes_only_jobs_without_landed_rows(spark, tmp_path):
    jobs = numbered(*(window(day(n), day(n + 1)) for n in (0, -1, 0, 2, 5)))
    updates = numbered(update(3, "X", day(0)))
    data_dir = write_tables(tmp_path / "data", job_queue=jobs, ingest_raw=updates)
    # The malformed response bodies are synthetic.
    bodies = {
        "7.json": json.dumps(
            [make_change_record("A", logisticsPointId="4"), 5, make_change_record("Ж")],
            indent=2,
        ),
        "a day.txt": json.dumps(
            [make_change_record(None, updatedAt=day(3).isoformat())]
        ),
        "8.json": "",
        "9.json": "[1] junk",
    }
    (responses_dir := tmp_path / "saved").mkdir()
    for name, body in bodies.items():
        (responses_dir / name).write_text(body)
    store = Store(spark, str(tmp_path / "store"), data_dir)
    run_with_injected_failures(
        lambda: runs.replay_files(store, str(responses_dir), day(9))
    )
    runs.replay_files(store, str(responses_dir), day(9))

    expected = [
        (job_ref, 7, *element) for job_ref in (1, 2) for element in ((0, "A"), (2, "Ж"))
    ]
    assert_rows(
        store.updates.own.read(),
        expected,
        "job_ref",
        "response_id",
        "pos",
        "serial_number",
    )
    statuses = [(1, "landed"), (2, "landed"), (4, "rejected"), (5, "empty")]
    assert_rows(store.outcomes.read(), statuses, "job_ref", "status")
    assert_rows(
        store.feed_problems.read(),
        [
            ("7.json", 1, "bad_updated_at"),
            ("8.json", None, "empty_file"),
            ("9.json", None, "not_an_array"),
        ],
    )
