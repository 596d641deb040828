from __future__ import annotations

import json

import pytest

from sortyard.queries.streams import stream_routing_service
from sortyard.sources.store import Store
from sortyard.sources.tables import stream_table
from sortyard.streaming.service import RoutingService
from tests.support.arrivals import append_table_file
from tests.support.frames import assert_rows, write_tables
from tests.support.sorter import day
from tests.support.stops import run_with_injected_failures


def map_job(job_ref: int, hour: float, port: int) -> tuple:
    return (
        job_ref,
        "sort_map",
        json.dumps([{"numeration": "101", "port": port}]),
        day(0, hour),
    )


def make_ingest_job(job_ref: int, hour: float) -> tuple:
    return job_ref, "ingest", "{}", day(0, hour)


def response(job_ref: int, hour: float, *barcodes: str) -> tuple:
    record_fields = {
        "logisticsPointId": 1,
        "logisticsPointName": "101",
        "updatedAt": day(0).isoformat(),
    }
    body = json.dumps(
        [{"serialNumber": barcode, **record_fields} for barcode in barcodes]
    )
    return job_ref, job_ref, job_ref, 1, day(0, hour), 5, 200, body


def test_lookup_hits_feed_back_as_scans_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))

    def append_inputs(jobs=(), responses=(), lookups=()) -> None:
        for name, rows in zip(
            RoutingService.INPUTS, (jobs, responses, lookups), strict=True
        ):
            append_table_file(input_dir, name, rows)

    def run_service():
        streams = (
            stream_table(spark, str(input_dir), name) for name in RoutingService.INPUTS
        )
        return (
            RoutingService(*streams, store)
            .run()
            .select("serial_number", "port", "hits")
        )

    append_inputs(
        [map_job(1, 0, port=4), make_ingest_job(2, 1)], [response(2, 1, "A", "B")]
    )
    assert_rows(run_service(), [("A", 4, 0), ("B", 4, 0)])

    first_lookups = [(1, "A", day(0, 1.5)), (2, "C", day(0, 1.5))]
    append_inputs([make_ingest_job(3, 2)], [response(3, 2, "C")], first_lookups)
    assert_rows(
        run_with_injected_failures(run_service),
        [("A", None, 1), ("B", 4, 0), ("C", 4, 0)],
    )

    later_lookups = [(3, "A", day(0, 3)), (4, "B", day(0, 3)), (5, "C", day(0, 9))]
    append_inputs(
        [map_job(4, 2.5, port=0)], [response(3, 2, "C")], first_lookups + later_lookups
    )
    run_service()
    assert_rows(
        store.answers.read().select("request_id", "status", "port"),
        [
            (1, "ok", 4),
            (2, "not_found", None),
            (3, "not_found", None),
            (4, "ok", 0),
            (5, "stale", None),
        ],
    )
    assert_rows(
        store.scans.read().drop("id"), [("A", 4, day(0, 1.5)), ("B", 0, day(0, 3))]
    )
    assert store.updates.read().count() == 3


def test_empty_response_keeps_routes_fresh(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "inbox",
        job_queue=[map_job(1, 0, port=4), make_ingest_job(2, 1), make_ingest_job(3, 5)],
        feed_responses=[response(2, 1, "A"), response(3, 5)],
        lookup_requests=[(1, "A", day(0, 6))],
    )
    stream_routing_service(spark, data_dir, f"{tmp_path}/store")
    assert_rows(
        Store(spark, f"{tmp_path}/store").answers.read(), [("ok", 4)], "status", "port"
    )


@pytest.mark.parametrize(
    "cuts", [[999], [1.6, 2.6, 100, 999]], ids=["at-once", "in-time-order"]
)
def test_lookups_use_event_time_regardless_of_batch_boundaries(spark, tmp_path, cuts):
    ingest_batches = [
        (2, 1, "A", "B"),
        (3, 2, "C"),
        (5, 169.5, "D"),
        (6, 170, "D"),
        (7, 505, "E"),
    ]
    jobs = [map_job(1, 0, port=4), map_job(4, 2.5, port=0)]
    jobs += [make_ingest_job(*row[:2]) for row in ingest_batches]
    # Each case is (barcode, lookup hour, expected status, expected port).
    cases = [
        ("A", -1, "stale", None),
        ("A", 0.5, "not_found", None),
        ("A", 1.5, "ok", 4),
        ("A", 1.7, "ok", 4),
        ("C", 1.7, "not_found", None),
        ("A", 2.1, "not_found", None),
        ("C", 2.1, "ok", 4),
        ("C", 2.5, "ok", 0),
        ("B", 2.5 + 80 / 60, "ok", 0),
        ("C", 2.5 + 81 / 60, "stale", None),
        ("A", 169.6, "not_found", None),
        ("A", 170.1, "ok", 0),
        ("B", 170.1, "not_found", None),
        ("B", 505.1, "not_found", None),
        ("E", 505.1, "ok", 0),
    ]
    lookups = [
        (request_id, case[0], day(0, case[1])) for request_id, case in enumerate(cases)
    ]
    inputs = [(jobs, 3), ([response(*row) for row in ingest_batches], 4), (lookups, 2)]
    for start_hour, end_hour in zip([-9, *cuts], cuts):
        for name, (rows, ts_index) in zip(RoutingService.INPUTS, inputs, strict=True):
            batch_rows = [
                row
                for row in rows
                if day(0, start_hour) <= row[ts_index] < day(0, end_hour)
            ]
            append_table_file(tmp_path, name, batch_rows)
        streams = (
            stream_table(spark, str(tmp_path), name) for name in RoutingService.INPUTS
        )
        store = Store(spark, str(tmp_path / "store"))
        RoutingService(*streams, store).run()
    expected = [(request_id, *case[2:]) for request_id, case in enumerate(cases)]
    assert_rows(store.answers.read(), expected, "request_id", "status", "port")
