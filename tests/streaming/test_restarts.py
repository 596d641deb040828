"""A stream gives its stated result however it is cut, ordered, stopped and restarted."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from sortyard.queries import streams
from sortyard.sources.store import Store
from sortyard.sources.tables import stream_table
from sortyard.streaming.ingest import HourlyLatest
from sortyard.streaming.routes import RouteRefresh
from tests.support.arrivals import append_table_file
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    collect_records,
    collect_rows,
)
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.stops import run_with_injected_failures

NUM_CHUNKS = 3

STREAMED_TABLES = {
    streams.stream_ingest_feed: ["feed_responses"],
    streams.stream_hourly_latest: ["ingest_raw"],
    streams.stream_merge_state: ["ingest_raw"],
    streams.stream_refresh_routes: ["ingest_acc", "sort_map"],
    streams.stream_lookup: ["lookup_requests"],
    streams.stream_silence: ["notifications"],
    streams.stream_depot_silence: ["ingest_raw"],
    streams.stream_update_scan_match: ["ingest_raw", "scan_log"],
    streams.stream_port_load: ["scan_log"],
}


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_shuffled_pieces_with_stops_give_the_stated_result(
    spark, odd_dir, tmp_path, query
):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "out")
    tables = generate_edge_case_tables()
    streamed = {name: tables.pop(name) for name in STREAMED_TABLES[query]}
    for name, rows in tables.items():
        append_table_file(inbox, name, rows)
    for rows in streamed.values():
        random.Random(1).shuffle(rows)

    def run():
        return query(spark, str(inbox), folder)

    for piece in range(NUM_CHUNKS):
        for name, rows in streamed.items():
            append_table_file(inbox, name, rows[piece::NUM_CHUNKS])
        result = run_with_injected_failures(run) if piece == 1 else run()
    assert_matches_sql(result, query.__name__, odd_dir)

    for name in streamed:
        append_table_file(inbox, name, [])
    assert_matches_sql(run(), query.__name__, odd_dir)

    store = Store(spark, folder)
    hits = store.answers.read().filter("status = 'ok'")
    assert collect_rows(store.scans.own.read(), "request_id") == collect_rows(
        hits, "request_id"
    )


def test_versions_that_arrive_in_order_are_each_derived_once(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "out")
    tables = {
        name: generate_edge_case_tables()[name] for name in ("ingest_acc", "sort_map")
    }
    snapshots, maps = ({row[1] for row in rows} for rows in tables.values())
    versions = sorted(snapshots | maps)

    def run():
        return streams.stream_refresh_routes(spark, str(inbox), folder)

    for arriving in (versions[:3], versions[3:8], versions[8:]):
        for name, rows in tables.items():
            append_table_file(inbox, name, [row for row in rows if row[1] in arriving])
        result = run_with_injected_failures(run)
    assert_matches_sql(result, "stream_refresh_routes", odd_dir)

    def in_force(jobs: set[int], version: int) -> int | None:
        return max((job for job in jobs if job <= version), default=None)

    sources = (stream_table(spark, str(inbox), name) for name in tables)
    recorded = RouteRefresh(*sources, Store(spark, folder)).derivations.read()
    expected = [
        (each, in_force(snapshots, each), in_force(maps, each)) for each in versions
    ]
    assert_rows(recorded.drop("refreshed_at"), expected)


def test_a_running_stream_picks_up_files_as_they_arrive(spark, tmp_path):
    first, second = generate_edge_case_tables()["ingest_raw"][:2]
    append_table_file(tmp_path, "ingest_raw", [first])
    job = HourlyLatest(
        stream_table(spark, str(tmp_path), "ingest_raw", 1), f"{tmp_path}/out"
    )
    running = job.start(every=timedelta(milliseconds=100))
    try:
        running.processAllAvailable()
        assert {row.id for row in collect_records(job.result())} == {first[0]}
        append_table_file(tmp_path, "ingest_raw", [second])
        running.processAllAvailable()
        assert {row.id for row in collect_records(job.result())} == {
            first[0],
            second[0],
        }
    finally:
        running.stop()
