"""Test that splitting a store loses no rows and does not affect subsequent processing."""

from __future__ import annotations

from unittest import mock

import pytest

from sortyard.jobs import routing, runs
from sortyard.jobs.splitting import BrokenReference, split_store
from sortyard.limits import BROADCAST_BYTES
from sortyard.queries import audits
from sortyard.queries import routing as routing_queries
from sortyard.schemas import STORE_TABLES
from sortyard.sources.commits import AppendTable
from sortyard.sources.store import Store
from sortyard.sources.tables import read_table
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    write_tables,
)
from tests.support.plans import get_physical_plan
from tests.support.rows import batch, numbered, update
from tests.support.sessions import create_session
from tests.support.sorter import day, make_feed, make_route_map_df
from tests.support.stops import run_with_injected_failures


def test_interrupted_split_preserves_rows_and_query_results(spark, odd_dir, tmp_path):
    active_dir, archive_dir, second_active_dir, second_archive_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    result = run_with_injected_failures(
        lambda: split_store(Store(spark, odd_dir), active_dir, archive_dir)
    )
    assert_matches_sql(result, "archive_store", odd_dir)
    archived_tables = {log.name: log for log in Store(spark, archive_dir).logs()}
    for name in STORE_TABLES:
        combined_df = read_table(spark, active_dir, name).union(
            archived_tables[name].read()
        )
        assert collect_rows(combined_df) == collect_rows(
            read_table(spark, odd_dir, name)
        )
    for query in (
        routing_queries.route_parcels,
        routing_queries.route_lineage,
        routing_queries.parse_route_map,
        audits.window_coverage,
    ):
        assert_matches_sql(query(spark, active_dir), query.__name__, odd_dir)
    backlogs = (
        audits.incomplete_batches(spark, data_dir) for data_dir in (active_dir, odd_dir)
    )
    assert collect_rows(next(backlogs), "job_id") == collect_rows(
        next(backlogs), "job_id"
    )
    assert_matches_sql(
        split_store(Store(spark, active_dir), second_active_dir, second_archive_dir),
        "archive_store",
        odd_dir,
    )


def test_pipeline_resumes_from_active_store_after_split(spark, store, tmp_path):
    feed = make_feed(
        spark, ("A", "N", day(0, 1.5)), ("A", "S", day(0, 2.5)), ("B", "N", day(0, 3.5))
    )
    runs.cold_start(
        store, feed, make_route_map_df(spark, ("N -", 1), ("S -", 0)), day(0, 2)
    )
    runs.ingest_previous_hour(store, feed, day(0, 3))
    runs.advance(store, day(0, 3))
    split_store(store, f"{tmp_path}/kept", f"{tmp_path}/archive")

    active_store = Store(spark, f"{tmp_path}/kept")
    assert_rows(
        routing.get_served_routes(active_store), [("A", 0)], "serial_number", "port"
    )
    runs.ingest_previous_hour(active_store, feed, day(0, 4))
    assert_rows(
        runs.advance(active_store, day(0, 4)),
        [("A", 0), ("B", 1)],
        "serial_number",
        "port",
    )
    assert_rows(
        active_store.updates.read(), [("A", 4), ("B", 5)], "serial_number", "job_ref"
    )
    assert audits.incomplete_batches(spark, active_store.root).isEmpty()

    runs.ingest_previous_hour(store, feed, day(0, 4))
    with pytest.raises(ValueError, match="other rows"):
        split_store(store, active_store.root, f"{tmp_path}/archive")


def test_split_avoids_shuffle_when_ids_exceed_broadcast_limit(spark, tmp_path):
    limits = {BROADCAST_BYTES.setting: 4096, "spark.sql.autoBroadcastJoinThreshold": -1}
    updates = numbered(*(update(1, f"P{n % 500}", day(0)) for n in range(1500)))
    data_dir = write_tables(
        tmp_path / "data", job_queue=numbered(batch(day(0))), ingest_raw=updates
    )
    source = Store(create_session(spark, limits), data_dir)
    append = AppendTable.append
    with mock.patch.object(
        AppendTable, "append", autospec=True, side_effect=append
    ) as append_spy:
        split_store(source, f"{tmp_path}/kept", f"{tmp_path}/archive")

    written_dfs = [
        call.args[1]
        for call in append_spy.mock_calls
        if call.args[0].path.endswith("_raw")
    ]
    assert len(written_dfs) == 2
    assert not any(
        "Exchange hashpartitioning" in get_physical_plan(df) for df in written_dfs
    )
    for subdir, expected_ids in (
        ("archive", range(1, 1001)),
        ("kept", range(1001, 1501)),
    ):
        df = read_table(spark, f"{tmp_path}/{subdir}", "ingest_raw")
        assert_rows(df, [(row_id,) for row_id in expected_ids], "id")


def test_split_is_not_published_on_referential_integrity_error(spark, tmp_path):
    tables = {
        "job_queue": numbered(batch(day(0))),
        "derived_cache": [(1, 7, 7, "A", 0, day(0))],
    }
    source = Store(spark, write_tables(tmp_path / "source", **tables))
    with pytest.raises(BrokenReference, match="derived_cache"):
        split_store(source, f"{tmp_path}/kept", f"{tmp_path}/archive")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/kept", "job_queue")
