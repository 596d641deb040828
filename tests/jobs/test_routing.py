from __future__ import annotations

from datetime import timedelta

import pytest

from sortyard.jobs import merging, routing, runs
from sortyard.jobs.routing import Scope
from sortyard.plans.routes import logged_routes
from sortyard.queries.audits import incomplete_batches, store_integrity_audit
from sortyard.rules import Retention
from sortyard.schemas import STORE_TABLES
from sortyard.sources.store import Store
from sortyard.sources.tables import read_table
from tests.support.frames import assert_rows, write_tables
from tests.support.rows import batch, numbered, update
from tests.support.sorter import day, make_feed, make_route_map_df


def test_cold_start_creates_tables_and_serves_last_two_hours(spark, sorter):
    feed = make_feed(
        spark,
        ("too early", "101", day(0, 0.4)),
        ("moved", "101", day(0, 0.5)),
        ("moved", "202", day(0, 2.5)),
        ("at port zero", "101", day(0, 1.5)),
        ("unmapped", "999", day(0, 1.5)),
    )
    initial_map = make_route_map_df(spark, ("202", 1), ("101", 0), ("202", 40))
    runs.cold_start(sorter.store, feed, initial_map, day(0, 2.5))

    assert sorter.ports() == {"moved": 40, "at port zero": 0}
    row_counts = [
        read_table(spark, sorter.store.root, name).count() for name in STORE_TABLES
    ]
    assert row_counts == [4, 4, 3, 3, 3, 0]


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (
            Scope.HISTORY,
            {"active": 7, "scanned": 7, "aged unseen": 7, "now unmapped": 2},
        ),
        (Scope.ACTIVE, {"active": 7}),
    ],
)
def test_scope_controls_whether_evicted_and_unmapped_parcels_are_served(
    sorter, scope, expected
):
    store = sorter.store
    sorter.queue_map(("101", 1), ("202", 2))
    sorter.land(
        sorter.queue(day(0)),
        ("scanned", "101", day(0)),
        ("now unmapped", "202", day(0)),
    )
    runs.advance(store, day(0), scope=scope)
    assert sorter.ports() == {"scanned": 1, "now unmapped": 2}

    sorter.scan(("scanned", day(1)))
    sorter.queue_map(("101", 6), ("101", 7))
    sorter.land(sorter.queue(day(1)), ("aged unseen", "101", day(-30)))
    sorter.land(sorter.queue(day(2)), ("active", "101", day(2)))
    runs.advance(store, day(2), scope=scope)

    assert sorter.ports() == expected
    logged_ports = dict(
        logged_routes(store.route_log.read()).drop("route_id").collect()
    )
    assert expected.items() <= logged_ports.items()
    failed_checks = store_integrity_audit(sorter.spark, store.root).filter(
        "violations > 0"
    )
    assert_rows(failed_checks, [("map_repeat",)], "check_name")
    assert incomplete_batches(sorter.spark, store.root).isEmpty()


def test_refresh_is_incremental_when_map_is_unchanged(sorter):
    def merge_and_refresh() -> list[str]:
        merging.merge_batches(sorter.store, day(0))
        routes = routing.refresh_routes(sorter.store, day(0))
        return sorted(row.serial_number for row in routes.collect())

    sorter.queue_map(("101", 1), ("202", 2))
    routing.store_pending_maps(sorter.store, day(0))
    first_job, late_job, last_job = (sorter.queue(day(0)) for _ in range(3))
    sorter.land(first_job, ("stays", "101", day(0)), ("moves", "101", day(0)))
    assert merge_and_refresh() == ["moves", "stays"]
    sorter.land(last_job, ("moves", "202", day(0)))
    assert merge_and_refresh() == ["moves"]
    sorter.land(late_job, ("moves", "101", day(0)), ("late", "101", day(0)))
    assert merge_and_refresh() == ["late", "moves"]
    assert sorter.ports() == {"stays": 1, "moves": 2, "late": 1}


def test_scope_change_is_reversible(sorter):
    sorter.queue_map(("101", 1))
    for barcode, ts in (("aged", day(0)), ("active", day(30))):
        sorter.land(sorter.queue(ts), (barcode, "101", ts))
        runs.advance(sorter.store, ts)
    routing.refresh_routes(sorter.store, day(30), Scope.ACTIVE)
    assert sorter.ports() == {"active": 1}
    routing.refresh_routes(sorter.store, day(30), Scope.HISTORY)
    assert sorter.ports() == {"aged": 1, "active": 1}


def test_hour_without_updates_still_refreshes_routes(spark, sorter):
    feed = make_feed(spark, ("A", "101", day(0, 0.5)), ("B", "101", day(0, 0.5)))
    sorter.queue_map(("101", 1))
    sorter.scan(("B", day(0, 1.5)))
    for now in (day(0, 1), day(0, 2)):
        runs.ingest_previous_hour(sorter.store, feed, now)
        runs.advance(sorter.store, now, scope=Scope.ACTIVE)
    refreshes = sorter.store.refreshes.read().select(
        "state_job", "map_job", "refreshed_at"
    )
    assert_rows(refreshes, [(2, 1, day(0, 1)), (3, 1, day(0, 2))])
    assert sorter.ports() == {"A": 1}


def test_invalid_entry_rejects_map_version_and_preserves_earlier_versions(sorter):
    sorter.queue_map(("101 is cut", "1"))
    sorter.queue_map(("101", 2), ("202", "two"))
    sorter.queue_map(("101", 3), (None, 3))
    sorter.queue_map()
    sorter.queue_map((101, 5))
    outcomes = routing.store_pending_maps(sorter.store, day(0))

    reasons = [None, "bad_port", "bad_numeration", "no_entries", None]
    assert_rows(outcomes, enumerate(reasons, start=1), "job_ref", "reason")
    stored_maps = sorter.store.maps.read()
    assert_rows(
        stored_maps, [(1, "101", 1), (5, "101", 5)], "job_ref", "numeration", "port"
    )
    assert routing.store_pending_maps(sorter.store, day(1)).isEmpty()


def test_refresh_deduplicates_snapshot_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ingest_acc=[(row_id, 2, "A", "101", day(0), day(0)) for row_id in (1, 2)],
        sort_map=[(1, 1, "101", 4, day(0))],
    )
    routes = routing.refresh_routes(Store(spark, data_dir), day(0), Scope.ACTIVE)
    assert_rows(routes, [("A", 4)], "serial_number", "port")


def test_refresh_skips_up_to_date_routes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ingest_acc=[(900, 2, "A", "101", day(0), day(0))],
        sort_map=[(800, 1, "101", 4, day(0))],
        derived_cache=[(1, 900, 800, "A", 4, day(0))],
    )
    store = Store(spark, data_dir)
    assert routing.refresh_routes(store, day(1)).isEmpty()
    assert store.route_log.read().count() == 1


def test_route_parcels_recomputes_when_settings_or_input_rows_change(sorter, tmp_path):
    sorter.store.create()
    sorter.queue_map(("101", 1))
    routing.store_pending_maps(sorter.store, day(0))
    first_job = sorter.queue(day(0))
    sorter.land(first_job, ("A", "101", day(0)))
    sorter.land(sorter.queue(day(5)), ("B", "101", day(5)))

    def run_routing(**settings) -> set[str]:
        routes = runs.route_parcels(
            sorter.spark, sorter.store.root, f"{tmp_path}/out", **settings
        )
        return {row.serial_number for row in routes.collect()}

    assert run_routing() == {"A", "B"}
    assert run_routing(retention=Retention(max_age=timedelta(days=4))) == {"B"}
    assert run_routing(as_of=day(22)) == {"B"}
    assert run_routing() == {"A", "B"}
    sorter.land(first_job, ("late", "101", day(0)))
    assert run_routing() == {"A", "B", "late"}


def test_route_parcels_recomputes_for_different_inputs_of_same_size(spark, tmp_path):
    tables = {
        "job_queue": numbered(batch(day(0)), batch(day(1))),
        "ingest_raw": numbered(update(1, "A", day(0)), update(2, "B", day(0))),
        "sort_map": numbered((1, "101", 4, day(0))),
        "scan_log": numbered(("X", 4, day(0))),
    }

    def run_routing(**overrides: list) -> dict[str, int]:
        tables.update(overrides)
        routes = runs.route_parcels(
            spark, write_tables(tmp_path, **tables), f"{tmp_path}/out"
        )
        return dict(routes.select("serial_number", "port").collect())

    assert run_routing() == {"A": 4, "B": 4}
    corrected_updates = numbered(update(1, "A", day(0)), update(2, "C", day(0)))
    assert run_routing(ingest_raw=corrected_updates) == {"A": 4, "C": 4}
    assert run_routing(sort_map=numbered((1, "101", 9, day(0)))) == {"A": 9, "C": 9}
    assert run_routing(scan_log=numbered(("A", 4, day(0)))) == {"C": 9}
