"""Test that jobs are idempotent when rerun or retried after a failure at any write."""

from __future__ import annotations

import pytest

from sortyard.jobs import landing, merging, queueing, routing, runs, serving
from sortyard.plans import lookups, maps
from sortyard.queries.defaults import NOW
from sortyard.schemas import STORE_TABLES
from sortyard.sources.commits import AppendTable, KeyedTable
from sortyard.sources.feeds import TableFeed
from sortyard.sources.store import AppendOnlyTable, Store
from sortyard.sources.tables import read_table
from tests.support.frames import collect_rows
from tests.support.stops import run_with_injected_failures


class JobRunner:
    """Expose each job as a no-argument method bound to one store and the edge-case tables."""

    def __init__(self, store: Store, data_dir: str) -> None:
        self.store = store
        self.data_dir = data_dir
        self.feed = TableFeed(self.table("feed_records"))

    def table(self, name: str):
        return read_table(self.store.spark, self.data_dir, name)

    def cold_start(self):
        route_map = maps.to_payload(maps.get_latest_version(self.table("sort_map")))
        runs.cold_start(self.store, self.feed, route_map, NOW)

    def hourly(self):
        runs.ingest_previous_hour(self.store, self.feed, NOW)

    def catch_up(self):
        runs.catch_up(self.store, self.feed, NOW)

    def backfill(self):
        runs.backfill(self.store, self.feed, 2, 1, NOW)

    def fill_gaps(self):
        runs.fill_gaps(self.store, self.feed, NOW)

    def enqueue(self):
        queueing.queue_requests(self.store, self.table("api_requests"))

    def ingest_requests(self):
        runs.ingest_requests(self.store, self.feed, self.table("api_requests"), NOW)

    def bulk_loads(self):
        landing.land_bulk_loads(self.store, self.table("bulk_loads"), NOW)

    def responses_to_routes(self):
        runs.responses_to_routes(self.store, self.table("feed_responses"), NOW)

    def advance(self):
        runs.advance(self.store, NOW)

    def publish_map(self):
        routing.store_pending_maps(self.store, NOW)
        routing.reroute_known_parcels(self.store)

    def repair(self):
        merging.repair_late_batches(self.store)

    def route_parcels(self):
        runs.route_parcels(self.store.spark, self.data_dir, self.store.root)

    def lookups(self):
        refreshes = lookups.announced_refreshes(self.table("notifications"))
        requests = lookups.with_freshness(self.table("lookup_requests"), refreshes)
        serving.answer_lookups(
            self.store, requests, routing.get_served_routes(self.store)
        )


def collect_written_tables(store: Store) -> dict:
    """Collect the rows of every table that has commits, including IDs and timestamps."""
    tables = [
        attr.own if isinstance(attr, AppendOnlyTable) else attr
        for attr in vars(store).values()
    ]
    return {
        table.path.removeprefix(store.root): collect_rows(table.read())
        for table in tables
        if isinstance(table, AppendTable | KeyedTable) and table.commits()
    }


@pytest.mark.parametrize(
    "job",
    [
        JobRunner.cold_start,
        JobRunner.hourly,
        JobRunner.catch_up,
        JobRunner.backfill,
        JobRunner.fill_gaps,
        JobRunner.enqueue,
        JobRunner.ingest_requests,
        JobRunner.bulk_loads,
        JobRunner.responses_to_routes,
        JobRunner.advance,
        JobRunner.publish_map,
        JobRunner.repair,
        JobRunner.route_parcels,
        JobRunner.lookups,
    ],
)
def test_job_is_idempotent_across_failures_and_reruns(spark, odd_dir, tmp_path, job):
    inherited_tables = () if job is JobRunner.cold_start else STORE_TABLES

    def open_store(name: str) -> Store:
        return Store(spark, str(tmp_path / name), odd_dir, inherited_tables)

    job(JobRunner(open_store("undisturbed"), odd_dir))
    expected = collect_written_tables(open_store("undisturbed"))
    assert any(expected.values())

    run_with_injected_failures(lambda: job(JobRunner(open_store("stopped"), odd_dir)))
    assert collect_written_tables(open_store("stopped")) == expected
    job(JobRunner(open_store("stopped"), odd_dir))
    assert collect_written_tables(open_store("stopped")) == expected
