"""Sorter test harness with manually supplied inputs. Times are day offsets from 2024-10-01."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sortyard.jobs import queueing, routing
from sortyard.sources.feeds import TableFeed
from sortyard.sources.store import Store
from tests.support.frames import make_df, parse_utc

_UPDATES_SCHEMA = (
    "job_ref bigint, serial_number string, logistics_point_id bigint, "
    "logistics_point_name string, updated_at timestamp"
)


def day(offset: float, hours: float = 0) -> datetime:
    return parse_utc("2024-10-01") + timedelta(days=offset, hours=hours)


def make_route_map_df(spark: SparkSession, *entries: tuple[str, object]) -> DataFrame:
    payload = json.dumps([{"numeration": code, "port": port} for code, port in entries])
    return make_df(spark, "payload string", [(payload,)])


def make_feed(
    spark: SparkSession, *changes: tuple[str | None, str, datetime]
) -> TableFeed:
    """Build a change feed from (barcode, depot code, event time) tuples."""
    records = [
        (record_id, barcode, 1, f"{code} - Depot", ts.isoformat())
        for record_id, (barcode, code, ts) in enumerate(changes)
    ]
    return TableFeed(make_df(spark, "feed_records", records))


class Sorter:
    def __init__(self, spark: SparkSession, store_dir: Path) -> None:
        self.spark = spark
        self.store = Store(spark, str(store_dir))

    def queue(self, queued_at: datetime) -> int:
        """Queue an ingest job and return its ID."""
        job_ref = queueing.get_next_job_id(self.store)
        self.store.jobs.append(
            make_df(self.spark, "job_queue", [(job_ref, "ingest", "{}", queued_at)])
        )
        return job_ref

    def land(self, job_ref: int, *changes: tuple[str, str, datetime]) -> None:
        rows = [
            (job_ref, barcode, 1, f"{code} - Depot", ts)
            for barcode, code, ts in changes
        ]
        self.store.updates.append(
            make_df(self.spark, _UPDATES_SCHEMA, rows), now=day(0)
        )

    def scan(self, *scans: tuple[str, datetime]) -> None:
        rows = [(barcode, 1, ts) for barcode, ts in scans]
        schema = "serial_number string, port int, created_at timestamp"
        self.store.scans.append(make_df(self.spark, schema, rows))

    def queue_map(self, *entries: tuple[str, object]) -> None:
        queueing.queue_map(self.store, make_route_map_df(self.spark, *entries), day(0))

    def ports(self) -> dict[str, int]:
        """Return the served routes as a barcode-to-port mapping."""
        routes = (
            routing.get_served_routes(self.store)
            .select("serial_number", "port")
            .collect()
        )
        assert len(routes) == len(dict(routes)), "a barcode is served twice"
        return dict(routes)
