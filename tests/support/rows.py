"""Helpers for building test rows. IDs are assigned in argument order, starting at 1."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tests.support.sorter import day

TICK = timedelta(microseconds=1)


def minute(offset: float) -> datetime:
    return day(0) + timedelta(minutes=offset)


def numbered(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def update(
    job_ref: int,
    barcode: str,
    updated_at: datetime,
    depot_name: str = "101",
    depot: int = 1,
    landed: datetime | None = None,
) -> tuple:
    return job_ref, barcode, depot, depot_name, updated_at, landed or updated_at


def batch(queued: datetime) -> tuple:
    return "ingest", "{}", queued


def window(start: datetime, end: datetime) -> tuple:
    return (
        "ingest",
        json.dumps({"dateFrom": start.isoformat(), "dateTo": end.isoformat()}),
        end,
    )


def make_map_version(queued: datetime, **ports: object) -> tuple:
    entries = [{"numeration": code, "port": port} for code, port in ports.items()]
    return "sort_map", json.dumps(entries), queued
