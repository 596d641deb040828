"""Generate small random tables with a high density of edge cases.

Timestamps fall on a coarse grid or one microsecond off it, so ties and exact boundaries are common.
One skewed barcode accounts for a third of the rows. All barcodes, names and malformed response
bodies are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support.frames import parse_utc, write_tables

SKEWED_BARCODE = "NOLABEL"
BARCODES = [
    "",
    " ",
    "007",
    "7",
    "p1",
    "P1 ",
    'a"b\\',
    "Ж1",
    "😀",
    "x" * 1200,
    "new\nline",
]
BARCODES += [f"P{number}" for number in range(70)]
DEPOT_NAMES = [
    "101 - North",
    "101 - Annex",
    "202 - East",
    "303",
    "40",
    "",
    " 10 pad",
    "Вурд",
    "😀ab!",
]
DEPOT_CODES = ["101", "202", "303", "40", "", " 10", "Вур", "😀ab", "999"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-09-31T08:00:00Z",
    "2024-10-01 10:00:00",
    "2024-10-01",
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    '{"error": 1}',
    '[{"serialNumber": "P1"',
    "<html>",
    "[] []",
    "7",
]
LARGE_INT = 2**40


class _RandomDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.chance(null_rate) else value

    def time(self, start: str, days: float, step_minutes: int = 24 * 60) -> datetime:
        steps = self.random.randrange(int(days * 24 * 60 / step_minutes) + 1)
        jitter = timedelta(microseconds=self.pick([0, 0, 0, 0, 1, -1]))
        return parse_utc(start) + timedelta(minutes=steps * step_minutes) + jitter

    def spelled(self, timestamp: datetime, invalid_rate: float = 0.08) -> str | None:
        if self.chance(invalid_rate):
            return self.pick(INVALID_TIMESTAMPS)
        zone = timezone(timedelta(minutes=self.pick([0, 60, 120, 330, -300])))
        return (
            timestamp.astimezone(zone)
            .isoformat()
            .replace("+00:00", self.pick(["Z", ""]))
        )

    def barcode(self) -> str:
        return SKEWED_BARCODE if self.chance(1 / 3) else self.pick(BARCODES)

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def numbered(self, rows: list) -> list:
        rows = [(LARGE_INT + 3 * index, *row) for index, row in enumerate(rows)]
        self.random.shuffle(rows)
        return rows

    def roughly_sorted(self, rows: list) -> list:
        return sorted(rows, key=lambda row: row[0] + (25 if self.chance(0.1) else 0))

    def window_payload(self) -> dict:
        start = self.time("2024-10-26", 4, 30)
        end = start + timedelta(minutes=self.pick([60, 60, 60, 0, -60, 30, 3000]))
        payload = {
            "dateFrom": self.spelled(start),
            "dateTo": self.spelled(end),
            "type": "normal",
        }
        return {key: value for key, value in payload.items() if self.chance(0.9)}

    def map_payload(self):
        entries = [
            {
                "numeration": self.pick([*DEPOT_NAMES, 202]),
                "port": self.pick([0, 1, "2", 3, -4]),
            }
            for _ in range(9)
        ]
        invalid_entries = [
            7,
            {"port": 1},
            *({"numeration": "1", "port": port} for port in (2**31, 1.5)),
        ]
        return self.pick(
            [
                entries,
                entries,
                [*entries, self.pick(invalid_entries)],
                [],
                {"entries": entries},
            ]
        )

    def body(self) -> str | None:
        if self.chance(0.2):
            return self.pick(MALFORMED_BODIES)
        elements = [
            {
                "serialNumber": 77 if self.chance(0.05) else self.barcode(),
                "logisticsPointId": self.pick([1, "2", LARGE_INT]),
                "logisticsPointName": self.pick(DEPOT_NAMES),
                "updatedAt": self.spelled(self.time("2024-10-24", 2), 0.01),
                "extra": {"tags": [1]},
            }
            for _ in range(self.random.randrange(6))
        ]
        if elements and self.chance(0.15):
            first = elements[0]
            invalid_elements = [
                None,
                5,
                [first],
                json.dumps(first),
                {**first, "logisticsPointId": "x"},
            ]
            elements.append(
                self.pick([*invalid_elements, {**first, "logisticsPointId": 1.5}])
            )
        return json.dumps(
            elements, ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _RandomDataGenerator(seed)
    pick, random_time = gen.pick, gen.time

    jobs = []
    for index in range(60):
        queued_at = parse_utc("2024-09-10T12:00") + timedelta(
            days=index * 3 // 4 - pick([0, 0, 0, 2])
        )
        is_map = index % 4 == 1
        payload = gen.map_payload() if is_map else gen.window_payload()
        jobs.append(
            (
                LARGE_INT + 2 * index,
                "sort_map" if is_map else "ingest",
                payload,
                queued_at,
            )
        )
    jobs[-1][2]["dateTo"] = "2024-10-30T09:20:00+01:00"
    queued_at_by_job = {job[0]: job[3] for job in jobs}
    ingest_job_ids = [job[0] for job in jobs if job[1] == "ingest"]
    map_job_ids = [job[0] for job in jobs if job[1] == "sort_map"]

    def random_write_time(job_ref: int) -> datetime:
        return queued_at_by_job[job_ref] + timedelta(days=pick([0, 0, 0, 1, 3]))

    def make_update() -> tuple:
        job_ref = pick([*ingest_job_ids[5:-4], map_job_ids[6]])
        age = timedelta(
            days=pick([0, 0, 1, 7, 14, 21, 30, -1]), minutes=pick([0, 0, 0, 80, 161])
        )
        depot = pick([1, 1, 2, 3, 4, 5, LARGE_INT])
        event_time = (
            queued_at_by_job[job_ref]
            - age
            + timedelta(microseconds=pick([0, 0, 0, -1]))
        )
        return (
            job_ref,
            gen.barcode(),
            depot,
            pick(DEPOT_NAMES),
            event_time,
            random_write_time(job_ref),
        )

    snapshot_rows = [
        (
            job_ref,
            gen.barcode(),
            pick(DEPOT_CODES[:5]),
            random_time("2024-09-01", 1),
            random_write_time(job_ref),
        )
        for job_ref in gen.random.choices(ingest_job_ids[:7], k=260)
    ]
    snapshot_rows += [
        (ref, "P1", "101", parse_utc("2024-09-05"), random_write_time(ref))
        for ref in ingest_job_ids[1:5]
    ]
    snapshots = gen.numbered(gen.roughly_sorted(snapshot_rows))
    entry_rows = [
        (job_ref, pick(DEPOT_CODES), pick(range(5)), random_write_time(job_ref))
        for job_ref in gen.random.choices(map_job_ids[:2] + map_job_ids[3:10:2], k=60)
    ]
    entries = gen.numbered(gen.roughly_sorted(entry_rows))

    def make_route() -> tuple:
        parcel = pick([row for row in snapshots if row[1] <= ingest_job_ids[5]])
        entry = pick(entries)
        barcode = parcel[2] if gen.chance(0.9) else pick(["never stored", *BARCODES])
        port = entry[3] if gen.chance(0.9) else 9
        return parcel[0], entry[0], barcode, port, random_time("2024-09-12T12:00", 30)

    def make_scan() -> tuple:
        barcode = SKEWED_BARCODE if gen.chance(1 / 3) else pick(BARCODES[:60])
        offset = timedelta(minutes=pick([0, 0, 0, 15, 30, 720]))
        return barcode, pick(range(5)), random_time("2024-09-12T12:00", 42) + offset

    def make_response(response_id: int) -> tuple:
        status = pick([200] * 12 + [299, 300, 500, None])
        job_ref = pick(ingest_job_ids[-16:])
        started_at = random_time("2024-10-25", 1, 10)
        return (
            response_id,
            pick([1, 2]),
            job_ref,
            pick([1, 1, 2, 3]),
            started_at,
            5,
            status,
            gen.body(),
        )

    def make_feed_record(index: int) -> tuple:
        is_recent = gen.chance(0.4)
        updated_at = (
            random_time("2024-10-30T11:00", 1 / 6, 10)
            if is_recent
            else random_time("2024-10-26", 4.5, 30)
        )
        null_rate = 0.002 if is_recent else 0.04
        fields = (
            gen.maybe(value, null_rate)
            for value in (gen.barcode(), 1, pick(DEPOT_NAMES))
        )
        return LARGE_INT - index, *fields, gen.spelled(updated_at)

    def make_bulk_load(load_id: int) -> tuple:
        size = pick([0, 1, 3])
        arrays = (
            gen.maybe([gen.maybe(value, 0.03) for _ in range(size + gen.chance(0.1))])
            for value in (
                gen.barcode(),
                LARGE_INT,
                pick(DEPOT_NAMES),
                random_time("2024-10-01", 9),
            )
        )
        return load_id, gen.maybe(pick([*ingest_job_ids, *map_job_ids, 5])), *arrays

    def make_api_request(request_id: int) -> tuple:
        window = gen.window_payload()
        return (
            request_id,
            pick(
                ["ingest", "ingest", "data", "data", "preload", "preload", "Data", None]
            ),
            window.get("dateFrom"),
            window.get("dateTo"),
            pick([1, 1, 2, 0, -1, None]),
            pick([0, 2, -1, None]),
            gen.maybe(random_time("2024-10-27", 0.2, 30)),
        )

    def make_lookup(request_id: int) -> tuple:
        requested_at = (
            random_time("2024-10-22", 3, 40)
            if gen.chance(0.4)
            else random_time("2024-09-12T12:00", 42)
        )
        return (
            request_id,
            gen.maybe(pick([gen.barcode()] * 9 + ["NOREAD"])),
            gen.maybe(requested_at),
        )

    def make_notification(notification_id: int) -> tuple:
        channel = pick(
            ["load_cache", "load_cache", "ingest_worker", "Load_cache", None]
        )
        return notification_id, channel, gen.maybe(random_time("2024-10-22", 2.4, 40))

    last_refresh = (1000, "load_cache", parse_utc("2024-10-24T11:10"))
    return {
        "job_queue": [
            (ref, job_type, json.dumps(payload), ts)
            for ref, job_type, payload, ts in jobs
        ],
        "ingest_raw": gen.numbered(
            gen.roughly_sorted([make_update() for _ in range(360)])
        ),
        "ingest_acc": snapshots,
        "sort_map": entries,
        "derived_cache": gen.numbered([make_route() for _ in range(120)]),
        "scan_log": gen.numbered([make_scan() for _ in range(200)]),
        "feed_responses": gen.with_copies(
            [make_response(index) for index in range(90)]
        ),
        "feed_records": [make_feed_record(index) for index in range(300)],
        "bulk_loads": [make_bulk_load(index) for index in range(40)],
        "api_requests": gen.with_copies(
            [make_api_request(index) for index in range(70)]
        ),
        "lookup_requests": gen.with_copies(
            [make_lookup(index) for index in range(400)]
        ),
        "notifications": gen.with_copies(
            [*map(make_notification, range(110)), last_refresh]
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return write_tables(output_dir, **generate_edge_case_tables(seed))
