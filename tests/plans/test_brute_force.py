"""Compare plans that have no SQL equivalent against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from sortyard.functions.times import DAY
from sortyard.plans.misreads import suggest_barcode_corrections
from sortyard.queries import estimates, serving
from tests.support.frames import assert_rows, make_df, collect_records
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.sorter import day


def answer_lookups_brute_force(tables: dict) -> list[tuple]:
    queued_at = {job[0]: job[3] for job in tables["job_queue"]}
    batches = sorted({row[1] for row in tables["ingest_raw"]})
    batch_times = dict(
        zip(batches, accumulate((queued_at[job] for job in batches), max), strict=True)
    )
    latest_map_version = max(entry[1] for entry in tables["sort_map"])
    ports = {
        code: port
        for _, job, code, port, _ in sorted(tables["sort_map"])
        if job == latest_map_version
    }
    updates = defaultdict(list)
    scans = defaultdict(list)
    answers = []
    for row_id, job_ref, barcode, _, name, updated_at, _ in tables["ingest_raw"]:
        updates[barcode].append((job_ref, updated_at, row_id, name[:3]))

    def lookup_port(snapshot: int, barcode: str) -> int | None:
        visible_updates = [
            update for update in updates[barcode] if update[0] <= snapshot
        ]
        if not visible_updates:
            return None
        (job_ref, updated_at, _, code), now = (
            max(visible_updates),
            batch_times[snapshot],
        )
        is_scanned = any(now - 7 * DAY <= scan <= now for scan in scans[barcode])
        is_active = job_ref == snapshot or (
            updated_at >= now - 21 * DAY and not is_scanned
        )
        return ports.get(code) if is_active else None

    for request_id, barcode, requested_at in sorted(
        set(tables["lookup_requests"]), key=lambda r: str(r[2])
    ):
        snapshot = max(
            (
                job
                for job in batches
                if requested_at and batch_times[job] < requested_at
            ),
            default=None,
        )
        port = None if snapshot is None else lookup_port(snapshot, barcode)
        if port is not None:
            scans[barcode].append(requested_at)
        answers.append((request_id, snapshot, port is not None, port))
    return answers


def test_feedback_replay_matches_sequential_lookups(either_spark, odd_dir):
    expected = answer_lookups_brute_force(generate_edge_case_tables())
    assert 50 < sum(is_hit for _, _, is_hit, _ in expected) < len(expected) - 50
    assert_rows(serving.scan_feedback_replay(either_spark, odd_dir), expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_barcode_corrections_match_all_pairs_comparison(either_spark):
    rng = random.Random(1)

    def generate_barcode() -> str:
        return "".join(rng.choices("0011aAж😀 ", k=rng.choice([0, 1, 4, 4, 5, 5])))

    known_barcodes = {generate_barcode() for _ in range(150)} | {"x" * 1200}
    requested_barcodes = (
        [generate_barcode() for _ in range(400)] + [None, "x" * 1199] + ["NOREAD"] * 200
    )

    def classify_misread(text: str) -> tuple:
        distances = {
            candidate: edit_distance(
                text.strip(" ").upper(), candidate.strip(" ").upper()
            )
            for candidate in known_barcodes
            if abs(len(candidate) - len(text)) < 9
        }
        min_distance = min(distances.values())
        closest = [
            candidate
            for candidate, distance in distances.items()
            if distance == min_distance
        ]
        if min_distance > 1:
            return "no_match", None
        if len(closest) > 1:
            return "ambiguous", None
        return ["spelling", "one_character"][min_distance], closest[0]

    unknown_counts = Counter(
        text
        for text in requested_barcodes
        if text is not None and text not in known_barcodes
    )
    expected = [
        (text, count, *classify_misread(text)) for text, count in unknown_counts.items()
    ]
    assert len({row[2] for row in expected}) == 4

    requests = [
        (request_id, text, day(0)) for request_id, text in enumerate(requested_barcodes)
    ]
    corrections_df = suggest_barcode_corrections(
        make_df(either_spark, "lookup_requests", requests + requests[::7]),
        make_df(
            either_spark,
            "serial_number string",
            zip([*known_barcodes, *known_barcodes]),
        ),
    )
    assert_rows(corrections_df, expected)


def test_waiting_curve_matches_reference_life_table(either_spark, odd_dir):
    tables = generate_edge_case_tables()
    latest_batch = max(row[1] for row in tables["ingest_raw"])
    (as_of,) = (job[3] for job in tables["job_queue"] if job[0] == latest_batch)
    first_updates = {}
    for _, _, barcode, depot, _, ts, _ in sorted(
        tables["ingest_raw"], key=lambda r: (r[5], r[0])
    ):
        if ts <= as_of:
            first_updates.setdefault(barcode, (depot, ts))
    observations_by_depot = defaultdict(list)
    for barcode, (depot, first_seen_at) in first_updates.items():
        scan_times = [
            ts
            for _, scanned_barcode, _, ts in tables["scan_log"]
            if scanned_barcode == barcode
        ]
        first_scan_at = min(
            (ts for ts in scan_times if first_seen_at <= ts <= as_of), default=None
        )
        observations_by_depot[depot].append(
            (
                ((first_scan_at or as_of) - first_seen_at) // DAY,
                first_scan_at is not None,
            )
        )

    expected = {}
    for depot, observations in observations_by_depot.items():
        survival_prob = 1.0
        for age in sorted({age for age, _ in observations}):
            at_risk = sum(duration >= age for duration, _ in observations)
            scanned = observations.count((age, True))
            censored = observations.count((age, False))
            survival_prob *= 1 - scanned / at_risk
            expected[depot, age] = (
                at_risk,
                scanned,
                censored,
                pytest.approx(survival_prob),
            )

    assert expected == {
        (r.logistics_point_id, r.day): (
            r.at_risk,
            r.scanned,
            r.censored,
            r.still_waiting,
        )
        for r in collect_records(estimates.scan_waiting_curve(either_spark, odd_dir))
    }
