from __future__ import annotations

import json
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sortyard.functions.times import MICROSECOND
from sortyard.jobs import serving
from sortyard.plans.audits import verify_and_profile_copy
from sortyard.plans.lookups import with_freshness
from sortyard.schemas import STORE_TABLES
from sortyard.sources import exports
from sortyard.sources.tables import read_table
from tests.support.frames import assert_rows, make_df, collect_rows, write_tables
from tests.support.odd_tables import BARCODES
from tests.support.plans import get_physical_plan
from tests.support.sorter import day

ROUTES_SCHEMA = "serial_number string, port int"
EXPIRY = day(0) + timedelta(minutes=80)


@pytest.fixture
def refreshes(spark):
    return make_df(spark, "refreshed_at timestamp", [(day(0),)])


def read_json_lines(directory) -> list[dict]:
    lines = (
        line
        for file in directory.glob("part-*")
        for line in file.read_bytes().splitlines()
    )
    return list(map(json.loads, lines))


def test_only_hits_on_fresh_routes_are_logged_as_scans(spark, store, refreshes):
    def run_lookups(*requests):
        requests_df = with_freshness(
            make_df(spark, "lookup_requests", requests), refreshes
        )
        results = serving.answer_lookups(
            store, requests_df, make_df(spark, ROUTES_SCHEMA, [("A", 0)])
        )
        return results.select("request_id", "status", "port")

    hit = (1, "A", EXPIRY)
    actual = run_lookups(
        hit, hit, (2, "A", EXPIRY + MICROSECOND), (3, "a", day(0)), (4, "A", None)
    )
    expected = [
        (1, "ok", 0),
        (2, "stale", None),
        (3, "not_found", None),
        (4, "stale", None),
    ]
    assert_rows(actual, expected)
    assert_rows(run_lookups(hit, (5, "A", day(0))), [(5, "ok", 0)])
    assert_rows(store.scans.read().drop("id"), [("A", 0, EXPIRY), ("A", 0, day(0))])


@pytest.mark.parametrize(
    ("as_of", "reason"),
    [
        (day(0) - MICROSECOND, "stale"),
        (EXPIRY + MICROSECOND, "stale"),
        (EXPIRY, "empty"),
    ],
)
def test_export_checks_for_stale_routes_before_empty_routes(
    spark, tmp_path, refreshes, as_of, reason
):
    with pytest.raises(serving.ExportRefused) as exc_info:
        serving.export_routes(
            make_df(spark, ROUTES_SCHEMA, []), refreshes, as_of, f"{tmp_path}/out"
        )
    assert exc_info.value.reason == reason
    assert not (tmp_path / "out").exists()


def test_route_objects_are_valid_json_with_each_barcode_once(spark, tmp_path):
    routes = [(barcode, port) for port, barcode in enumerate(BARCODES)]
    exports.write_route_objects(
        make_df(spark, ROUTES_SCHEMA, routes), f"{tmp_path}/out", 10
    )
    objects = read_json_lines(tmp_path / "out")
    assert len(objects) > 1
    assert sorted(route for obj in objects for route in obj.items()) == sorted(routes)


@pytest.mark.parametrize("name", STORE_TABLES)
def test_table_export_preserves_all_values(spark, odd_dir, tmp_path, name):
    serving.export_table(spark, odd_dir, name, f"{tmp_path}/out")
    exported_df = exports.read_rows(spark, f"{tmp_path}/out", STORE_TABLES[name])
    assert collect_rows(exported_df) == collect_rows(read_table(spark, odd_dir, name))


@pytest.mark.parametrize(
    ("scans", "totals"),
    [
        ([], (0, None, None, None, None, 0)),
        ([(None, None, None, None)], (1, None, None, None, None, 0)),
        (
            [(1, "Ж ", 0, day(0))] * 2 + [(2, None, 1, day(1))],
            (3, 1, 2, day(0), day(1), 4),
        ),
    ],
    ids=["empty", "nulls", "repeated"],
)
def test_export_is_verified_without_rescanning_source_table(
    spark, tmp_path, scans, totals
):
    data_dir = write_tables(tmp_path / "data", scan_log=scans)
    profile = serving.export_table(spark, data_dir, "scan_log", f"{tmp_path}/out")
    assert_rows(profile, [("scan_log", *totals)])
    assert "FileScan parquet" not in get_physical_plan(profile)


def test_table_without_data_files_is_exported_as_empty(spark, tmp_path):
    (tmp_path / "scan_log.parquet").mkdir()
    profile = serving.export_table(spark, str(tmp_path), "scan_log", f"{tmp_path}/out")
    assert_rows(profile, [(0, 0)], "row_count", "text_chars")


@pytest.mark.parametrize("alter", [False, True], ids=["lost-row", "altered-value"])
def test_export_verification_fails_when_files_differ_from_source(
    spark, tmp_path, alter
):
    data_dir = write_tables(
        tmp_path / "data", scan_log=[(1, "A", 0, day(0)), (2, "B", 0, day(0))]
    )
    write_rows = exports.write_rows

    # Simulate a corrupt export by dropping a row or changing a value.
    def write_corrupted_rows(df, output_dir):
        write_rows(df, f"{tmp_path}/whole")
        first, second = read_json_lines(tmp_path / "whole")
        records = [first, {**second, "port": 1}] if alter else [first]
        make_df(spark, "line string", zip(map(json.dumps, records))).write.text(
            output_dir
        )

    with mock.patch.object(exports, "write_rows", write_corrupted_rows):
        profile = serving.export_table(spark, data_dir, "scan_log", f"{tmp_path}/out")
    with pytest.raises(PySparkException, match="differs from the table"):
        profile.collect()


def test_copy_verification_fails_on_missing_rows_or_changed_values(spark, odd_dir):
    scans = read_table(spark, odd_dir, "scan_log")
    trimmed = scans.withColumn("serial_number", F.trim("serial_number"))
    for copy_df in (scans.offset(1), scans.limit(0), trimmed):
        with pytest.raises(PySparkException, match="differs from the table"):
            verify_and_profile_copy("scan_log", scans, copy_df).collect()


@pytest.mark.parametrize("name", ["feed_records", "../scan_log", "SCAN_LOG"])
def test_only_store_tables_can_be_exported(spark, odd_dir, tmp_path, name):
    with pytest.raises(ValueError, match="no stored table"):
        serving.export_table(spark, odd_dir, name, f"{tmp_path}/out")


def test_export_feed_range_filters_by_instant_and_writes_feed_format(spark, tmp_path):
    timestamps = [
        "2024-10-27T02:30:00+02:00",
        "2024-10-26T15:30:00-10:00",
        "2024-10-27T01:30:00.001",
    ]
    records = make_df(
        spark,
        "feed_records",
        [(n, "007", None, "", ts) for n, ts in enumerate(timestamps)],
    )
    start = "2024-10-27T02:00:00+01:00"
    end = "2024-10-27T01:30:00Z"
    serving.export_feed_range(records, start, end, f"{tmp_path}/out")
    assert read_json_lines(tmp_path / "out") == [
        {
            "recordId": 1,
            "serialNumber": "007",
            "logisticsPointId": None,
            "logisticsPointName": "",
            "updatedAt": "2024-10-27T02:30:00.000+01:00",
        }
    ]
    with pytest.raises(ValueError, match="required"):
        serving.export_feed_range(records, start, "", f"{tmp_path}/refused")
