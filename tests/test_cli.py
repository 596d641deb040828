from __future__ import annotations

import json

import pytest

from sortyard.cli import main
from sortyard.sources.store import Store
from tests.support.frames import assert_matches_sql, assert_rows, write_tables
from tests.support.sorter import day


def run(command: str, *args: str, **options: object) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *args, *flags])


def test_store_lifecycle_end_to_end(spark, tmp_path, capsys):
    changes = [("A", -20), ("B", 9.5), ("C", 10.5), ("D", 12.5)]
    data_dir = write_tables(
        tmp_path / "data",
        feed_records=[
            (record_id, barcode, 1, "101 - North", day(0, hour).isoformat())
            for record_id, (barcode, hour) in enumerate(changes)
        ],
        lookup_requests=[(1, "B", day(0, 11.5))],
    )
    store_dir = tmp_path / "store"
    map_file = tmp_path / "map.json"

    map_file.write_text('[{"numeration": "101", "port": 4}]')
    assert (
        run("start", store=store_dir, feed=data_dir, map=map_file, now=day(0, 10)) == 0
    )
    assert run("hourly", store=store_dir, feed=data_dir, now=day(0, 11)) == 0
    assert run("lookup", store=store_dir, data=data_dir) == 0
    assert (
        run("export-routes", store=store_dir, out=tmp_path / "stale", now=day(0, 13))
        == 1
    )
    assert run("catch-up", store=store_dir, feed=data_dir, now=day(0, 13)) == 0
    assert run("backfill", store=store_dir, feed=data_dir, days=0, now=day(0, 13)) == 1
    assert (
        run(
            "backfill",
            store=store_dir,
            feed=data_dir,
            days=1,
            offset_days=1,
            now=day(0, 13),
        )
        == 0
    )
    assert run("fill-gaps", store=store_dir, feed=data_dir, now=day(0, 13)) == 0
    map_file.write_text('[{"numeration": "101", "port": 5}]')
    assert (
        run(
            "publish-map", store=store_dir, map=map_file, scope="active", now=day(0, 14)
        )
        == 0
    )

    capsys.readouterr()
    assert run("status", store=store_dir, now=day(0, 14)) == 0
    assert "serving" in capsys.readouterr().out
    assert run("superseded", store=store_dir) == 0
    assert f"{store_dir}/routes/00000001_" in capsys.readouterr().out
    assert (
        run("export-routes", store=store_dir, out=tmp_path / "routes", now=day(0, 14))
        == 0
    )
    (exported_file,) = (tmp_path / "routes").glob("part-*")
    assert json.loads(exported_file.read_text()) == {"A": 5, "C": 5, "D": 5}
    assert (
        run("export-table", store=store_dir, table="scan_log", out=tmp_path / "scans")
        == 0
    )
    assert_rows(
        spark.read.json(f"{tmp_path}/scans"), [("B", 4)], "serial_number", "port"
    )


def test_route_command_writes_routes_to_output_dir(spark, odd_dir, tmp_path):
    assert run("route", data=odd_dir, out=tmp_path, scan_days=7, max_age_days=21) == 0
    routes_df = (
        Store(spark, str(tmp_path))
        .routes.read()
        .select("serial_number", "numeration", "port")
    )
    assert_matches_sql(routes_df, "route_parcels", odd_dir)


def test_ingest_and_export_row_counts_match_for_same_range(spark, odd_dir, tmp_path):
    bounds = {"since": "2024-10-30T14:00:00+01:00", "until": "2024-10-30T14:00:00Z"}
    assert run("export-feed", data=odd_dir, out=tmp_path / "range", **bounds) == 0
    assert run("ingest", store=tmp_path / "store", feed=odd_dir, **bounds) == 0
    ingested_df = Store(spark, f"{tmp_path}/store").updates.read()
    assert ingested_df.count() == spark.read.json(f"{tmp_path}/range").count() > 0


def test_ingests_requests_from_saved_responses_and_archives_store(spark, tmp_path):
    request = (1, "ingest", day(0).isoformat(), day(1).isoformat(), None, None, day(2))
    data_dir = write_tables(tmp_path / "data", api_requests=[request])
    store_dir = tmp_path / "store"
    (responses_dir := tmp_path / "saved").mkdir()
    assert (
        run("ingest-requests", store=store_dir, feed=responses_dir, data=data_dir) == 1
    )
    (responses_dir / "1.json").write_text("[]")
    assert (
        run("ingest-requests", store=store_dir, feed=responses_dir, data=data_dir) == 0
    )
    change = {"serialNumber": "A", "logisticsPointId": 1, "logisticsPointName": "101"}
    (responses_dir / "2.json").write_text(
        json.dumps([{**change, "updatedAt": day(1).isoformat()}])
    )
    assert run("replay", store=store_dir, responses=responses_dir) == 0
    assert (
        run(
            "archive",
            store=store_dir,
            out=tmp_path / "kept",
            archive=tmp_path / "archive",
        )
        == 0
    )
    assert_rows(
        Store(spark, f"{tmp_path}/kept").state.read(), [("A",)], "serial_number"
    )


def test_serve_answers_each_lookup_exactly_once(spark, odd_dir, tmp_path):
    assert run("serve", data=odd_dir, store=tmp_path) == 0
    assert_rows(
        Store(spark, str(tmp_path)).answers.read(), zip(range(400)), "request_id"
    )


def test_saves_query_result(spark, odd_dir, tmp_path):
    assert run("query", "current_routes", data=odd_dir, save=tmp_path / "out") == 0
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), "current_routes", odd_dir)


def test_rejects_unknown_query(odd_dir):
    with pytest.raises(SystemExit):
        run("query", "catalog", data=odd_dir)
