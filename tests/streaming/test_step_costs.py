"""Test that each micro-batch reads and rewrites only the data affected by its new rows."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sortyard.functions.times import DAY, epoch_micros, duration_micros
from sortyard.queries import streams
from sortyard.sources.commits import KeyedTable, PartitionedTable
from sortyard.sources.store import Store
from tests.support.arrivals import append_table_file
from tests.support.frames import assert_rows
from tests.support.plans import get_physical_plan
from tests.support.rows import numbered
from tests.support.sorter import day


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (streams.stream_port_load, {2, 32}),
        (streams.stream_update_scan_match, {1, 2, 3, 31, 32}),
    ],
)
def test_late_row_reads_only_affected_day_partitions(spark, tmp_path, query, days):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    append_table_file(input_dir, "ingest_raw", [])
    append_table_file(
        input_dir,
        "scan_log",
        numbered(*(("A", 1, day(day_offset, 12)) for day_offset in range(32))),
    )
    query(spark, str(input_dir), output_dir)

    # Deliberately corrupt the other day partitions so a micro-batch that reads them fails.
    for file in (tmp_path / "out").glob("*/*/period=*/*.parquet"):
        period = int(file.parent.name.removeprefix("period="))
        if period - epoch_micros(day(0)) // duration_micros(DAY) not in days:
            file.write_text("damaged")

    scanned_periods = []
    original_read_periods = PartitionedTable.read_periods

    def spy_read_periods(table, periods):
        df = original_read_periods(table, periods)
        files = df.selectExpr("input_file_name()").collect()
        scanned_periods.extend(
            int(re.search(r"period=(\d+)", file)[1]) for (file,) in files
        )
        return df

    append_table_file(
        input_dir, "scan_log", [(40, "A", 1, day(2, 12)), (41, "A", 1, day(32, 12))]
    )
    with mock.patch.object(PartitionedTable, "read_periods", spy_read_periods):
        query(spark, str(input_dir), output_dir)
    assert {
        period - epoch_micros(day(0)) // duration_micros(DAY)
        for period in scanned_periods
    } == days


def test_updates_and_scans_are_matched_in_single_pass_over_log(tight_spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    hot_key_rows = [(hour, "A", day(0, hour)) for hour in range(100)]
    edge_case_rows = [
        (100, None, day(0)),
        (100, None, day(0)),
        (101, "A", None),
        (102, "", day(0)),
    ]
    append_table_file(
        input_dir,
        "ingest_raw",
        [
            (n, 1, code, 1, "101", ts, ts)
            for n, code, ts in hot_key_rows + edge_case_rows
        ],
    )
    append_table_file(
        input_dir,
        "scan_log",
        numbered(("A", 0, day(2)), ("A", 1, None), (None, 2, day(0))),
    )
    original_upsert = KeyedTable.upsert
    with mock.patch.object(
        KeyedTable, "upsert", autospec=True, side_effect=original_upsert
    ) as mock_upsert:
        matches_df = streams.stream_update_scan_match(
            tight_spark, str(input_dir), output_dir
        )

    expected_matches = {
        hour: (1, 0, (48 - hour) * 3_600_000) for hour in range(24, 49)
    } | {100: (3, 2, 0)}
    assert_rows(
        matches_df,
        [
            (n, code, *expected_matches.get(n, [None] * 3))
            for n, code, _ in hot_key_rows + edge_case_rows
        ],
    )
    # The hot key is split into slices; data carried across slice boundaries comes from scan rows only.
    file_scans = re.findall(
        "FileScan parquet.*", get_physical_plan(mock_upsert.call_args.args[1])
    )
    assert sorted("IsNotNull(port)" in file_scan for file_scan in file_scans) == [
        False,
        True,
    ]


def test_partition_pruning_applies_to_all_completed_commits(spark, tmp_path, capsys):
    table = PartitionedTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)
    assert table.read_periods([1]).isEmpty()
    table.append(spark.range(0))
    assert table.read_periods([1]).isEmpty()
    table.append(spark.range(-2, 3))
    table.append(spark.range(3, 6))
    spark.range(7, 8).write.parquet(f"{tmp_path}/00000004_part__unfinished/period=1")

    pruned_df = table.read_periods([-1, 1])
    assert_rows(pruned_df, zip([-1, 1, 4]))
    assert_rows(table.read(), zip(range(-2, 6)))
    assert table.read_periods([]).isEmpty()
    pruned_df.explain()
    assert "PartitionFilters: [period" in capsys.readouterr().out


def test_later_snapshot_chunk_reroutes_only_its_own_parcels(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    ts = day(0)

    def append_and_refresh(*rows: tuple):
        append_table_file(input_dir, "ingest_acc", [(*row, ts, ts) for row in rows])
        return streams.stream_refresh_routes(spark, str(input_dir), output_dir)

    append_table_file(input_dir, "sort_map", numbered((1, "N", 4, ts), (1, "S", 0, ts)))
    append_and_refresh(
        (1, 2, "A", "N"), (2, 2, "B", "N"), (3, 2, "C", "N"), (4, 3, "D", "N")
    )
    expected_routes = [("A", 3, 1, 4), ("B", 3, 1, 0), ("C", 2, 1, 4)]
    assert_rows(
        append_and_refresh((5, 3, "B", "S"), (6, 3, "C", "none")),
        [*expected_routes, ("D", 3, 1, 4)],
    )
    assert_rows(
        Store(spark, output_dir).routes.written_after(1), zip("BC"), "serial_number"
    )
    assert_rows(append_and_refresh((7, 3, "D", "none")), expected_routes)
