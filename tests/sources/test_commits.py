from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sortyard.operators.latest import value_ranges
from sortyard.sources.commits import AppendTable, KeyedTable
from sortyard.sources.store import Store
from sortyard.sources.tables import read_table
from tests.support.frames import assert_rows, make_df, write_tables
from tests.support.sorter import day

VERSIONS_SCHEMA = "key string, version bigint, value string"


def test_failed_write_commits_no_rows_and_label_is_reusable(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    fail_on_last_row = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("broken")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(spark.range(8).select(fail_on_last_row.alias("id")), "first")
    assert table.read().isEmpty()
    assert table.append(spark.range(2), "first").count() == 2


def test_labeled_append_is_idempotent_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint, note string")
    table.append(spark.range(1), "first")
    snapshot_df = table.read()
    assert_rows(table.append(spark.range(5), "first"), [(0, None)])
    table.append(table.unseen(spark.range(3), "id"))
    assert_rows(snapshot_df, [(0, None)])
    assert_rows(table.read(), [(0, None), (1, None), (2, None)])


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )


def test_upsert_uses_precedence_and_breaks_ties_by_latest_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["key"], ["version"])
    table.upsert(
        make_df(
            spark,
            VERSIONS_SCHEMA,
            [("a", 2, "kept"), ("b", 1, "zz"), ("c", 1, "alone")],
        )
    )
    table.upsert(make_df(spark, VERSIONS_SCHEMA, [("a", 1, "older"), ("b", 1, "aa")]))
    assert_rows(table.read(), [("a", 2, "kept"), ("b", 1, "aa"), ("c", 1, "alone")])
    assert not table.superseded()

    table.replace(make_df(spark, VERSIONS_SCHEMA, [("a", 0, "all")]))
    assert_rows(table.read(), [("a", 0, "all")])
    assert len(table.superseded()) == 2


def test_repeated_upserts_trigger_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["key"])
    rows = [(f"key {version % 5}", version, "") for version in range(18)]
    for row in rows:
        table.upsert(make_df(spark, VERSIONS_SCHEMA, [row]))
    assert_rows(table.read(), rows[-5:])
    assert len(table.commits()) - len(table.superseded()) < 5


def test_log_appends_to_existing_table_with_increasing_ids(spark, tmp_path):
    data_dir = write_tables(tmp_path, scan_log=[(2**40, "delivered", 1, day(0))])
    scan_log = Store(spark, data_dir).scans
    for barcodes in (["second", "third"], [], ["fourth"]):
        scan_log.append(
            make_df(spark, "serial_number string", zip(barcodes)), now=day(1)
        )
    sorted_rows = read_table(spark, data_dir, "scan_log").orderBy("id").collect()
    assert [row.serial_number for row in sorted_rows] == [
        "delivered",
        "second",
        "third",
        "fourth",
    ]


def test_read_table_raises_for_unknown_or_missing_table(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        read_table(spark, str(tmp_path), "parcels")
    with pytest.raises(FileNotFoundError, match="scan_log"):
        read_table(spark, str(tmp_path), "scan_log")


def test_assigns_contiguous_ids_near_bigint_overflow(spark, tmp_path):
    last_id = 2**63 - 100
    store = Store(spark, write_tables(tmp_path, scan_log=[(last_id, "A", 0, day(0))]))
    ports_df = (
        spark.range(12, numPartitions=4).filter("id NOT BETWEEN 2 AND 6").toDF("port")
    )
    appended_df = store.scans.append(ports_df, now=day(1))
    assert_rows(
        appended_df, enumerate([0, 1, 7, 8, 9, 10, 11], last_id + 1), "id", "port"
    )


def test_outlier_does_not_widen_existing_key_scan_range(spark, tmp_path):
    incoming_df = spark.range(990, 1010).union(spark.range(5, 6))
    assert value_ranges(incoming_df, "id", 16) == [(5, 5), (990, 1008), (1009, 1009)]
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1000))
    assert_rows(table.unseen(incoming_df, "id"), zip(range(1000, 1010)))
