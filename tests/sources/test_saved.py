"""Test that small response files are packed into few tasks and read the same via any path form."""

from __future__ import annotations

import json
from unittest import mock

import pytest

from sortyard.session import parallelism
from sortyard.sources.saved import SavedResponseFeed
from tests.support.frames import assert_rows
from tests.support.sessions import create_session
from tests.support.sorter import day


@pytest.mark.parametrize("location", ["saved", "save?"])
def test_small_files_are_packed_into_few_partitions(spark, tmp_path, location):
    spark = create_session(spark, {"spark.sql.files.maxPartitionBytes": "16m"})
    (responses_dir := tmp_path / "saved").mkdir()
    for response_id in range(64 * parallelism(spark)):
        (responses_dir / f"{response_id}.json").write_text(
            json.dumps([{"updatedAt": day(0).isoformat()}])
        )
    schema = "job_ref bigint, date_from timestamp, date_to timestamp"
    windows_df = spark.createDataFrame([(1, day(0), day(1))], schema)

    records_df = (
        SavedResponseFeed(spark, f"{tmp_path}/{location}").fetch(windows_df).records
    )
    assert records_df.rdd.getNumPartitions() <= 2 * parallelism(spark)
    assert_rows(
        records_df,
        [(int(file.stem),) for file in responses_dir.iterdir()],
        "response_id",
    )


def test_executor_listing_of_mounted_directory_matches_spark_reader(spark, tmp_path):
    (nested_dir := tmp_path / "saved" / "nested").mkdir(parents=True)
    # The file names and malformed bodies are synthetic test data.
    bodies = {
        "a b%#[+].json": b"\xff",
        "8.json": b"",
        "9.gz": b"[" + b" " * (5 << 20) + b"\n5]",
    }
    ignored_files = dict.fromkeys(
        ["_SUCCESS", ".hidden", "1.json._COPYING_", "nested/2.json"], b"junk"
    )
    for name, body in (bodies | ignored_files).items():
        (nested_dir.parent / name).write_bytes(body)
    expected_errors = [
        ("a%20b%25%23%5B+%5D.json", None, "not_an_array"),
        ("8.json", None, "empty_file"),
        ("9.gz", 0, "bad_updated_at"),
    ]

    assert_rows(
        SavedResponseFeed(spark, f"{tmp_path}/save?").problems(), expected_errors
    )
    with mock.patch.object(
        type(spark.range(0)), "inputFiles", side_effect=AssertionError
    ):
        assert_rows(
            SavedResponseFeed(spark, f"{tmp_path}/saved").problems(), expected_errors
        )


def test_reads_empty_and_partitioned_directories(spark, tmp_path):
    (partition_dir := tmp_path / "day=1").mkdir()
    assert SavedResponseFeed(spark, str(partition_dir)).problems().isEmpty()
    (partition_dir / "1.json").write_text("[{}]")
    assert_rows(
        SavedResponseFeed(spark, str(tmp_path)).problems(),
        [("1.json", 0, "bad_updated_at")],
    )
