"""Tests for queries called with non-default arguments."""

from __future__ import annotations

import pytest

from sortyard.queries import audits, state
from tests.support.frames import assert_rows, write_tables
from tests.support.sorter import day


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    job_types = ["sort_map", "ingest", "ingest", "sort_map", "ingest", "ingest"]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        job_queue=[
            (job_id, job_type, "{}", day(job_id))
            for job_id, job_type in enumerate(job_types, start=1)
        ],
        ingest_raw=[
            (1, 2, "A", 1, "101", day(2), day(2)),
            (2, 3, "A", 1, "202", day(3), day(3)),
        ],
        ingest_acc=[
            (1, 2, "A", "101", day(2), day(2)),
            (2, 3, "A", "202", day(3), day(3)),
        ],
        sort_map=[(1, 1, "202", 4, day(1))],
        derived_cache=[(1, 2, 1, "A", 4, day(3))],
        notifications=[(1, "load_cache", day(3))],
    )


def test_backlog_filters_by_job_type_and_id_cutoff(spark, data_dir):
    backlog_df = audits.incomplete_batches(spark, data_dir, job_type="ingest", before=6)
    assert_rows(backlog_df, [(5, 1)], "job_id", "backlog_rank")


@pytest.mark.parametrize(
    ("hours", "status"), [(-1, "stale"), (1, "serving"), (2, "stale")]
)
def test_up_to_date_store_serves_until_routes_expire(spark, data_dir, hours, status):
    assert_rows(
        audits.store_status(spark, data_dir, day(3, hours)), [(status,)], "status"
    )


def test_state_is_empty_before_first_batch(spark, data_dir):
    snapshots_df = state.state_as_of(spark, data_dir, [day(1), day(2), day(9)])
    assert_rows(snapshots_df, [(day(2), "101"), (day(9), "202")], "as_of", "numeration")


def test_reads_prior_version_of_requested_snapshot(spark, data_dir):
    assert state.latest_prior_version(spark, data_dir, version=2).isEmpty()
    assert_rows(
        state.latest_prior_version(spark, data_dir, 4), [("A", 3, "202", day(3), False)]
    )
