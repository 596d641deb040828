"""Check the physical plan properties that let the main queries scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal
from sortyard.plans import history, lookups, maps, routes, state
from sortyard.sources.feeds import records_between
from sortyard.sources.store import Store
from sortyard.sources.tables import read_table
from tests.support.plans import get_physical_plan
from tests.support.sessions import create_session
from tests.support.sorter import day


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    """Return a table reader with auto-broadcast disabled, so only explicit hints apply."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    session = create_session(spark, spark_conf)
    return lambda name: read_table(session, odd_dir, name)


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_routing_shuffles_each_log_once_after_partial_aggregation(table):
    batch = state.get_latest_batch(table("ingest_raw"), table("job_queue"))
    active_df = state.build_snapshot_from_log(
        table("ingest_raw"), table("scan_log"), batch
    )
    plan = get_physical_plan(
        routes.assign_routes(active_df, maps.get_latest_version(table("sort_map")))
    )

    assert (
        extract_shuffle_keys(plan).count("serial_number")
        + extract_shuffle_keys(plan).count("scanned")
        == 2
    )
    assert "numeration" not in extract_shuffle_keys(plan)
    assert "partial_max(struct(job_ref" in plan
    assert "GreaterThanOrEqual(job_ref" in plan
    assert "GreaterThanOrEqual(created_at" in plan
    assert "logistics_point_id" not in plan


def test_freshness_check_has_no_shuffle_or_join(table):
    refreshes = lookups.announced_refreshes(table("notifications"))
    plan = get_physical_plan(
        lookups.with_freshness(table("lookup_requests"), refreshes)
    )
    assert not re.search("Exchange|Join|Python", plan)


def test_small_lookup_batch_filters_route_log_before_shuffle(table):
    requests_df = table("lookup_requests").withColumn("is_stale", F.lit(False))
    plan = get_physical_plan(
        lookups.answer(requests_df, routes.logged_routes(table("derived_cache")))
    )
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_replay_does_not_join_parcels_with_batches(table):
    runs_df = history.snapshot_runs(
        table("ingest_raw"), table("job_queue"), table("scan_log")
    )
    plan = get_physical_plan(runs_df)
    assert extract_shuffle_keys(plan) == ["serial_number", "serial_number"]
    assert not re.search("Join|Python|SinglePartition", plan)


def test_feed_range_filter_is_pushed_down_and_parses_timestamps_once(table):
    records_df = records_between(
        table("feed_records"), timestamp_literal(day(27)), timestamp_literal(day(28))
    )
    plan = get_physical_plan(records_df.filter(F.hour("updated_at") > 6))
    assert "GreaterThanOrEqual(updated_text,2024-10-27)" in plan
    assert plan.count("RLIKE") == 1


def test_version_filter_is_pushed_down(spark, odd_dir):
    assert "EqualTo(job_ref,7)" in get_physical_plan(
        Store(spark, odd_dir).snapshots.version(7)
    )
