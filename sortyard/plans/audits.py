"""Store audits: job backlog, data freshness and integrity checks."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal
from sortyard.operators.asof import asof_join
from sortyard.operators.ordered import annotate, row_number, running_max, running_sum
from sortyard.operators.ranks import count_finished_predecessors
from sortyard.plans.lookups import announced_refreshes, is_stale
from sortyard.plans.maps import pending_versions
from sortyard.plans.routes import routed_versions
from sortyard.plans.state import with_late_flag
from sortyard.plans.windows import job_windows, last_window_end, loaded_jobs
from sortyard.rules import CODE_LENGTH
from sortyard.schemas import INGEST_JOB, MAP_JOB
from sortyard.session import checkpoint

_WATERMARK_COLS = ("state_job", "map_job", "routed_state_job", "routed_map_job")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def job_completions(
    snapshots: DataFrame, maps: DataFrame, merged_batches: DataFrame
) -> DataFrame:
    """Return the time of each job's first output: a snapshot (ingest job) or entries (map job).

    A batch that was merged together with later ones has no snapshot, but is in ``merged_batches``.
    """
    sources = ((snapshots, INGEST_JOB), (merged_batches, INGEST_JOB), (maps, MAP_JOB))
    outputs = (
        df.select(
            F.col("job_ref").alias("id"),
            F.lit(job_type).alias("job_type"),
            "created_at",
        )
        for df, job_type in sources
    )
    completed_at = F.min("created_at").alias("completed_at")
    return _union_by_name(*outputs).groupBy("id", "job_type").agg(completed_at)


def backlog(jobs: DataFrame, completions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return incomplete jobs, ranked oldest first, with their landed raw row counts."""
    incomplete_jobs = checkpoint(
        jobs.join(completions, ["id", "job_type"], "left_anti")
    )
    raw_counts = updates.groupBy(F.col("job_ref").alias("id")).count()
    return (
        annotate(incomplete_jobs, [], ["id"], backlog_rank=row_number())
        .join(raw_counts, "id", "left")
        .select(
            F.col("id").alias("job_id"),
            "backlog_rank",
            "job_type",
            "payload",
            F.zeroifnull("count").alias("raw_rows"),
        )
    )


def status_at_arrival(
    jobs: DataFrame,
    completions: DataFrame,
    snapshots: DataFrame,
    maps: DataFrame,
    route_log: DataFrame,
) -> DataFrame:
    """Return the store status as of each job's enqueue time.

    The status is ``pending`` if earlier jobs are unfinished, ``behind`` if routes lag their inputs,
    else ``current``. Only jobs with a smaller id and output written by that time are considered.
    """
    completions = checkpoint(completions)
    job_count = jobs.count()
    is_ingest = F.col("job_type") == INGEST_JOB
    queue = checkpoint(
        annotate(
            jobs.drop("payload").join(completions, ["id", "job_type"], "left"),
            [],
            ["id"],
            longest=job_count,
            position=row_number(),
            ingest_jobs=running_sum(is_ingest.cast("int")),
        )
    )
    watermark_updates = [
        completions.select(
            F.col("completed_at").alias("at"),
            F.when(is_ingest, F.col("id")).alias("state_job"),
            F.when(~is_ingest, F.col("id")).alias("map_job"),
        ),
        routed_versions(route_log, "acc_ref", snapshots).toDF("routed_state_job", "at"),
        routed_versions(route_log, "sortmap_ref", maps).toDF("routed_map_job", "at"),
    ]
    events = checkpoint(_union_by_name(*watermark_updates))
    watermarks = {name: running_max(f"advance.{name}") for name in _WATERMARK_COLS}
    jobs_with_watermarks = asof_join(
        queue,
        events.select("at", F.struct(*_WATERMARK_COLS).alias("advance")),
        [],
        F.col("created_at"),
        F.col("at"),
        **watermarks,
    )
    finished_counts = count_finished_predecessors(
        queue, "position", "completed_at", "created_at", job_count
    )
    pending_count = F.col("position") - 1 - F.col("finished")
    status = (
        F.when(pending_count > 0, "pending")
        .when(_is_behind(), "behind")
        .otherwise("current")
    )
    return (
        jobs_with_watermarks.join(finished_counts, "position")
        .withColumns({name: F.zeroifnull(name) for name in _WATERMARK_COLS})
        .select(
            F.col("id").alias("job_id"),
            (F.col("ingest_jobs") > is_ingest.cast("int")).alias("has_ingest"),
            pending_count.alias("pending_jobs"),
            *_WATERMARK_COLS,
            status.alias("status"),
        )
    )


def inferred_refreshes(
    route_log: DataFrame,
    snapshots: DataFrame,
    maps: DataFrame,
    notifications: DataFrame,
) -> DataFrame:
    """Return each ``state_job`` and ``map_job`` in the route log, and each ``refreshed_at``."""
    return _union_by_name(
        routed_versions(route_log, "acc_ref", snapshots).toDF("state_job", "at"),
        routed_versions(route_log, "sortmap_ref", maps).toDF("map_job", "at"),
        announced_refreshes(notifications),
    ).drop("at")


def store_status(
    jobs: DataFrame,
    updates: DataFrame,
    snapshots: DataFrame,
    maps: DataFrame,
    refreshes: DataFrame,
    resolved_jobs: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return a single health check row with the progress of each pipeline stage.

    ``status`` identifies the first lagging stage: ``unfetched`` if a queued window has no data
    loaded yet, ``pending_map`` if a valid map is not stored, ``unmerged`` if a batch has landed
    after the latest snapshot, ``behind`` if the state or map is newer than the routes, ``stale``
    if lookups are rejected at ``as_of``, else ``serving``.

    Jobs that cannot produce data do not count as pending, nor do ``resolved_jobs`` (empty or
    rejected). ``refreshes`` is the store's refresh log or the output of ``inferred_refreshes``.
    """
    unfetched_windows = (
        job_windows(jobs)
        .filter(F.col("date_from") <= F.col("date_to"))
        .join(loaded_jobs(updates, snapshots, resolved_jobs), "job_ref", "left_anti")
    )
    pending_maps = pending_versions(jobs, maps).filter(F.col("reason").isNull())

    def get_max_job_id(df: DataFrame, job_col: str = "job_ref") -> Column:
        return F.zeroifnull(df.agg(F.max(job_col)).scalar())

    past_refreshes = refreshes.filter(F.col("refreshed_at") <= timestamp_literal(as_of))
    watermarks = last_window_end(jobs).select(
        get_max_job_id(jobs, "id").alias("last_job"),
        F.col("date_to").alias("resume_point"),
        get_max_job_id(updates).alias("landed_job"),
        get_max_job_id(snapshots).alias("state_job"),
        get_max_job_id(maps).alias("map_job"),
        get_max_job_id(refreshes, "state_job").alias("routed_state_job"),
        get_max_job_id(refreshes, "map_job").alias("routed_map_job"),
        past_refreshes.agg(F.max("refreshed_at")).scalar().alias("last_refresh"),
        unfetched_windows.agg(F.count("*")).scalar().alias("unfetched_windows"),
        pending_maps.agg(F.count("*")).scalar().alias("pending_maps"),
    )
    status = (
        F.when(F.col("unfetched_windows") > 0, "unfetched")
        .when(F.col("pending_maps") > 0, "pending_map")
        .when(F.col("landed_job") > F.col("state_job"), "unmerged")
        .when(_is_behind(), "behind")
        .when(is_stale(F.col("last_refresh"), timestamp_literal(as_of)), "stale")
        .otherwise("serving")
    )
    return watermarks.withColumn("status", status)


def _is_behind() -> Column:
    state_job, map_job, routed_state_job, routed_map_job = map(F.col, _WATERMARK_COLS)
    return (state_job > routed_state_job) | (map_job > routed_map_job)


def _summarize_check(
    check_name: str, counts: DataFrame, violation_count: Column
) -> DataFrame:
    """Sum ``count`` and ``violation_count`` over ``counts`` into a single report row."""
    return counts.agg(
        F.lit(check_name).alias("check_name"),
        F.zeroifnull(F.sum("count")).alias("rows_checked"),
        F.zeroifnull(F.sum(violation_count)).alias("violations"),
    )


def _check_condition(check_name: str, df: DataFrame, is_violation: Column) -> DataFrame:
    counts = df.select(is_violation.cast("int").alias("bad"), F.lit(1).alias("count"))
    return _summarize_check(check_name, counts, F.col("bad"))


def _check_duplicates(check_name: str, df: DataFrame, *keys: str) -> DataFrame:
    return _summarize_check(check_name, df.groupBy(*keys).count(), F.col("count") - 1)


def _check_referential_integrity(
    check_name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Check that child rows with a non-null foreign key match a parent row on every column.

    The foreign key is the first column. Identical child rows are aggregated before the join.
    """
    join_keys = child_df.columns
    parent_keys = parent_df.toDF(*join_keys).withColumn("found", F.lit(True))
    counts = child_df.groupBy(*join_keys).count().join(parent_keys, join_keys, "left")
    return _summarize_check(
        check_name,
        counts,
        F.when(F.isnotnull(join_keys[0]) & F.isnull("found"), F.col("count")),
    )


def integrity_report(
    jobs: DataFrame,
    updates: DataFrame,
    snapshots: DataFrame,
    maps: DataFrame,
    route_log: DataFrame,
) -> DataFrame:
    """Return the number of rows checked and violations found for each store integrity rule."""
    ingest_jobs = jobs.filter(F.col("job_type") == INGEST_JOB).select("id")
    map_jobs = jobs.filter(F.col("job_type") == MAP_JOB).select("id")
    checks = [
        _check_referential_integrity("raw_job", updates.select("job_ref"), ingest_jobs),
        _check_referential_integrity(
            "state_job", snapshots.select("job_ref"), ingest_jobs
        ),
        _check_referential_integrity("map_job", maps.select("job_ref"), map_jobs),
        _check_referential_integrity(
            "route_state",
            route_log.select("acc_ref", "serial_number"),
            snapshots.select("id", "serial_number"),
        ),
        _check_referential_integrity(
            "route_entry",
            route_log.select("sortmap_ref", "port"),
            maps.select("id", "port"),
        ),
        _check_duplicates("state_repeat", snapshots, "job_ref", "serial_number"),
        _check_duplicates("map_repeat", maps, "job_ref", "numeration"),
        _check_condition(
            "code_length", snapshots, F.length("numeration") != CODE_LENGTH
        ),
        _check_condition("raw_order", with_late_flag(updates), F.col("is_late")),
    ]
    return reduce(DataFrame.union, checks)


def fingerprint(df: DataFrame) -> Column:
    """Build an aggregate of the row count and an order-independent checksum of all columns."""
    checksum = F.bit_xor(F.xxhash64(*df.columns))
    return F.concat_ws(":", F.count("*"), checksum).alias("fingerprint")


def verify_and_profile_copy(
    table_name: str, source: DataFrame | Observation, copy_df: DataFrame
) -> DataFrame:
    """Verify a copy of a stored table and return one row of summary statistics.

    Evaluating the result fails unless ``copy_df`` has the same row count and checksum as
    ``source``. To avoid rescanning the source, pass an ``Observation`` of its ``fingerprint``
    collected during the copy.
    """
    if isinstance(source, Observation):
        expected = F.lit(source.get["fingerprint"])
    else:
        expected = source.agg(fingerprint(source)).scalar()
    string_cols = [
        column for column, data_type in copy_df.dtypes if data_type == "string"
    ]
    char_count = sum(F.length(column).cast("bigint") for column in string_cols)
    profile = copy_df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.zeroifnull(F.sum(char_count)).alias("text_chars"),
        fingerprint(copy_df),
    )
    matches_source = F.col("fingerprint") == expected
    assertion = F.assert_true(
        matches_source, f"the copy of {table_name} differs from the table"
    )
    return profile.filter(assertion.isNull()).drop("fingerprint")
