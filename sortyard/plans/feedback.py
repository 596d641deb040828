"""Replay the feedback loop in which a lookup hit logs a scan that affects later lookups.

Barcodes are independent, and all lookups of a barcode against the same snapshot get the same
result. Lookups are therefore aggregated to one row per barcode and snapshot (a "visit"), and only
those rows are processed sequentially. Even a hot barcode has at most one visit per batch.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import MICROSECOND, shift
from sortyard.limits import SLICE_ROWS
from sortyard.operators.axis import build_axis
from sortyard.operators.joins import lookup_join, prefilter_by_keys, salted_join
from sortyard.operators.ordered import annotate, running_max
from sortyard.plans.history import batch_calendar
from sortyard.plans.lookups import to_answer_rows, is_stale
from sortyard.plans.maps import served_ports
from sortyard.plans.routes import assign_routes
from sortyard.plans.state import PARCEL, UPDATE_ORDER, is_aged, to_state_rows
from sortyard.rules import DEFAULT_RETENTION, ROUTE_TTL, Retention
from sortyard.session import checkpoint


def replay_lookups(
    requests: DataFrame,
    updates: DataFrame,
    jobs: DataFrame,
    map_entries: DataFrame,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Resolve each distinct request against the preceding snapshot, starting with no scans.

    Returns the requests, with the barcode as ``serial_number``, plus the ``snapshot_job`` used for
    each and, for a hit, the ``port`` from ``map_entries``.
    """
    calendar = batch_calendar(updates, jobs)
    lookups = requests.distinct().withColumnRenamed("barcode", "serial_number")
    lookups = checkpoint(
        calendar.clock.locate(lookups, position=shift("requested_at", -MICROSECOND))
    )
    state_rows = to_state_rows(prefilter_by_keys(updates, lookups, PARCEL))
    history = calendar.batches.locate(state_rows, position=F.col("job_ref"))
    visits = _visits(
        lookups, history.withColumn("scanned_at", F.lit(None)), calendar.batches.size
    )
    visits = calendar.clock.point_at(visits, clock=F.col("position"))
    visits = _filter_routable_visits(visits, F.col("update").isNull(), retention)
    hits = checkpoint(
        _resolve_hits(assign_routes(visits, map_entries), calendar.batches.size)
    )
    results = salted_join(lookups, hits, [*PARCEL, "position"], "left")
    return calendar.batches.point_at(results, snapshot_job=F.col("position")).drop(
        "position"
    )


def refresh_calendar(batches: DataFrame, maps: DataFrame, since: Column) -> DataFrame:
    """Return each time (``clock``) from ``since`` on at which a batch or map version was stored.

    ``state_job`` and ``map_job`` are the highest job ids as of that time. Both inputs need
    ``job_ref`` and ``created_at``. A map version counts as stored once its last entry is written.
    """
    created_at = F.col("created_at")
    versions = maps.groupBy(F.col("job_ref").alias("map")).agg(
        F.max(created_at).alias("created_at")
    )
    refresh_events = checkpoint(
        batches.unionByName(versions, allowMissingColumns=True)
        .groupBy(F.greatest(created_at, shift(since, -MICROSECOND)).alias("clock"))
        .agg(F.max("job_ref").alias("batch"), F.max("map").alias("map"))
    )
    latest_jobs = {"state_job": running_max("batch"), "map_job": running_max("map")}
    calendar = annotate(refresh_events, [], ["clock"], **latest_jobs).filter(
        F.col("clock") >= since
    )
    return checkpoint(calendar.select("clock", *latest_jobs))


def simulate_lookups(
    requests: DataFrame,
    refreshes: DataFrame,
    state_rows: DataFrame,
    scans: DataFrame,
    maps: DataFrame,
    retention: Retention = DEFAULT_RETENTION,
    ttl: timedelta = ROUTE_TTL,
) -> DataFrame:
    """Compute the ``status`` and ``port`` a live sorter would have returned for distinct requests.

    Each request uses the latest refresh at or before it. A refresh contains the ``state_rows``
    available at that time, excluding parcels that have aged out or are suppressed by earlier
    ``scans`` or hits. ``refreshes`` is the output of ``refresh_calendar``. State rows and scans
    take effect from their ``created_at``.
    """
    refresh_axis = build_axis(refreshes, "clock")
    position = F.col("position")
    created_at = F.col("created_at")
    lookups = refresh_axis.locate(requests, position=F.col("requested_at"))
    lookups = checkpoint(
        refresh_axis.point_at(lookups, clock=position)
        .withColumn("is_stale", is_stale(F.col("clock"), F.col("requested_at"), ttl))
        .withColumnRenamed("barcode", "serial_number")
        .drop("clock")
    )
    fresh_lookups = lookups.filter(~F.col("is_stale"))
    # A state row is visible to a refresh with the same timestamp; a scan only to the next one.
    history = state_rows.withColumn(
        "created_at", shift(created_at, -MICROSECOND)
    ).unionByName(
        scans.select(*PARCEL, created_at, created_at.alias("scanned_at")),
        allowMissingColumns=True,
    )
    history = refresh_axis.locate(
        prefilter_by_keys(history, fresh_lookups, PARCEL), position=created_at
    )
    visits = _visits(
        fresh_lookups,
        history.withColumn("position", position + 1),
        refresh_axis.size + 1,
    )
    visits = lookup_join(
        visits, refresh_axis.locate(refreshes, position=F.col("clock")), ["position"]
    )
    visits = _filter_routable_visits(
        visits, F.col("job_ref") != F.col("state_job"), retention
    )
    visits = lookup_join(visits, served_ports(maps), ["map_job", "numeration"])
    hits = checkpoint(_resolve_hits(visits, refresh_axis.size))
    results = salted_join(lookups, hits, [*PARCEL, "position"], "left")
    return to_answer_rows(results.withColumnRenamed("serial_number", "barcode"))


def _visits(lookups: DataFrame, history: DataFrame, num_positions: int) -> DataFrame:
    """Aggregate lookups into visits, each with the parcel's state and last scan as of that visit.

    ``history`` holds state rows and scans, each with the ``position`` at which it takes effect.
    """
    update = F.when(F.col("job_ref").isNotNull(), F.struct(*UPDATE_ORDER, "numeration"))
    events = (
        history.unionByName(lookups, allowMissingColumns=True)
        .groupBy(*PARCEL, "position")
        .agg(
            F.max(update).alias("update"),
            F.max(F.col("scanned_at").cast("timestamp")).alias("scanned_at"),
            F.max("requested_at").alias("last_asked"),
        )
    )
    running_aggs = {
        "state": running_max("update"),
        "last_scan": running_max("scanned_at"),
    }
    visits = annotate(
        events, PARCEL, ["position"], longest=num_positions + 1, **running_aggs
    )
    return visits.filter(F.col("last_asked").isNotNull()).select("*", "state.*")


def _filter_routable_visits(
    visits: DataFrame, is_carried: Column, retention: Retention
) -> DataFrame:
    """Keep the visits that hit unless suppressed by an earlier hit at or after ``hidden_since``.

    ``hidden_since`` is null for parcels in the snapshot's own batch, which scans never suppress.
    """
    clock = F.col("clock")
    scan_cutoff = shift(clock, -retention.scan_window)
    is_scanned = F.coalesce(F.col("last_scan") >= scan_cutoff, F.lit(False))
    is_evicted = is_carried & (is_aged(clock, retention.max_age) | is_scanned)
    return visits.filter(~is_evicted).withColumn(
        "hidden_since", F.when(is_carried, scan_cutoff)
    )


def _resolve_hits(visits: DataFrame, num_positions: int) -> DataFrame:
    """Return the visits that result in a hit.

    If the calendar is too long for a barcode's visits to fit in one row, it is processed in chunks.
    Each barcode's last hit is carried into the next chunk as a visit that cannot be suppressed.
    """
    chunk_size = SLICE_ROWS.of(visits.sparkSession)
    visits = visits.select(*PARCEL, "position", "last_asked", "hidden_since", "port")
    if num_positions <= chunk_size:
        return _accumulate_hits(visits).drop("last_asked")
    visits = checkpoint(visits)
    position = F.col("position")
    chunk_results = []
    carryover = visits.limit(0)
    for start in range(1, num_positions + 1, chunk_size):
        chunk = visits.filter(position.between(start, start + chunk_size - 1))
        hits = checkpoint(
            _accumulate_hits(chunk.unionByName(carryover, allowMissingColumns=True))
        )
        chunk_results.append(hits.filter(position >= start))
        carryover = hits.groupBy(*PARCEL).agg(
            F.max(position).alias("position"), F.max("last_asked").alias("last_asked")
        )
    return reduce(DataFrame.unionByName, chunk_results).drop("last_asked")


def _accumulate_hits(visits: DataFrame) -> DataFrame:
    def merge_visit(acc: Column, visit: Column) -> Column:
        with_hit = acc.withField("last_hit", visit["last_asked"])
        with_position = with_hit.withField(
            "passed", F.array_append(acc["passed"], visit["position"])
        )
        return (
            F.when(visit["hidden_since"].isNull(), with_hit)
            .when(acc["last_hit"] >= visit["hidden_since"], acc)
            .otherwise(with_position)
        )

    # Track only the hits that a scan could have suppressed; these are a scan window apart.
    initial_acc = F.struct(
        F.lit(None).cast("timestamp").alias("last_hit"),
        F.array().cast("array<bigint>").alias("passed"),
    )
    visit = F.struct("position", "last_asked", "hidden_since", "port")
    hits = F.aggregate(
        "visits",
        initial_acc,
        merge_visit,
        lambda acc: F.filter(
            "visits",
            lambda x: x["hidden_since"].isNull()
            | F.array_contains(acc["passed"], x["position"]),
        ),
    )
    return (
        visits.groupBy(*PARCEL)
        .agg(F.sort_array(F.collect_list(visit)).alias("visits"))
        .select(*PARCEL, F.inline(hits))
        .drop("hidden_since")
    )
