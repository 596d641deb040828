"""Store route map versions, derive routes from them, and publish the served routes."""

from __future__ import annotations

import logging
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal
from sortyard.jobs.landing import LANDED, REJECTED, log_outcomes
from sortyard.jobs.merging import Snapshot, get_last_known_state, get_latest_snapshot
from sortyard.operators.axis import build_axis
from sortyard.operators.latest import high_water_mark, low_water_mark
from sortyard.plans import maps, routes
from sortyard.plans.state import latest_updates_per_batch
from sortyard.session import checkpoint
from sortyard.sources.store import Store

logger = logging.getLogger(__name__)


class Scope(StrEnum):
    """The set of parcels to serve routes for."""

    # All parcels ever merged. A parcel whose code is no longer mapped keeps its previous port.
    HISTORY = "history"
    # Only parcels in the latest snapshot that have a route in the latest map.
    ACTIVE = "active"


class _DerivationInputs(NamedTuple):
    """Inputs to a route derivation. Identical inputs share a label, so they are logged only once.

    If ``first_job`` is set, only parcels last updated in that batch or a later one are routed.
    """

    snapshot: Snapshot
    map_job: int | None
    scope: Scope
    first_job: int | None = None

    @property
    def label(self) -> str:
        prefix = self.scope if self.first_job is None else f"from-{self.first_job}"
        return f"{prefix}-map-{self.map_job}-state-{self.snapshot.job_ref}-{self.snapshot.version}"


def store_pending_maps(
    store: Store, now: datetime | None, through: int | None = None
) -> DataFrame:
    """Validate queued map versions, optionally up to job ``through``, and store the valid ones.

    A single invalid entry rejects the whole version. Earlier versions remain readable, and no
    version is stored twice. Records and returns each version's outcome and any rejection reason.
    If ``now`` is None, each version is timestamped with the time it was queued.
    """
    rejected = store.outcomes.read().filter(F.col("status") == REJECTED)
    versions = maps.pending_versions(store.jobs.read(), store.maps.results())
    if through is not None:
        versions = versions.filter(F.col("job_ref") <= through)
    is_valid = F.col("reason").isNull()
    versions = checkpoint(
        versions.join(rejected, "job_ref", "left_anti").withColumns(
            {
                "status": F.when(is_valid, LANDED).otherwise(REJECTED),
                "row_count": F.zeroifnull(F.array_size("entries")),
            }
        )
    )
    statuses = log_outcomes(versions, "map versions")
    if not statuses:
        return rejected.limit(0)
    # Write outcomes first: a version stays pending, and is retried, until its rows are stored.
    outcomes = store.outcomes.upsert(versions)
    if LANDED in statuses:
        map_entries = maps.version_entries(versions.filter(is_valid), "created_at")
        store.maps.append(map_entries.orderBy("job_ref", "pos"), now=now)
    return outcomes


def derive_routes(
    store: Store, now: datetime, scope: Scope = Scope.HISTORY
) -> DataFrame:
    """Append each parcel's candidate ports to the route log, once per snapshot/map version pair."""
    return _log_candidates(store, _get_next_derivation(store, scope), now)


def get_served_routes(store: Store) -> DataFrame:
    """Return the published routes, falling back to the route log before the first publish."""
    if store.routes.commits():
        return store.routes.read()
    return routes.logged_routes(store.route_log.inherited())


def refresh_routes(
    store: Store, now: datetime, scope: Scope = Scope.HISTORY
) -> DataFrame:
    """Refresh the served routes if the state or map has changed, and return the recomputed routes.

    Logs the derivation, publishes the routes, then records the refresh. The routes count as
    outdated until that last write, so an interrupted run is completed by the next one.
    """
    derivation = _get_next_derivation(store, scope)
    if not _needs_refresh(store, derivation):
        return store.routes.read().limit(0)
    label = f"{store.refreshes.last_commit() + 1}-{derivation.label}"
    state_job = F.lit(derivation.snapshot.job_ref)
    map_job = F.lit(derivation.map_job)
    derived_routes = (
        _log_candidates(store, _narrow_to_changed_parcels(store, derivation), now)
        .filter("is_served")
        .withColumn("derivation", F.greatest(state_job, map_job))
    )
    if scope == Scope.ACTIVE:
        published_routes = store.routes.replace(derived_routes, label)
    else:
        published_routes = _upsert_routes(store, derived_routes, label)
    refresh_record = store.spark.range(1, numPartitions=1).withColumns(
        {
            "state_job": state_job,
            "map_job": map_job,
            "refreshed_at": timestamp_literal(now),
            "scope": F.lit(str(scope)),
            "state_commit": F.lit(store.state.last_commit()),
        }
    )
    store.refreshes.append(refresh_record, label)
    logger.info(
        "Routed snapshot %s by map %s", derivation.snapshot.job_ref, derivation.map_job
    )
    return published_routes


def reroute_known_parcels(store: Store) -> DataFrame:
    """Reroute all landed parcels using the latest map, without waiting for a merge."""
    map_job = high_water_mark(store.maps.read(), "job_ref")
    new_routes = routes.assign_routes(
        get_last_known_state(store), store.maps.version(map_job)
    )
    label = f"row-{store.updates.last_id()}-map-{map_job}"
    return _upsert_routes(
        store, new_routes.withColumn("derivation", F.col("map_job")), label
    )


def rebuild_routes(store: Store) -> DataFrame:
    """Rebuild and publish the routes as if they had been derived after every batch and map version.

    In the result, ``is_leftover`` flags routes that the latest derivation did not refresh.
    """
    updates = store.updates.read()
    map_entries = store.maps.read()
    versions = checkpoint(
        updates.select("job_ref").union(map_entries.select("job_ref")).distinct()
    )
    derivations = build_axis(versions, "job_ref", distinct=False)
    served = store.routes.replace(
        routes.last_routed_ports(
            latest_updates_per_batch(updates), map_entries, derivations
        )
    )
    is_leftover = F.col("derivation") < high_water_mark(versions, "job_ref")
    return served.withColumn("is_leftover", is_leftover)


def _get_next_derivation(store: Store, scope: Scope) -> _DerivationInputs:
    return _DerivationInputs(
        get_latest_snapshot(store), high_water_mark(store.maps.read(), "job_ref"), scope
    )


def _narrow_to_changed_parcels(
    store: Store, derivation: _DerivationInputs
) -> _DerivationInputs:
    """Restrict a derivation to parcels whose route may differ from the served one.

    The history scope never deletes routes, so while the map is unchanged only batches merged since
    the last refresh matter. An hourly refresh then processes just one hour of updates.
    """
    refresh_commits = store.refreshes.commits()
    if derivation.scope == Scope.ACTIVE or not refresh_commits:
        return derivation
    last_refresh = store.refreshes.read(refresh_commits[-1:]).first()
    if (last_refresh.scope, last_refresh.map_job) != (
        derivation.scope,
        derivation.map_job,
    ):
        return derivation
    changes = store.state.written_after(last_refresh.state_commit)
    return derivation._replace(first_job=low_water_mark(changes, "job_ref"))


def _get_parcels_to_route(store: Store, derivation: _DerivationInputs) -> DataFrame:
    """Return the parcels to route, with the snapshot row ``id`` for those in the snapshot."""
    snapshot, _, scope, first_job = derivation
    if scope == Scope.ACTIVE:
        return snapshot.rows
    if not store.merged_batches.commits():
        return routes.last_inserted(store.snapshots.read())

    def filter_changed(df: DataFrame, job_col: str = "job_ref") -> DataFrame:
        return df if first_job is None else df.filter(F.col(job_col) >= first_job)

    # Read the state table instead of the snapshot history, which grows with every batch.
    parcel_state = filter_changed(store.state.read(prune=filter_changed))
    parcels = parcel_state.select(
        "serial_number", "numeration", F.lit(snapshot.job_ref).alias("job_ref")
    )
    snapshot_row_ids = filter_changed(snapshot.rows, "source_job").select(
        "serial_number", "id"
    )
    return parcels.join(snapshot_row_ids, "serial_number", "left")


def _log_candidates(
    store: Store, derivation: _DerivationInputs, now: datetime
) -> DataFrame:
    map_entries = store.maps.version(derivation.map_job)
    candidates = routes.route_candidates(
        _get_parcels_to_route(store, derivation), map_entries
    )
    # Ids are assigned in this order, so the served entry is each parcel's last row in the log.
    sorted_candidates = candidates.sortWithinPartitions("serial_number", "sortmap_ref")
    return store.route_log.append(sorted_candidates, derivation.label, now)


def _needs_refresh(store: Store, derivation: _DerivationInputs) -> bool:
    """Return whether the inputs have changed since the last refresh.

    Before the first refresh, compares against the versions referenced by the route log.
    """
    if refresh_commits := store.refreshes.commits():
        return not refresh_commits[-1].label.endswith(derivation.label)
    if not store.route_log.has_inherited:
        return True
    route_log = store.route_log.inherited()
    for foreign_key, table, latest_job in (
        ("sortmap_ref", store.maps, derivation.map_job),
        ("acc_ref", store.snapshots, derivation.snapshot.job_ref),
    ):
        last_routed_job = high_water_mark(
            routes.routed_versions(route_log, foreign_key, table.read()), "job_ref"
        )
        if last_routed_job is None or latest_job > last_routed_job:
            return True
    return False


def _upsert_routes(store: Store, new_routes: DataFrame, label: str) -> DataFrame:
    if store.route_log.has_inherited and not store.routes.commits():
        store.routes.upsert(get_served_routes(store), "from-route-log")
    return store.routes.upsert(new_routes, label)
