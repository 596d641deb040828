"""Streaming jobs that refresh the served routes and use them to answer lookups."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.jobs.serving import answer_lookups
from sortyard.operators.axis import build_axis
from sortyard.operators.joins import lookup_join
from sortyard.operators.latest import high_water_mark, latest_per_key
from sortyard.operators.ordered import annotate, running_max
from sortyard.plans.lookups import with_freshness
from sortyard.plans.routes import last_routed_ports
from sortyard.plans.state import PARCEL
from sortyard.rules import ROUTE_TTL
from sortyard.session import checkpoint
from sortyard.sources.commits import AppendTable, KeyedTable
from sortyard.sources.store import Store
from sortyard.streaming.base import StreamJob

_CODES_SCHEMA = "serial_number string, job_ref bigint, id bigint, numeration string"
_ENTRIES_SCHEMA = "job_ref bigint, id bigint, numeration string, port int"


class RouteRefresh(StreamJob):
    """Recomputes all parcel routes after each incoming snapshot or map version.

    Versions normally arrive in ascending order, so a micro-batch reads only the new rows, the
    maps and each parcel's latest code. Late snapshot rows re-route only the affected parcels. A
    full rebuild is needed only when a map or an entire snapshot arrives out of order, since that
    affects every parcel. The result is independent of micro-batch boundaries.

    Attributes:
        derivations: one row per version, with the snapshot and map used to compute its routes.
    """

    name = "route-refresh"

    def __init__(self, snapshots: DataFrame, maps: DataFrame, store: Store) -> None:
        versions = snapshots.unionByName(maps, allowMissingColumns=True).drop(
            "created_at"
        )
        super().__init__(versions, store.root)
        spark, root = self.spark, store.root
        self._routes = store.routes
        self._received = AppendTable(spark, f"{root}/received_snapshots", _CODES_SCHEMA)
        self._maps = AppendTable(spark, f"{root}/received_maps", _ENTRIES_SCHEMA)
        self._codes = KeyedTable(
            spark, f"{root}/parcel_codes", _CODES_SCHEMA, PARCEL, ["job_ref", "id"]
        )
        self.derivations = KeyedTable(
            spark,
            f"{root}/derivations",
            "derivation bigint, state_job bigint, map_job bigint, refreshed_at timestamp",
            keys=["derivation"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.derivations.written(label) is not None:
            return
        is_map_entry = F.col("port").isNotNull()
        codes = self._received.append(batch.filter(~is_map_entry), label)
        map_entries = self._maps.append(batch.filter(is_map_entry), label)
        snapshots = codes.selectExpr("job_ref AS derivation", "job_ref AS state_job")
        maps = map_entries.selectExpr("job_ref AS derivation", "job_ref AS map_job")
        incoming = _merge_versions(snapshots, maps)
        if incoming.isEmpty():
            return
        existing = self.derivations.read().drop("refreshed_at")
        versions = _merge_versions(existing, incoming)
        self._reroute(codes, incoming, existing, versions, label)
        self._codes.upsert(latest_per_key(codes, PARCEL, ["job_ref", "id"]), label)
        self._record(existing, versions, label)

    def result(self) -> DataFrame:
        return self._routes.read()

    def _reroute(
        self,
        codes: DataFrame,
        incoming: DataFrame,
        existing: DataFrame,
        versions: DataFrame,
        label: str,
    ) -> None:
        version = F.col("derivation")
        is_map = F.col("map_job").isNotNull()
        max_version = high_water_mark(existing, version)
        is_in_order = (version > max_version) | (is_map & (version == max_version))
        late = incoming.filter(~is_in_order)
        rebuild_triggers = late.filter(is_map).union(
            late.join(existing, "derivation", "left_anti")
        )
        if max_version is None or not rebuild_triggers.isEmpty():
            self._routes.replace(self._routed(self._received.read(), versions), label)
            return

        late_keys = checkpoint(
            codes.filter(F.col("job_ref") <= max_version).select(*PARCEL).distinct()
        )
        change_dfs = []
        if not (in_order := incoming.filter(is_in_order)).isEmpty():
            routes = self._routed(self._codes.read().unionByName(codes), in_order)
            change_dfs.append(routes.join(late_keys, list(PARCEL), "left_anti"))
        if not late_keys.isEmpty():
            history = lookup_join(self._received.read(), late_keys, PARCEL, "left_semi")
            change_dfs.append(self._routed(checkpoint(history), versions))
        changed = checkpoint(reduce(DataFrame.unionByName, change_dfs))
        unrouted = late_keys.join(changed, list(PARCEL), "left_anti")
        current_routes = self._routes.read()
        # An upsert cannot delete a route, which is needed if a late row leaves a parcel unrouted.
        if (
            unrouted.isEmpty()
            or current_routes.join(unrouted, list(PARCEL), "left_semi").isEmpty()
        ):
            self._routes.upsert(changed, label)
        else:
            affected_keys = unrouted.union(changed.select(*PARCEL))
            unchanged = current_routes.join(affected_keys, list(PARCEL), "left_anti")
            self._routes.replace(
                unchanged.unionByName(changed, allowMissingColumns=True), label
            )

    def _routed(self, codes: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the final routes after running one derivation for each of ``versions``."""
        routes = last_routed_ports(
            latest_per_key(codes, [*PARCEL, "job_ref"], ["id"]),
            self._maps.read(),
            build_axis(versions, "derivation", distinct=False),
        )
        return routes.filter(F.col("derivation").isNotNull())

    def _record(self, existing: DataFrame, versions: DataFrame, label: str) -> None:
        """Upsert new derivations and those changed by a late-arriving version."""
        effective = annotate(
            versions,
            [],
            ["derivation"],
            state=running_max("state_job"),
            map=running_max("map_job"),
        ).select(
            "derivation",
            F.col("state").alias("state_job"),
            F.col("map").alias("map_job"),
        )
        changed = effective.subtract(existing).withColumn(
            "refreshed_at", F.current_timestamp()
        )
        self.derivations.upsert(changed, label)


def _merge_versions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs and return the max ``state_job`` and ``map_job`` per ``derivation``."""
    grouped = left.unionByName(right, allowMissingColumns=True).groupBy("derivation")
    return checkpoint(
        grouped.agg(*(F.max(col).alias(col) for col in ("state_job", "map_job")))
    )


class LookupResponder(StreamJob):
    """Answers each incoming lookup once from static routes, and logs every hit as a scan."""

    name = "lookup-answering"

    def __init__(
        self,
        requests: DataFrame,
        routes: DataFrame,
        refreshes: DataFrame,
        store: Store,
        ttl: timedelta = ROUTE_TTL,
    ) -> None:
        super().__init__(requests, store.root)
        self._routes = checkpoint(routes.select("serial_number", "port"))
        self._refreshes = refreshes
        self._store = store
        self._ttl = ttl

    def apply(self, batch: DataFrame, label: str) -> None:
        answer_lookups(
            self._store, with_freshness(batch, self._refreshes, self._ttl), self._routes
        )

    def result(self) -> DataFrame:
        return self._store.answers.read()
