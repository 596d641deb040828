"""The full sorter pipeline as one restartable query: ingest, maps, merges, refreshes, lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import from_epoch_micros, shift
from sortyard.jobs import landing, routing, runs, serving
from sortyard.operators.latest import low_water_mark, value_range
from sortyard.plans import feedback
from sortyard.plans.state import is_aged, to_state_rows
from sortyard.rules import DEFAULT_RETENTION, ROUTE_TTL, Retention
from sortyard.session import checkpoint
from sortyard.sources.commits import AppendTable
from sortyard.sources.store import Store
from sortyard.streaming.base import StreamJob

# Event-time column for each input type.
_EVENT_TIME_COLUMNS = {
    "job": "created_at",
    "response": "started_at",
    "request": "requested_at",
}


class RoutingService(StreamJob):
    """Serves routes for a store's active parcels from streams of jobs, responses and lookups.

    The three inputs are unioned into one query, so the store has a single writer. Each micro-batch

    1. records new jobs, stores their maps and ingests new responses, each at its own event time;
    2. answers its lookups, logging each hit as a scan;
    3. publishes the routes, excluding the parcels just scanned.

    Lookups are answered in event time. Every ingested batch and every map refreshes the routes. A
    lookup sees the state, map and scans as of the preceding refresh, or is rejected if that refresh
    is older than ``ttl``. In-order input therefore gets the same answers regardless of micro-batch
    boundaries, and a backlog can be processed at any time. Answers are final: late-arriving data
    does not change them.
    """

    name = "routing-service"

    # Source tables for the three input streams.
    INPUTS = ("job_queue", "feed_responses", "lookup_requests")

    def __init__(
        self,
        jobs: DataFrame,
        responses: DataFrame,
        requests: DataFrame,
        store: Store,
        retention: Retention = DEFAULT_RETENTION,
        ttl: timedelta = ROUTE_TTL,
    ) -> None:
        events = jobs.select(F.struct("*").alias("job"))
        for kind, stream in (("response", responses), ("request", requests)):
            events = events.unionByName(
                stream.select(F.struct("*").alias(kind)), allowMissingColumns=True
            )
        super().__init__(events, store.root)
        self._store = store
        self._retention = retention
        self._ttl = ttl
        # Ingestion time and latest update time per batch, up to a given raw log commit.
        self._landings = AppendTable(
            self.spark,
            f"{store.root}/landings",
            "job_ref bigint, created_at timestamp, updated_at timestamp",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        store, batch = self._store, checkpoint(batch)
        jobs, responses, requests = (
            batch.dropna(subset=kind).select(f"{kind}.*")
            for kind in _EVENT_TIME_COLUMNS
        )
        stats = batch.agg(
            *(
                F.struct(
                    F.count(kind).alias("rows"),
                    F.max(F.unix_micros(f"{kind}.{time_col}")).alias("until"),
                ).alias(kind)
                for kind, time_col in _EVENT_TIME_COLUMNS.items()
            )
        ).first()

        if stats.job.rows:
            store.jobs.append(store.jobs.own.unseen(jobs, "id"))
            routing.store_pending_maps(store, now=None)
        if stats.response.rows:
            landing.land_responses(store, responses)
        if stats.request.rows:
            serving.record_answers(store, requests, self._answer)
        if max_event_times := [
            stat.until for stat in (stats.job, stats.response) if stat.rows
        ]:
            now = from_epoch_micros(max(max_event_times))
            runs.advance(
                store, now, retention=self._retention, scope=routing.Scope.ACTIVE
            )

    def result(self) -> DataFrame:
        """Return each known parcel's latest update, currently served port (if any) and hits."""
        store = self._store
        ports = routing.get_served_routes(store).select("serial_number", "port")
        hits = (
            store.scans.own.read()
            .groupBy("serial_number")
            .agg(F.count("*").alias("hits"), F.max("created_at").alias("last_hit"))
        )
        return (
            store.state.read()
            .join(ports, "serial_number", "left")
            .join(hits, "serial_number", "left")
            .select(
                "serial_number",
                F.col("job_ref").alias("source_job"),
                "numeration",
                "updated_at",
                "port",
                F.zeroifnull("hits").alias("hits"),
                "last_hit",
            )
        )

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Answer ``requests`` using only data visible to refreshes within the ``ttl`` lookback."""
        store = self._store
        retention = self._retention
        requests = checkpoint(requests)
        time_range = value_range(requests, F.unix_micros("requested_at")) or (0, 0)
        earliest, until = (
            F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in time_range
        )
        since = shift(earliest, -self._ttl)
        created_at = F.col("created_at")
        job_ref = F.col("job_ref")

        landings = self._note_landings()
        empty_responses = store.response_outcomes.read().filter(
            F.col("status") == landing.EMPTY
        )
        maps = store.maps.read().filter(created_at <= until)
        batches = landings.select(job_ref, created_at).union(
            empty_responses.select(job_ref, created_at)
        )
        refreshes = feedback.refresh_calendar(
            batches.filter(created_at <= until), maps, since
        )

        min_state_job = refreshes.agg(F.min("state_job")).scalar()
        relevant = landings.filter(
            (job_ref >= min_state_job) | ~is_aged(since, retention.max_age)
        )
        updates = self._inherited().union(
            to_state_rows(store.updates.own.read(), "created_at")
        )
        updates = updates.filter(
            (job_ref >= low_water_mark(relevant, job_ref)) & (created_at <= until)
        )
        scans = store.scans.read().filter(
            created_at.between(shift(since, -retention.scan_window), until)
        )
        return feedback.simulate_lookups(
            requests, refreshes, updates, scans, maps, retention, self._ttl
        )

    def _inherited(self) -> DataFrame:
        """Return the parcel state rows that predate the store's first job, with ``created_at``."""
        updates = to_state_rows(self._store.updates.inherited(), "created_at")
        return updates.unionByName(self._store.snapshots.inherited())

    def _note_landings(self) -> DataFrame:
        """Incrementally update the landings table from new raw log commits, and return it."""
        raw_log = self._store.updates
        commits = self._landings.commits()
        max_updated_at = F.max("updated_at").alias("updated_at")
        new_rows = raw_log.appended_after(int(commits[-1].label) if commits else 0)
        new_rows = new_rows.groupBy("job_ref", "created_at").agg(max_updated_at)
        if not commits:
            new_rows = new_rows.union(
                self._inherited()
                .groupBy("job_ref")
                .agg(F.max("created_at"), max_updated_at)
            )
        self._landings.append(new_rows, str(raw_log.own.last_commit()))
        return self._landings.read()
