"""Streaming jobs that ingest feed responses and keep the latest update per key."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sortyard.functions.times import HOUR, floor_timestamp
from sortyard.jobs.landing import land_responses
from sortyard.jobs.merging import get_active_state
from sortyard.operators.latest import latest_per_key
from sortyard.plans import state
from sortyard.plans.parcels import EVENT_ORDER
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.sources.commits import KeyedTable
from sortyard.sources.store import Store
from sortyard.streaming.base import StreamJob


class FeedIngestion(StreamJob):
    """Ingests each incoming response into the raw log atomically and exactly once."""

    name = "feed-landing"

    def __init__(self, responses: DataFrame, store: Store) -> None:
        super().__init__(responses, store.root)
        self._store = store

    def apply(self, batch: DataFrame, label: str) -> None:
        land_responses(self._store, batch, datetime.now(UTC))

    def result(self) -> DataFrame:
        return self._store.updates.own.read()


class HourlyLatest(StreamJob):
    """Maintains the latest update per parcel and event-time hour.

    The table resolves conflicts by event order rather than write order, so each micro-batch is
    deduplicated and upserted without reading existing rows.
    """

    name = "hourly-latest"
    _KEYS = ("hour_start", "serial_number")

    def __init__(self, updates: DataFrame, folder: str) -> None:
        df = state.to_state_rows(updates).withColumn(
            "hour_start", floor_timestamp("updated_at", HOUR)
        )
        super().__init__(df.drop("job_ref"), folder)
        self._latest = KeyedTable(
            self.spark,
            f"{folder}/hourly_latest",
            "hour_start timestamp, serial_number string, id bigint, numeration string, "
            "updated_at timestamp",
            keys=self._KEYS,
            precedence=EVENT_ORDER,
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._latest.upsert(latest_per_key(batch, self._KEYS, EVENT_ORDER), label)

    def result(self) -> DataFrame:
        return self._latest.read()


class StateMerge(StreamJob):
    """Upserts each parcel's latest state and publishes the active parcels after each micro-batch.

    Scanned and expired parcels remain in the state table, so a scanned parcel can become active
    again later. Batches are ordered by ``job_ref``, never by arrival order.
    """

    name = "state-merge"

    def __init__(
        self, updates: DataFrame, store: Store, retention: Retention = DEFAULT_RETENTION
    ) -> None:
        super().__init__(state.to_state_rows(updates), store.root)
        self._store = store
        self._retention = retention
        self._active = KeyedTable(
            self.spark, f"{store.root}/active_parcels", store.state.schema, state.PARCEL
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        store = self._store
        changes = store.state.upsert(
            latest_per_key(batch, state.PARCEL, state.UPDATE_ORDER), label
        )
        # A snapshot always includes its own batch's rows, so it identifies the latest batch so far.
        latest = state.get_latest_batch(
            changes.unionByName(self._active.read()), store.jobs.read()
        )
        self._active.replace(get_active_state(store, latest, self._retention), label)

    def result(self) -> DataFrame:
        return self._active.read()
