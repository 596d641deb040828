"""Streaming jobs that detect inactive channels and depots.

Both keep session windows in Spark's state store, one row per session regardless of event count.
There is no watermark, so a late event can always extend a session or merge two sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import duration_micros, shift
from sortyard.operators.ordered import annotate, lead
from sortyard.rules import SILENCE_LIMIT
from sortyard.session import checkpoint
from sortyard.sources.commits import KeyedTable
from sortyard.streaming.base import StreamJob


class _InactivityMonitor(StreamJob):
    output_mode = "complete"
    # Merge sessions before the shuffle so a hot key's events are not all sent to one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, events: DataFrame, key: str, at: str, timeout: timedelta, folder: str
    ) -> None:
        sessions = events.groupBy(
            key, F.session_window(at, f"{duration_micros(timeout)} microseconds")
        ).agg(
            F.min(at).alias("first_at"),
            F.max(at).alias("last_at"),
            F.count("*").alias("signals"),
        )
        super().__init__(sessions.drop("session_window"), folder)
        self._limit = timeout

    def _with_silence(self, sessions: DataFrame) -> DataFrame:
        """Add ``went_silent``: whether the session timed out before the stream's latest event."""
        sessions = checkpoint(sessions)
        max_event_time = sessions.agg(F.max("last_at")).scalar()
        return sessions.withColumn(
            "went_silent", shift("last_at", self._limit) < max_event_time
        )


class ChannelInactivityMonitor(_InactivityMonitor):
    """Tracks the activity sessions of each notification channel."""

    name = "channel-silence"

    def __init__(
        self, notifications: DataFrame, folder: str, timeout: timedelta = SILENCE_LIMIT
    ) -> None:
        deduplicated = notifications.dropna().dropDuplicates(["notification_id"])
        super().__init__(deduplicated, "channel", "received_at", timeout, folder)
        self._periods = KeyedTable(
            self.spark,
            f"{folder}/channel_periods",
            "channel string, first_at timestamp, last_at timestamp, signals bigint, "
            "went_silent boolean",
            keys=["channel", "first_at"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._periods.replace(self._with_silence(batch), label)

    def result(self) -> DataFrame:
        return self._periods.read()


class DepotInactivityMonitor(_InactivityMonitor):
    """Tracks the inactivity gaps that follow each depot's sessions."""

    name = "depot-silence"

    def __init__(
        self, updates: DataFrame, folder: str, timeout: timedelta = SILENCE_LIMIT
    ) -> None:
        super().__init__(updates, "logistics_point_id", "updated_at", timeout, folder)
        self._silences = KeyedTable(
            self.spark,
            f"{folder}/depot_silences",
            "logistics_point_id bigint, last_heard timestamp, heard_again timestamp",
            keys=["logistics_point_id", "last_heard"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        sessions = annotate(
            self._with_silence(batch),
            ["logistics_point_id"],
            ["first_at"],
            heard_again=lead("first_at"),
        )
        gaps = sessions.filter("went_silent").withColumnRenamed("last_at", "last_heard")
        self._silences.replace(gaps, label)

    def result(self) -> DataFrame:
        return self._silences.read()
