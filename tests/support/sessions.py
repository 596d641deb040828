"""Create sessions with isolated configuration on the shared test SparkContext."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from sortyard.limits import BROADCAST_BYTES, INLINE_POINTS, SLICE_ROWS

# Lower the hot key threshold to 12 rows, and disable broadcasting and axis inlining.
TIGHT_LIMITS = {
    SLICE_ROWS.setting: 12,
    BROADCAST_BYTES.setting: 0,
    INLINE_POINTS.setting: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# A time zone with daylight saving time and a fractional-hour UTC offset.
NON_UTC_TIME_ZONE = {"spark.sql.session.timeZone": "America/St_Johns"}


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session
