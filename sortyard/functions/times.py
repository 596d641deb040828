"""Timestamp expressions that are independent of the session time zone.

Spark truncates timestamps and adds days in the session time zone. This module computes on epoch
microseconds instead, so a day is always 24 hours and hours are aligned to UTC.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortyard.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 extended format with seconds, optional fractional seconds and an optional UTC offset.
ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return duration_micros(as_utc(dt) - _EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + micros * MICROSECOND


def truncate_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Round ``dt`` down to a multiple of ``interval`` since the epoch, in UTC."""
    return _EPOCH + (as_utc(dt) - _EPOCH) // interval * interval


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def shift(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_micros(delta))


def days_before(timestamp: Column | str, days: Column) -> Column:
    """Subtract ``days`` 24-hour periods from ``timestamp``; return null on overflow."""
    delta_micros = F.try_multiply(days.cast("bigint"), F.lit(duration_micros(DAY)))
    return F.timestamp_micros(F.try_subtract(F.unix_micros(timestamp), delta_micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the number of ``unit`` intervals from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), duration_micros(unit))


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counting from the epoch."""
    return floor_div(F.unix_micros(timestamp), duration_micros(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by ``time_bucket_index``."""
    return F.timestamp_micros(
        bucket_index.cast("bigint") * duration_micros(bucket_size)
    )


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string into a timestamp, truncated to milliseconds.

    An explicit offset is applied; otherwise UTC is assumed. Invalid dates and all other formats
    return null, including the many that a plain cast would accept.
    """
    base_ts = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d{1,3})", 1), 3, "0").try_cast("int")
    millis = F.when(text.contains("."), fraction).otherwise(0)
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    abs_offset_ms = (hours * 60 + minutes) * 60_000
    offset_ms = (
        F.when(sign == "+", abs_offset_ms)
        .when(sign == "-", -abs_offset_ms)
        .otherwise(0)
    )
    return F.when(
        text.rlike(ISO_TIME_PATTERN),
        F.timestamp_millis(F.unix_millis(base_ts) + millis - offset_ms),
    )


def format_iso(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format ``timestamp`` as ISO 8601 in ``time_zone``, with millisecond precision.

    The output includes the UTC offset in effect at that instant. Uses ``to_csv`` because it accepts
    a time zone, whereas ``date_format`` only supports the session time zone.
    """
    text = F.to_csv(
        F.struct(timestamp), {"timeZone": time_zone, "timestampFormat": _ISO_FORMAT}
    )
    return F.when(F.isnotnull(timestamp), text)
