"""Default business rules for the sorter. Every job lets its caller override them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# The upstream feed expects window bounds in this time zone.
FEED_ZONE = "Europe/Skopje"

# Length of the depot name prefix used as the depot code.
CODE_LENGTH = 3

# Routes not refreshed within this TTL are stale and are not served.
ROUTE_TTL = timedelta(minutes=80)

# A channel or depot with no events for longer than this is considered inactive.
SILENCE_LIMIT = timedelta(minutes=80)

# How much history to ingest on a cold start with an empty store.
STARTUP_LOOKBACK = timedelta(hours=2)


@dataclass(frozen=True)
class Retention:
    """Snapshot eviction rules for parcels that have no update in the current batch.

    Attributes:
        scan_window: how long a parcel is excluded after a scan before it becomes active again.
        max_age: maximum time since a parcel's last update before it expires.
    """

    scan_window: timedelta = timedelta(days=7)
    max_age: timedelta = timedelta(days=21)

    def __post_init__(self) -> None:
        if min(self.scan_window, self.max_age) < timedelta(0):
            raise ValueError("retention durations must not be negative")


DEFAULT_RETENTION = Retention()
