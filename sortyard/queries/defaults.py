"""Default query timestamps, chosen for data from autumn 2024."""

from datetime import UTC, datetime

NOW = datetime(2024, 10, 30, 14, 30, tzinfo=UTC)

EVICTION_TIME = datetime(2024, 9, 22, tzinfo=UTC)
WEEKLY_NOONS = tuple(datetime(2024, 10, day, 12, tzinfo=UTC) for day in (1, 8, 15, 22))
EXPORT_TIMES = tuple(datetime(2024, 10, 24, hour, 30, tzinfo=UTC) for hour in (12, 14))

# This range spans the end of daylight saving time.
FEED_RANGE_FROM = "2024-10-27T02:00:00+02:00"
FEED_RANGE_TO = "2024-10-28T12:00:00+01:00"

# Models are trained on data from before these cutoffs.
GHOST_TRAINING_END = datetime(2024, 9, 28, tzinfo=UTC)
MOVE_TRAINING_END = datetime(2024, 10, 15, tzinfo=UTC)
FORECAST_START = datetime(2024, 10, 17, tzinfo=UTC)
