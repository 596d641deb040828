"""Size thresholds at which an operator switches to a more distributed plan.

Each is a Spark session setting. Thresholds affect only plan selection, never the results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark session config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Keys with fewer rows than this are not worth splitting across tasks.
SLICE_ROWS = Limit("spark.sortyard.sliceRows", 100_000)

# Maximum measured size, in bytes, of a lookup table to broadcast.
BROADCAST_BYTES = Limit("spark.sortyard.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of batch ids or timestamps to inline in the plan as a literal for lookups.
INLINE_POINTS = Limit("spark.sortyard.inlinePoints", 50_000)
