"""String expressions for depot names and barcodes. Values are never trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortyard.rules import CODE_LENGTH


def depot_code(name: Column | str = "logistics_point_name") -> Column:
    """Extract a depot's route map key: the first ``CODE_LENGTH`` code points of its name."""
    return F.substring(name, 1, CODE_LENGTH)
