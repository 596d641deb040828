"""Built-in queries that take a SparkSession and a data directory and return a DataFrame.

Queries never modify the data directory. Those that run a job write to a new store in the shared
directory and return the written data. Other arguments default to the example data's time period.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sortyard.queries import (
    audits,
    estimates,
    ingest,
    reports,
    routing,
    serving,
    state,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            ingest,
            state,
            routing,
            serving,
            audits,
            reports,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
