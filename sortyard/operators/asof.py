"""As-of join: annotate each row from the preceding or following events of its key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.operators.ordered import SlicedWindow, SlicedWindowFunction

_ORDER = ["_at", "_turn", "_spread"]


def asof_join(
    rows: DataFrame,
    events: DataFrame | Column,
    keys: Sequence[str],
    at: Column,
    event_at: Column,
    /,
    *,
    forward: bool = False,
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window columns to each row, computed over the events with the same key.

    Rows and events are unioned and sorted per key instead of joined pairwise, so the cost is
    linear in both inputs. Hot keys are split into slices, as in any ``SlicedWindow``.

    Args:
        rows: the rows to annotate. Each is returned exactly once.
        events: a DataFrame that shares only the key columns with ``rows``, or a non-null
            predicate that identifies the events within ``rows``. With a predicate, the input is
            scanned once for both, and ``columns`` must all be running or remaining functions.
        keys: the join keys; may be empty.
        at: the row timestamp. Nulls sort before every event.
        event_at: the event timestamp.
        forward: controls tie-breaking. By default, an event with the same timestamp as a row sorts
            before it and is visible to running functions. With ``forward``, it sorts after the
            row and is visible to remaining functions.
        columns: window functions over the event columns, which are null in ``rows``.
    """
    is_event = events if isinstance(events, Column) else None
    if is_event is None:
        sides = [(rows, at, F.lit(not forward)), (events, event_at, F.lit(forward))]
    else:
        sides = [(rows, F.when(is_event, event_at).otherwise(at), is_event == forward)]

    def union_sides(salt_fn: Callable[[DataFrame], Column]) -> DataFrame:
        with_sort_keys = (
            side.withColumns(
                {"_at": timestamp, "_turn": tiebreaker, "_spread": salt_fn(side)}
            )
            for side, timestamp, tiebreaker in sides
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), with_sort_keys
        )

    # Salting with a row hash lets rows with the same timestamp span several slices. Both hashes
    # have the same distribution, so choosing boundaries only needs to read keys and timestamps.
    window = SlicedWindow(
        union_sides(lambda _: F.xxhash64(F.monotonically_increasing_id())), keys, _ORDER
    )
    merged = union_sides(lambda side: F.xxhash64(*side.columns))
    annotated = window.annotate(merged, is_event, **columns)
    return annotated.filter(F.col("_turn") != forward).select(*rows.columns, *columns)
