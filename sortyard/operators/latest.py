"""Select the latest or earliest row per key, and compute column minimums and maximums."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, plus any named ``aggregates``.

    Partial aggregation reduces each input partition to one row per key before the shuffle,
    so hot keys do not cause skew.
    """
    return _select_per_key(rows, keys, order_cols, F.max, aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_cols``."""
    return _select_per_key(rows, keys, order_cols, F.min, {})


def _select_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    selected_row = agg_fn(F.struct(*order_cols, *value_cols)).alias("_winner")
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )


def high_water_mark(rows: DataFrame, column: Column | str) -> int | None:
    """Return the maximum of an integer column, or None if there are no rows."""
    return rows.agg(F.max(column)).first()[0]


def low_water_mark(rows: DataFrame, column: Column | str) -> int | None:
    """Return the minimum of an integer column, or None if there are no rows."""
    return rows.agg(F.min(column)).first()[0]


def value_range(rows: DataFrame, column: Column | str) -> tuple[int, int] | None:
    """Return the minimum and maximum of an integer column, or None if there are no rows."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return None if min_value is None else (min_value, max_value)


def value_ranges(
    rows: DataFrame, column: str, max_ranges: int
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` closed ranges that tightly cover an integer column's values."""
    min_value, max_value = value_range(rows, column) or (0, -1)
    if max_value - min_value < max_ranges:
        return [(min_value, max_value)]
    bucket = F.floor(
        (F.col(column).cast("double") - min_value)
        / float(max_value - min_value)
        * (max_ranges - 1)
    )
    bounds = (
        rows.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    return sorted((lower, upper) for _, lower, upper in bounds.collect())
