"""Skew-resistant window functions.

A standard window sorts all rows of a key in one task, which fails for a placeholder barcode that
accounts for a third of a log, or for global row numbering. ``SlicedWindow`` splits such keys into
slices along the sort order, evaluates the window within each slice, and propagates one summary
row per slice to the other slices. Small keys are not split, and rows are still shuffled only once::

    window = SlicedWindow(scans, ["serial_number"], ["created_at", "id"])
    window.annotate(scans, number=row_number(), last_port=lag("port"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sortyard.functions.numbers import constant_array, count_at_most
from sortyard.limits import SLICE_ROWS
from sortyard.operators.skew import key_hash, sample_slice_boundaries, sort_key

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        local: computes the value within a slice, given the slice's window and the order columns.
        summary: computes a slice's partial aggregate, given the order columns.
        carry: computes the value carried into a slice, given the summaries and the window over
            a key's slices.
        combine: merges the local and carried values into the final result.
    """

    local: Callable[[WindowSpec, Sequence[str]], Column]
    summary: Callable[[Sequence[str]], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _offset_function(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish an adjacent null value from an adjacent row in another slice.
    wrapped = F.named_struct(F.lit("value"), value)
    return SlicedWindowFunction(
        local=lambda window, order_by: offset_fn(wrapped).over(
            window.orderBy(*order_by)
        ),
        summary=lambda order_by: boundary_fn(wrapped, F.struct(*order_by)),
        carry=lambda summary, key_window: offset_fn(summary).over(
            key_window.orderBy(_SLICE)
        ),
        combine=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def _running_aggregate(
    value: Column | str,
    agg_fn: Callable,
    combine_fn: Callable,
    direction: Callable = F.asc,
) -> SlicedWindowFunction:
    def build_frame(
        window: WindowSpec, order_by: Sequence[str], end: int
    ) -> WindowSpec:
        return window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, end
        )

    return SlicedWindowFunction(
        local=lambda window, order_by: agg_fn(value).over(
            build_frame(window, order_by, 0)
        ),
        summary=lambda order_by: agg_fn(value),
        carry=lambda summary, key_window: agg_fn(summary).over(
            build_frame(key_window, [_SLICE], -1)
        ),
        combine=combine_fn,
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.zeroifnull(own) + F.zeroifnull(carried)


def lag(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the previous row, or null for a key's first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the next row, or null for a key's last row."""
    return _offset_function(value, F.lead, F.min_by)


def first_value(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the key's first row. ``value`` must not be null."""
    return SlicedWindowFunction(
        local=lambda window, order_by: F.first(value).over(window.orderBy(*order_by)),
        summary=lambda order_by: F.min_by(value, F.struct(*order_by)),
        carry=lambda summary, key_window: F.first(summary).over(
            key_window.orderBy(_SLICE)
        ),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum ``value`` up to and including the current row, treating nulls as 0."""
    return _running_aggregate(value, F.sum, _null_safe_add)


def remaining_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum ``value`` from the current row to the key's last row, treating nulls as 0."""
    return _running_aggregate(value, F.sum, _null_safe_add, F.desc)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum non-null ``value`` up to and including the current row."""
    return _running_aggregate(value, F.max, F.greatest)


def remaining_min(value: Column | str) -> SlicedWindowFunction:
    """Return the minimum non-null ``value`` from the current row to the key's last row."""
    return _running_aggregate(value, F.min, F.least, F.desc)


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the key, as a bigint."""
    return running_sum(F.lit(1))


def key_count(value: Column | str) -> SlicedWindowFunction:
    """Count all rows of the key where ``value`` is not null."""

    def count_in_slice(window: WindowSpec, order_by: Sequence[str]) -> Column:
        # Use the same ordering as the other window columns so Spark computes them in one pass.
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return F.count(value).over(window.orderBy(*order_by).rowsBetween(*full_frame))

    return SlicedWindowFunction(
        local=count_in_slice,
        summary=lambda order_by: F.count(value),
        carry=lambda summary, key_window: F.sum(summary).over(key_window),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


class SlicedWindow:
    """A window sorted ascending within each key, with skewed keys split into slices.

    Args:
        rows: the DataFrame to sample slice boundaries from. Sampling scans it, so pass a stored
            table or a checkpoint. The boundaries can be reused for any DataFrame with the same
            columns and a similar key distribution.
        keys: the partition columns; empty for a global ordering.
        order_by: timestamp, integer or boolean columns that uniquely order the rows of a key.
        longest: a known upper bound on rows per key. Sampling is skipped if it fits in one slice.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        longest: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        fits_one_slice = longest is not None and longest <= SLICE_ROWS.of(
            rows.sparkSession
        )
        self._cuts = (
            [] if fits_one_slice else sample_slice_boundaries(rows, keys, order_by)
        )

    def annotate(
        self,
        rows: DataFrame,
        has_value: Column | None = None,
        /,
        **window_fns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add the named window columns to ``rows``.

        If all functions are ``running_*`` or ``remaining_*`` aggregates, ``has_value`` may select
        the rows with at least one non-null input. Slice summaries then use only those rows.
        """
        window = Window.partitionBy(*self._keys, _SLICE)
        local_cols = {
            name: fn.local(window, self._order) for name, fn in window_fns.items()
        }
        result = self.with_slices(rows).withColumns(local_cols)
        carried = dict.fromkeys(window_fns, F.lit(None))
        if self._cuts:
            # Safe to broadcast: one row per slice of a split key, bounded by the boundary count.
            carries = F.broadcast(self._carries(rows, has_value, window_fns))
            result = result.join(
                carries, F.struct(*self._keys, _SLICE) == F.col("_to"), "left"
            )
            carried = {name: F.col("_carry")[name] for name in window_fns}
        result = result.withColumns(
            {
                name: fn.combine(F.col(name), carried[name])
                for name, fn in window_fns.items()
            }
        ).drop("_to", "_carry")
        return result if _SLICE in rows.columns else result.drop(_SLICE)

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID column ``_slice``, which is 0 for keys that are not split.

        An existing ``_slice`` column is preserved, so repeated ``annotate`` calls share a shuffle.
        """
        if _SLICE in rows.columns:
            return rows
        if not self._cuts and self._keys:
            return rows.withColumn(_SLICE, F.lit(0))
        sort_key_col = sort_key(rows, self._keys, self._order)
        slice_id = count_at_most(self._cuts, sort_key_col, "array<bigint>")
        return rows.withColumn(_SLICE, F.when(self._is_cut(), slice_id).otherwise(0))

    def _is_cut(self) -> Column:
        if not self._keys:
            return F.lit(True)
        return key_hash(self._keys).isin(
            sorted({boundary[0] for boundary in self._cuts})
        )

    def _carries(
        self,
        rows: DataFrame,
        has_value: Column | None,
        window_fns: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        # A predicate on the key alone is pushed down through upstream windows to the scan.
        predicate = self._is_cut() if has_value is None else self._is_cut() & has_value
        summaries = (
            self.with_slices(rows.filter(predicate))
            .groupBy(_SLICE, *self._keys)
            .agg(
                *(
                    fn.summary(self._order).alias(name)
                    for name, fn in window_fns.items()
                )
            )
        )
        if has_value is not None:
            summaries = self._with_empty_slices(summaries, list(window_fns))
        key_window = Window.partitionBy(*self._keys)
        carry_cols = [
            fn.carry(F.col(name), key_window).alias(name)
            for name, fn in window_fns.items()
        ]
        return summaries.select(
            F.struct(*self._keys, _SLICE).alias("_to"),
            F.struct(*carry_cols).alias("_carry"),
        )

    def _with_empty_slices(
        self, summaries: DataFrame, column_names: Sequence[str]
    ) -> DataFrame:
        """Add null summaries for each key's missing slices so they also receive carried values."""
        hashes = [boundary[0] for boundary in self._cuts]
        row_hash = key_hash(self._keys)
        first_slice = F.array_position(constant_array(hashes), row_hash) - 1
        last_slice = count_at_most(hashes, row_hash)
        slice_id = F.col(_SLICE)
        exploded_id = F.col("_each")
        key_window = Window.partitionBy(*self._keys).orderBy(slice_id)
        # Each summary fills the gap after it; a key's first summary also fills the gap before it.
        fill_start = F.when(
            F.lag(slice_id).over(key_window).isNull(), first_slice.cast("int")
        ).otherwise(slice_id)
        fill_end = F.coalesce(F.lead(slice_id).over(key_window) - 1, last_slice)
        values = (
            F.when(exploded_id == slice_id, F.col(name)).alias(name)
            for name in column_names
        )
        return (
            summaries.withColumn("_slices", F.sequence(fill_start, fill_end))
            .withColumn("_each", F.explode("_slices"))
            .select(exploded_id.alias(_SLICE), *self._keys, *values)
        )


def annotate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    *,
    longest: int | None = None,
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add window columns to ``rows`` in one step. See ``SlicedWindow`` for the arguments."""
    return SlicedWindow(rows, keys, order_by, longest=longest).annotate(
        rows, **window_fns
    )
