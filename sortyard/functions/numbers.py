"""Exact integer arithmetic and binary search over a constant array."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic; ``/`` would lose precision beyond 2**53."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed digits as an integer; return null on other input or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def constant_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Build a constant array in a single call, whereas ``F.lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(
    sorted_values: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the elements of ``sorted_values`` that are <= ``value``; return 0 if it is null.

    ``sorted_values`` must be in ascending order. Unlike ``Bucketizer``, this binary search also
    supports 64-bit hashes and arrays.
    """
    sorted_array = constant_array(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance_index(index: Column, step: Column) -> Column:
            can_advance = F.get(sorted_array, index + step - 1) <= target
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(constant_array(steps, "int"), F.lit(0), advance_index)

    # Bind the value to a lambda argument so it is evaluated once rather than at every step.
    return F.transform(F.array(value), binary_search)[0]
