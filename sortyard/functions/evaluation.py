"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap the named ``columns`` for a ``select`` so that downstream filters do not recompute them.

    Catalyst's predicate pushdown inlines the expressions a filter references, so text would be
    re-parsed for every predicate on the result. Wrapping them in a generator blocks the pushdown.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
