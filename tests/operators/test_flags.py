"""Tests that with_flag produces the same result as a left join."""

from __future__ import annotations

from sortyard.operators.flags import with_flag
from tests.support.frames import assert_rows
from tests.support.plans import get_physical_plan


def test_flags_are_exact_at_word_block_and_id_range_boundaries(either_spark):
    boundaries = (-(2**63) + 2, -4096, -64, 0, 32, 64, 4096, 2**33, 2**63 - 3)
    ids = [boundary + offset for boundary in boundaries for offset in range(-2, 3)]
    flags_by_id = {key: bool(index % 2) for index, key in enumerate(ids) if index % 3}
    keys = [*ids, ids[1], 10**15, None]
    df = either_spark.createDataFrame([(key,) for key in keys], "id bigint")
    flag_rows = [*flags_by_id.items(), (777, True), (None, True)]
    flags_df = either_spark.createDataFrame(flag_rows, "id bigint, flag boolean")

    flagged = with_flag(df, flags_df, "id", "flag")
    assert "Exchange hashpartitioning" not in get_physical_plan(flagged)
    assert_rows(flagged, [(key, flags_by_id.get(key)) for key in keys])
