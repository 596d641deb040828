from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sortyard.limits import BROADCAST_BYTES
from sortyard.operators.joins import lookup_join, salted_join
from tests.support.frames import make_df, collect_rows
from tests.support.plans import get_physical_plan
from tests.support.sessions import TIGHT_LIMITS, create_session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(either_spark, how):
    keys = random.Random(1).choices(["busy", "busy", "unknown", None, "a", "b"], k=200)
    df = make_df(either_spark, "id bigint, key string", enumerate(keys))
    lookup_df = make_df(
        either_spark, "key string, since bigint", [("busy", 0), ("busy", 90), ("a", 50)]
    )
    assert collect_rows(lookup_join(df, lookup_df, ["key"], how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )

    condition = F.col("id") >= F.col("since")
    expected = df.join(
        lookup_df, (df["key"] == lookup_df["key"]) & condition, how
    ).drop(lookup_df["key"])
    assert collect_rows(
        lookup_join(df, lookup_df, ["key"], how, where=condition)
    ) == collect_rows(expected)


def test_lookup_table_is_broadcast_only_within_size_threshold(spark):
    session = create_session(spark, TIGHT_LIMITS | {BROADCAST_BYTES.setting: 1000})

    def get_join_plan(text: str) -> str:
        lookup_df = make_df(session, "id bigint, text string", [(1, text)])
        return get_physical_plan(lookup_join(session.range(5), lookup_df, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "Broadcast" not in get_join_plan("long" * 1000)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    settings = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    session = create_session(spark, TIGHT_LIMITS | settings)
    num_rows = 30_000
    df = session.range(num_rows).withColumn("key", F.expr("IF(id % 3 = 0, 0, id)"))
    joined = salted_join(df, session.range(num_rows).toDF("key"), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < num_rows / 10


def test_salted_join_rejects_join_type_that_duplicates_replicated_rows(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
