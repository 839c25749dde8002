from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitledger.operators.lookup import (
    derive_from_lookups,
    fits_broadcast,
    lookup,
    min_per_key,
)
from pitledger.operators.updates import latest_per_key, update_from, update_where
from tests.support.tables import (
    NO_BROADCAST,
    create_df,
    physical_plan,
    settings,
    tuples,
)


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffle"])
def either_join(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture
def rows(spark):
    records = [(1, "a", 0), (2, "b", 0), (3, None, 0), (4, "a", 0)]
    return create_df(spark, records, "id int, k string, v int")


@pytest.fixture
def entries(spark):
    return create_df(
        spark, [("a", 9), ("a", 5), ("a", None), (None, 1), ("c", 2)], "k string, v int"
    )


@pytest.mark.usefixtures("either_join")
def test_lookup_does_not_drop_or_duplicate_rows(rows, entries):
    result_df = lookup(rows, min_per_key(entries, "k", "v", "v"), "k")
    assert tuples(result_df) == [
        (1, "a", 5),
        (2, "b", None),
        (3, None, None),
        (4, "a", 5),
    ]


@pytest.mark.usefixtures("either_join")
def test_derive_from_lookups_handles_null_keys(rows, entries):
    lookup_df = min_per_key(entries, "k", "v", "found")

    def apply_lookups(keys_df):
        return lookup(keys_df, lookup_df, {"k": F.coalesce("_k", F.lit("c"))})

    result_df = derive_from_lookups(
        rows, {"_k": F.col("k")}, apply_lookups, ["found"], [lookup_df]
    )
    assert tuples(result_df) == [
        (1, "a", 0, 5),
        (2, "b", 0, None),
        (3, None, 0, 2),
        (4, "a", 0, 5),
    ]


def test_fits_broadcast_respects_threshold(spark):
    small_df = spark.range(1000)
    large_df = spark.range(100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert fits_broadcast(small_df.join(small_df, "id"))
        assert not fits_broadcast(small_df.union(small_df).union(small_df))
        assert not fits_broadcast(small_df, growth=3)
        assert not fits_broadcast(small_df.join(large_df, "id"))


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = min_per_key(spark.range(1000), {"k": "id"}, "id", "v")
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        result_df = (
            lookup(skewed_df, lookup_df, "k")
            .groupBy("k")
            .agg(F.max(F.col("v") + F.col("id")))
        )
        assert result_df.toArrow().num_rows == 200_001
    assert "skew=true" in physical_plan(result_df)


def test_update_where_uses_original_values_and_skips_null_conditions(rows):
    swapped_df = update_where(
        rows, F.col("k") == "a", {"id": F.col("v"), "v": F.col("id")}
    )
    assert tuples(swapped_df) == [(0, "a", 1), (0, "a", 4), (2, "b", 0), (3, None, 0)]


def test_update_from_preserves_unmatched_rows(spark, rows):
    source_df = create_df(
        spark, [("a", 9), ("a", 5), ("b", None), (None, 1)], "k string, v int"
    )
    updated_df = update_from(rows, source_df, ["k"], F.col("id") < 4)
    assert tuples(updated_df) == [
        (1, "a", 5),
        (2, "b", None),
        (3, None, 0),
        (4, "a", 0),
    ]


def test_latest_per_key(rows):
    assert tuples(latest_per_key(rows, ["k"], ["id"]).select("id")) == [
        (2,),
        (3,),
        (4,),
    ]
