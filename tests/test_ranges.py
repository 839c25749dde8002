"""Test range-partitioned tables against a reference dictionary and check their file layout."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitledger import SchemaError, Store
from pitledger.sources.ranges import RangedTable
from tests.support.tables import (
    NO_BROADCAST,
    create_df,
    physical_plan,
    recorded_reads,
    recorded_writes,
    settings,
    tuples,
)

TABLE = RangedTable("t", ("k",), spacing=1000)
GONE = "v IS NULL"


def key_value_df(spark, rows):
    return create_df(spark, list(rows), "k bigint, v string")


@pytest.fixture
def filled(spark, store) -> Store:
    with store.publish("base") as draft:
        TABLE.replace(draft, spark.range(20_000).selectExpr("id AS k", "'old' AS v"))
    return store


@pytest.mark.parametrize("values", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_upserts_and_deletes_match_reference_dict(spark, store, values):
    table = RangedTable("t", ("k",), spacing=5, divided_by=("v",))
    rng, expected, keys = (
        random.Random(1),
        {},
        [None, -(2**63), 2**63 - 1, *range(-5, 30)],
    )
    with settings(spark, values):
        for run_number in range(5):
            changes = {
                key: rng.choice(["a", "b", None]) for key in rng.sample(keys, 15)
            }
            with store.publish(str(run_number)) as draft:
                table.upsert(
                    draft, key_value_df(spark, changes.items()), remove=F.expr(GONE)
                )
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            assert tuples(store.read("t")) == tuples(
                key_value_df(spark, expected.items())
            )
        matched_df = table.read(store.latest(), among=spark.range(3, 40, 2).toDF("k"))
        assert tuples(matched_df) == [
            (key, expected[key]) for key in range(3, 40, 2) if key in expected
        ]
        with store.publish("last") as draft:
            table.remove(draft, draft.read("t"))
    assert (store.folders()["t"], tuples(store.read("t"))) == ([], [])


def test_small_upsert_reads_and_rewrites_only_affected_partitions(spark, filled):
    original_paths = set(filled.folders()["t"])
    with recorded_reads() as read_paths, filled.publish("change") as draft:
        TABLE.upsert(
            draft,
            key_value_df(spark, [(7, "new"), (19_000, None)]),
            remove=F.expr(GONE),
        )
        assert tuples(TABLE.read(draft, among=spark.range(7, 8).toDF("k"))) == [
            (7, "new")
        ]
    assert len(original_paths) > 10 and len(original_paths & read_paths) == 2
    assert original_paths - set(filled.folders()["t"]) == original_paths & read_paths
    # The Parquet files contain only the current rows, with no extra columns.
    arrow_tables = [
        pq.read_table(path, partitioning=None) for path in filled.folders()["t"]
    ]
    assert sum(map(len, arrow_tables)) == 19_999 and all(
        t.column_names == ["k", "v"] for t in arrow_tables
    )
    assert "Join" not in physical_plan(filled.read("t"))
    assert filled.as_of("base").read("t").where("v = 'old'").count() == 20_000
    with pytest.raises(ValueError, match="not ranged by v"):
        TABLE.read(filled.latest(), among=filled.read("t").select("v"))


def test_sparse_upsert_shuffles_small_fraction_of_rows(spark, filled, capsys):
    changes_df = spark.range(0, 20_000, 100).selectExpr("id AS k", "'new' AS v")
    with settings(spark, NO_BROADCAST), recorded_writes() as writes, filled.publish(
        "b"
    ) as draft:
        TABLE.upsert(draft, changes_df)
        (rewritten_df,) = (
            df for path, df in writes.items() if path.startswith(filled.root)
        )
        # All range partitions are rewritten except two that fall between the updated keys.
        assert rewritten_df.toArrow().num_rows > 19_800
        rewritten_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]*)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 20_000 / 20
    assert tuples(filled.read("t").groupBy("v").count()) == [
        ("new", 200),
        ("old", 19_800),
    ]


@pytest.mark.parametrize(
    "key", ["id", "id % 1000 * 20 + id div 1000"], ids=["sorted", "scattered"]
)
def test_replace_limits_file_count_regardless_of_row_order(spark, store, key):
    df = spark.range(0, 20_000, numPartitions=20).selectExpr(f"{key} AS k")
    with settings(spark, NO_BROADCAST), store.publish("base") as draft:
        TABLE.replace(draft, df.limit(0), unchanged=df, like=df)
    assert len(store.read("t").inputFiles()) <= 20 + len(store.folders()["t"])
    assert store.read("t").distinct().count() == 20_000


def test_sync_does_not_rewrite_unchanged_partitions(spark, filled):
    original_paths = set(filled.folders()["t"])
    value_expr = "CASE WHEN id = 5 THEN 'new' WHEN id < 20000 THEN 'old' END AS v"
    with filled.publish("sync") as draft:
        TABLE.sync(
            draft,
            spark.range(30_000).selectExpr("id AS k", value_expr),
            remove=F.expr(GONE),
        )
    assert len(original_paths - set(filled.folders()["t"])) == 1
    assert tuples(filled.read("t").groupBy("v").count()) == [
        ("new", 1),
        ("old", 19_999),
    ]


def test_schema_evolution_allows_new_columns_and_rejects_missing_columns(spark, filled):
    with filled.publish("wider") as draft:
        TABLE.upsert(
            draft, key_value_df(spark, [(0, "new")]).withColumn("note", F.lit("x"))
        )
        with pytest.raises(SchemaError, match="note is missing"):
            TABLE.upsert(draft, key_value_df(spark, [(19_999, "new")]))
    assert tuples(filled.read("t").groupBy("note").count()) == [
        (None, 19_999),
        ("x", 1),
    ]


@pytest.mark.parametrize("key", ["id", "xxhash64(id)", "id + id % 3 * 1000000000000"])
def test_growing_partitions_split_regardless_of_key_distribution(spark, store, key):
    for start, end in ((0, 10), (10, 20_000)):
        with store.publish(str(start)) as draft:
            TABLE.upsert(draft, spark.range(start, end).selectExpr(f"{key} AS k"))
    row_counts = [
        len(pq.read_table(path, partitioning=None)) for path in store.folders()["t"]
    ]
    assert sum(row_counts) == 20_000 and len(row_counts) < 40 and max(row_counts) < 8000


def test_unpartitioned_table_is_range_partitioned_on_first_upsert(spark, store):
    with store.publish("plain") as draft:
        draft.replace("t", spark.range(5000).selectExpr("id AS k", "'old' AS v"))
        TABLE.upsert(draft, key_value_df(spark, [(0, "new")]))
    assert tuples(store.read("t").groupBy("v").count()) == [("new", 1), ("old", 4999)]
    assert all("/key_range=" in folder for folder in store.folders()["t"])
