"""Test that large-table operations avoid key broadcasts, unnecessary sorts and recomputation."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pitledger.enrichment import spotting
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.units import resolve_ancestors
from pitledger.operators.lookup import derive_from_lookups, fits_broadcast, lookup
from pitledger.reports.flows import material_hops_to_plant
from pitledger.sources.ranges import RangedTable
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.stewardship.quarantine import quarantine_reasons
from pitledger.streaming.deliveries import _upsert_newer
from tests.support.small_mine import SMALL_MINE, movement
from tests.support.tables import (
    NO_BROADCAST,
    physical_plan,
    recorded_writes,
    settings,
    tuples,
    write_tables,
)

TABLE = RangedTable("t", ("movement_id",))
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def wide_rows(spark, start: int, end: int, version: int) -> DataFrame:
    """Build wide, highly compressible rows so Spark underestimates the size of the key column."""
    version_exprs = (f"{version} AS {name}" for name in ("landed_at", "delivery_id"))
    padding_exprs = (f"'' AS note_{number}" for number in range(30))
    return checkpoint_to_parquet(
        spark.range(start, end, 1, 1).selectExpr(
            "id AS movement_id", *version_exprs, *padding_exprs
        )
    )


def count_by_version(df: DataFrame) -> list[tuple]:
    return tuples(df.groupBy("delivery_id").count())


@pytest.fixture
def wide(spark, store):
    with store.publish("base") as draft:
        TABLE.replace(draft, wide_rows(spark, 0, 10_000, 1))
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        yield store


def test_large_upsert_does_not_collect_keys_to_driver(spark, wide):
    changes_df = wide_rows(spark, 4000, 14_000, 2)
    assert not fits_broadcast(changes_df)
    with recorded_writes() as writes, wide.publish("change") as draft:
        matched_df = TABLE.read(draft, among=changes_df.select("movement_id"))
        assert count_by_version(matched_df) == [(1, 6000)]
        TABLE.upsert(draft, changes_df)
        plans = "".join(map(physical_plan, [matched_df, *writes.values()]))
    assert "Broadcast" not in plans and "Subquery" not in plans
    assert count_by_version(wide.read("t")) == [(1, 4000), (2, 10_000)]


def test_lookup_uses_sort_merge_join_only_when_too_large_for_hash_join(spark):
    lookup_df = spark.range(5).selectExpr("string(id) AS name", "id AS found")

    def build_lookup_query(row_count: int) -> DataFrame:
        df = spark.range(row_count).selectExpr("string(id) AS name")
        inputs = {"_name": df.name}
        join_keys = {"name": "_name"}
        return derive_from_lookups(
            df,
            inputs,
            lambda keys_df: lookup(keys_df, lookup_df, join_keys),
            ["found"],
            [lookup_df],
        )

    with settings(spark, NO_BROADCAST):
        assert "ShuffledHashJoin [struct(" in physical_plan(build_lookup_query(10**6))
        assert "SortMergeJoin [struct(" in physical_plan(build_lookup_query(10**12))
        assert [value for _, value in tuples(build_lookup_query(6))] == [
            0,
            1,
            2,
            3,
            4,
            None,
        ]


@pytest.fixture(scope="module")
def two_routes(tmp_path_factory) -> str:
    """Write 200 movements from one stockpile, half of them with a misspelled destination."""
    movements = [
        movement(number, "SP1", "DUMQ1" if number % 2 else "OPF1")
        for number in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("two_routes"), SMALL_MINE | {"movements": movements}
    )


@pytest.fixture
def routed(monkeypatch) -> list[int]:
    """Record the input row count of each `Enricher.route` call."""
    row_counts, original_route = [], Enricher.route

    def spy_route(enricher: Enricher, df: DataFrame) -> DataFrame:
        row_counts.append(df.count())
        return original_route(enricher, df)

    monkeypatch.setattr(Enricher, "route", spy_route)
    return row_counts


def test_sync_uses_table_key_as_leading_sort_merge_join_key(spark, wide):
    source_df = wide_rows(spark, 0, 9000, 1).union(wide_rows(spark, 9000, 11_000, 2))
    with settings(spark, NO_BROADCAST), recorded_writes() as writes, wide.publish(
        "sync"
    ) as draft:
        TABLE.sync(draft, source_df, remove=F.col("movement_id") < 10)
        plans = "".join(map(physical_plan, writes.values()))
    leading_join_keys = re.findall(r"SortMergeJoin \[([\w(]+)", plans)
    assert set(leading_join_keys) == {"coalesce(movement_id"}
    assert count_by_version(wide.read("t")) == [(1, 8990), (2, 2000)]


def test_resolve_ancestors_does_not_broadcast_large_hierarchy(spark):
    edge_exprs = ("movement_id AS unit_id", "movement_id div 10 AS parent_id")
    units_df = wide_rows(spark, 0, 10_000, 1).selectExpr(*edge_exprs)
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        ancestors_df = resolve_ancestors(units_df)
        assert tuples(ancestors_df)[-1] == (9999, 999, 99, 9)
    assert "Broadcast" not in physical_plan(ancestors_df)


def test_quarantine_reasons_avoid_sort_merge_join_on_names(spark, small_mine):
    with settings(spark, NO_BROADCAST):
        actual = tuples(reasons_df := quarantine_reasons(spark, small_mine))
    assert "SortMergeJoin [struct(" not in physical_plan(reasons_df)
    assert actual == tuples(quarantine_reasons(spark, small_mine))


def test_hops_resolve_each_route_once(spark, two_routes, routed):
    hops_df = material_hops_to_plant(spark, two_routes)
    assert tuples(hops_df) == [(40, 1, 70), (70, 0, 70)] and routed == [2]


def test_large_batch_upsert_finds_superseded_versions_without_broadcast(spark, wide):
    batch_df = wide_rows(spark, 0, 3000, 0).union(wide_rows(spark, 4000, 14_000, 2))
    with recorded_writes() as writes, wide.publish("batch") as draft:
        upserted_df, superseded_df = _upsert_newer(draft, TABLE, batch_df)
        assert (count_by_version(upserted_df), count_by_version(superseded_df)) == (
            [(2, 10_000)],
            [(1, 6000)],
        )
        assert all(
            "Broadcast" not in physical_plan(df)
            for df in [superseded_df, *writes.values()]
        )


def test_quarantine_reasons_apply_ore_spotting_once_per_distinct_name(
    spark, two_routes, monkeypatch
):
    row_counts = []

    def spy_lookup(df: DataFrame, *args) -> DataFrame:
        row_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(spotting, "lookup", spy_lookup)
    with settings(spark, NO_BROADCAST):
        reasons_df = quarantine_reasons(spark, two_routes).groupBy("reasons").count()
        assert tuples(reasons_df) == [
            ("destination", 100),
            ("no_class", 100),
        ] and row_counts == [1]


def test_derive_from_lookups_handles_skew_without_duplicating_join_key(spark):
    name_expr = "string(if(id % 3 = 0, 0, id)) AS name"
    skewed_df = checkpoint_to_parquet(
        spark.range(0, 300_000, numPartitions=8).selectExpr(
            "xxhash64(id) id", name_expr
        )
    )
    lookup_df = spark.range(1000).selectExpr("string(id) AS _name", "id AS found")
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        inputs = {"_name": F.col("name")}
        result_df = derive_from_lookups(
            skewed_df,
            inputs,
            lambda keys_df: lookup(keys_df, lookup_df, "_name"),
            ["found"],
            [lookup_df],
        )
        assert result_df.toArrow().num_rows == 300_000
    assert "skew=true" in physical_plan(
        result_df
    ) and "array(struct(" not in physical_plan(result_df)
