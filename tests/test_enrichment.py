"""Test enrichment of the small mine dataset against manually calculated results."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from pitledger import DEFAULT_RULES, Enricher, Tables
from pitledger.enrichment import previews
from pitledger.enrichment.enricher import stored_name
from pitledger.enrichment.zone_function import install_dig_zone
from pitledger.sources.schemas import CLASS_FLAGS, VALID_FLAGS, WRITTEN_COLUMNS
from tests.support.small_mine import SMALL_MINE, movement
from tests.support.tables import (
    NO_BROADCAST,
    collect_by_key,
    physical_plan,
    settings,
    tuples,
    write_tables,
)

ORE, WASTE = 1501, 1502
REPEATED_CODE_MOVEMENT = movement(0, "xh_A_1_XH01", "SP1")


@pytest.fixture(scope="module")
def enricher(spark, small_mine) -> Enricher:
    return Enricher.from_folder(spark, small_mine)


@pytest.fixture(scope="module")
def enriched(enricher) -> dict:
    return collect_by_key(enricher.enrich())


CASES = {
    "dangling alias falls through": (1, 30, 40, "mining", True, 901, ORE),
    "spotted name finds the block": (2, 30, 51, "direct_feed", True, 902, ORE),
    "marked name resolves at once": (3, 31, 40, "mining", True, None, WASTE),
    "long shot is cut and a tip has no class": (4, 32, 42, None, False, 902, ORE),
    "spotting needs the exact site": (5, 32, 41, "mining", True, None, WASTE),
    "move onto itself is valid": (6, 40, 40, "rehandle", True, None, ORE),
    "loader without an entry holds a rehandle": (
        7,
        41,
        40,
        "rehandle",
        False,
        None,
        ORE,
    ),
    "reclaim needs no loader": (8, 41, 51, "reclaim", True, None, ORE),
    "voided movement is still valid": (9, 61, 60, "ac_rehandle", True, None, None),
    "second AC type receives nothing": (10, 60, None, None, False, None, None),
    "namesake truck is told by its id": (11, 60, 70, "ac_to_opf", True, None, None),
    "no dump means no label": (12, 30, 40, "mining", False, None, None),
    "stale values are cleared": (13, None, None, None, False, None, None),
    "settled movement is left alone": (14, 999, None, None, False, None, None),
    "shared dump shares its evidence": (15, 30, 40, "mining", True, None, WASTE),
}


@pytest.mark.parametrize("case", CASES)
def test_movement_enrichment(enriched, case):
    movement_id, source_id, dest_id, movement_class, is_valid, zone_id, ore_waste_id = (
        CASES[case]
    )
    row = enriched[movement_id]
    assert (row["source_unit_id"], row["dest_unit_id"]) == (source_id, dest_id)
    assert (row["zone_id"], row["ore_waste_id"]) == (zone_id, ore_waste_id)
    flags = {
        name: row[name] for name in CLASS_FLAGS + VALID_FLAGS if row[name] is not None
    }
    assert flags == ({f"is_{movement_class}": 1} if movement_class else {}) | (
        {f"is_valid_{movement_class}": 1} if is_valid else {}
    )


@pytest.mark.parametrize(
    ("column", "usual", "exceptions"),
    [
        ("spotted_name", None, {2: "CC_A_1_HG01", 3: "CC_A_1_LG02", 4: "CC_B_1_WS03"}),
        ("shift_id", 1, {14: None}),
        ("shift_date", date(2024, 1, 2), {14: date(2024, 1, 1)}),
        ("shift_name", "Day", {14: "Night"}),
        ("haul_equip_id", 1, {11: 2, 12: None, 14: None}),
        ("load_equip_id", 3, {7: 4, 8: None, 14: None}),
        ("load_attr_id", 301, {7: None, 8: None, 14: None}),
        ("smex_attr_id", 701, {8: None, 14: None}),
        ("crusher_unit_id", None, {2: 52, 8: 52}),
        (
            "dest_category_id",
            None,
            {**dict.fromkeys([1, 3, 6, 7, 12, 15], 201), 5: 202},
        ),
        ("zone_attr_id", None, {1: 1401, 2: 1402, 4: 1402}),
        ("scenario_code", 1, {9: 6, 13: 9, 14: None}),
        ("shot", None, {1: "99", 2: "100", 3: "250", 4: "123456", 12: "1.5"}),
        ("is_required", 1, {14: 0}),
    ],
)
def test_enriched_column_values(enriched, column, usual, exceptions):
    expected = dict.fromkeys(range(1, 16), usual) | exceptions
    assert {
        movement_id: row[column] for movement_id, row in enriched.items()
    } == expected


def test_source_key_is_set_only_once(enriched):
    assert [enriched[n]["source_key"] for n in (12, 13, 14)] == [
        "Trucking 12",
        "keep",
        None,
    ]


@pytest.mark.parametrize(
    ("table", "row", "preview", "wanted"),
    [
        ("aliases", ("SP2", "SP1"), previews.resolve_sources, (8, 40, "alias")),
        ("aliases", ("SP1~N", "SP2"), previews.resolve_destinations, (3, 40, "alias")),
        (
            "units",
            (33, "CC_A_1_XH01", 4, 20, None),
            previews.resolve_sources,
            (2, 33, "direct"),
        ),
        ("units", (53, "CRU2", 8, 50, None), previews.assign_crushers, (2, 51, 52)),
        (
            "vocab",
            (250, 2, None, "ex1", None),
            previews.assign_loader_attributes,
            (1, 3, 250, 701),
        ),
        (
            "item_measures",
            (10, 11, 1, 36, 150),
            previews.assign_dig_zones,
            (2, 100, 901, 1401),
        ),
        (
            "movements",
            REPEATED_CODE_MOVEMENT,
            previews.apply_ore_spotting,
            (0, "HG_A_1_HG01"),
        ),
    ],
    ids=[
        "alias beats name",
        "learned alias competes with a stored one",
        "name beats spotted name",
        "first crusher wins",
        "loader entry may be of any family",
        "first of overlapping zones wins",
        "code is replaced in every token",
    ],
)
def test_preview_with_additional_input_row(
    spark, tmp_path, table, row, preview, wanted
):
    folder = write_tables(tmp_path, SMALL_MINE | {table: [*SMALL_MINE[table], row]})
    assert tuple(collect_by_key(preview(spark, folder))[wanted[0]].values()) == wanted


def test_rules_are_configurable(spark, small_mine):
    rules = replace(DEFAULT_RULES, destination_types=(6, 41), spotting_site="Elsewhere")
    rows = collect_by_key(previews.classify_movements(spark, small_mine, rules))
    classes = {n: rows[n]["movement_class"] for n in (1, 3, 9, 10)}
    assert classes == {1: "mining", 3: None, 9: None, 10: "ac_rehandle"}


def test_extra_columns_are_preserved_regardless_of_name(enricher, enriched):
    extra_values = {
        "movement_class": "theirs",
        "pit_id": "P-7",
        "odd.name": "x",
        "_ingested": "y",
    }
    extra_columns = (F.lit(value).alias(name) for name, value in extra_values.items())
    movements_df = enricher.tables.movements.select(*extra_columns, "*")
    result_df = Enricher(enricher.tables.replace(movements=movements_df)).enrich()
    assert result_df.columns == movements_df.columns
    assert collect_by_key(result_df) == {
        key: extra_values | row for key, row in enriched.items()
    }


def test_dig_zone_is_callable_from_sql_and_registration_is_idempotent(
    spark, small_mine
):
    for _ in range(2):
        install_dig_zone(Tables.from_folder(spark, small_mine))
    zones_df = spark.sql(
        """SELECT n, dig_zone(unit_id, shot) FROM VALUES (1, 30, ' +99 '), (2, 31, '100'),
        (3, 32, '12345x'), (4, 30, '1.5'), (5, 30, NULL), (6, NULL, '1'), (7, 40, '1')
        AS asked(n, unit_id, shot)"""
    )
    assert [zone for _, zone in tuples(zones_df)] == [
        901,
        902,
        902,
        None,
        None,
        None,
        None,
    ]


def test_small_master_data_avoids_shuffle_and_pushes_down_filter(enricher):
    result_df = enricher.enrich()
    result_df.toArrow()
    plan = physical_plan(result_df)
    assert "Exchange hashpartitioning" not in plan
    assert "EqualNullSafe(is_required,1)" in plan


def test_large_master_data_shuffles_once_per_lookup_group(spark, enricher, enriched):
    with settings(spark, NO_BROADCAST):
        result_df = enricher.enrich()
        assert collect_by_key(result_df) == enriched
    plan = physical_plan(result_df)
    assert "Broadcast" not in plan
    # Source, destination and equipment lookups run on distinct keys. Each needs one column-pruned
    # scan, in addition to the two scans for flagged and already processed rows.
    assert len(re.findall(r"Join \[struct\(", plan)) == 3
    assert len(re.findall(r"FileScan parquet \[\S*is_required", plan)) == 5


def test_stored_values_are_packed_into_one_column_during_lookups(enricher, monkeypatch):
    captured_dfs = []
    original_recompute = Enricher.recompute

    def spy_recompute(self, flagged_df):
        captured_dfs.append(flagged_df)
        return original_recompute(self, flagged_df)

    monkeypatch.setattr(Enricher, "recompute", spy_recompute)
    stored_columns = map(stored_name, WRITTEN_COLUMNS)
    stored_df = enricher.enrich(keep_stored=True).select("movement_id", *stored_columns)
    assert tuples(stored_df) == tuples(
        enricher.tables.movements.select("movement_id", *WRITTEN_COLUMNS)
    )
    assert len(captured_dfs[0].columns) < len(WRITTEN_COLUMNS)
