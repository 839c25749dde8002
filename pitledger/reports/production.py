"""Production reports by shift, pit, dig zone and ore block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.classes import class_label
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.material import is_planned_waste, material_label
from pitledger.enrichment.scope import with_clean_shot, with_scenario_and_key
from pitledger.enrichment.units import resolve_ancestors
from pitledger.functions.measures import (
    TONNES_TOTAL_TYPE,
    count_loads,
    safe_ratio,
    sum_tonnes,
)
from pitledger.operators.lookup import lookup


def shift_production_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return load counts and actual, disabled and held tonnes per shift and movement class."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    movements = with_scenario_and_key(
        enricher.validate(enricher.route(enricher.flagged())), rules
    )
    is_valid = F.col("is_valid")
    scenario = F.col("scenario_code")
    return movements.groupBy(
        "shift_date", "shift_id", class_label().alias("movement_class")
    ).agg(
        count_loads(),
        F.count_if(is_valid).alias("valid_loads"),
        sum_tonnes("actual_tonnes", is_valid & (scenario == rules.actuals_scenario)),
        sum_tonnes("disabled_tonnes", is_valid & (scenario == rules.disabled_scenario)),
        sum_tonnes("held_tonnes", ~is_valid),
    )


def _mined_movements(enricher: Enricher) -> DataFrame:
    """Return the active movements whose source is an ore block, labelled as ore or waste."""
    movements = enricher.source(enricher.standing(), category=True)
    is_from_ore_block = F.col("source_type").isin(*enricher.rules.ore_block_types)
    return enricher.ore_waste(movements.where(is_from_ore_block))


def strip_ratio_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up ore and waste tonnes by bench, pit and operation, with the waste-to-ore ratio."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    block_totals = (
        _mined_movements(enricher)
        .groupBy("source_unit_id", "ore_waste")
        .agg(sum_tonnes())
    )
    ancestors = resolve_ancestors(enricher.tables.units).dropna()
    stack_expr = """stack(3, 'bench', bench_id, 'pit', pit_id, 'operation', operation_id)
        AS (tree_level, unit_id)"""
    label = F.col("ore_waste")
    return (
        lookup(block_totals, ancestors, {"unit_id": "source_unit_id"}, how="inner")
        .selectExpr(stack_expr, "ore_waste", "tonnes")
        .groupBy("tree_level", "unit_id")
        .agg(
            sum_tonnes("ore_tonnes", label == rules.ore_label),
            sum_tonnes("waste_tonnes", label == rules.waste_label),
            sum_tonnes("unlabelled_tonnes", label.isNull()),
        )
        .withColumn(
            "strip_ratio", safe_ratio(F.col("waste_tonnes"), F.col("ore_tonnes"))
        )
    )


def spotting_ore_loss(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return how much of each ore block's `planned` ore or waste was relabelled by spotting."""
    planned_label = material_label(is_planned_waste(rules), rules)
    is_relabelled = F.col("ore_waste") != F.col("planned")
    return (
        _mined_movements(Enricher.from_folder(spark, data_dir, rules))
        .dropna(subset="ore_waste")
        .withColumn("planned", planned_label)
        .groupBy("source_unit_id", "planned")
        .agg(
            count_loads(),
            sum_tonnes(),
            F.count_if(is_relabelled).alias("relabelled_loads"),
            sum_tonnes("relabelled_tonnes", is_relabelled),
        )
    )


def dig_zone_production(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return tonnes mined per pit, dig zone and production week, with a running total."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    weekly_totals = (
        with_clean_shot(enricher.standing().dropna(subset="shot"))
        .transform(enricher.source, pit=True)
        .transform(enricher.zone, entry=True)
        .transform(enricher.shift)
        .dropna(subset=["zone_attr_id", "shift_date"])
        .groupBy(
            "pit_id", "zone_attr_id", F.trunc("shift_date", "week").alias("week_start")
        )
        .agg(
            count_loads(), F.count_distinct("shot_number").alias("shots"), sum_tonnes()
        )
    )
    labels = enricher.tables.vocab.selectExpr(
        "entry_id AS zone_attr_id", "label AS zone_label"
    )
    cumulative_window = Window.partitionBy("pit_id", "zone_attr_id").orderBy(
        "week_start"
    )
    return lookup(weekly_totals, labels, "zone_attr_id").select(
        *(
            "pit_id",
            "zone_attr_id",
            "week_start",
            "zone_label",
            "loads",
            "shots",
            "tonnes",
        ),
        F.sum("tonnes")
        .over(cumulative_window)
        .cast(TONNES_TOTAL_TYPE)
        .alias("tonnes_to_date"),
    )
