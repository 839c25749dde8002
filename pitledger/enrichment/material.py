"""Ore/waste classification by the dump's spotted material, falling back to the source category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.enrichment.spotting import (
    material_code,
    filter_site_matrix,
    with_spotted_name,
)
from pitledger.enrichment.vocabulary import entries_by_label, family_by_code
from pitledger.functions.measures import is_flagged
from pitledger.functions.text import (
    normalize_text,
    matches,
    contains_ignoring_case,
    starts_with,
)
from pitledger.operators.lookup import lookup


def material_label(is_waste: Column, rules: Rules) -> Column:
    return F.when(is_waste, rules.waste_label).otherwise(rules.ore_label)


def is_planned_waste(rules: Rules) -> Column:
    """Return whether the source category's description indicates waste."""
    return contains_ignoring_case("source_description", rules.waste_word)


def code_evidence(matrix: DataFrame, vocab: DataFrame, rules: Rules) -> DataFrame:
    """Build a lookup table from material code to `is_waste`, based on its spotted materials.

    Waste takes precedence over ore. Codes whose spotted materials have no description are
    excluded, unless one of those materials is a configured waste code.
    """
    materials = (
        family_by_code(vocab, rules.material_family)
        .groupBy(normalize_text("label").alias("label_key"))
        .agg(
            F.max(contains_ignoring_case("description", rules.waste_word)).alias(
                "described_as_waste"
            )
        )
    )
    joined = lookup(
        filter_site_matrix(matrix, rules),
        materials,
        {"label_key": normalize_text("spotted")},
    )
    is_waste = matches("spotted", *rules.waste_codes) | F.col("described_as_waste")
    is_ore = F.isnotnull("described_as_waste") & ~contains_ignoring_case(
        "spotted", rules.waste_word
    )
    return (
        joined.groupBy("code_key")
        .agg(F.max(F.when(is_waste, True).when(is_ore, False)).alias("is_waste"))
        .where("is_waste IS NOT NULL")
    )


def select_material_observations(
    movements: DataFrame,
    code_lookup: DataFrame,
    waste_lookup: DataFrame,
    rules: Rules,
    *extra_cols: str,
) -> DataFrame:
    """Select `dump_id`, `is_waste` and `extra_cols` for movements with an ore/waste observation.

    Unflagged movements use their stored spotted name. The code is parsed from the rewritten name,
    so it matches only if the original code is itself a converted code in the matrix.
    """
    input_cols = (
        "dump_id",
        "is_required",
        "source_site",
        "source_name",
        "spotted_name AS stored_name",
    )
    site_movements = movements.where(
        F.isnotnull("dump_id") & starts_with("source_site", rules.spotting_site)
    ).selectExpr(*input_cols, *extra_cols)
    spotted_name = F.when(is_flagged(), F.col("spotted_name")).otherwise(
        F.col("stored_name")
    )
    join_key = {"code_key": normalize_text(material_code(spotted_name, rules))}
    observations = lookup(
        with_spotted_name(site_movements, code_lookup, rules),
        waste_lookup,
        join_key,
        how="inner",
    )
    return observations.select("dump_id", "is_waste", *extra_cols)


def dump_verdicts(observations: DataFrame) -> DataFrame:
    """Aggregate observations by `dump_id` into `spotted_as_waste` and a row count, `witnesses`."""
    return observations.groupBy("dump_id").agg(
        F.max("is_waste").alias("spotted_as_waste"),
        F.count(F.lit(1)).alias("witnesses"),
    )


def with_ore_waste(df: DataFrame, dump_lookup: DataFrame, rules: Rules) -> DataFrame:
    """Add the `ore_waste` label. It is always null if the dump or source description is missing."""
    joined = lookup(df, dump_lookup.select("dump_id", "spotted_as_waste"), "dump_id")
    label = material_label(
        F.coalesce("spotted_as_waste", is_planned_waste(rules)), rules
    )
    has_inputs = F.isnotnull("dump_id") & F.isnotnull("source_description")
    return joined.withColumn("ore_waste", F.when(has_inputs, label)).drop(
        "spotted_as_waste"
    )


def ore_waste_entries(vocab: DataFrame, rules: Rules) -> DataFrame:
    """Build a lookup table from normalized ore/waste label to vocabulary entry."""
    return entries_by_label(
        family_by_code(vocab, rules.ore_waste_family), "ore_waste_id"
    )


def with_ore_waste_entry(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `ore_waste_id` by looking up the `ore_waste` label."""
    return lookup(df, entries, {"label_key": normalize_text("ore_waste")})
