"""Unit hierarchy and attribute lookups, with at most one row per `unit_id` unless noted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.enrichment.vocabulary import family_by_name, with_vocabulary_entry
from pitledger.functions.text import matches
from pitledger.operators.lookup import bulk_lookup, lookup, min_per_key


def filter_by_types(units: DataFrame, type_codes: tuple[int, ...]) -> DataFrame:
    return units.where(F.col("type_code").isin(*type_codes))


def resolve_ancestors(units: DataFrame) -> DataFrame:
    """Resolve `bench_id`, `pit_id` and `operation_id` by following three levels of parent links.

    Unit types are not checked. The bench and pit must exist in `units`; the operation need not.
    """
    ancestors = units.select("unit_id", F.col("parent_id").alias("bench_id"))
    for child_col, parent_col in (("bench_id", "pit_id"), ("pit_id", "operation_id")):
        parents = units.select("unit_id", F.col("parent_id").alias(parent_col))
        ancestors = bulk_lookup(ancestors, parents, {"unit_id": child_col}, how="inner")
    return ancestors


def hopper_crushers(units: DataFrame, rules: Rules) -> DataFrame:
    """Map each hopper to the `crusher_unit_id` of the crusher with the same parent."""
    crushers = filter_by_types(units, rules.crusher_types)
    crusher_by_parent = min_per_key(crushers, "parent_id", "unit_id", "crusher_unit_id")
    hoppers = filter_by_types(units, rules.hopper_types).select("unit_id", "parent_id")
    return lookup(hoppers, crusher_by_parent, "parent_id", how="inner").drop(
        "parent_id"
    )


def designated_labels(unit_attrs: DataFrame, rules: Rules) -> DataFrame:
    """Select each unit's material category labels. A unit may have several."""
    category_attrs = unit_attrs.where(matches("attr_name", rules.category_attr_name))
    return category_attrs.select("unit_id", "label")


def _build_category_lookup(
    unit_attrs: DataFrame, family: DataFrame, entry: Column, rules: Rules
) -> DataFrame:
    joined = with_vocabulary_entry(
        designated_labels(unit_attrs, rules), family, "label", "entry", entry
    )
    return min_per_key(joined, "unit_id", "entry", "entry")


def source_categories(
    unit_attrs: DataFrame, vocab: DataFrame, rules: Rules
) -> DataFrame:
    """Look up each unit's `source_category_id` in the source category vocabulary family.

    `source_description` is set only if the entry also has the material family's code.
    """
    description = F.when(
        F.col("family_code") == rules.material_family, F.col("description")
    )
    entry = F.struct(
        F.col("entry_id").alias("source_category_id"),
        description.alias("source_description"),
    )
    family = family_by_name(vocab, rules.source_category_family_name)
    return _build_category_lookup(unit_attrs, family, entry, rules).select(
        "unit_id", "entry.*"
    )


def dest_categories(unit_attrs: DataFrame, vocab: DataFrame, rules: Rules) -> DataFrame:
    """Look up each unit's `dest_category_id` in the destination category vocabulary family."""
    family = family_by_name(vocab, rules.dest_category_family_name)
    categories = _build_category_lookup(unit_attrs, family, F.col("entry_id"), rules)
    return categories.withColumnRenamed("entry", "dest_category_id")
