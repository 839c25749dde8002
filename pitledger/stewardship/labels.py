"""Data quality checks for the label mapping tables: the vocabulary and the spotting matrix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.equipment import smex_labels
from pitledger.enrichment.material import material_label
from pitledger.enrichment.spotting import material_code, filter_site_matrix
from pitledger.enrichment.units import designated_labels, filter_by_types
from pitledger.enrichment.vocabulary import (
    family_by_code,
    family_by_name,
    with_vocabulary_entry,
)
from pitledger.functions.text import normalize_text, matches
from pitledger.operators.lookup import lookup


def vocabulary_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List master data labels missing from the vocabulary, with a count of `records` using each.

    Missing 'loader' and 'smex' labels quarantine movements. With a missing 'source_category',
    'dest_category' or 'dig_zone' label, movements are still booked without that attribute.
    A machine counts as a loader if its model has a SMEX label or any movement references it as one.
    Any unit may be a source, but only those that may receive material need a destination category.
    """
    enricher = Enricher.from_folder(spark, data_dir, rules)
    tables, smex = enricher.tables, smex_labels(rules)
    vocab = tables.vocab
    categories = designated_labels(tables.unit_attrs, rules)
    destinations = filter_by_types(tables.units, rules.destination_types).select(
        "unit_id"
    )
    zones = tables.measure_attrs.where(F.col("attr_code") == rules.zone_measure_attr)
    load_counts = (
        enricher.equipment(enricher.feed(), ["load"]).groupBy("load_equip_id").count()
    )
    equipment = lookup(tables.equipment, load_counts, {"load_equip_id": "equip_id"})
    loaders = equipment.where((F.size(smex) > 0) | F.isnotnull("count"))
    label_checks = {
        "loader": (loaders.select("equip_name"), vocab),
        "smex": (
            tables.equipment.select(F.explode(smex)),
            family_by_code(vocab, rules.smex_family),
        ),
        "source_category": (
            categories.select("label"),
            family_by_name(vocab, rules.source_category_family_name),
        ),
        "dest_category": (
            lookup(categories, destinations, "unit_id", how="left_semi").select(
                "label"
            ),
            family_by_name(vocab, rules.dest_category_family_name),
        ),
        "dig_zone": (
            zones.select("zone_label"),
            family_by_code(vocab, rules.zone_family),
        ),
    }
    lookup_results = (
        with_vocabulary_entry(
            labels.toDF("used"), family, "used", "entry_id"
        ).withColumn("kind", F.lit(kind))
        for kind, (labels, family) in label_checks.items()
    )
    return (
        reduce(DataFrame.union, lookup_results)
        .where("used IS NOT NULL AND entry_id IS NULL")
        .groupBy("kind", normalize_text("used").alias("label_key"))
        .agg(F.count("used").alias("records"))
    )


def spotting_rule_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Audit each converted code at the spotting site and count the flagged `loads` that use it.

    `originals` > 1 indicates conflicting mappings. `stated_verdict` is the material classification
    from the code's own rules. Enrichment classifies by the rewritten name instead, which gives
    `applied_verdict`. If the two differ, the spotter's classification does not reach the ledger.
    """
    enricher = Enricher.from_folder(spark, data_dir, rules)
    codes = (
        filter_site_matrix(enricher.tables.spotting_matrix, rules)
        .dropna(subset="code_key")
        .groupBy("code_key")
        .agg(
            F.count_distinct("original").alias("originals"),
            F.min("original").alias("original"),
        )
    )
    code_lookup = enricher.lookups.code_evidence()
    classification = material_label(F.col("is_waste"), rules)
    for output_col, code_col in (
        ("stated_verdict", "code_key"),
        ("applied_verdict", "original"),
    ):
        classifications = code_lookup.select(
            "code_key", classification.alias(output_col)
        )
        codes = lookup(codes, classifications, {"code_key": normalize_text(code_col)})
    load_counts = (
        enricher.flagged()
        .where(matches("source_site", rules.spotting_site))
        .groupBy(normalize_text(material_code("source_name", rules)).alias("code_key"))
        .agg(F.count(F.lit(1)).alias("loads"))
    )
    return lookup(codes, load_counts, "code_key").fillna({"loads": 0})
