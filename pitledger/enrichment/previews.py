"""Read-only previews of each enrichment step over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment import scope, shifts
from pitledger.enrichment.classes import with_class_flags, with_validity_flags
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.material import material_label
from pitledger.enrichment.units import resolve_ancestors
from pitledger.operators.tokens import explode_tokens
from pitledger.sources.schemas import CLASS_FLAGS, VALID_FLAGS
from pitledger.sources.tables import Tables


def reset_flagged_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table with the derived columns of flagged movements set to null."""
    return scope.reset_flagged(Tables.from_folder(spark, data_dir).movements)


def assign_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shift ID, production date and shift name of every movement."""
    tables = Tables.from_folder(spark, data_dir)
    df = shifts.update_shift(
        tables.movements, shifts.shift_segments(tables.shift_calendar)
    )
    return df.select("movement_id", *shifts.SHIFT_COLUMNS)


def explode_location_tokens(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode each source name into numbered tokens, such as site, pit, bench and material."""
    names = Tables.from_folder(spark, data_dir).movements.select(
        "movement_id", "source_name"
    )
    return explode_tokens(names, "source_name", rules.token_delimiter).drop(
        "source_name"
    )


def apply_ore_spotting(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Restore the original material code in each flagged movement's source name, if converted."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    return enricher.spotted_name(enricher.flagged()).select(
        "movement_id", "spotted_name"
    )


def resolve_sources(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each flagged movement's source unit and match tier (alias, name or spotted name)."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.source(enricher.flagged())
    return df.selectExpr("movement_id", "source_unit_id", "source_tier AS tier")


def resolve_destinations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each flagged movement's destination against the units that can receive material."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.destination(enricher.flagged())
    return df.selectExpr("movement_id", "dest_unit_id", "dest_tier AS tier")


def resolve_equipment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each flagged movement's truck and loader IDs."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.equipment(enricher.flagged())
    return df.select("movement_id", "haul_equip_id", "load_equip_id")


def assign_loader_attributes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up vocabulary entries for each flagged movement's loader and its model's SMEX label."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.equipment(enricher.flagged(), ["load"], attributes=True)
    return df.select("movement_id", "load_equip_id", "load_attr_id", "smex_attr_id")


def classify_movements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each flagged movement's class name and class flags."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = with_class_flags(enricher.classify(enricher.route(enricher.flagged())), rules)
    return df.select("movement_id", "movement_class", *CLASS_FLAGS)


def validate_movements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each flagged movement has all the IDs required by its class."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = with_validity_flags(
        enricher.validate(enricher.route(enricher.flagged())), rules
    )
    return df.select("movement_id", "movement_class", "is_valid", *VALID_FLAGS)


def assign_crushers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up the crusher fed by each flagged movement's destination hopper."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.destination(enricher.flagged(), crusher=True)
    return df.select("movement_id", "dest_unit_id", "crusher_unit_id")


def assign_categories(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up the material categories of each flagged movement's source and destination."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.destination(
        enricher.source(enricher.flagged(), category=True), category=True
    )
    return df.select("movement_id", "source_category_id", "dest_category_id")


def assign_scenario_and_key(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the scenario code and source key of every movement."""
    df = scope.with_scenario_and_key(
        Tables.from_folder(spark, data_dir).movements, rules
    )
    return df.select("movement_id", "scenario_code", "source_key")


def cleanse_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movement's shot, with non-numeric values set to null in flagged movements."""
    df = scope.with_clean_shot(Tables.from_folder(spark, data_dir).movements)
    return df.select("movement_id", "shot")


def unit_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's bench, pit and operation ancestors."""
    return resolve_ancestors(Tables.from_folder(spark, data_dir).units)


def build_zone_ranges(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the shot ranges and their dig zones for each operation and pit."""
    return Enricher.from_folder(spark, data_dir, rules).lookups.zone_ranges()


def assign_dig_zones(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up each flagged movement's dig zone by shot and source pit."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.source(scope.with_clean_shot(enricher.flagged()), pit=True)
    enriched = enricher.zone(df, entry=True)
    return enriched.select("movement_id", "shot_number", "zone_id", "zone_attr_id")


def spotted_dump_verdicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each dump's spotted ore/waste label and observation count."""
    dump_lookup = Enricher.from_folder(spark, data_dir, rules).lookups.dump_verdicts()
    label = material_label(F.col("spotted_as_waste"), rules)
    return dump_lookup.select("dump_id", label.alias("verdict"), "witnesses")


def assign_ore_waste(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each flagged movement as ore or waste."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    df = enricher.ore_waste(enricher.source(enricher.flagged(), category=True))
    enriched = enricher.ore_waste_entry(df)
    return enriched.select(
        "movement_id", "source_description", "ore_waste", "ore_waste_id"
    )
