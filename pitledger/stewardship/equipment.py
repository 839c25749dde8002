"""Reports on unresolved trucks and loaders, with suggested equipment matches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.equipment import explode_external_ids
from pitledger.functions.measures import count_loads
from pitledger.functions.text import normalize_text
from pitledger.functions.times import to_micros, micros_between
from pitledger.operators.lookup import lookup, min_per_key
from pitledger.operators.ordered import OrderedGroups

LOADER_SEARCH_WINDOW = timedelta(minutes=120)


def unresolved_equipment_worklist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List (name, external id) pairs that match no equipment, suggesting a match by id alone."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    equipment = enricher.tables.equipment
    equipment_keys = explode_external_ids(equipment, rules)
    join_keys = ["name_key", "ext_id"]

    unpivot_expr = """stack(2,
        'haul', haul_name, haul_ext_id,
        'load', load_name, load_ext_id) AS (machine_role, name, ext_id)"""
    reference_counts = (
        enricher.flagged()
        .selectExpr(unpivot_expr)
        .where("name IS NOT NULL OR ext_id IS NOT NULL")
        .groupBy("machine_role", normalize_text("name").alias("name_key"), "ext_id")
        .agg(count_loads())
    )
    unmatched = lookup(
        reference_counts,
        equipment_keys.select(join_keys).distinct(),
        join_keys,
        how="left_anti",
    )
    known_names = equipment.select(
        normalize_text("equip_name").alias("name_key"), F.lit(True).alias("known_name")
    )
    unmatched = lookup(unmatched, known_names.distinct(), "name_key")
    suggestions = min_per_key(
        equipment_keys, "ext_id", "equip_id", "suggested_equip_id"
    )
    unmatched = lookup(unmatched, suggestions, "ext_id")
    cause = (
        F.when(F.isnull("name_key") | F.isnull("ext_id"), "incomplete")
        .when(F.isnull("known_name"), "unknown_name")
        .otherwise("id_mismatch")
    )
    return unmatched.select(
        "machine_role", *join_keys, cause.alias("cause"), "loads", "suggested_equip_id"
    )


def find_nearest_loaders(movements: DataFrame, reach: timedelta) -> DataFrame:
    """Find the nearest loader in time, at the same source and within `reach`, for rows without one."""
    # Keep each row without a loader; deduplicate the rest to one candidate per source and timestamp.
    has_loader = F.isnotnull("load_equip_id")
    candidate = F.struct("movement_id", "load_equip_id", "recorded_at")
    timeline = (
        movements.dropna(subset=["source_unit_id", "recorded_at"])
        .withColumn("asking_id", F.when(~has_loader, F.col("movement_id")))
        .groupBy("source_unit_id", "recorded_at", "asking_id")
        .agg(F.min(F.when(has_loader, candidate)).alias("witness"))
    )
    scanned = OrderedGroups.of(
        timeline, ["source_unit_id"], ["recorded_at", "asking_id"]
    ).scan(previous={"before": F.col("witness")}, following={"after": F.col("witness")})

    def score_candidate(candidate_col: str) -> Column:
        distance = F.abs(
            micros_between(F.col("recorded_at"), F.col(f"{candidate_col}.recorded_at"))
        )
        scored = F.struct(
            distance.alias("distance"), F.col(candidate_col).alias("witness")
        )
        return F.when(distance <= to_micros(reach), scored)

    nearest = F.least(score_candidate("before"), score_candidate("after"))["witness"]
    return scanned.rows.where("asking_id IS NOT NULL").select(
        F.col("asking_id").alias("movement_id"),
        "source_unit_id",
        nearest["movement_id"].alias("witness_id"),
        nearest["load_equip_id"].alias("suggested_equip_id"),
    )


def suggest_missing_loaders(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    reach: timedelta = LOADER_SEARCH_WINDOW,
) -> DataFrame:
    """Suggest a loader for flagged movements without one, with the movement it was inferred from."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    return find_nearest_loaders(
        enricher.equipment(enricher.source(enricher.flagged()), ["load"]), reach
    )
