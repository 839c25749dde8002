"""Dispatch feed quality checks: dump conflicts, duplicates, corrections and payload outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import (
    TONNES_TOTAL_TYPE,
    count_loads,
    is_distinct_from,
)
from pitledger.functions.text import normalize_text
from pitledger.functions.times import time_bucket
from pitledger.operators.lookup import lookup
from pitledger.operators.ordered import OrderedGroups
from pitledger.operators.quantiles import with_lower_median
from pitledger.operators.spells import aggregate_time_slots, with_session_start
from pitledger.plans.landing import DELIVERY_ORDER
from pitledger.sources.schemas import FEED_COLUMNS
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.tables import Tables

DOUBLE_ENTRY_GAP = timedelta(seconds=60)
OUTLIER_MAD_THRESHOLD = 5


def shared_dump_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List dumps with multiple flagged movements and mark destination or material conflicts."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    shared_dumps = enricher.flagged().groupBy("dump_id").count().where("count > 1")
    movements = lookup(enricher.flagged(), shared_dumps, "dump_id", how="left_semi")
    has_conflict = F.expr("destinations > 1 OR (ore_loads > 0 AND waste_loads > 0)")
    return (
        enricher.ore_waste(
            enricher.destination(enricher.source(movements, category=True))
        )
        .groupBy("dump_id")
        .agg(
            count_loads(),
            F.count_distinct("source_unit_id").alias("sources"),
            F.count_distinct("dest_unit_id").alias("destinations"),
            F.count_if(F.col("ore_waste") == rules.ore_label).alias("ore_loads"),
            F.count_if(F.col("ore_waste") == rules.waste_label).alias("waste_loads"),
        )
        .withColumn("conflicting", has_conflict)
    )


def find_duplicate_trips(
    movements: DataFrame, gap: timedelta = DOUBLE_ENTRY_GAP
) -> DataFrame:
    """Find movements recorded within `gap` of the previous one for the same truck and route."""
    key_exprs = {
        "truck": normalize_text("haul_name"),
        "truck_id": F.col("haul_ext_id"),
        "origin": normalize_text("source_name"),
        "target": normalize_text("dest_name"),
    }
    keys = list(key_exprs)
    trips = (
        movements.withColumns(key_exprs)
        .select(*keys, "recorded_at", "movement_id", "tonnes")
        .dropna(subset=[*keys, "recorded_at"])
    )
    first_trip = F.min(F.struct("recorded_at", "movement_id")).alias("first")
    slots = aggregate_time_slots(
        trips, keys, "recorded_at", gap, count_loads(), first_trip
    )
    session_window = Window.partitionBy(*keys, "spell_start")
    sessions = with_session_start(slots, keys, gap).select(
        *keys,
        "slot",
        F.min("first").over(session_window)["movement_id"].alias("kept_movement_id"),
        F.sum("loads").over(session_window).alias("chain_length"),
    )
    bucketed_trips = trips.withColumn("slot", time_bucket(F.col("recorded_at"), gap))
    return (
        lookup(
            bucketed_trips,
            sessions.where("chain_length > 1"),
            [*keys, "slot"],
            how="inner",
        )
        .where("movement_id <> kept_movement_id")
        .select("movement_id", "kept_movement_id", "chain_length", "tonnes")
    )


def double_counted_trips(
    spark: SparkSession, data_dir: str, gap: timedelta = DOUBLE_ENTRY_GAP
) -> DataFrame:
    """List each duplicate trip entry with the id of the movement to keep."""
    return find_duplicate_trips(Tables.from_folder(spark, data_dir).movements, gap)


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per delivery that changed its movement."""
    distinct_deliveries = (
        deliveries.dropna(subset="movement_id")
        .select("movement_id", *DELIVERY_ORDER, F.struct(*FEED_COLUMNS).alias("feed"))
        .distinct()
    )
    versions = (
        OrderedGroups.of(distinct_deliveries, ["movement_id"], DELIVERY_ORDER)
        .scan(previous={"before": F.col("feed")})
        .where(is_distinct_from("feed", "before"))
        .scan(
            totals={"version_no": F.lit(1)}, following={"valid_to": F.col("landed_at")}
        )
    )
    changed_columns = (
        F.when(is_distinct_from(f"feed.{name}", f"before.{name}"), name)
        for name in FEED_COLUMNS
    )
    return versions.rows.select(
        "movement_id",
        F.col("version_no").cast("int"),
        "delivery_id",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.when(F.isnotnull("before"), F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def movement_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered movement's versions with their validity periods and changed columns."""
    return build_version_history(Tables.from_folder(spark, data_dir).raw_movements)


def payload_outliers(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    spreads: int = OUTLIER_MAD_THRESHOLD,
) -> DataFrame:
    """Find payloads more than `spreads` median absolute deviations from the truck model's median."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    payloads = (
        enricher.truck(enricher.flagged())
        .selectExpr("movement_id", "haul_type_id AS type_id", "tonnes")
        .dropna()
    )
    deviation = F.abs(F.col("tonnes") - F.col("median_tonnes"))
    model_stats = (
        payloads.groupBy("type_id", "tonnes")
        .count()
        .transform(with_lower_median, ["type_id"], F.col("tonnes"), "median_tonnes")
        .transform(
            with_lower_median,
            ["type_id"],
            deviation.cast(TONNES_TOTAL_TYPE),
            "spread_tonnes",
        )
        .select("type_id", "median_tonnes", "spread_tonnes")
        .distinct()
    )
    return (
        lookup(payloads, checkpoint_to_parquet(model_stats), "type_id", how="inner")
        .where(deviation > spreads * F.col("spread_tonnes"))
        .withColumn("direction", F.expr("if(tonnes > median_tonnes, 'over', 'under')"))
    )
