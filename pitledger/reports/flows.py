"""Material flow reports by category, crusher, haul route and location hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.units import filter_by_types
from pitledger.functions.measures import (
    TONNES_TOTAL_TYPE,
    count_loads,
    has_payload,
    safe_ratio,
    sum_tonnes,
)
from pitledger.functions.text import normalize_text
from pitledger.operators.graphs import find_nearest_targets
from pitledger.operators.lookup import lookup
from pitledger.operators.trees import Forest
from pitledger.sources.scratch import checkpoint_to_parquet

TOP_ROUTES = 20


def category_flow_matrix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate by source and destination category. Off-diagonal shares are misrouted loads."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    category_keys = ["source_category_id", "dest_category_id"]
    flows = (
        enricher.source(enricher.standing(), category=True)
        .transform(enricher.destination, category=True)
        .dropna(subset=category_keys)
        .groupBy(*category_keys)
        .agg(count_loads(), sum_tonnes())
    )
    for prefix in ("source", "dest"):
        labels = enricher.tables.vocab.select(
            "entry_id", normalize_text("label").alias(f"{prefix}_label")
        )
        flows = lookup(flows, labels, {"entry_id": f"{prefix}_category_id"})
    source_loads = F.sum("loads").over(Window.partitionBy("source_label"))
    return (
        flows.groupBy("source_label", "dest_label")
        .agg(F.sum("loads").alias("loads"), sum_tonnes())
        .withColumn("load_share", safe_ratio(F.col("loads"), source_loads))
    )


def crusher_feed_blend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each material category's share of the feed tonnage per crusher and shift."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    feed_keys = ["crusher_unit_id", "shift_date", "shift_id"]
    is_direct_feed = F.col("movement_class") == "direct_feed"
    shift_tonnes = F.sum("tonnes").over(Window.partitionBy(*feed_keys))
    return (
        enricher.destination(enricher.standing().where(has_payload()), crusher=True)
        .transform(enricher.shift)
        .dropna(subset=feed_keys)
        .transform(enricher.source, category=True)
        .transform(enricher.classify)
        .groupBy(*feed_keys, "source_category_id")
        .agg(
            count_loads(),
            sum_tonnes(),
            sum_tonnes("direct_feed_tonnes", is_direct_feed),
        )
        .withColumn("blend_share", safe_ratio(F.col("tonnes"), shift_tonnes))
    )


def top_haul_routes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    top: int = TOP_ROUTES,
) -> DataFrame:
    """Return the `top` routes by tonnage for each movement class, with distinct truck counts."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    route_keys = ["source_unit_id", "dest_unit_id"]
    # Spark applies the rank limit within each task before shuffling by movement class.
    rank_window = Window.partitionBy("movement_class").orderBy(
        F.desc("tonnes"), *route_keys
    )
    return (
        enricher.classify(enricher.route(enricher.standing()))
        .dropna(subset="movement_class")
        .transform(enricher.truck)
        .groupBy("movement_class", *route_keys)
        .agg(
            count_loads(),
            sum_tonnes(),
            F.count_distinct("haul_equip_id").alias("trucks"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= top)
        .select(
            "movement_class", "route_rank", *route_keys, "loads", "tonnes", "trucks"
        )
    )


def branch_tonnage(movements: DataFrame, units: DataFrame) -> DataFrame:
    """Return the inbound, outbound and internal tonnage of each unit's subtree.

    A route's tonnage is recorded at both endpoints and at their lowest common ancestor. It is
    internal to subtrees containing that ancestor, and enters or leaves those with only one endpoint.
    """
    forest = Forest.of(units.selectExpr("unit_id AS node", "parent_id AS parent"))
    routes = movements.groupBy("source_unit_id", "dest_unit_id").agg(sum_tonnes())
    routes = forest.with_common_ancestor(
        routes, "source_unit_id", "dest_unit_id", "common"
    )
    deltas = routes.selectExpr(
        """stack(3,
        dest_unit_id, tonnes, NULL, NULL,
        source_unit_id, NULL, tonnes, NULL,
        common, -tonnes, -tonnes, tonnes) AS (node, tonnes_in, tonnes_out, tonnes_within)"""
    )
    unit_counts = units.selectExpr("unit_id AS node", "1L AS branch_units")
    sums = forest.branch_sums(unit_counts.unionByName(deltas, allowMissingColumns=True))
    totals = (
        F.coalesce(c, F.lit(0)).cast(TONNES_TOTAL_TYPE).alias(c)
        for c in deltas.columns[1:]
    )
    return sums.select(F.col("node").alias("unit_id"), "branch_units", *totals)


def unit_subtree_tonnage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tonnes entering, leaving and moving within each subtree of the location tree."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    return branch_tonnage(enricher.route(enricher.standing()), enricher.tables.units)


def material_hops_to_plant(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each location's minimum hop count to a hopper or OPF over observed haul routes."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    observed_routes = (
        enricher.standing().select("source_site", "source_name", "dest_name").distinct()
    )
    resolved_routes = enricher.route(checkpoint_to_parquet(observed_routes))
    edges = resolved_routes.selectExpr(
        "source_unit_id AS node", "dest_unit_id AS next"
    ).dropna()
    edges = checkpoint_to_parquet(edges.distinct())
    plants = filter_by_types(
        enricher.tables.units, rules.hopper_types + rules.opf_types
    )
    nearest_plants = find_nearest_targets(
        edges, plants.selectExpr("unit_id AS node", "unit_id AS target")
    )

    locations = edges.selectExpr("explode(array(node, next)) AS unit_id").distinct()
    locations = lookup(
        locations, plants.selectExpr("unit_id", "true AS is_plant"), "unit_id"
    )
    return lookup(locations, nearest_plants, {"node": "unit_id"}).selectExpr(
        "unit_id",
        "if(is_plant, 0, hops) AS hops",
        "if(is_plant, unit_id, target) AS plant_unit_id",
    )
