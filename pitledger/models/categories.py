"""Suggest material categories for ore blocks and stockpiles.

The model is a decision list (Yarowsky, 1994). Each feature (the `clue` column) predicts the label
it co-occurs with most often, and each unit gets the label of its highest-confidence feature. Every
suggestion is therefore explained by a single feature that a data steward can review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.units import designated_labels, filter_by_types
from pitledger.functions.text import normalize_text, tokens
from pitledger.models.training import is_training
from pitledger.operators.lookup import lookup, min_per_key
from pitledger.plans.job import new_run_id
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Store

# Pseudocount added to the confidence denominator to penalize rare features.
_CONFIDENCE_SMOOTHING = 2


def categorised_units(enricher: Enricher) -> DataFrame:
    """Return ore blocks and stockpiles, with `known_label` set if exactly one is designated."""
    tables, rules = enricher.tables, enricher.rules
    min_label = F.min(normalize_text("label"))
    max_label = F.max(normalize_text("label"))
    labels = (
        designated_labels(tables.unit_attrs, rules)
        .groupBy("unit_id")
        .agg(F.when(min_label == max_label, min_label).alias("known_label"))
    )
    units = filter_by_types(tables.units, rules.ore_block_types + rules.stockpile_types)
    return lookup(units, labels, "unit_id")


def unit_features(units: DataFrame, rules: Rules) -> DataFrame:
    """Extract features from each unit's type, parent and name tokens (with numbers masked)."""
    name_tokens = tokens(
        F.regexp_replace(normalize_text("unit_name"), "[0-9]+", "#"),
        rules.token_delimiter,
    )
    name_features = F.transform(
        name_tokens, lambda token, i: F.format_string("token %d is %s", i + 1, token)
    )
    hierarchy_features = F.expr(
        "array('any unit', 'type is ' || type_code, 'parent is ' || parent_id)"
    )
    features = F.concat(hierarchy_features, F.coalesce(name_features, F.array()))
    return units.select("unit_id", F.explode(features).alias("clue")).dropna()


def haul_features(enricher: Enricher, training_labels: DataFrame) -> DataFrame:
    """Extract the top training label, by load count, of each unit's destinations and sources."""
    both_directions_expr = """stack(2,
        source_unit_id, 'mostly feeds ', dest_unit_id,
        dest_unit_id, 'mostly fed by ', source_unit_id) AS (unit_id, relation, partner_id)"""
    partner_counts = (
        enricher.route(enricher.feed())
        .where("source_unit_id <> dest_unit_id")
        .groupBy("source_unit_id", "dest_unit_id")
        .count()
        .selectExpr(both_directions_expr, "count")
    )
    return (
        lookup(partner_counts, training_labels, {"unit_id": "partner_id"}, how="inner")
        .groupBy("unit_id", "relation", "known_label")
        .agg(F.sum("count").alias("loads"))
        .groupBy("unit_id", "relation")
        .agg(F.max(F.struct("loads", "known_label")).alias("most"))
        .select("unit_id", F.concat("relation", "most.known_label").alias("clue"))
    )


def train_decision_list(features: DataFrame, training_labels: DataFrame) -> DataFrame:
    """Return each feature's most frequent label (`suggested_label`) and smoothed `confidence`."""
    return (
        lookup(features, training_labels, "unit_id", how="inner")
        .groupBy("clue", "known_label")
        .count()
        .groupBy("clue")
        .agg(
            F.max(F.struct("count", "known_label"))["known_label"].alias(
                "suggested_label"
            ),
            (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def suggest_unit_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on labelled units created before the cutoff and suggest a category for all others.

    The published `scores` also include the deciding feature as `clue`. Accuracy is published in
    `holdout_quality`.
    """
    enricher = Enricher.from_folder(spark, data_dir, rules)
    units = categorised_units(enricher)
    in_training_set = is_training(
        F.isnotnull("known_label"), "created_at", rules.train_units_before
    )
    training_labels = units.where(in_training_set).select("unit_id", "known_label")
    features = checkpoint_to_parquet(
        unit_features(units, rules).union(haul_features(enricher, training_labels))
    )

    store = Store(spark, output_dir)
    with store.publish(new_run_id()) as draft:
        draft.replace("decision_list", train_decision_list(features, training_labels))
        scored_features = lookup(
            features, draft.read("decision_list"), "clue", how="inner"
        )
        sort_key = F.struct(
            -F.col("confidence"), "clue", "suggested_label", "confidence"
        )
        best_features = min_per_key(scored_features, "unit_id", sort_key, "best")
        scores = lookup(units.where(~in_training_set), best_features, "unit_id").select(
            "unit_id",
            "known_label",
            "best.suggested_label",
            "best.confidence",
            "best.clue",
        )
        draft.replace("scores", scores)
        holdout_metrics = draft.read("scores").selectExpr(
            "count(known_label) AS holdout_rows",
            "avg(int(suggested_label = known_label)) AS accuracy",
        )
        draft.replace("holdout_quality", holdout_metrics)
    return store.read("scores").drop("clue")
