"""Predict how likely dispatch is to void a movement, using indicators of data entry errors."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import has_payload
from pitledger.models.training import (
    is_training,
    logistic_score,
    model_path,
    train_logistic,
)
from pitledger.operators.lookup import lookup
from pitledger.operators.quantiles import with_lower_median
from pitledger.plans.job import new_run_id
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Store
from pitledger.stewardship.feed import find_duplicate_trips

_ENTRY_FEATURES = {
    "remarked": "remark IS NOT NULL",
    "repeated": "kept_movement_id IS NOT NULL",
    "no_source": "source_name IS NULL",
    "no_destination": "dest_name IS NULL",
    "no_loader": "load_name IS NULL AND load_ext_id IS NULL",
    "unknown_truck": "haul_equip_id IS NULL",
}
_PAYLOAD_FEATURES = {
    "unweighed": "tonnes IS NULL",
    "weightless": "tonnes <= 0",
    "nearly_empty": "tonnes > 0 AND tonnes < 0.35 * usual_tonnes",
    "half_empty": "tonnes > 0 AND tonnes < 0.5 * usual_tonnes",
    "overweight": "tonnes > 2 * usual_tonnes",
}
FEATURES = (*_ENTRY_FEATURES, *_PAYLOAD_FEATURES)


def _feature_expressions(predicates: dict[str, str]) -> list[str]:
    return [
        f"({predicate}) IS TRUE AS {name}" for name, predicate in predicates.items()
    ]


def build_entry_features(enricher: Enricher) -> DataFrame:
    """Return every movement with its label, payload and the features that need no fitting."""
    movements = enricher.feed()
    duplicates = find_duplicate_trips(movements).select(
        "movement_id", "kept_movement_id"
    )
    return lookup(enricher.truck(movements), duplicates, "movement_id").selectExpr(
        *("movement_id", "recorded_at", "haul_type_id", "tonnes"),
        "CASE is_active WHEN 0 THEN true WHEN 1 THEN false END AS label",
        *_feature_expressions(_ENTRY_FEATURES),
    )


def median_payloads(train_df: DataFrame) -> DataFrame:
    """Return the median payload of each truck model as `usual_tonnes`."""
    histogram = train_df.where(has_payload()).groupBy("haul_type_id", "tonnes").count()
    medians = with_lower_median(
        histogram, ["haul_type_id"], F.col("tonnes"), "usual_tonnes"
    )
    return medians.select("haul_type_id", "usual_tonnes").distinct()


def _holdout_metrics(scores: DataFrame) -> DataFrame:
    holdout = scores.where("is_holdout").selectExpr(
        "double(label) AS label", "void_probability"
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="void_probability", weightCol="count"
    )
    auc = evaluator.evaluate(holdout.groupBy("label", "void_probability").count())
    return holdout.agg(
        F.count("label").alias("holdout_rows"),
        F.avg("label").alias("voided_share"),
        F.avg("void_probability").alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def predict_voided_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on active and voided movements before the cutoff and score all other movements.

    Later labelled movements form the holdout set, whose metrics are published as `holdout_quality`.
    """
    entries = checkpoint_to_parquet(
        build_entry_features(Enricher.from_folder(spark, data_dir, rules))
    )
    has_label = F.isnotnull("label")
    is_train = is_training(has_label, "recorded_at", rules.train_movements_before)
    store = Store(spark, output_dir)
    with store.publish(new_run_id()) as draft:
        draft.replace("usual_payloads", median_payloads(entries.where(is_train)))
        df = lookup(entries, draft.read("usual_payloads"), "haul_type_id")
        df = df.selectExpr("*", *_feature_expressions(_PAYLOAD_FEATURES))
        train_logistic(df.where(is_train), FEATURES, model_path(draft))
        probability = logistic_score(model_path(draft), FEATURES)
        scores = df.where(~is_train).select(
            "movement_id",
            has_label.alias("is_holdout"),
            probability.alias("void_probability"),
            "label",
        )
        draft.replace("scores", scores)
        draft.replace("holdout_quality", _holdout_metrics(draft.read("scores")))
    return store.read("scores").drop("label")
