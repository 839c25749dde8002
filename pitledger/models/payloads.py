"""Estimate the payload of movements that were not weighed.

Payload is modelled as a product of factors: a fleet baseline, then effects for the truck model,
the material, the loader model and the individual truck. Each effect is the median residual after
the preceding factors, which is robust to scale faults and partial loads. Effects are stored in
tables, so the model scales to any number of trucks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.equipment import explode_external_ids
from pitledger.enrichment.units import designated_labels
from pitledger.functions.measures import has_payload
from pitledger.functions.text import normalize_text
from pitledger.models.training import is_training
from pitledger.operators.lookup import lookup, min_per_key
from pitledger.operators.quantiles import with_lower_median
from pitledger.plans.job import new_run_id
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Draft, Store

# Weights above this threshold are treated as scale faults.
MAX_TONNES = 400

# Factors in fitting order, with their shrinkage: the load count at which an effect is halved.
_FACTORS = {"fleet": 0, "truck_model": 1, "material": 5, "loader_model": 5, "truck": 5}
# Payloads are log-transformed and quantized in 0.1% steps, relative to half the maximum.
_STEPS, _BASE_TONNES = 1000, MAX_TONNES / 2


def build_payload_features(enricher: Enricher) -> DataFrame:
    """Return every movement with its level of each factor, or null where unknown."""
    tables, rules = enricher.tables, enricher.rules
    df = enricher.equipment(enricher.source(enricher.feed()))
    labels = designated_labels(tables.unit_attrs, rules)
    materials = min_per_key(labels, "unit_id", normalize_text("label"), "material")
    df = lookup(df, materials, {"unit_id": "source_unit_id"})
    # If either a truck's name or its id is wrong, the other can still resolve its model.
    equipment = explode_external_ids(tables.equipment, rules)
    for key, expr in (
        ("ext_id", F.col("haul_ext_id")),
        ("name_key", normalize_text("haul_name")),
    ):
        truck_models = min_per_key(equipment, key, "type_id", f"model_by_{key}")
        df = lookup(df, truck_models, {key: expr})
    return df.selectExpr(
        "movement_id",
        "recorded_at",
        "tonnes",
        "'all' AS fleet",
        "coalesce(haul_type_id, model_by_ext_id, model_by_name_key) AS truck_model",
        "material",
        "load_type_id AS loader_model",
        "haul_equip_id AS truck",
    )


def _add_effect(df: DataFrame, model: Draft | Store, factor: str) -> DataFrame:
    joined = lookup(df, model.read(f"{factor}_effects"), factor)
    return joined.withColumn("fitted", F.expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )


def train_payloads(train_df: DataFrame, draft: Draft) -> None:
    """Fit each factor in turn and write its `<factor>_effects` table."""
    observed = F.round(_STEPS * F.log(F.col("tonnes") / _BASE_TONNES)).cast("int")
    df = train_df.withColumns({"observed": observed, "fitted": F.lit(0)})
    for factor, shrinkage in _FACTORS.items():
        weight = F.sum("count") / (F.sum("count") + shrinkage)
        effects = (
            df.dropna(subset=factor)
            .groupBy(factor, F.expr("observed - fitted AS residual"))
            .count()
            .transform(with_lower_median, [factor], F.col("residual"), "median")
            .groupBy(factor)
            .agg(F.round(weight * F.min("median")).cast("int").alias("effect"))
        )
        draft.replace(f"{factor}_effects", effects)
        df = _add_effect(df, draft, factor)


def score_payloads(df: DataFrame, model: Draft | Store) -> DataFrame:
    """Add `estimated_tonnes` from the saved effects. Unseen factor levels have no effect."""
    df = df.withColumn("fitted", F.lit(0))
    for factor in _FACTORS:
        df = _add_effect(df, model, factor)
    estimate = _BASE_TONNES * F.exp(F.col("fitted") / _STEPS)
    return df.withColumn("estimated_tonnes", estimate).drop("fitted")


def estimate_missing_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on weighed movements before the cutoff and estimate tonnes for all other movements.

    Later weighed movements form the holdout set, whose error is published as `holdout_quality`.
    """
    features = checkpoint_to_parquet(
        build_payload_features(Enricher.from_folder(spark, data_dir, rules))
    )
    weighed = F.coalesce(has_payload() & (F.col("tonnes") <= MAX_TONNES), F.lit(False))
    is_train = is_training(weighed, "recorded_at", rules.train_movements_before)
    store = Store(spark, output_dir)
    with store.publish(new_run_id()) as draft:
        train_payloads(features.where(is_train), draft)
        scores = score_payloads(features.where(~is_train), draft).withColumn(
            "is_holdout", weighed
        )
        draft.replace("scores", scores.drop(*_FACTORS))
        metrics = (
            draft.read("scores")
            .where("is_holdout")
            .selectExpr(
                "count(*) AS holdout_rows",
                "avg(abs(estimated_tonnes - tonnes)) AS mean_absolute_error",
            )
        )
        draft.replace("holdout_quality", metrics)
    return store.read("scores").select("movement_id", "is_holdout", "estimated_tonnes")
