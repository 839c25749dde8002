"""Train a model that matches unresolved location names to units.

Names that resolve through an alias or the spotting matrix serve as labelled examples of name
variants. For these and for the unresolved names, candidate units are generated from spelling
similarity and from where the same equipment worked at the time, then scored by logistic regression.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import count_loads
from pitledger.functions.text import normalize_text
from pitledger.functions.times import time_bucket
from pitledger.models.training import logistic_score, model_path, train_logistic
from pitledger.operators.lookup import lookup, min_per_key
from pitledger.operators.similarity import one_edit_join
from pitledger.plans.job import new_run_id
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Store
from pitledger.stewardship.locations import location_mentions, suits_side

FEATURES = ("loader_agreement", "truck_agreement", "shared_trigrams", "near_spelling")

_NAME_KEYS = ("side", "name_key")
# Equipment is assumed to stay on one route for about this long.
_SLOT_WIDTH = timedelta(hours=2)
# Features are discretized into this many steps between 0 and 1.
_FEATURE_BINS = 20
# One in this many labelled names goes to the holdout set.
_HOLDOUT_EVERY = 5
# Matches a word or number. The first token is not split, as a prefix like "rev2" replaces the site.
_NAME_TOKEN_PATTERN = r"\A[\p{L}\p{N}]+|\p{L}+|\p{N}+"


def _alphanumeric_key(name_col: str) -> Column:
    """Strip non-alphanumeric characters from a normalized name."""
    return F.regexp_replace(name_col, r"[^\p{L}\p{N}]+", "")


def _with_name_signatures(names: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into signatures (`outline`): all of its tokens, or all but one."""
    tokens = F.regexp_extract_all(name_col, F.lit(_NAME_TOKEN_PATTERN), 0)
    return (
        names.withColumn("parts", tokens)
        .withColumn("omitted", F.explode(F.sequence(F.lit(0), F.array_size("parts"))))
        .withColumn(
            "outline",
            F.expr("array_join(filter(parts, (part, i) -> i <> omitted), '')"),
        )
        .where("outline <> ''")
        .drop("parts", "omitted")
    )


def _trigram_overlap(left: Column, right: Column) -> Column:
    grams_a, grams_b = (
        F.regexp_extract_all(text, F.lit("(?=(...))"), 1) for text in (left, right)
    )
    intersection = F.array_intersect(grams_a, grams_b)
    union = F.array_union(grams_a, grams_b)
    jaccard = F.try_divide(F.size(intersection), F.size(union))
    return F.coalesce(jaccard, F.lit(0.0))


def extract_location_mentions(enricher: Enricher) -> DataFrame:
    """Return each location mention with its unit, equipment and time bucket (`slot`)."""
    return (
        location_mentions(enricher.equipment(enricher.route(enricher.feed())))
        .dropna(subset="name_key")
        .select(
            *(*_NAME_KEYS, "unit_id", "load_equip_id", "haul_equip_id"),
            F.expr(
                "if(side = 'source', source_tier, dest_tier) <=> 'direct' AS is_direct"
            ),
            time_bucket(F.col("recorded_at"), _SLOT_WIDTH).alias("slot"),
        )
    )


def candidates_by_equipment(mentions: DataFrame) -> DataFrame:
    """For each indirect mention, return its equipment's most frequent unit in that time slot."""
    unpivot_expr = (
        "stack(2, true, load_equip_id, false, haul_equip_id) AS (is_loader, equip_id)"
    )
    slot_keys = ["side", "is_loader", "equip_id", "slot"]
    activity = mentions.selectExpr("*", unpivot_expr).dropna(subset=slot_keys)
    unit_counts = activity.where("is_direct").groupBy(*slot_keys, "unit_id").count()
    top_units = min_per_key(
        unit_counts, slot_keys, F.struct(-F.col("count"), "unit_id"), "usual"
    )
    return lookup(
        activity.where("NOT is_direct"), top_units, slot_keys, how="inner"
    ).selectExpr(
        *_NAME_KEYS,
        "usual.unit_id AS candidate_id",
        "if(is_loader, 'loader', 'truck') AS evidence",
    )


def candidates_by_spelling(
    names: DataFrame, units: DataFrame, rules: Rules
) -> DataFrame:
    """Return units that are one edit from a name or share an unambiguous signature with it."""
    unit_keys = units.groupBy(
        normalize_text("unit_name").alias("unit_key"), "type_code"
    ).agg(F.min("unit_id").alias("candidate_id"))
    signatures = (
        _with_name_signatures(unit_keys, "unit_key")
        .groupBy("outline")
        .agg(
            F.min(F.struct("candidate_id", "type_code")).alias("unit"),
            (F.min("unit_key") == F.max("unit_key")).alias("has_one_name"),
        )
        .where("has_one_name")
        .select("outline", "unit.*")
    )
    names = names.select(*_NAME_KEYS)
    by_edit_distance = one_edit_join(names, "name_key", unit_keys, "unit_key").drop(
        "unit_key"
    )
    by_signature = lookup(
        _with_name_signatures(names, "name_key"), signatures, "outline", how="inner"
    )
    return (
        by_edit_distance.unionByName(by_signature.drop("outline"))
        .where(suits_side(rules))
        .selectExpr(*_NAME_KEYS, "candidate_id", "'spelling' AS evidence")
    )


def build_candidate_features(
    candidates: DataFrame, names: DataFrame, units: DataFrame
) -> DataFrame:
    """Return one row per name and candidate unit, with the `FEATURES` columns."""
    vote_counts = candidates.groupBy(*_NAME_KEYS, "candidate_id").agg(
        *(
            F.count_if(F.col("evidence") == kind).alias(f"{kind}_votes")
            for kind in ("loader", "truck", "spelling")
        )
    )
    df = lookup(vote_counts, names, _NAME_KEYS)
    df = lookup(df, units.select("unit_id", "unit_name"), {"unit_id": "candidate_id"})
    feature_exprs = (
        F.col("loader_votes") / F.col("loads"),
        F.col("truck_votes") / F.col("loads"),
        _trigram_overlap(
            _alphanumeric_key("name_key"), F.lower(_alphanumeric_key("unit_name"))
        ),
        F.sign("spelling_votes"),
    )
    binned = (F.round(expr * _FEATURE_BINS) / _FEATURE_BINS for expr in feature_exprs)
    return df.withColumns(dict(zip(FEATURES, binned, strict=True)))


def learn_location_matcher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train the matcher and return the best unit and `probability` per side and unresolved name.

    Unit and probability are null for names without candidates. Accuracy on the held-out
    labelled names is published as `holdout_quality`.
    """
    enricher = Enricher.from_folder(spark, data_dir, rules)
    units = enricher.tables.units
    mentions = checkpoint_to_parquet(extract_location_mentions(enricher))
    indirect = mentions.where("NOT is_direct").groupBy(*_NAME_KEYS)
    names = checkpoint_to_parquet(
        indirect.agg(
            count_loads(),
            F.min("unit_id").alias("known_id"),
            F.count_if(F.isnull("unit_id")).alias("unresolved_loads"),
        )
    )
    votes = candidates_by_equipment(mentions).union(
        candidates_by_spelling(names, units, rules)
    )
    candidates = checkpoint_to_parquet(build_candidate_features(votes, names, units))

    is_holdout = F.pmod(F.xxhash64("name_key"), F.lit(_HOLDOUT_EVERY)) == 0
    train_df = candidates.where(F.isnotnull("known_id") & ~is_holdout)
    store = Store(spark, output_dir)
    with store.publish(new_run_id()) as draft:
        labelled = train_df.withColumn("label", F.expr("candidate_id = known_id"))
        train_logistic(labelled, FEATURES, model_path(draft))
        scored = candidates.withColumn(
            "probability", logistic_score(model_path(draft), FEATURES)
        )
        match_cols = ("candidate_id", "unit_name", "probability")
        sort_key = F.struct(-F.col("probability"), *match_cols)
        best_matches = min_per_key(scored, _NAME_KEYS, sort_key, "best")
        scores = lookup(names, best_matches, _NAME_KEYS).selectExpr(
            *_NAME_KEYS,
            "best.candidate_id AS unit_id",
            *(
                "best.unit_name",
                "best.probability",
                "unresolved_loads AS loads",
                "known_id",
            ),
        )
        draft.replace("scores", scores)
        metrics = (
            draft.read("scores")
            .where(F.isnotnull("known_id") & is_holdout)
            .selectExpr(
                "count(*) AS holdout_rows", "avg(int(unit_id <=> known_id)) AS accuracy"
            )
        )
        draft.replace("holdout_quality", metrics)
    return store.read("scores").where("loads > 0").drop("known_id")
