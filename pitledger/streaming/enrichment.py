"""Streaming enrichment of movements as they arrive in the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.material import material_label
from pitledger.enrichment.scope import select_flagged
from pitledger.functions.measures import is_distinct_from
from pitledger.operators.lookup import bulk_lookup, lookup
from pitledger.operators.updates import update_from
from pitledger.plans.published import STAGING
from pitledger.session import run_concurrently
from pitledger.sources.ranges import RangedTable, block_of, block_spans
from pitledger.sources.schemas import DERIVED_COLUMNS, DERIVED_IDS, SCHEMAS
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Draft, Store
from pitledger.streaming.runtime import publish_batches, replay

_OUTPUT_COLUMNS = (
    *SCHEMAS["movements"].names,
    "movement_class",
    "is_valid",
    "ore_waste",
)
# `spotted_name` is the only stored derived column read: it is the verdict evidence for movements
# that are already processed.
_INPUT_COLUMNS = [
    n
    for n in SCHEMAS["movements"].names
    if n not in DERIVED_COLUMNS or n == "spotted_name"
]

DUMP_VERDICTS = RangedTable("dump_verdicts", ("dump_id",))
DUMP_MEMBERS = RangedTable("dump_members", ("dump_id", "block"))


def _compute_dump_verdicts(
    batch: DataFrame, draft: Draft, enricher: Enricher
) -> DataFrame:
    """Merge the batch's dump verdicts with the stored ones. `is_new` flags new or changed verdicts."""
    verdicts = enricher.lookups.verdicts_in(batch).selectExpr(
        "dump_id", "spotted_as_waste", "boolean(NULL) AS known_as_waste"
    )
    if draft.has(DUMP_VERDICTS.name):
        stored = DUMP_VERDICTS.read(draft, among=batch.select("dump_id"))
        verdicts = verdicts.union(
            stored.withColumn("known_as_waste", F.col("spotted_as_waste"))
        )
    verdict = F.max("spotted_as_waste")
    return verdicts.groupBy("dump_id").agg(
        verdict.alias("spotted_as_waste"),
        is_distinct_from(verdict, F.max("known_as_waste")).alias("is_new"),
    )


def _relabel_stored_movements(
    draft: Draft, verdicts: DataFrame, enricher: Enricher
) -> DataFrame:
    """Return the stored movements whose dump has a new verdict, with updated labels."""
    label = material_label(F.col("spotted_as_waste"), enricher.rules)
    members = DUMP_MEMBERS.read(draft, among=verdicts.select("dump_id"))
    # Most verdicts are for new dumps. Only the few for existing dumps are joined to stored movements.
    members = checkpoint_to_parquet(
        bulk_lookup(members, verdicts, "dump_id", how="inner")
    )
    labels = enricher.ore_waste_entry(
        members.select("dump_id", label.alias("ore_waste"))
    )
    dump_ids = members.select("dump_id").distinct()
    candidates = STAGING.covering(draft, block_spans(members))
    affected = lookup(
        candidates.dropna(subset="ore_waste"), dump_ids, "dump_id", how="left_semi"
    )
    return update_from(affected, labels, ["dump_id"])


def start_enrichment(
    movements: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `movements` (the enriched flagged movements) and `dump_verdicts`.

    Only the ore/waste label depends on other rows, so nothing else is updated retroactively. The
    narrow index table `dump_members` maps each dump to the id blocks a new verdict may relabel.
    """
    enricher.lookups.prepare(skip=["dump_verdicts"])

    def write_movements(batch: DataFrame, draft: Draft, verdicts: DataFrame) -> None:
        updates = enricher.recompute(select_flagged(batch), verdicts).select(
            *_OUTPUT_COLUMNS
        )
        if draft.has("movements"):
            relabelled = _relabel_stored_movements(
                draft, verdicts.where("is_new"), enricher
            )
            incoming_ids = select_flagged(batch).select("movement_id")
            updates = updates.unionByName(
                bulk_lookup(relabelled, incoming_ids, "movement_id", how="left_anti")
            )
        labelled = STAGING.upsert(draft, updates).dropna(subset="ore_waste")
        DUMP_MEMBERS.upsert(
            draft, labelled.select("dump_id", block_of("movement_id")).distinct()
        )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        verdicts = checkpoint_to_parquet(_compute_dump_verdicts(batch, draft, enricher))
        run_concurrently(
            batch.sparkSession,
            lambda: DUMP_VERDICTS.upsert(
                draft, verdicts.where("is_new").drop("is_new")
            ),
            lambda: write_movements(batch, draft, verdicts),
        )

    return publish_batches(movements, store, write_batch, every, _INPUT_COLUMNS)


def stream_enrich_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the staging table, and return the class, validity and ids of its flagged movements."""
    store = Store(spark, output_dir)
    replay(start_enrichment, "movements", data_dir, store, rules, _INPUT_COLUMNS)
    return store.read("movements").select(
        "movement_id", "movement_class", "is_valid", "shift_date", *DERIVED_IDS
    )
