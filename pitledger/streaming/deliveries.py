"""Streaming jobs over landed deliveries.

State grows with the feed, so it is stored in published tables rather than on executors.
Each micro-batch is reduced before merging, which also deduplicates heavily repeated deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.aliases import new_aliases
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import is_not_voided, sum_tonnes
from pitledger.functions.text import normalize_text
from pitledger.functions.times import micros_to_minutes, to_micros, micros_between
from pitledger.operators.lookup import bulk_lookup, lookup
from pitledger.plans.landing import (
    DELIVERY_ORDER,
    delivery_verdict,
    is_accepted,
    latest_deliveries,
)
from pitledger.plans.published import REJECTED
from pitledger.session import run_concurrently
from pitledger.sources.ranges import RangedTable
from pitledger.sources.schemas import FEED_COLUMNS
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Draft, Store
from pitledger.streaming.runtime import publish_batches, replay

_SHIFT_KEYS = ("site_key", "shift_date", "shift_id")
_LANDING_KEYS = ("site_key", "landed_date")
_NAME_COLUMNS = ("source_name", "dest_name")
_ARRIVAL_COLUMNS = ("delivery_id", "source_site", "recorded_at", "landed_at")

CURRENT = RangedTable("current", ("movement_id",))
CONTRIBUTIONS = RangedTable("contributions", ("movement_id",))
ARRIVALS = RangedTable("arrivals", ("delivery_id",))
LEARNED_ALIASES = RangedTable("learned_aliases", ("alias_key",), "xxhash64(alias_key)")


def _upsert_newer(
    draft: Draft, table: RangedTable, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert versions newer than the stored ones, and return the written and replaced rows."""
    if not draft.has(table.name):
        written = table.upsert(draft, versions)
        return written, written.where(F.lit(False))
    versions = checkpoint_to_parquet(versions)
    stored = checkpoint_to_parquet(
        table.read(draft, among=versions.select("movement_id"))
    )
    order_key = F.struct(*DELIVERY_ORDER)
    stored_order_keys = stored.select("movement_id", order_key.alias("stored_age"))
    is_stale = order_key <= F.col("stored_age")
    newer = bulk_lookup(
        versions, stored_order_keys, "movement_id", how="left_anti", where=is_stale
    )
    written = table.upsert(draft, newer)
    return written, bulk_lookup(stored, written, "movement_id", how="left_semi")


def _merge_totals(
    draft: Draft, table: str, deltas: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the full totals table with deltas merged in. It has only a few rows per site and day."""
    combined = deltas.unionByName(draft.read(table)) if draft.has(table) else deltas
    return combined.groupBy(*keys).agg(*agg_exprs)


def start_upsert(
    deliveries: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `current` (the latest accepted delivery per movement) and `rejected`."""
    rules = enricher.rules

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        rejected = batch.where(~is_accepted(rules)).withColumn(
            "verdict", delivery_verdict(rules)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: _upsert_newer(draft, CURRENT, latest_deliveries(batch, rules)),
            lambda: REJECTED.upsert(draft, rejected.distinct()),
        )

    return publish_batches(deliveries, store, write_batch, every)


def stream_upsert_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the landing table, and return the current version of each movement."""
    store = replay(
        start_upsert, "raw_movements", data_dir, Store(spark, output_dir), rules
    )
    return store.read("current").select(
        "movement_id", "delivery_id", "landed_at", *FEED_COLUMNS
    )


def start_alias_learning(
    deliveries: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each new alias to `learned_aliases` once."""
    tables = enricher.tables

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        candidates = new_aliases(batch, tables.aliases, tables.units, enricher.rules)
        aliases = candidates.select(
            "alias_key", normalize_text("unit_name").alias("unit_key"), "unit_id"
        )
        if draft.has("learned_aliases"):
            aliases = lookup(
                aliases, draft.read("learned_aliases"), "alias_key", how="left_anti"
            )
        LEARNED_ALIASES.upsert(draft, aliases)

    return publish_batches(deliveries, store, write_batch, every, _NAME_COLUMNS)


def stream_learn_aliases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the landing table, and return the normalized learned aliases with their units."""
    store = Store(spark, output_dir)
    replay(start_alias_learning, "raw_movements", data_dir, store, rules, _NAME_COLUMNS)
    return store.read("learned_aliases")


def start_shift_tonnage(
    deliveries: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `shift_tonnage`, the loads and tonnes per site and shift.

    `contributions` stores what each movement's current version added to the totals, so it can be
    retracted when a newer version corrects or voids the movement.
    """
    agg_exprs = (F.sum("loads").alias("loads"), sum_tonnes())

    def to_deltas(versions: DataFrame, sign: int) -> DataFrame:
        return versions.where("counted").select(
            *_SHIFT_KEYS,
            F.lit(sign).alias("loads"),
            (sign * F.col("tonnes")).alias("tonnes"),
        )

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        versions = enricher.shift(latest_deliveries(batch, enricher.rules)).withColumns(
            {
                "site_key": normalize_text("source_site"),
                "counted": is_not_voided() & F.col("in_shift"),
            }
        )
        contributions = versions.select(
            "movement_id", *DELIVERY_ORDER, *_SHIFT_KEYS, "tonnes", "counted"
        )
        added, replaced = _upsert_newer(draft, CONTRIBUTIONS, contributions)
        deltas = to_deltas(added, 1).union(to_deltas(replaced, -1))
        totals = _merge_totals(draft, "shift_tonnage", deltas, _SHIFT_KEYS, *agg_exprs)
        draft.replace("shift_tonnage", totals.where("loads > 0"))

    return publish_batches(deliveries, store, write_batch, every)


def stream_shift_tonnage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the landing table, and return the current tonnage per site and shift."""
    store = replay(
        start_shift_tonnage, "raw_movements", data_dir, Store(spark, output_dir), rules
    )
    return store.read("shift_tonnage")


def start_lateness(
    deliveries: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `lateness`, the delivery delay metrics per site and landing date.

    `arrivals` stores every delivery once for deduplication, as a duplicate may arrive at any time.
    """
    delay = F.col("delay")
    count_conditions = {
        "deliveries": F.lit(True),
        "late": delay > to_micros(timedelta(minutes=enricher.rules.late_after_minutes)),
        "early": delay < 0,
        "untimed": delay.isNull(),
    }
    agg_exprs = [F.sum(name).alias(name) for name in count_conditions]
    agg_exprs.append(F.max("max_delay_minutes").alias("max_delay_minutes"))

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        new_arrivals = batch.select(
            "delivery_id",
            normalize_text("source_site").alias("site_key"),
            F.col("landed_at").cast("date").alias("landed_date"),
            micros_between(F.col("recorded_at"), F.col("landed_at")).alias("delay"),
        ).distinct()
        if draft.has(ARRIVALS.name):
            new_arrivals = checkpoint_to_parquet(new_arrivals)
            stored = ARRIVALS.read(draft, among=new_arrivals.select("delivery_id"))
            new_arrivals = bulk_lookup(
                new_arrivals, stored, "delivery_id", how="left_anti"
            )
        deltas = ARRIVALS.upsert(draft, new_arrivals).select(
            *_LANDING_KEYS,
            *(
                F.when(cond, 1).otherwise(0).alias(name)
                for name, cond in count_conditions.items()
            ),
            micros_to_minutes(delay).alias("max_delay_minutes"),
        )
        draft.replace(
            "lateness",
            _merge_totals(draft, "lateness", deltas, _LANDING_KEYS, *agg_exprs),
        )

    return publish_batches(deliveries, store, write_batch, every, _ARRIVAL_COLUMNS)


def stream_landing_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the landing table, and return late, early and untimed counts per site and date."""
    store = Store(spark, output_dir)
    replay(start_lateness, "raw_movements", data_dir, store, rules, _ARRIVAL_COLUMNS)
    return store.read("lateness")
