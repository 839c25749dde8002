"""Backfill the dig zone and ore/waste columns of movements that were settled without them.

Enrichment skips settled movements, and flagging them would remap records that are already booked.
Missing values are therefore derived from the ids stored on each movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.units import resolve_ancestors
from pitledger.enrichment.vocabulary import family_by_code
from pitledger.enrichment.zones import with_zone_entry
from pitledger.functions.measures import is_flagged
from pitledger.functions.numbers import is_numeric
from pitledger.operators.lookup import lookup
from pitledger.plans.job import Steps, run_job
from pitledger.plans.published import STAGING
from pitledger.sources.store import Draft, Store
from pitledger.sources.tables import Tables

BACKFILL_COLUMNS = ("zone_id", "zone_attr_id", "ore_waste_id")
_FILLED_COUNT_COLUMN = "filled_columns"


def backfill(enricher: Enricher) -> DataFrame:
    """Return the staging table with nulls in settled movements backfilled where possible.

    Adds `filled_columns`, the number of values filled per row. Complete rows bypass all lookups.
    """
    tables, rules = enricher.tables, enricher.rules
    movements = tables.movements.drop(_FILLED_COUNT_COLUMN)
    needs_backfill = ~is_flagged() & F.greatest(*map(F.isnull, BACKFILL_COLUMNS))
    df = movements.where(needs_backfill).select(
        F.struct("*").alias("stored"),
        "dump_id",
        F.when(is_numeric(F.col("shot")), F.col("shot")).alias("shot"),
    )
    df = lookup(
        df, resolve_ancestors(tables.units), {"unit_id": "stored.source_unit_id"}
    )
    df = enricher.zone(df).withColumn(
        "zone_id", F.coalesce("stored.zone_id", "zone_id")
    )
    df = with_zone_entry(df, tables.measure_attrs, tables.vocab, rules)

    materials = family_by_code(tables.vocab, rules.material_family)
    descriptions = materials.selectExpr("entry_id", "description AS source_description")
    df = lookup(df, descriptions, {"entry_id": "stored.source_category_id"})
    df = enricher.ore_waste_entry(enricher.ore_waste(df))

    filled_row = F.col("stored")
    filled_count = F.lit(0)
    for name in BACKFILL_COLUMNS:
        filled_row = filled_row.withField(name, F.coalesce(f"stored.{name}", name))
        filled_count += (F.isnull(f"stored.{name}") & F.isnotnull(name)).cast("int")
    backfilled = df.select(
        filled_row.alias("row"), filled_count.alias(_FILLED_COUNT_COLUMN)
    ).select("row.*", _FILLED_COUNT_COLUMN)
    return backfilled.union(movements.where(~needs_backfill).select("*", F.lit(0)))


def backfill_steps(tables: Tables, rules: Rules = DEFAULT_RULES) -> Steps:
    """Build the single step that writes `movements` with a private `filled_columns` count."""
    backfilled = backfill(Enricher(tables, rules))

    def write_movements(draft: Draft) -> None:
        STAGING.update(
            draft,
            tables.movements,
            backfilled,
            F.col(_FILLED_COUNT_COLUMN) > 0,
            private=[_FILLED_COUNT_COLUMN],
        )

    return {"backfill_movements": write_movements}


def backfill_settled_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the backfilled staging table and return each settled movement's resulting values."""
    store = Store(spark, output_dir)
    run_job(
        store, "backfill", backfill_steps(Tables.from_folder(spark, data_dir), rules)
    )
    settled = (
        store.read("movements", private=True)
        .where(~is_flagged())
        .fillna({_FILLED_COUNT_COLUMN: 0})
    )
    return settled.select(
        "movement_id",
        "source_unit_id",
        "source_category_id",
        "shot",
        *BACKFILL_COLUMNS,
        _FILLED_COUNT_COLUMN,
    )
