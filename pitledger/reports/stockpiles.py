"""Stockpile balance, provenance and ore share reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import (
    TONNES_TOTAL_TYPE,
    is_distinct_from,
    has_payload,
    sum_tonnes,
)
from pitledger.operators.lookup import lookup, skew_join
from pitledger.operators.ordered import OrderedGroups
from pitledger.sources.scratch import checkpoint_to_parquet

REHANDLE_PASSES = 10

# Checkpoint interval, in passes, for truncating the ore share query plan.
_PASSES_PER_PLAN = 10

# A part is the tonnage interval from `low` to `high` within a load, and `deposits` counts the
# deposits it has been traced through. It is either resolved to an `origin` or maps to the upstream
# load `via` at offset `shift`.
_PART_COLUMN_TYPES = {
    **dict.fromkeys(("movement_id", "via", "origin"), "bigint"),
    **dict.fromkeys(("low", "high", "shift"), TONNES_TOTAL_TYPE),
    "deposits": "int",
}


def stockpile_entries(
    routed_df: DataFrame, stockpile_types: tuple[int, ...]
) -> DataFrame:
    """Return one row per movement endpoint that is a stockpile, with `unit_id` and `is_deposit`."""
    unpivot_expr = """stack(2,
        dest_unit_id, dest_type, true,
        source_unit_id, source_type, false) AS (unit_id, pile_type, is_deposit)"""
    return routed_df.selectExpr("*", unpivot_expr).where(
        F.col("pile_type").isin(*stockpile_types)
    )


def stockpile_balances(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return tonnes in, tonnes out and the closing balance per stockpile and production day."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    movements_df = enricher.shift(
        enricher.route(enricher.standing().where(has_payload()))
    )
    is_deposit = F.col("is_deposit")
    running_window = Window.partitionBy("unit_id").orderBy("shift_date")
    closing_balance = F.sum(F.col("tonnes_in") - F.col("tonnes_out")).over(
        running_window
    )
    return (
        stockpile_entries(
            movements_df, rules.stockpile_types + rules.ac_stockpile_types
        )
        .dropna(subset="shift_date")
        .groupBy("unit_id", "shift_date")
        .agg(sum_tonnes("tonnes_in", is_deposit), sum_tonnes("tonnes_out", ~is_deposit))
        .withColumn("closing_tonnes", closing_balance.cast(TONNES_TOTAL_TYPE))
    )


def allocate_fifo(entries: DataFrame) -> DataFrame:
    """Allocate each stockpile's withdrawals to its deposits in FIFO order.

    Deposits and withdrawals are each converted to cumulative tonnage intervals. An overlap begins
    at the later of two interval starts, so merging both sides by start finds every pair without a
    join. Returns each overlap's `unit_id`, `start` and `end`, plus `deposit` and `withdrawal`
    structs that hold their own interval bounds.
    """
    entries = entries.select(
        "unit_id", "is_deposit", "recorded_at", "movement_id", "tonnes"
    )
    intervals_df = (
        OrderedGroups.of(
            entries, ["unit_id", "is_deposit"], ["recorded_at", "movement_id"]
        )
        .scan(totals={"end": F.col("tonnes")})
        .rows.selectExpr(
            "unit_id",
            "is_deposit",
            "end - tonnes AS start",
            "struct(recorded_at, movement_id, end - tonnes AS start, end) AS own",
        )
    )
    merged = OrderedGroups.of(intervals_df, ["unit_id"], ["start", "is_deposit"]).scan(
        previous={
            "last_deposit": F.expr("if(is_deposit, own, NULL)"),
            "last_withdrawal": F.expr("if(is_deposit, NULL, own)"),
        }
    )
    return (
        merged.rows.selectExpr(
            "unit_id",
            "start",
            "if(is_deposit, own, last_deposit) AS deposit",
            "if(is_deposit, last_withdrawal, own) AS withdrawal",
        )
        .where("deposit.end > start AND withdrawal.end > start")
        .withColumn("end", F.least("deposit.end", "withdrawal.end"))
    )


def _traceable_movements(enricher: Enricher) -> DataFrame:
    """Return standing movements with a timestamp, a payload and distinct source and destination."""
    timestamped_df = (
        enricher.standing().where(has_payload()).dropna(subset="recorded_at")
    )
    return enricher.route(timestamped_df).where(
        is_distinct_from("source_unit_id", "dest_unit_id")
    )


def stockpile_fifo_provenance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Trace each stockpile withdrawal to the deposits that supplied it, in FIFO order.

    `overdrawn` flags tonnes that were withdrawn before they were deposited.
    """
    movements_df = _traceable_movements(Enricher.from_folder(spark, data_dir, rules))
    return allocate_fifo(
        stockpile_entries(movements_df, rules.stockpile_types)
    ).selectExpr(
        "withdrawal.movement_id AS withdrawal_id",
        "deposit.movement_id AS deposit_id",
        "unit_id",
        f"CAST(end - start AS {TONNES_TOTAL_TYPE}) AS tonnes",
        "deposit.recorded_at > withdrawal.recorded_at AS overdrawn",
    )


def _select_part_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Select and cast the `_PART_COLUMN_TYPES` columns, using SQL from `exprs` where given."""
    return df.selectExpr(
        *(
            f"CAST({exprs.get(c, c)} AS {_PART_COLUMN_TYPES[c]}) AS {c}"
            for c in _PART_COLUMN_TYPES
        )
    )


def trace_to_origins(
    movements_df: DataFrame, stockpile_types: tuple[int, ...]
) -> DataFrame:
    """Split each load into parts by dig origin, tracing through stockpiles in FIFO order.

    Returns the `_PART_COLUMN_TYPES` columns, with `via` always null. Uses pointer jumping: each
    pass replaces a part's upstream load with that load's own parts, doubling the rehandle depth
    traced so far.
    """
    overlaps_df = allocate_fifo(stockpile_entries(movements_df, stockpile_types))
    allocated_df = checkpoint_to_parquet(
        _select_part_columns(
            overlaps_df.where("deposit < withdrawal"),
            movement_id="withdrawal.movement_id",
            low="start - withdrawal.start",
            high="end - withdrawal.start",
            via="deposit.movement_id",
            shift="withdrawal.start - deposit.start",
            origin="NULL",
            deposits="1",
        )
    )
    # Earlier deposits cover a prefix of each load. Attribute the remainder to the load's source.
    coverage_df = allocated_df.groupBy("movement_id").agg(F.max("high").alias("reach"))
    remainder_df = _select_part_columns(
        lookup(movements_df, coverage_df, "movement_id"),
        low="coalesce(reach, 0)",
        high="tonnes",
        via="NULL",
        shift="0",
        origin="source_unit_id",
        deposits="0",
    )
    resolved_df = checkpoint_to_parquet(remainder_df.where("low < high"))
    pending_df = allocated_df
    while not pending_df.isEmpty():
        upstream_df = resolved_df.union(pending_df).select(
            "movement_id", F.struct("*").alias("was")
        )
        has_overlap = F.expr("low + shift < was.high AND was.low < high + shift")
        expanded_df = checkpoint_to_parquet(
            _select_part_columns(
                skew_join(
                    pending_df, upstream_df, {"movement_id": "via"}, where=has_overlap
                ),
                low="greatest(low, was.low - shift)",
                high="least(high, was.high - shift)",
                via="was.via",
                shift="shift + was.shift",
                origin="was.origin",
                deposits="deposits + was.deposits",
            )
        )
        resolved_df = resolved_df.union(expanded_df.where("via IS NULL"))
        pending_df = expanded_df.where("via IS NOT NULL")
    return resolved_df


def trace_hopper_feed_to_origin(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split each hopper load by dig origin, tracing through any number of rehandles.

    Tonnes not covered by an earlier deposit are attributed to the stockpile itself.
    `max_deposits` is the maximum number of deposits that any of the tonnes passed through.
    """
    endpoint_columns = ("source_unit_id", "source_type", "dest_unit_id", "dest_type")
    traceable_df = _traceable_movements(Enricher.from_folder(spark, data_dir, rules))
    movements_df = checkpoint_to_parquet(
        traceable_df.select("movement_id", "recorded_at", "tonnes", *endpoint_columns)
    )
    hopper_feed_df = movements_df.where(F.col("dest_type").isin(*rules.hopper_types))
    return (
        trace_to_origins(movements_df, rules.stockpile_types)
        .join(hopper_feed_df.select("movement_id", "dest_unit_id"), "movement_id")
        .withColumn("tonnes", F.col("high") - F.col("low"))
        .groupBy("movement_id", F.col("origin").alias("origin_unit_id"), "dest_unit_id")
        .agg(sum_tonnes(), F.max("deposits").alias("max_deposits"))
    )


def propagate_blend_shares(inflows_df: DataFrame, passes: int) -> DataFrame:
    """Propagate ore and waste shares between stockpiles, one rehandle step per pass.

    `inflows_df` has one row per stockpile (`unit_id`) and `from_pile`, which is null for fresh
    material. Each row holds its `tonnes` and, for fresh material, `ore_tonnes` and `waste_tonnes`.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    materials = ("ore", "waste")
    inflow_shares_df = inflows_df.withColumns(
        {f"{material}_share": F.lit(0.0) for material in materials}
    )
    share_aggs = [
        F.expr(
            f"sum(double({material}_tonnes) + double(tonnes) * coalesce({material}_share, 0))"
            f" / double(sum(tonnes)) AS {material}_share"
        )
        for material in materials
    ]
    for pass_number in range(1, passes):
        shares_df = inflow_shares_df.groupBy("unit_id").agg(*share_aggs)
        if pass_number % _PASSES_PER_PLAN == 0:
            shares_df = checkpoint_to_parquet(shares_df)
        inflow_shares_df = lookup(inflows_df, shares_df, {"unit_id": "from_pile"})
    # Clamp the shares so that floating-point error cannot push their sum above one.
    return (
        inflow_shares_df.groupBy("unit_id")
        .agg(sum_tonnes("tonnes_in"), *share_aggs)
        .withColumn("ore_share", F.expr("least(ore_share, 1)"))
        .withColumn("waste_share", F.expr("least(waste_share, 1 - ore_share)"))
    )


def stockpile_ore_share(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    passes: int = REHANDLE_PASSES,
) -> DataFrame:
    """Estimate the ore and waste shares of each stockpile. The remainder is of unknown origin."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    from_pile = F.when(
        F.col("source_type").isin(*rules.stockpile_types), F.col("source_unit_id")
    )
    fresh_label = F.when(F.isnull("from_pile"), F.col("ore_waste"))
    inflows_df = (
        enricher.destination(enricher.standing().where(has_payload()))
        .where(F.col("dest_type").isin(*rules.stockpile_types))
        .transform(enricher.source, category=True)
        .where("source_unit_id <> dest_unit_id")
        .transform(enricher.ore_waste)
        .withColumn("from_pile", from_pile)
        .groupBy(F.col("dest_unit_id").alias("unit_id"), "from_pile")
        .agg(
            sum_tonnes(),
            sum_tonnes("ore_tonnes", fresh_label == rules.ore_label),
            sum_tonnes("waste_tonnes", fresh_label == rules.waste_label),
        )
    )
    return propagate_blend_shares(checkpoint_to_parquet(inflows_df), passes)
