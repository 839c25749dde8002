"""Data quality checks for dig zone plan conflicts and movements without a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.scope import with_clean_shot
from pitledger.enrichment.zones import PIT_KEY
from pitledger.functions.measures import count_loads, sum_tonnes
from pitledger.operators.intervals import find_conflicting_overlaps
from pitledger.operators.lookup import lookup
from pitledger.sources.scratch import checkpoint_to_parquet


def dig_zone_miss_reasons(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize flagged movements without a dig zone by ore block and first failed lookup step."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    flagged = with_clean_shot(enricher.flagged().withColumn("sent_shot", F.col("shot")))
    ore_block_movements = enricher.source(flagged, pit=True).where(
        F.col("source_type").isin(*rules.ore_block_types)
    )
    planned_pits = enricher.lookups.zone_ranges().select(
        *PIT_KEY, F.lit(True).alias("has_ranges")
    )
    unmatched = lookup(
        enricher.zone(ore_block_movements).where("zone_id IS NULL"),
        planned_pits.distinct(),
        PIT_KEY,
    )
    null_reasons = {
        "sent_shot": "no_shot",
        "shot": "not_numeric",
        "shot_number": "not_whole",
        "operation_id": "no_ancestry",
        "has_ranges": "no_ranges",
        "in_range": "outside_ranges",
        "zone_id": "range_without_zone",
    }
    reason = F.coalesce(
        *(F.when(F.isnull(column), code) for column, code in null_reasons.items())
    )
    return unmatched.groupBy("source_unit_id", reason.alias("reason")).agg(
        count_loads(), sum_tonnes()
    )


def find_range_conflicts(ranges: DataFrame) -> DataFrame:
    """Find pairs of overlapping ranges in the same pit that map to different zones."""
    # Scale the inclusive decimal bounds to half-open integer intervals.
    scale_factor = 10 ** ranges.schema["start_shot"].dataType.scale
    intervals = ranges.select(
        *PIT_KEY,
        (F.col("start_shot") * scale_factor).cast("bigint").alias("start"),
        ((F.col("end_shot") * scale_factor).cast("bigint") + 1).alias("end"),
        F.col("zone_id").alias("label"),
        F.struct("measure_id", "start_shot", "end_shot", "zone_id").alias("item"),
    )
    return find_conflicting_overlaps(intervals, PIT_KEY).selectExpr(
        "first.measure_id AS first_measure_id",
        "second.measure_id AS second_measure_id",
        *PIT_KEY,
        "greatest(first.start_shot, second.start_shot) AS overlap_start",
        "least(first.end_shot, second.end_shot) AS overlap_end",
        "least(first.zone_id, second.zone_id) AS winning_zone_id",
        "greatest(first.zone_id, second.zone_id) AS losing_zone_id",
    )


def zone_range_overlaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List shot ranges that the plan assigns to two zones, with the zone that enrichment selects."""
    ranges = Enricher.from_folder(spark, data_dir, rules).lookups.zone_ranges()
    return find_range_conflicts(checkpoint_to_parquet(ranges))
