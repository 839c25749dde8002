"""Single-pass feed profiling using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import count_loads, has_payload
from pitledger.functions.text import normalize_text
from pitledger.sources.schemas import FEED_COLUMNS
from pitledger.sources.tables import Tables

FREQUENT_SHARE = 0.0005

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch that tracks k items has a count error of at most 3.5 / k of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
# Pre-aggregate table-wide sketches into this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(value: Column | str) -> Column:
    """Build an HLL sketch, hashing first to support any type and avoid skipping empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_PRECISION
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact null count and approximate distinct count of each feed column."""
    movements = Tables.from_folder(spark, data_dir).movements.select(
        *FEED_COLUMNS, _merge_group()
    )
    partial_aggs = movements.groupBy("merge_group").agg(
        *(F.count_if(F.isnull(name)).alias(f"{name}_nulls") for name in FEED_COLUMNS),
        *(_distinct_sketch(name).alias(f"{name}_sketch") for name in FEED_COLUMNS),
    )
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(f"{name}_nulls"), F.lit(0)).alias("null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
                "distinct_values"
            ),
        )
        for name in FEED_COLUMNS
    )
    return partial_aggs.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def approx_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source names per site, daily and over a trailing 7-day window."""
    daily_sketches = (
        Tables.from_folder(spark, data_dir)
        .movements.dropna(subset=["source_site", "source_name", "recorded_at"])
        .groupBy(
            normalize_text("source_site").alias("site_key"),
            F.col("recorded_at").cast("date").alias("recorded_date"),
        )
        .agg(
            count_loads(),
            _distinct_sketch(normalize_text("source_name")).alias("sketch"),
        )
    )
    week_window = (
        Window.partitionBy("site_key")
        .orderBy(F.unix_date("recorded_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "site_key",
        "recorded_date",
        "loads",
        F.hll_sketch_estimate("sketch").alias("sources_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "sources_week"
        ),
    )


def approx_payload_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the 10th, 50th and 90th payload percentiles for each destination."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "tonnes", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        enricher.destination(enricher.flagged().where(has_payload()))
        .dropna(subset="dest_unit_id")
        .groupBy("dest_unit_id")
        .agg(
            count_loads(),
            *(quantiles[i].alias(f"p{p}_tonnes") for i, p in enumerate(percentiles)),
        )
    )


def approx_frequent_locations(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find location names that account for at least `share` of all occurrences.

    The count error is less than `share / 5` of the total. The threshold is lowered by the same
    amount, so there are no false negatives, but names just below `share` may be included.
    """
    tolerance = share / 5
    threshold = share - tolerance
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    names = F.explode(
        F.array(normalize_text("source_name"), normalize_text("dest_name"))
    ).alias("name_key")
    total = F.sum("loads").alias("total")
    return (
        Tables.from_folder(spark, data_dir)
        .movements.select(names)
        .dropna()
        .select("name_key", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(name_key, {max_items_tracked}) AS sketch"),
            count_loads(),
        )
        # Group by a constant: a global aggregate fails when combining an empty partition.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            total,
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / threshold)}))",
            "total",
        )
        .where(F.col("count") >= threshold * F.col("total"))
        .selectExpr("item AS name_key", "count AS mentions")
    )
