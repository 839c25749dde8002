"""Dig zones. Planners divide the blast numbers (shots) of a pit into ranges, each in one zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.enrichment.vocabulary import family_by_code, with_vocabulary_entry
from pitledger.functions.numbers import parse_integer
from pitledger.operators.intervals import flatten_intervals, segment_lookup
from pitledger.operators.lookup import lookup, min_per_key

PIT_KEY = ("operation_id", "pit_id")
SHOTS_PER_CELL = 1024


def parse_shot_number(rules: Rules) -> Column:
    """Parse the leading characters of `shot` as an integer, returning null if invalid."""
    return parse_integer(F.substring("shot", 1, rules.shot_number_length))


def zone_ranges(
    line_items: DataFrame,
    item_measures: DataFrame,
    measure_attrs: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Build one shot range for each start measure of an enabled dig zone item.

    The operation comes from the item; the pit and zone come from the start measure. The range ends
    at the item's maximum end shot, regardless of which pit that end measure belongs to.
    """
    is_enabled_zone = (F.col("type_code") == rules.zone_item_type) & (
        F.col("enabled") != 0
    )
    items = line_items.where(is_enabled_zone).selectExpr(
        "item_id", "unit_id AS operation_id"
    )
    kind = F.col("kind_code")
    starts = item_measures.where(
        (kind == rules.start_shot_kind) & F.isnotnull("quantity")
    )
    ends = item_measures.where(kind == rules.end_shot_kind)
    zones = measure_attrs.where(F.col("attr_code") == rules.zone_measure_attr)

    ranges = starts.selectExpr(
        "measure_id", "item_id", "unit_id AS pit_id", "quantity AS start_shot"
    )
    ranges = lookup(ranges, items, "item_id", how="inner")
    max_ends = ends.groupBy("item_id").agg(F.max("quantity").alias("end_shot"))
    ranges = lookup(
        ranges, max_ends.where("end_shot IS NOT NULL"), "item_id", how="inner"
    )
    zone_by_measure = min_per_key(zones, "measure_id", "zone_id", "zone_id")
    ranges = lookup(ranges, zone_by_measure, "measure_id")
    return ranges.select(
        "measure_id", "item_id", *PIT_KEY, "start_shot", "end_shot", "zone_id"
    )


def _valid_shot_range(rules: Rules) -> range:
    """Return the range of integers that fit in `rules.shot_number_length` characters."""
    return range(1 - 10 ** (rules.shot_number_length - 1), 10**rules.shot_number_length)


def zone_segments(ranges: DataFrame, rules: Rules) -> DataFrame:
    """Build the zone lookup table. Where ranges overlap, the smallest `zone_id` takes precedence.

    `in_range` distinguishes a matching range with a null zone from no match at all.
    """
    valid_shots = _valid_shot_range(rules)
    intervals = ranges.dropna(subset=PIT_KEY).select(
        *PIT_KEY,
        F.greatest(F.ceil("start_shot").cast("bigint"), F.lit(valid_shots.start)).alias(
            "start"
        ),
        F.least(F.floor("end_shot").cast("bigint") + 1, F.lit(valid_shots.stop)).alias(
            "end"
        ),
        F.expr("struct(zone_id IS NULL AS lacks_zone, zone_id) AS value"),
    )
    segments = flatten_intervals(intervals, PIT_KEY, SHOTS_PER_CELL)
    return segments.selectExpr("* EXCEPT (value)", "value.zone_id", "true AS in_range")


def with_zone_entry(
    segments: DataFrame, measure_attrs: DataFrame, vocab: DataFrame, rules: Rules
) -> DataFrame:
    """Add `zone_attr_id`: the dig zone vocabulary entry that matches any label of the `zone_id`."""
    family = family_by_code(vocab, rules.zone_family)
    joined = with_vocabulary_entry(measure_attrs, family, "zone_label", "zone_attr_id")
    entries = min_per_key(joined, "zone_id", "zone_attr_id", "zone_attr_id")
    return lookup(segments, entries, "zone_id")


def with_zone(df: DataFrame, segments: DataFrame, rules: Rules) -> DataFrame:
    """Add `shot_number` and the matching segment's columns to rows with operation and pit IDs."""
    max_cells = len(_valid_shot_range(rules)) // SHOTS_PER_CELL + 2
    parsed = df.withColumn("shot_number", parse_shot_number(rules).try_cast("int"))
    shot_number = F.col("shot_number").cast("bigint")
    return segment_lookup(
        parsed, segments, PIT_KEY, shot_number, SHOTS_PER_CELL, growth=max_cells
    )
