"""Range joins implemented as equi-joins.

Intervals are integer ranges given by the bigint columns `start` (inclusive) and `end`
(exclusive). Neither operator performs an all-pairs comparison within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.functions.numbers import floor_to_multiple
from pitledger.operators.lookup import lookup, skew_join


def flatten_intervals(
    intervals: DataFrame, keys: Sequence[str], cell_width: int
) -> DataFrame:
    """Flatten overlapping intervals into disjoint segments, each with its minimum `value`.

    The axis is binned into cells that are flattened independently. The data in a cell is bounded
    by the cell width, regardless of how many intervals the key has. Returns the keys, `cell`,
    `segment_start`, `segment_end` and `value`.
    """
    cells = F.sequence(
        floor_to_multiple("start", cell_width), F.col("end") - 1, F.lit(cell_width)
    )
    binned = (
        intervals.where("start < end AND value IS NOT NULL")
        .select("*", F.explode(cells).alias("cell"))
        .groupBy(
            *keys,
            "cell",
            F.greatest("start", "cell").alias("start"),
            F.least("end", F.col("cell") + cell_width).alias("end"),
        )
        .agg(F.min("value").alias("value"))
        .groupBy(*keys, "cell")
        .agg(F.collect_list(F.struct("start", "end", "value")).alias("pieces"))
        .withColumn("bounds", F.sort_array(F.array_union("pieces.start", "pieces.end")))
    )
    segments_sql = """
        transform(bounds, (bound, i) -> struct(
            bound AS segment_start,
            get(bounds, i + 1) AS segment_end,
            array_min(filter(pieces, p -> p.start <= bound AND bound < p.end).value) AS value))
    """
    return binned.select(*keys, "cell", F.inline(F.expr(segments_sql))).where(
        "value IS NOT NULL"
    )


def segment_lookup(
    df: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    point: Column,
    cell_width: int,
    *,
    growth: int = 1,
) -> DataFrame:
    """Add the columns of the `flatten_intervals` segment that contains each row's point."""
    on = {**{key: key for key in keys}, "cell": floor_to_multiple("_point", cell_width)}
    in_segment = F.expr("segment_start <= _point AND _point < segment_end")
    joined = lookup(
        df.withColumn("_point", point), segments, on, where=in_segment, growth=growth
    )
    return joined.drop("_point", "segment_start", "segment_end")


def find_conflicting_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find pairs of overlapping intervals with the same keys but a different `label`.

    Each interval is identified by its `item`; a pair is returned once, as `first` < `second`.

    Two intervals overlap when the later start lies inside the other interval. Each interval is
    decomposed into aligned power-of-two (dyadic) blocks, at most two per level, and each start
    probes the block containing it at every level. Every match on a block is a true overlap, so
    the cost scales with the number of conflicts rather than quadratically with the rows per key.
    """
    block_keys = [*keys, "level", "block"]
    intervals = intervals.where("start < end").dropna(subset=[*keys, "label"])
    intervals = intervals.withColumn(
        "top_level", F.expr("length(bin(end - start)) - 1")
    )

    # At each level, the fully covered blocks run from `low` to `high`. Keep a boundary block
    # unless it merges with its sibling into a block of the next level.
    blocks = (
        intervals.withColumn("level", F.explode(F.sequence(F.lit(0), "top_level")))
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS low",
            "shiftright(end, level) - 1 AS high",
        )
        .where("low <= high")
        .selectExpr(
            *keys,
            "level",
            "explode(array(if(low % 2 <> 0, low, NULL), if(high % 2 = 0, high, NULL))) AS block",
            "label AS other_label",
            "struct(start, item) AS other",
        )
        .where("block IS NOT NULL")
    )
    levels = blocks.groupBy(*keys).agg(F.collect_set("level").alias("levels"))
    probes = (
        lookup(intervals, levels, keys, how="inner")
        .withColumn("level", F.explode("levels"))
        .withColumn("block", F.expr("shiftright(start, level)"))
        .select(*block_keys, "label", F.struct("start", "item").alias("own"))
    )

    # Join on distinct labels first so that duplicate intervals are never paired. The merge hints
    # stop Spark from broadcasting the blocks based on the intervals' smaller size estimate.
    labels = blocks.select(*block_keys, "other_label").distinct()
    conflicts = skew_join(probes.hint("merge"), labels, block_keys).where(
        "label <> other_label"
    )
    return (
        skew_join(conflicts, blocks.hint("merge"), [*block_keys, "other_label"])
        .where("other < own")
        .select(
            *keys,
            F.least("own.item", "other.item").alias("first"),
            F.greatest("own.item", "other.item").alias("second"),
        )
    )
