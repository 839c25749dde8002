"""Row-level updates and deduplication, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.operators.lookup import lookup, min_per_key


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match a condition. All assignments are evaluated on the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Copy the source's non-key columns into target rows that match the join key and condition.

    Other rows are unchanged. If the source has duplicate keys, the smallest row is used.
    """
    update_cols = [name for name in source.columns if name not in on]
    joined = lookup(
        target, min_per_key(source, on, F.struct(*update_cols), "_source"), on
    )
    should_update = (
        F.isnotnull("_source")
        if condition is None
        else F.isnotnull("_source") & condition
    )
    assignments = {name: F.col("_source")[name] for name in update_cols}
    return update_where(joined, should_update, assignments).drop("_source")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Spark applies the rank limit before and after the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.where("_rank = 1").drop("_rank")
