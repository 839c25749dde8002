"""Movement predicates and aggregations shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TONNES_TOTAL_TYPE = "decimal(18,2)"


def is_flagged() -> Column:
    """Return whether a movement is flagged for recomputation. Never null."""
    return F.col("is_required").eqNullSafe(1)


def is_not_voided() -> Column:
    """Return whether a movement is active, i.e. not voided by dispatch."""
    return F.col("is_active") == 1


def has_payload() -> Column:
    """Return whether a movement has positive tonnage."""
    return F.col("tonnes") > 0


def count_loads() -> Column:
    """Count the movements in a group, aliased as `loads`."""
    return F.count(F.lit(1)).alias("loads")


def sum_tonnes(output_col: str = "tonnes", condition: Column | None = None) -> Column:
    """Sum the tonnes in a group, optionally filtered by `condition`. An empty sum is 0."""
    tonnes = (
        F.col("tonnes") if condition is None else F.when(condition, F.col("tonnes"))
    )
    return F.coalesce(F.sum(tonnes), F.lit(0)).cast(TONNES_TOTAL_TYPE).alias(output_col)


def first_and_last_seen() -> tuple[Column, Column]:
    """Return the earliest and latest tipping timestamps (`recorded_at`) in a group."""
    return F.min("recorded_at").alias("first_seen"), F.max("recorded_at").alias(
        "last_seen"
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~F.equal_null(left, right)
