"""Sessionization: group events into sessions (spells) with a maximum inactivity gap.

Events less than one gap apart always share a session, so they are first pre-aggregated to one
interval per time slot. The window then runs over each key's slots rather than its raw events, so
its size is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.functions.times import to_micros, micros_between, time_bucket


def aggregate_time_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per key and time `slot`, with `started_at`, `ended_at` and the aggregates."""
    return events.groupBy(*keys, time_bucket(F.col(time_col), width).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *aggregates,
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add each interval's session start as `spell_start`. Intervals may overlap or be nested."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = micros_between(
        max_previous_end, F.col("started_at")
    ) <= to_micros(max_gap)
    new_session_start = F.when(continues_session, None).otherwise(F.col("started_at"))
    return intervals.withColumn("spell_start", new_session_start).withColumn(
        "spell_start", F.max("spell_start").over(window)
    )
