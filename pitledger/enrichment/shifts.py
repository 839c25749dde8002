"""Shift and production date lookups against the shift calendar."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.measures import is_flagged
from pitledger.functions.times import epoch_micros, to_micros
from pitledger.operators.intervals import flatten_intervals, segment_lookup

# Range join bin size: a movement is compared only with the shifts in its week. Even an open-ended
# calendar row adds only about 52 segments for each year that it spans.
CELL_WIDTH = to_micros(timedelta(days=7))

SHIFT_COLUMNS = ("shift_id", "shift_date", "shift_name")


def shift_segments(calendar: DataFrame) -> DataFrame:
    """Build the shift lookup table. Where shifts overlap, the earliest start takes precedence."""
    intervals = calendar.select(
        epoch_micros(F.col("start_ts")).alias("start"),
        epoch_micros(F.col("end_ts")).alias("end"),
        F.struct("start_ts", *SHIFT_COLUMNS).alias("value"),
    )
    return flatten_intervals(intervals, [], CELL_WIDTH).withColumnRenamed(
        "value", "_shift"
    )


def _lookup_shift(df: DataFrame, segments: DataFrame) -> DataFrame:
    return segment_lookup(
        df, segments, [], epoch_micros(F.col("recorded_at")), CELL_WIDTH
    )


def with_shift(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the shift columns for `recorded_at`, and `in_shift` to show whether a shift matched."""
    updates = {name: F.col(f"_shift.{name}") for name in SHIFT_COLUMNS}
    updates["in_shift"] = F.isnotnull("_shift")
    return _lookup_shift(df, segments).withColumns(updates).drop("_shift")


def update_shift(movements: DataFrame, segments: DataFrame) -> DataFrame:
    """Overwrite the shift of flagged movements. For others, only backfill a null date or name."""
    defaults = {
        "shift_id": F.col("shift_id"),
        "shift_date": F.coalesce("shift_date", "_shift.shift_date"),
        "shift_name": F.coalesce("shift_name", "_shift.shift_name"),
    }
    flagged = is_flagged()
    updates = {
        name: F.when(flagged, F.col(f"_shift.{name}")).otherwise(defaults[name])
        for name in defaults
    }
    return _lookup_shift(movements, segments).withColumns(updates).drop("_shift")
