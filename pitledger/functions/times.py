"""Arithmetic on local wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitledger.functions.numbers import floor_to_multiple


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Using `F.lit` directly would attach a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return microseconds from `start` to `end`. Avoids `timestampdiff`, which would apply DST."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01."""
    return micros_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the bucket's start in epoch microseconds.

    Timestamps in the same bucket are less than `width` apart.
    """
    return floor_to_multiple(epoch_micros(timestamp), to_micros(width))


def micros_to_minutes(microseconds: Column) -> Column:
    """Convert microseconds to fractional minutes."""
    return microseconds / to_micros(timedelta(minutes=1))
