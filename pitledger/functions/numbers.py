"""Numeric string parsing and exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with \z because $ would also accept a trailing newline.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_numeric(text: Column) -> Column:
    """Return whether the entire string is a decimal number, allowing sign, exponent and spaces."""
    return text.rlike(NUMBER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a string as a signed 64-bit integer, returning null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def floor_to_multiple(number: Column | str, step: int) -> Column:
    """Round `number` down to the nearest multiple of `step`."""
    number = F.col(number) if isinstance(number, str) else number
    return number - F.pmod(number, F.lit(step))
