"""String matching. Two strings match when they are equal ignoring case and trailing spaces."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER_ASCII_PATTERN = r"\A[\x00-\x60]*+\z"


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim trailing spaces. Leading spaces, tabs and accents are preserved."""
    return F.lower(F.rtrim(text))


def matches(text: Column | str, *values: str) -> Column:
    """Return whether `text` equals any of `values` after normalization."""
    return normalize_text(text).isin([value.rstrip(" ").lower() for value in values])


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Return whether `text` contains `substring`, ignoring case."""
    return F.lower(text).contains(substring.lower())


def starts_with(text: Column | str, prefix: str) -> Column:
    """Return whether `text` starts with `prefix`, ignoring case."""
    return F.lower(text).startswith(prefix.lower())


def tokens(text: Column | str, delimiter: str) -> Column:
    """Split `text` on a literal delimiter, keeping empty tokens."""
    return F.split(text, re.escape(delimiter), -1)


def token_at(text: Column | str, delimiter: str, position: int) -> Column:
    """Return the token at a 1-based position, or null if there are too few tokens."""
    return F.get(tokens(text, delimiter), position - 1)


def before_marker(text: Column | str, marker: str) -> Column:
    """Return the substring before the first `marker`, or null if it is not found."""
    return F.when(F.contains(text, F.lit(marker)), F.substring_index(text, marker, 1))


def replace_ignoring_case(
    text: Column | str, old: Column | str, new: Column | str
) -> Column:
    """Replace every case-insensitive match of `old` with `new`, leaving the rest unchanged."""
    collated_result = F.collate(
        F.replace(F.collate(text, "UTF8_LCASE"), old, new), "UTF8_BINARY"
    )
    # Fast path: uppercase ASCII skips the collation, which case-folds a substring at each position.
    is_upper_ascii = F.concat(text, old).rlike(_UPPER_ASCII_PATTERN)
    return F.when(is_upper_ascii, F.replace(text, old, new)).otherwise(collated_result)
