"""Lookups that map labels to entries in the target vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.functions.text import normalize_text, matches
from pitledger.operators.lookup import lookup, min_per_key


def family_by_code(vocab: DataFrame, code: int) -> DataFrame:
    return vocab.where(F.col("family_code") == code)


def family_by_name(vocab: DataFrame, name: str) -> DataFrame:
    return vocab.where(matches("family_name", name))


def entries_by_label(
    entries: DataFrame, output_col: str, value: Column | str = "entry_id"
) -> DataFrame:
    """Map each normalized label (`label_key`) to its minimum `value`, aliased as `output_col`."""
    return min_per_key(
        entries, {"label_key": normalize_text("label")}, value, output_col
    )


def with_vocabulary_entry(
    df: DataFrame,
    entries: DataFrame,
    label_col: str,
    output_col: str,
    value: Column | str = "entry_id",
) -> DataFrame:
    """Add `output_col`: the minimum `value` among the vocabulary entries matching `label_col`."""
    return lookup(
        df,
        entries_by_label(entries, output_col, value),
        {"label_key": normalize_text(label_col)},
    )
