"""Ore spotting.

When a spotter at the face sees material that differs from the plan, dispatch writes a converted
code into the ore block's name. The spotting matrix maps that code to the block's original code
and the observed material.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.functions.text import (
    normalize_text,
    matches,
    replace_ignoring_case,
    token_at,
)
from pitledger.operators.lookup import lookup, min_per_key


def material_code(name: Column | str, rules: Rules) -> Column:
    """Extract the material code from a location name, or null if the name has too few tokens."""
    token = token_at(name, rules.token_delimiter, rules.material_token)
    return F.substring(token, 1, rules.material_code_length)


def filter_site_matrix(matrix: DataFrame, rules: Rules) -> DataFrame:
    """Filter the matrix to the spotting site and add `code_key`, the normalized converted code."""
    site_matrix = matrix.where(matches("site", rules.spotting_matrix_site))
    return site_matrix.withColumn("code_key", normalize_text("converted"))


def original_codes(matrix: DataFrame, rules: Rules) -> DataFrame:
    """Build a lookup table from converted code to original code."""
    return min_per_key(
        filter_site_matrix(matrix, rules), "code_key", "original", "_original"
    )


def is_at_spotting_site(rules: Rules) -> Column:
    return matches("source_site", rules.spotting_site)


def with_spotted_name(
    df: DataFrame,
    code_lookup: DataFrame,
    rules: Rules,
    name: str = "source_name",
    site_condition: Column | None = None,
) -> DataFrame:
    """Add `spotted_name`: the source name with every occurrence of its converted code reverted."""
    site_condition = (
        is_at_spotting_site(rules) if site_condition is None else site_condition
    )
    with_code = df.withColumn(
        "_code", F.when(site_condition, material_code(name, rules))
    )
    return (
        lookup(with_code, code_lookup, {"code_key": normalize_text("_code")})
        .withColumn("spotted_name", replace_ignoring_case(name, "_code", "_original"))
        .drop("_code", "_original")
    )
