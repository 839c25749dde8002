"""Resolve free-text locations to units."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.enrichment.spotting import is_at_spotting_site, with_spotted_name
from pitledger.functions.text import before_marker, normalize_text
from pitledger.operators.lookup import (
    bulk_lookup,
    derive_from_lookups,
    fits_broadcast,
    lookup,
    skew_join,
    min_per_key,
)


def units_by_name(units: DataFrame) -> DataFrame:
    """Return the smallest `unit_id` for each normalized name (`name_key`)."""
    return min_per_key(
        units, {"name_key": normalize_text("unit_name")}, "unit_id", "unit_id"
    )


def units_by_alias(aliases: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return the smallest `unit_id` that each normalized alias (`name_key`) maps to."""
    targets = bulk_lookup(
        aliases, name_lookup, {"name_key": normalize_text("unit_name")}, how="inner"
    )
    return min_per_key(
        targets, {"name_key": normalize_text("alias_name")}, "unit_id", "unit_id"
    )


class LocationLookups(NamedTuple):
    """Lookup tables of the candidate units for a movement's source or destination."""

    by_alias: DataFrame
    by_name: DataFrame
    profiles: DataFrame


def _resolve_location(
    df: DataFrame,
    prefix: str,
    lookups: LocationLookups,
    rules: Rules,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Match by alias, then direct name, then spotted name if `codes` is given; first match wins.

    A name containing the alias marker is treated as an alias of its stem (the text before the
    marker), so it resolves even before any run has stored that alias.
    """
    inputs = {"_direct_name": F.col(f"{prefix}_name")}
    fallbacks = {}
    if codes is not None:
        inputs["_at_site"], fallbacks["spotted"] = F.col("_at_site"), "spotted_name"
    names = {"direct": "_direct_name", **fallbacks}
    names["stem"] = before_marker(names["direct"], rules.alias_marker)
    tiers = {
        "alias": F.least("_alias_id", "_stem_id"),
        **{tier: F.col(f"_{tier}_id") for tier in ("direct", *fallbacks)},
    }
    match_cols = {
        f"{prefix}_unit_id": F.coalesce(*tiers.values()),
        f"{prefix}_tier": F.coalesce(
            *(F.when(F.isnotnull(tiers[tier]), tier) for tier in tiers)
        ),
    }
    can_broadcast = all(map(fits_broadcast, lookups))

    def join_lookup(
        keys: DataFrame, table: DataFrame, on: str | Mapping[str, str]
    ) -> DataFrame:
        if can_broadcast:
            return lookup(keys, table, on)
        # Here `keys` holds only the distinct names, so a shuffle is cheaper than a broadcast.
        return skew_join(keys, table.hint("merge"), on, how="left")

    def resolve_unit(keys: DataFrame) -> DataFrame:
        if codes is not None:
            keys = with_spotted_name(
                keys, codes, rules, "_direct_name", F.col("_at_site")
            )
        keys = keys.withColumns(
            {f"_{kind}_key": normalize_text(text) for kind, text in names.items()}
        )
        keys = join_lookup(
            keys, lookups.by_alias.toDF("_direct_key", "_alias_id"), "_direct_key"
        )
        for kind in names:
            keys = join_lookup(
                keys,
                lookups.by_name.toDF(f"_{kind}_key", f"_{kind}_id"),
                f"_{kind}_key",
            )
        return join_lookup(
            keys.withColumns(match_cols),
            lookups.profiles,
            {"unit_id": f"{prefix}_unit_id"},
        )

    profile_cols = [
        column for column in lookups.profiles.columns if column != "unit_id"
    ]
    return derive_from_lookups(
        df,
        inputs,
        resolve_unit,
        [*fallbacks.values(), *match_cols, *profile_cols],
        lookups,
    )


def with_source(
    df: DataFrame, lookups: LocationLookups, codes: DataFrame, rules: Rules
) -> DataFrame:
    """Set `spotted_name`, `source_unit_id`, `source_tier` and the matched unit's profile columns.

    The spotted name is the last fallback. When resolution runs once per distinct name, the spotted
    name is also computed only once per name.
    """
    with_site_flag = df.withColumn(
        "_at_site", is_at_spotting_site(rules).eqNullSafe(True)
    )
    return _resolve_location(with_site_flag, "source", lookups, rules, codes).drop(
        "_at_site"
    )


def with_destination(
    df: DataFrame, lookups: LocationLookups, rules: Rules
) -> DataFrame:
    """Set `dest_unit_id`, `dest_tier` and the matched unit's profile columns."""
    return _resolve_location(df, "dest", lookups, rules)
