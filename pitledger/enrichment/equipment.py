"""Resolve trucks and loaders. Names are reused, so the join key is name plus external id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.enrichment.vocabulary import family_by_code, with_vocabulary_entry
from pitledger.functions.numbers import parse_integer
from pitledger.functions.text import normalize_text
from pitledger.operators.lookup import derive_from_lookups, lookup, min_per_key

ROLES = ("haul", "load")
_JOIN_KEYS = ("name_key", "ext_id")
_LOADER_ATTRIBUTES = ("load_attr_id", "smex_attr_id")


def explode_external_ids(equipment: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per machine and valid external id, adding `name_key` and `ext_id`."""
    return (
        equipment.withColumn("_comment", F.explode("equip_comments"))
        .where(F.col("_comment.comment_code") == rules.external_id_comment)
        .withColumns(
            {
                "name_key": normalize_text("equip_name"),
                "ext_id": parse_integer(F.col("_comment.comment_text")),
            }
        )
        .where("ext_id IS NOT NULL")
        .drop("_comment")
    )


def smex_labels(rules: Rules) -> Column:
    """Return the SMEX labels of a machine's model as an array."""
    return F.filter(
        "type_attrs", lambda attr: attr["attr_code"] == rules.smex_type_attr
    )["label"]


def build_equipment_lookup(
    equipment: DataFrame, rules: Rules, vocab: DataFrame | None = None
) -> DataFrame:
    """Build the lookup table that maps name and external id to `equip_id` and `type_id`.

    If `vocab` is given, also include the vocabulary entries for the machine's name (from any
    family) and for its model's SMEX label.
    """
    machines = explode_external_ids(equipment, rules)
    fields = ["equip_id", "type_id"]
    if vocab is not None:
        machines = machines.withColumn(
            "smex_label", F.explode_outer(smex_labels(rules))
        )
        smex_family = family_by_code(vocab, rules.smex_family)
        machines = with_vocabulary_entry(
            machines, smex_family, "smex_label", "smex_attr_id"
        )
        machines = with_vocabulary_entry(machines, vocab, "equip_name", "load_attr_id")
        # Each machine now has one row per label; labels without a vocabulary entry must sort last.
        fields += [F.isnull("smex_attr_id").alias("lacks_smex"), *_LOADER_ATTRIBUTES]
    deduplicated = min_per_key(machines, _JOIN_KEYS, F.struct(*fields), "machine")
    return deduplicated.select(*_JOIN_KEYS, "machine.*").drop("lacks_smex")


def with_equipment(
    df: DataFrame, lookup_df: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Set `<role>_equip_id` and `<role>_type_id`, plus any loader attributes in `lookup_df`."""
    inputs, role_lookups = {}, {}
    for role in roles:
        inputs |= {
            f"_{role}_key": normalize_text(f"{role}_name"),
            f"_{role}_id": F.col(f"{role}_ext_id"),
        }
        role_df = lookup_df if role == "load" else lookup_df.drop(*_LOADER_ATTRIBUTES)
        role_lookups[role] = role_df.withColumnsRenamed(
            {n: f"{role}_{n}" for n in ("equip_id", "type_id")}
        )

    def join_equipment(keys: DataFrame) -> DataFrame:
        for role, table in role_lookups.items():
            keys = lookup(
                keys, table, {"name_key": f"_{role}_key", "ext_id": f"_{role}_id"}
            )
        return keys

    outputs = [
        name
        for table in role_lookups.values()
        for name in table.columns
        if name not in _JOIN_KEYS
    ]
    return derive_from_lookups(df, inputs, join_equipment, outputs, [lookup_df])
