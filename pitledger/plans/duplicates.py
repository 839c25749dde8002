"""Deduplicate unit and equipment master records.

The smallest id in each duplicate group survives, matching the one that enrichment picks. The
others are retired, and every foreign key that references them is remapped.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.equipment import explode_external_ids
from pitledger.functions.text import normalize_text
from pitledger.operators.graphs import connected_components
from pitledger.operators.lookup import fits_broadcast, lookup, min_per_key
from pitledger.operators.pruning import IdBloomFilter
from pitledger.operators.updates import update_where
from pitledger.plans.job import Steps, run_job
from pitledger.plans.published import STAGING
from pitledger.session import build_tables_concurrently
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Draft, Store
from pitledger.sources.tables import Tables

# Each table's foreign key columns, mapped to the kind of record they reference.
FOREIGN_KEYS = {
    "units": {"parent_id": "unit"},
    "unit_attrs": {"unit_id": "unit"},
    "line_items": {"unit_id": "unit"},
    "item_measures": {"unit_id": "unit"},
    "movements": {
        **dict.fromkeys(("source_unit_id", "dest_unit_id", "crusher_unit_id"), "unit"),
        **dict.fromkeys(("haul_equip_id", "load_equip_id"), "equipment"),
    },
}
MERGED_TABLES = (*FOREIGN_KEYS, "equipment")

_REMAPPED_COLUMN = "_repointed"


def _map_duplicate_ids(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Map each duplicate id (`retired_id`) to the smallest id with the same key (`kept_id`)."""
    survivors = min_per_key(df, keys, id_col, "kept_id")
    duplicates = lookup(df, survivors, keys, how="inner").where(
        F.col(id_col) != F.col("kept_id")
    )
    return duplicates.select(F.col(id_col).alias("retired_id"), "kept_id")


def find_duplicate_records(tables: Tables, rules: Rules) -> DataFrame:
    """Return `kind`, `retired_id` and `kept_id` for each duplicate of a record with a smaller id.

    Units are duplicates if they have the same name and type. Equipment records are duplicates if
    they have the same name and share an external id, directly or transitively.
    """
    normalized_units = tables.units.select(
        "unit_id", "type_code", normalize_text("unit_name").alias("name_key")
    )
    duplicate_units = _map_duplicate_ids(
        normalized_units, ["name_key", "type_code"], "unit_id"
    )
    edges = _map_duplicate_ids(
        explode_external_ids(tables.equipment, rules),
        ["name_key", "ext_id"],
        "equip_id",
    )
    duplicate_equipment = connected_components(edges.toDF("a", "b")).where(
        "node <> component"
    )
    return duplicate_units.select(F.lit("unit").alias("kind"), "*").union(
        duplicate_equipment.select(F.lit("equipment"), "node", "component")
    )


def _filter_by_kind(retired: DataFrame, kind: str) -> DataFrame:
    return retired.where(F.col("kind") == kind).select("retired_id", "kept_id")


def _with_reference_counts(retired: DataFrame, tables: Tables) -> DataFrame:
    """Add reference counts per record: `movement_refs`, and `master_refs` for all other tables."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        pairs = [f"'{kind}', {column}" for column, kind in FOREIGN_KEYS[table].items()]
        stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (kind, retired_id)"
        return getattr(tables, table).selectExpr(
            stack_expr, f"{table == 'movements'} AS is_movement"
        )

    counts = (
        reduce(DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS))
        .dropna()
        .groupBy("kind", "retired_id")
        .agg(
            F.expr("count_if(is_movement) AS movement_refs"),
            F.expr("count_if(NOT is_movement) AS master_refs"),
        )
    )
    return lookup(
        retired, checkpoint_to_parquet(counts), ["kind", "retired_id"]
    ).fillna(0)


def remap_foreign_keys(
    df: DataFrame, foreign_keys: dict[str, str], retired: DataFrame
) -> DataFrame:
    """Replace retired ids with surviving ids, and mark the changed rows in `_repointed`.

    If `retired` is too large to broadcast, a Bloom filter limits the shuffle to candidate rows.
    """
    df = df.withColumn(_REMAPPED_COLUMN, F.lit(False))
    unaffected_dfs = []
    if not fits_broadcast(retired):
        bloom_filter = IdBloomFilter.of(retired.select("retired_id"))
        is_candidate = reduce(operator.or_, map(bloom_filter.may_hold, foreign_keys))
        df, unaffected_dfs = df.where(is_candidate), [df.where(~is_candidate)]
    for column, kind in foreign_keys.items():
        joined = lookup(
            df, _filter_by_kind(retired, kind).toDF(column, "_kept_id"), column
        )
        assignments = {column: F.col("_kept_id"), _REMAPPED_COLUMN: F.lit(True)}
        df = update_where(joined, F.isnotnull("_kept_id"), assignments).drop("_kept_id")
    return reduce(DataFrame.union, unaffected_dfs, df)


def _merge_equipment(
    equipment: DataFrame, retired: DataFrame, rules: Rules
) -> DataFrame:
    """Return the surviving equipment, with a comment appended for each inherited external id."""
    external_ids = explode_external_ids(equipment, rules).select("equip_id", "ext_id")
    inherited_ids = lookup(
        external_ids, retired, {"retired_id": "equip_id"}, how="inner"
    )
    comment = F.struct(
        F.lit(rules.external_id_comment).alias("comment_code"),
        F.col("ext_id").cast("string").alias("comment_text"),
    )
    new_comments = (
        inherited_ids.select("kept_id", "ext_id")
        .subtract(external_ids)
        .groupBy("kept_id")
        .agg(F.sort_array(F.collect_list(comment)).alias("_gained"))
    )
    survivors = lookup(equipment, retired, {"retired_id": "equip_id"}, how="left_anti")
    merged_comments = F.coalesce(
        F.concat("equip_comments", "_gained"), "equip_comments"
    )
    joined = lookup(survivors, new_comments, {"kept_id": "equip_id"})
    return joined.withColumn("equip_comments", merged_comments).drop("_gained")


def _resolve_retired_ids(draft: Draft, retired: DataFrame) -> DataFrame:
    """Map every id retired in this or an earlier run directly to its current surviving id."""
    current = retired.select("kind", "retired_id", "kept_id")
    if not draft.has("retired_ids"):
        return current
    previous = lookup(
        draft.read("retired_ids"), current, ["kind", "retired_id"], how="left_anti"
    )
    final_ids = current.withColumnRenamed("kept_id", "final_id")
    resolved = lookup(previous, final_ids, {"kind": "kind", "retired_id": "kept_id"})
    return current.union(
        resolved.select("kind", "retired_id", F.coalesce("final_id", "kept_id"))
    )


def deduplication_steps(tables: Tables, rules: Rules = DEFAULT_RULES) -> Steps:
    """Build steps that write `MERGED_TABLES`, this run's `last_retired` and all `retired_ids`."""
    tables.check(*MERGED_TABLES)

    def retire_duplicates(draft: Draft) -> None:
        duplicates = _with_reference_counts(
            find_duplicate_records(tables, rules), tables
        )
        draft.replace(
            "retired_ids",
            _resolve_retired_ids(draft, draft.replace("last_retired", duplicates)),
        )

    def merge_master_data(draft: Draft) -> None:
        retired = draft.read("last_retired")
        retired_units, retired_equipment = (
            _filter_by_kind(retired, kind) for kind in ("unit", "equipment")
        )
        merged = {
            "equipment": _merge_equipment(tables.equipment, retired_equipment, rules)
        }
        surviving_units = lookup(
            tables.units, retired_units, {"retired_id": "unit_id"}, how="left_anti"
        )
        for name in (name for name in FOREIGN_KEYS if name != STAGING.name):
            df = surviving_units if name == "units" else getattr(tables, name)
            merged[name] = remap_foreign_keys(df, FOREIGN_KEYS[name], retired).drop(
                _REMAPPED_COLUMN
            )
        build_tables_concurrently(
            draft.spark, lambda name: draft.replace(name, merged[name]), list(merged)
        )

    def remap_movements(draft: Draft) -> None:
        remapped = remap_foreign_keys(
            tables.movements, FOREIGN_KEYS[STAGING.name], draft.read("last_retired")
        )
        STAGING.update(
            draft,
            tables.movements,
            remapped,
            F.col(_REMAPPED_COLUMN),
            private=[_REMAPPED_COLUMN],
        )

    return {
        "retire_duplicates": retire_duplicates,
        "merge_master_data": merge_master_data,
        "repoint_movements": remap_movements,
    }


def merge_duplicate_master_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the merged tables atomically and return the retired records with reference counts."""
    store = Store(spark, output_dir)
    run_job(
        store,
        "deduplicate",
        deduplication_steps(Tables.from_folder(spark, data_dir), rules),
    )
    return store.read("last_retired")
