"""Master data checks for key uniqueness, referential integrity and the unit hierarchy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.equipment import explode_external_ids
from pitledger.enrichment.units import filter_by_types
from pitledger.functions.text import normalize_text
from pitledger.operators.graphs import find_ancestor_paths
from pitledger.operators.lookup import lookup
from pitledger.sources.tables import Tables

# Maps each (table, primary key) to the foreign key columns that reference it, grouped by table.
_FOREIGN_KEYS = {
    ("units", "unit_id"): {
        "units": ["parent_id"],
        "unit_attrs": ["unit_id"],
        "line_items": ["unit_id"],
        "item_measures": ["unit_id"],
        "movements": ["source_unit_id", "dest_unit_id", "crusher_unit_id"],
    },
    ("line_items", "item_id"): {"item_measures": ["item_id"]},
    ("item_measures", "measure_id"): {"measure_attrs": ["measure_id"]},
}


def ambiguous_master_keys(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List lookup keys that match multiple records, with the record that enrichment selects."""
    tables = Tables.from_folder(spark, data_dir)

    def select_keys(kind: str, table: DataFrame, key: Column, id_col: str) -> DataFrame:
        return table.select(F.lit(kind), key.cast("string"), id_col)

    def concat_keys(first: Column | str, second: Column | str) -> Column:
        return F.concat(first, F.lit("#"), second)

    crushers = filter_by_types(tables.units, rules.crusher_types)
    equipment = explode_external_ids(tables.equipment, rules)
    key_dfs = (
        select_keys("unit", tables.units, normalize_text("unit_name"), "unit_id"),
        select_keys("crusher", crushers, F.col("parent_id"), "unit_id"),
        select_keys(
            "equipment", equipment, concat_keys("name_key", "ext_id"), "equip_id"
        ),
        select_keys(
            "vocab",
            tables.vocab,
            concat_keys("family_code", normalize_text("label")),
            "entry_id",
        ),
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("kind", "lookup_key", "record")
        .dropna()
        .groupBy("kind", "lookup_key")
        .agg(
            F.count_distinct("record").alias("candidates"),
            F.min("record").alias("chosen_id"),
        )
        .where("candidates > 1")
    )


def _pointers(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Unpivot foreign key columns in one scan, dropping nulls. `link` names the source column."""
    stack_args = ", ".join(f"'{name}.{column}', {column}" for column in columns)
    return table.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (link, missing_id)"
    ).dropna()


def master_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in master data and staged movements."""
    tables = Tables.from_folder(spark, data_dir)
    orphan_dfs = []
    for (parent_table, primary_key), foreign_keys in _FOREIGN_KEYS.items():
        references = (
            _pointers(getattr(tables, name), name, foreign_keys[name])
            for name in foreign_keys
        )
        reference_counts = (
            reduce(DataFrame.union, references)
            .groupBy("link", "missing_id")
            .agg(F.count(F.lit(1)).alias("referring_rows"))
        )
        parent_ids = getattr(tables, parent_table).select(primary_key)
        orphan_dfs.append(
            lookup(
                reference_counts,
                parent_ids,
                {primary_key: "missing_id"},
                how="left_anti",
            )
        )
    return reduce(DataFrame.union, orphan_dfs)


def unit_root_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's path to the hierarchy root, identifying orphaned branches and cycles."""
    units = Tables.from_folder(spark, data_dir).units
    paths = find_ancestor_paths(
        units.selectExpr("unit_id AS node", "parent_id AS parent")
    )
    return paths.withColumn(
        "path", F.expr("if(ending = 'cyclic', NULL, path)")
    ).selectExpr(
        "node AS unit_id",
        "ending AS status",
        "element_at(path, -1) AS top_unit_id",
        "array_size(path) - 1 AS depth",
        "array_join(reverse(path), '/') AS id_path",
    )
