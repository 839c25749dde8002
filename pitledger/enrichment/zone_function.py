"""The dig zone lookup as a SQL UDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.lookups import Lookups
from pitledger.enrichment.units import resolve_ancestors
from pitledger.enrichment.zones import SHOTS_PER_CELL
from pitledger.functions.numbers import INTEGER_PATTERN
from pitledger.functions.text import normalize_text
from pitledger.operators.lookup import skew_join
from pitledger.sources.tables import Tables

# Pass the arguments through a derived table so Spark equi-joins their distinct values to the
# master data. Referencing them in a WHERE clause would cause a cross join with every unit.
_FUNCTION_SQL_TEMPLATE = """{name}(unit_id BIGINT, shot STRING) RETURNS BIGINT
    COMMENT 'The dig zone whose shot range, in the pit above the unit, holds the shot'
    RETURN (
        SELECT min(segment.zone_id)
        FROM (
            SELECT unit, if(digits RLIKE r'{whole_number}', try_cast(digits AS BIGINT), NULL) AS n
            FROM (SELECT {name}.unit_id AS unit, left({name}.shot, {length}) AS digits)
        ) AS asked
        JOIN {views}_ancestors AS above ON above.unit_id = asked.unit
        JOIN {views}_segments AS segment
            ON segment.operation_id = above.operation_id
            AND segment.pit_id = above.pit_id
            AND segment.cell = asked.n - pmod(asked.n, {cell_width})
            AND segment.segment_start <= asked.n AND asked.n < segment.segment_end
    )
"""


def dig_zone_definition(name: str, view_prefix: str, rules: Rules) -> str:
    """Build the SQL that follows CREATE FUNCTION.

    The function reads the views `<view_prefix>_ancestors` and `<view_prefix>_segments`.
    """
    return _FUNCTION_SQL_TEMPLATE.format(
        name=name,
        views=view_prefix,
        whole_number=INTEGER_PATTERN,
        length=rules.shot_number_length,
        cell_width=SHOTS_PER_CELL,
    )


def install_dig_zone(
    tables: Tables, rules: Rules = DEFAULT_RULES, name: str = "dig_zone"
) -> None:
    """Register `dig_zone(unit_id, shot)` as a temporary SQL UDF, replacing any existing one.

    Spark inlines the function as joins, so it runs no Python and works on tables of any size.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a valid function name")
    segments = Lookups(tables, rules).zone_segments(entries=False)
    segments.createOrReplaceTempView(f"{name}_segments")
    resolve_ancestors(tables.units).createOrReplaceTempView(f"{name}_ancestors")
    definition = dig_zone_definition(name, name, rules)
    segments.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def dig_zone_function(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Register `dig_zone` and apply it to each distinct unit and shot pair reported by dispatch."""
    tables = Tables.from_folder(spark, data_dir)
    install_dig_zone(tables, rules)
    shots = tables.movements.select(
        normalize_text("source_name").alias("name_key"), "shot"
    ).dropna()
    units = tables.units.select(
        normalize_text("unit_name").alias("name_key"), "unit_id"
    )
    unit_shots = skew_join(shots.distinct(), units, "name_key")
    return unit_shots.select(
        "unit_id", "shot", F.expr("dig_zone(unit_id, shot)").alias("zone_id")
    )
