"""The enrichment steps, bound to one set of master data and rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment import (
    classes,
    equipment,
    material,
    scope,
    shifts,
    spotting,
    zones,
)
from pitledger.enrichment.locations import (
    LocationLookups,
    with_destination,
    with_source,
)
from pitledger.enrichment.lookups import Lookups
from pitledger.functions.measures import is_flagged, is_not_voided
from pitledger.operators.lookup import split_method
from pitledger.sources.schemas import (
    DERIVED_COLUMNS,
    FEED_COLUMNS,
    SCHEMAS,
    WRITTEN_COLUMNS,
)
from pitledger.sources.tables import Tables


def stored_name(column: str) -> str:
    """Return the alias that keeps a column's stored value from being overwritten by any step."""
    return f"_stored_{column}"


def _apply_with_packed_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with `columns` packed into a struct that is null if they are all null.

    This reduces shuffle size: a null takes as much space in a shuffled row as a number, and the
    stored values of new movements are mostly null.
    """
    if not columns:
        return transform(df)
    all_null = " AND ".join(f"{name} IS NULL" for name in columns)
    packed = F.expr(f"if({all_null}, NULL, struct({', '.join(columns)}))")
    transformed = transform(
        split_method(df).withColumn("_packed", packed).drop(*columns)
    )
    return transformed.select("*", "_packed.*").drop("_packed")


class Enricher:
    """Derives movement columns from master data.

    Each step adds columns to a DataFrame without dropping or duplicating rows. `enrich` runs all
    steps; a report chains only the steps it needs, so only their tables are read.
    """

    def __init__(
        self,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
        lookups: Lookups | None = None,
    ) -> None:
        self.tables = tables
        self.rules = rules
        self.lookups = lookups or Lookups(tables, rules)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> Enricher:
        return cls(Tables.from_folder(spark, data_dir), rules)

    def feed(self) -> DataFrame:
        """Return the id and dispatch feed columns of all movements, flagged or not."""
        return self.tables.movements.select("movement_id", *FEED_COLUMNS)

    def flagged(self) -> DataFrame:
        """Return the movements flagged for recomputation, without their stored derived columns."""
        return scope.select_flagged(
            self.tables.movements.drop(*self._undeclared_columns())
        )

    def standing(self) -> DataFrame:
        """Return the flagged movements that dispatch has not voided."""
        return self.flagged().where(is_not_voided())

    def shift(self, df: DataFrame) -> DataFrame:
        """Add `shift_id`, `shift_date`, `shift_name` and `in_shift`."""
        return shifts.with_shift(df, self.lookups.shift_segments())

    def spotted_name(self, df: DataFrame) -> DataFrame:
        """Add `spotted_name`."""
        return spotting.with_spotted_name(df, self.lookups.original_codes(), self.rules)

    def source(
        self, df: DataFrame, *, category: bool = False, pit: bool = False
    ) -> DataFrame:
        """Add `spotted_name`, `source_unit_id`, `source_type` and `source_tier`.

        `category` adds `source_category_id` and `source_description`; `pit` adds `pit_id` and
        `operation_id`.
        """
        lookups = LocationLookups(
            self.lookups.source_aliases(),
            self.lookups.source_names(),
            self.lookups.source_profiles(category=category, pit=pit),
        )
        return split_method(
            with_source(df, lookups, self.lookups.original_codes(), self.rules)
        )

    def destination(
        self, df: DataFrame, *, category: bool = False, crusher: bool = False
    ) -> DataFrame:
        """Add `dest_unit_id`, `dest_type` and `dest_tier`.

        `category` adds `dest_category_id`; `crusher` adds `crusher_unit_id`.
        """
        lookups = LocationLookups(
            self.lookups.dest_aliases(),
            self.lookups.dest_names(),
            self.lookups.dest_profiles(category=category, crusher=crusher),
        )
        return split_method(with_destination(df, lookups, self.rules))

    def equipment(
        self,
        df: DataFrame,
        roles: Sequence[str] = equipment.ROLES,
        *,
        attributes: bool = False,
    ) -> DataFrame:
        """Add `<role>_equip_id` and `<role>_type_id` for the roles 'haul' and 'load'.

        `attributes` adds the loader's `load_attr_id` and `smex_attr_id`.
        """
        return equipment.with_equipment(
            df, self.lookups.machines(attributes=attributes), roles
        )

    def truck(self, df: DataFrame) -> DataFrame:
        """Add `haul_equip_id` and `haul_type_id`."""
        return self.equipment(df, ["haul"])

    def zone(self, df: DataFrame, *, entry: bool = False) -> DataFrame:
        """Add `shot_number`, `in_range` and `zone_id`. Call after `source(pit=True)`.

        `entry` adds `zone_attr_id`.
        """
        return zones.with_zone(
            df, self.lookups.zone_segments(entries=entry), self.rules
        )

    def ore_waste(
        self, df: DataFrame, dump_labels: DataFrame | None = None
    ) -> DataFrame:
        """Add `ore_waste`. Call after `source(category=True)`.

        By default, `dump_labels` is derived from the movements table.
        """
        dump_labels = (
            self.lookups.dump_verdicts() if dump_labels is None else dump_labels
        )
        return material.with_ore_waste(df, dump_labels, self.rules)

    def ore_waste_entry(self, df: DataFrame) -> DataFrame:
        """Add `ore_waste_id`. Call after `ore_waste`."""
        return material.with_ore_waste_entry(df, self.lookups.ore_waste_entries())

    def route(self, df: DataFrame) -> DataFrame:
        """Resolve the source and destination."""
        return self.destination(self.source(df))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add `movement_class`. Requires a resolved source and destination."""
        return classes.with_movement_class(df, self.rules)

    def validate(self, df: DataFrame) -> DataFrame:
        """Add class, equipment, shift and `is_valid`. Requires resolved source and destination."""
        enriched = self.shift(self.equipment(self.classify(df), attributes=True))
        return split_method(classes.with_validity(enriched, self.rules))

    def recompute(
        self, flagged: DataFrame, dump_labels: DataFrame | None = None
    ) -> DataFrame:
        """Run every step on flagged movements."""
        return (
            flagged.transform(self.source, category=True, pit=True)
            .transform(self.destination, category=True, crusher=True)
            .transform(self.validate)
            .transform(scope.with_clean_shot)
            .transform(self.zone, entry=True)
            .transform(self.ore_waste, dump_labels)
            .transform(self.ore_waste_entry)
            .transform(split_method)
            .transform(scope.with_scenario_and_key, self.rules)
            .transform(classes.with_class_flags, self.rules)
            .transform(classes.with_validity_flags, self.rules)
        )

    def enrich(self, *, keep_stored: bool = False) -> DataFrame:
        """Return the enriched staging table, including columns not in the declared schema.

        Materializes the lookup tables first. Only flagged movements are recomputed; the rest have
        a missing shift date or name filled in and are never shuffled. `keep_stored` adds the
        previous value of each written column under its `stored_name`.
        """
        movements = self.tables.movements
        self.lookups.prepare()
        extra_cols = self._undeclared_columns()
        df = movements.withColumnsRenamed(
            {name: stored_name(name) for name in extra_cols}
        )
        if keep_stored:
            df = df.selectExpr(
                "*", *(f"{n} AS {stored_name(n)}" for n in WRITTEN_COLUMNS)
            )
        stored_cols = (
            [stored_name(name) for name in DERIVED_COLUMNS] if keep_stored else []
        )
        recomputed = _apply_with_packed_columns(
            scope.select_flagged(df), stored_cols, self.recompute
        )
        unflagged = shifts.update_shift(
            df.where(~is_flagged()), self.lookups.shift_segments()
        )
        temp_cols = set(recomputed.columns) - set(df.columns)
        enriched = unflagged.unionByName(recomputed.drop(*temp_cols))
        return enriched.withColumnsRenamed(
            {stored_name(name): name for name in extra_cols}
        )

    def _undeclared_columns(self) -> list[str]:
        declared_cols = SCHEMAS["movements"].names
        return [
            name for name in self.tables.movements.columns if name not in declared_cols
        ]
