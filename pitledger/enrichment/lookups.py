"""The master data, flattened into the lookup tables that enrichment joins."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import wraps

from pyspark.sql import DataFrame

from pitledger.config import Rules
from pitledger.enrichment import (
    equipment,
    locations,
    material,
    shifts,
    spotting,
    units,
    zones,
)
from pitledger.operators.lookup import bulk_lookup, lookup
from pitledger.session import build_tables_concurrently
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Draft, State
from pitledger.sources.tables import Tables

_Builder = Callable[..., DataFrame]


def _preparable(build: _Builder) -> _Builder:
    """Mark a method of `Lookups` whose table `prepare` writes, with all its options on."""

    @wraps(build)
    def table(self: Lookups, **options: bool) -> DataFrame:
        if build.__name__ in self._prepared:
            return self._prepared[build.__name__]
        variant = (build.__name__, *options.items())
        if variant not in self._plans:
            self._plans[variant] = build(self, **options)
        return self._plans[variant]

    table.is_preparable = True
    return table


def _preparable_names(but: str | None = None) -> list[str]:
    marked = (
        name for name, item in vars(Lookups).items() if hasattr(item, "is_preparable")
    )
    return [name for name in marked if name != but]


class Lookups:
    """Builds each lookup table as a lazy plan. An option that is off spares the tables it needs."""

    def __init__(self, tables: Tables, rules: Rules) -> None:
        self._tables = tables
        self._rules = rules
        self._plans: dict[tuple, DataFrame] = {}
        self._prepared: dict[str, DataFrame] = {}

    def prepare(self, *only: str, skip: Collection[str] = ()) -> None:
        """Compute the named tables, or all, side by side, and keep them in the shared folder.

        Worth it for a full run or a stream: each table is built once, its true size decides
        whether it is broadcast, and the plan over the movements stays small.
        """
        names = [
            name
            for name in only or _preparable_names()
            if name not in {*skip, *self._prepared}
        ]
        spark = self._tables.units.sparkSession
        self._prepared |= build_tables_concurrently(
            spark, lambda name: checkpoint_to_parquet(getattr(self, name)()), names
        )

    def adopt(self, **prepared: DataFrame) -> None:
        """Use tables that were computed elsewhere."""
        self._prepared |= prepared

    def publish(self, draft: Draft) -> None:
        """Prepare the tables that master data alone decides, as `lookup_<name>` in a store."""

        def write(name: str) -> DataFrame:
            return draft.replace(f"lookup_{name}", getattr(self, name)())

        self.adopt(
            **build_tables_concurrently(
                draft.spark, write, _preparable_names(but="dump_verdicts")
            )
        )

    @classmethod
    def published(cls, state: State, tables: Tables, rules: Rules) -> Lookups:
        """The lookups that `publish` has stored for the same master data and rules."""
        lookups = cls(tables, rules)
        lookups.adopt(
            **{
                n: state.read(f"lookup_{n}")
                for n in _preparable_names(but="dump_verdicts")
            }
        )
        return lookups

    @_preparable
    def shift_segments(self) -> DataFrame:
        return shifts.shift_segments(self._tables.shift_calendar)

    @_preparable
    def original_codes(self) -> DataFrame:
        return spotting.original_codes(self._tables.spotting_matrix, self._rules)

    @_preparable
    def source_names(self) -> DataFrame:
        return locations.units_by_name(self._tables.units)

    @_preparable
    def source_aliases(self) -> DataFrame:
        return locations.units_by_alias(self._tables.aliases, self.source_names())

    @_preparable
    def dest_names(self) -> DataFrame:
        return locations.units_by_name(self._destinations())

    @_preparable
    def dest_aliases(self) -> DataFrame:
        return locations.units_by_alias(self._tables.aliases, self.dest_names())

    @_preparable
    def source_profiles(self, *, category: bool = True, pit: bool = True) -> DataFrame:
        tables = self._tables
        profiles = tables.units.selectExpr("unit_id", "type_code AS source_type")
        if category:
            categories = units.source_categories(
                tables.unit_attrs, tables.vocab, self._rules
            )
            profiles = bulk_lookup(profiles, categories, "unit_id")
        if pit:
            pits = units.resolve_ancestors(tables.units).drop("bench_id")
            profiles = bulk_lookup(profiles, pits, "unit_id")
        return profiles

    @_preparable
    def dest_profiles(
        self, *, category: bool = True, crusher: bool = True
    ) -> DataFrame:
        tables = self._tables
        profiles = self._destinations().selectExpr("unit_id", "type_code AS dest_type")
        if category:
            categories = units.dest_categories(
                tables.unit_attrs, tables.vocab, self._rules
            )
            profiles = bulk_lookup(profiles, categories, "unit_id")
        if crusher:
            profiles = lookup(
                profiles, units.hopper_crushers(tables.units, self._rules), "unit_id"
            )
        return profiles

    @_preparable
    def machines(self, *, attributes: bool = True) -> DataFrame:
        vocab = self._tables.vocab if attributes else None
        return equipment.build_equipment_lookup(
            self._tables.equipment, self._rules, vocab
        )

    @_preparable
    def zone_segments(self, *, entries: bool = True) -> DataFrame:
        tables = self._tables
        segments = zones.zone_segments(self.zone_ranges(), self._rules)
        if entries:
            return zones.with_zone_entry(
                segments, tables.measure_attrs, tables.vocab, self._rules
            )
        return segments

    @_preparable
    def code_evidence(self) -> DataFrame:
        return material.code_evidence(
            self._tables.spotting_matrix, self._tables.vocab, self._rules
        )

    @_preparable
    def ore_waste_entries(self) -> DataFrame:
        return material.ore_waste_entries(self._tables.vocab, self._rules)

    @_preparable
    def dump_verdicts(self) -> DataFrame:
        return self.verdicts_in(self._tables.movements)

    def verdicts_in(self, movements: DataFrame) -> DataFrame:
        """What was spotted per dump, on the evidence of the given movements alone."""
        return material.dump_verdicts(self.sightings_in(movements))

    def sightings_in(self, movements: DataFrame, *carried: str) -> DataFrame:
        """The `dump_id` of each given movement that has seen something, and if that `is_waste`."""
        codes = self.original_codes()
        evidence = self.code_evidence()
        return material.select_material_observations(
            movements, codes, evidence, self._rules, *carried
        )

    def zone_ranges(self) -> DataFrame:
        """The shot ranges that planners have laid down."""
        tables = self._tables
        return zones.zone_ranges(
            tables.line_items, tables.item_measures, tables.measure_attrs, self._rules
        )

    def _destinations(self) -> DataFrame:
        return units.filter_by_types(self._tables.units, self._rules.destination_types)
