"""Business rule configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import datetime
from typing import Any


@dataclass(frozen=True)
class MovementClass:
    """A class of movement, defined by its source and destination unit types."""

    name: str
    source_types: tuple[int, ...]
    dest_types: tuple[int, ...]
    needs_loader: bool


@dataclass(frozen=True)
class Rules:
    """Codes and labels for one deployment. Override them with `dataclasses.replace`."""

    # Type codes in the location hierarchy.
    ore_block_types: tuple[int, ...] = (4,)
    stockpile_types: tuple[int, ...] = (6, 7)
    crusher_types: tuple[int, ...] = (8,)
    opf_types: tuple[int, ...] = (12, 13, 28)
    hopper_types: tuple[int, ...] = (20,)
    ac_stockpile_types: tuple[int, ...] = (33, 41)
    destination_types: tuple[int, ...] = (5, 6, 7, 12, 13, 20, 28, 33)

    # Location name format, e.g. CC_KV000003_340_HG07~N.
    alias_marker: str = "~"
    token_delimiter: str = "_"
    material_token: int = 4
    material_code_length: int = 2

    # The site that spots ore at the face, as named in the feed and in the spotting matrix.
    spotting_site: str = "Cinder Crag"
    spotting_matrix_site: str = "CC"

    # Material labels, and the codes and keyword that identify waste.
    ore_label: str = "Ore"
    waste_label: str = "Waste"
    waste_codes: tuple[str, ...] = ("WS", "SU")
    waste_word: str = "waste"

    # Comment code for a machine's external id and attribute code for its model's SMEX label.
    external_id_comment: int = 1
    smex_type_attr: int = 1

    # Vocabulary families. Categories are selected by family name, the rest by family code.
    category_attr_name: str = "Designated Category"
    source_category_family_name: str = "Source Category"
    dest_category_family_name: str = "Destination Category"
    material_family: int = 1
    smex_family: int = 7
    zone_family: int = 14
    ore_waste_family: int = 15

    # Planning items that define dig zones, and the number of significant characters in a shot.
    zone_item_type: int = 19
    start_shot_kind: int = 35
    end_shot_kind: int = 36
    zone_measure_attr: int = 7
    shot_number_length: int = 5

    # Booking.
    actuals_scenario: int = 1
    disabled_scenario: int = 6
    source_key_prefix: str = "Trucking "

    # Maximum length of shot text in the staging table.
    max_shot_length: int = 50

    # Late-arrival threshold for deliveries, and maximum inactivity gap within a truck session.
    late_after_minutes: int = 60
    session_gap_minutes: int = 45

    # Cutoffs for newly registered units and for model training data.
    new_units_since: datetime = datetime(2024, 3, 1)
    train_movements_before: datetime = datetime(2024, 3, 15)
    train_units_before: datetime = datetime(2024, 2, 10)

    # Settled movements recorded before this cutoff are moved from staging to the archive.
    archive_before: datetime = datetime(2024, 3, 1)

    @property
    def classes(self) -> tuple[MovementClass, ...]:
        """The movement classes in priority order. If type lists overlap, the first match wins."""
        block = self.ore_block_types
        pile = self.stockpile_types
        ac_pile = self.ac_stockpile_types
        return (
            MovementClass("mining", block, pile, needs_loader=True),
            MovementClass("direct_feed", block, self.hopper_types, needs_loader=True),
            MovementClass("rehandle", pile, pile, needs_loader=True),
            MovementClass("reclaim", pile, self.hopper_types, needs_loader=False),
            MovementClass("ac_rehandle", ac_pile, ac_pile, needs_loader=False),
            MovementClass("ac_to_opf", ac_pile, self.opf_types, needs_loader=False),
        )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from parsed JSON or TOML. Missing settings keep their defaults."""
        defaults = {field.name: field.default for field in fields(cls)}
        overrides = {}
        for name, value in settings.items():
            if name not in defaults:
                raise ValueError(f"unknown setting {name!r}")
            overrides[name] = tuple(value) if isinstance(value, list) else value
            if type(overrides[name]) is not type(defaults[name]):
                raise ValueError(f"setting {name!r} must look like {defaults[name]!r}")
        return cls(**overrides)


DEFAULT_RULES = Rules()
