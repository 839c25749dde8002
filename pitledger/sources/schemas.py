"""Declared schemas of the input tables, and the column groups of the staging table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FEED_TYPES = {
    "dump_id": ID,
    "recorded_at": TIME,
    "source_site": TEXT,
    "source_name": TEXT,
    "dest_name": TEXT,
    "haul_name": TEXT,
    "haul_ext_id": ID,
    "load_name": TEXT,
    "load_ext_id": ID,
    "is_active": CODE,
    "shot": TEXT,
    "tonnes": DecimalType(8, 2),
    "remark": TEXT,
}

# Columns provided by the dispatch feed for each movement.
FEED_COLUMNS = tuple(_FEED_TYPES)

CLASS_NAMES = (
    "mining",
    "direct_feed",
    "rehandle",
    "reclaim",
    "ac_rehandle",
    "ac_to_opf",
)
CLASS_FLAGS = tuple(f"is_{name}" for name in CLASS_NAMES)
VALID_FLAGS = tuple(f"is_valid_{name}" for name in CLASS_NAMES)
DERIVED_IDS = (
    "source_unit_id",
    "dest_unit_id",
    "haul_equip_id",
    "load_equip_id",
    "load_attr_id",
    "smex_attr_id",
    "shift_id",
    "crusher_unit_id",
    "source_category_id",
    "dest_category_id",
    "zone_id",
    "zone_attr_id",
    "ore_waste_id",
)

_DERIVED_TYPES = {
    **dict.fromkeys(DERIVED_IDS, ID),
    "shift_date": DateType(),
    "shift_name": TEXT,
    "spotted_name": TEXT,
    **dict.fromkeys(CLASS_FLAGS + VALID_FLAGS, CODE),
}

# Columns that are cleared and recomputed for a flagged movement.
DERIVED_COLUMNS = tuple(_DERIVED_TYPES)

# All columns written by an enrichment run. The last three depend on their existing values.
WRITTEN_COLUMNS = (*DERIVED_COLUMNS, "scenario_code", "source_key", "shot")

SCHEMAS = {
    "movements": _struct(
        movement_id=ID,
        **_FEED_TYPES,
        is_required=CODE,
        scenario_code=CODE,
        source_key=TEXT,
        **_DERIVED_TYPES,
    ),
    "raw_movements": _struct(
        delivery_id=ID, landed_at=TIME, movement_id=ID, **_FEED_TYPES
    ),
    "units": _struct(
        unit_id=ID, unit_name=TEXT, type_code=CODE, parent_id=ID, created_at=TIME
    ),
    "aliases": _struct(alias_name=TEXT, unit_name=TEXT),
    "unit_attrs": _struct(unit_id=ID, attr_name=TEXT, label=TEXT),
    "equipment": _struct(
        equip_id=ID,
        equip_name=TEXT,
        type_id=ID,
        equip_comments=ArrayType(_struct(comment_code=CODE, comment_text=TEXT)),
        type_attrs=ArrayType(_struct(attr_code=CODE, label=TEXT)),
    ),
    "line_items": _struct(item_id=ID, type_code=CODE, unit_id=ID, enabled=CODE),
    "item_measures": _struct(
        measure_id=ID,
        unit_id=ID,
        item_id=ID,
        kind_code=CODE,
        quantity=DecimalType(18, 4),
    ),
    "measure_attrs": _struct(
        measure_id=ID, attr_code=CODE, zone_id=ID, zone_label=TEXT
    ),
    "spotting_matrix": _struct(site=TEXT, converted=TEXT, original=TEXT, spotted=TEXT),
    "vocab": _struct(
        entry_id=ID, family_code=CODE, family_name=TEXT, label=TEXT, description=TEXT
    ),
    "shift_calendar": _struct(
        start_ts=TIME, end_ts=TIME, shift_id=ID, shift_date=DateType(), shift_name=TEXT
    ),
}

# Columns added for dig zone tracking. Older files do not have them.
OPTIONAL_COLUMNS = {
    "movements": ("shot", "zone_id", "zone_attr_id", "ore_waste_id"),
    "raw_movements": ("shot",),
}

MASTER_TABLES = tuple(
    name for name in SCHEMAS if name not in ("movements", "raw_movements")
)


def check_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
