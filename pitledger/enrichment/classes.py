"""Classify movements and validate that they are complete enough to leave quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules


def _class_flags(
    prefix: str, movement_class: Column, rules: Rules
) -> dict[str, Column]:
    """Build one flag per class. Flags are 1 or null, never 0, as the booking system expects."""
    return {
        prefix + spec.name: F.when(movement_class == spec.name, 1)
        for spec in rules.classes
    }


def with_movement_class(rows: DataFrame, rules: Rules) -> DataFrame:
    """Set `movement_class` from the source and destination types, or null if no class matches."""
    source_type = F.col("source_type")
    dest_type = F.col("dest_type")
    candidates = (
        F.when(
            source_type.isin(*spec.source_types) & dest_type.isin(*spec.dest_types),
            spec.name,
        )
        for spec in rules.classes
    )
    return rows.withColumn("movement_class", F.coalesce(*candidates))


def with_class_flags(rows: DataFrame, rules: Rules) -> DataFrame:
    """Encode `movement_class` as `is_<class>` flag columns."""
    return rows.withColumns(_class_flags("is_", F.col("movement_class"), rules))


def defect_conditions(rules: Rules) -> dict[str, Column]:
    """Return the quarantine conditions, keyed by defect name. They never evaluate to null."""
    is_classified = F.isnotnull("movement_class")
    loader_classes = [spec.name for spec in rules.classes if spec.needs_loader]
    needs_loader = is_classified & F.col("movement_class").isin(loader_classes)
    return {
        "source": F.isnull("source_unit_id"),
        "destination": F.isnull("dest_unit_id"),
        "no_class": F.isnotnull("source_unit_id")
        & F.isnotnull("dest_unit_id")
        & ~is_classified,
        "hauler": F.isnull("haul_equip_id"),
        "shift": F.isnull("shift_id"),
        "loader": needs_loader & F.isnull("load_attr_id"),
        "smex": needs_loader & F.isnull("smex_attr_id"),
    }


def with_validity(rows: DataFrame, rules: Rules) -> DataFrame:
    """Set `is_valid`, which is true when none of the `defect_conditions` apply."""
    return rows.withColumn("is_valid", ~F.greatest(*defect_conditions(rules).values()))


def with_validity_flags(rows: DataFrame, rules: Rules) -> DataFrame:
    """Encode `is_valid` as `is_valid_<class>` flag columns."""
    valid_class = F.when(F.col("is_valid"), F.col("movement_class"))
    return rows.withColumns(_class_flags("is_valid_", valid_class, rules))


def class_from_flags(prefix: str, rules: Rules) -> Column:
    """Return the class whose stored `<prefix><class>` flag is set, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.col(f"{prefix}{spec.name}") == 1, spec.name)
            for spec in rules.classes
        )
    )


def class_label(movement_class: Column | str = "movement_class") -> Column:
    """Return the class label for reports, replacing null with "unclassified"."""
    return F.coalesce(movement_class, F.lit("unclassified"))
