"""Selection of movements to recompute, and row-level transformations that need no lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.config import Rules
from pitledger.functions.measures import is_flagged
from pitledger.functions.numbers import is_numeric
from pitledger.operators.updates import update_where
from pitledger.sources.schemas import DERIVED_COLUMNS


def select_flagged(movements: DataFrame) -> DataFrame:
    """Select the movements flagged for recomputation and drop their stored derived columns."""
    return movements.where(is_flagged()).drop(*DERIVED_COLUMNS)


def reset_flagged(movements: DataFrame) -> DataFrame:
    """Set the derived columns of flagged movements to null."""
    return update_where(
        movements, is_flagged(), dict.fromkeys(DERIVED_COLUMNS, F.lit(None))
    )


def with_scenario_and_key(movements: DataFrame, rules: Rules) -> DataFrame:
    """Assign a scenario (actuals or disabled) and a source key to flagged movements.

    An `is_active` other than 0 or 1 keeps the stored scenario. Existing keys are never overwritten.
    """
    is_active = F.col("is_active")
    scenario = (
        F.when(is_active == 0, rules.disabled_scenario)
        .when(is_active == 1, rules.actuals_scenario)
        .otherwise(F.col("scenario_code"))
    )
    new_key = F.concat(
        F.lit(rules.source_key_prefix), F.col("movement_id").cast("string")
    )
    updates = {
        "scenario_code": scenario,
        "source_key": F.coalesce("source_key", new_key),
    }
    return update_where(movements, is_flagged(), updates)


def with_clean_shot(movements: DataFrame) -> DataFrame:
    """Set non-numeric `shot` values to null in flagged movements."""
    return update_where(
        movements, is_flagged() & ~is_numeric(F.col("shot")), {"shot": F.lit(None)}
    )
