"""Reports on quarantine reasons, trends and the impact of rule changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.classes import class_label, defect_conditions, with_validity
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.scope import select_flagged
from pitledger.functions.measures import (
    count_loads,
    is_distinct_from,
    first_and_last_seen,
    sum_tonnes,
)
from pitledger.functions.text import normalize_text
from pitledger.sources.schemas import DERIVED_IDS, SCHEMAS


def quarantine_reasons(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List flagged movements that fail validation, with all their quarantine `reasons`."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    quarantined = enricher.validate(enricher.route(enricher.flagged())).where(
        "NOT is_valid"
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, name)
            for name, condition in defect_conditions(rules).items()
        ),
    )
    return quarantined.select(
        "movement_id", "movement_class", reasons.alias("reasons"), "tonnes"
    )


def resolution_coverage_daily(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return counts by location resolution tier and the share of valid movements per site and day."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    tiers = {
        "source": ("alias", "direct", "spotted", None),
        "dest": ("alias", "direct", None),
    }
    tier_counts = (
        F.count_if(F.col(f"{endpoint}_tier").eqNullSafe(tier)).alias(
            f"{endpoint}_{tier or 'unresolved'}"
        )
        for endpoint in tiers
        for tier in tiers[endpoint]
    )
    return (
        enricher.validate(enricher.route(enricher.flagged()))
        .groupBy(
            normalize_text("source_site").alias("site_key"),
            F.col("recorded_at").cast("date").alias("recorded_date"),
        )
        .agg(
            count_loads(),
            *tier_counts,
            F.avg(F.col("is_valid").cast("int")).alias("valid_share"),
        )
    )


def enrichment_change_log(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List stored ids that a run would replace or clear. Bookings using them need correction."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    enricher.lookups.prepare()
    previously_enriched = enricher.tables.movements.where(
        F.isnotnull(F.coalesce(*DERIVED_IDS))
    ).select(*SCHEMAS["movements"].names, F.struct(*DERIVED_IDS).alias("old"))
    stack_args = ", ".join(f"'{name}', old.{name}, {name}" for name in DERIVED_IDS)
    unpivot_expr = (
        f"stack({len(DERIVED_IDS)}, {stack_args}) AS (column_name, old_id, new_id)"
    )
    return (
        enricher.recompute(select_flagged(previously_enriched))
        .selectExpr("movement_id", unpivot_expr)
        .where(F.isnotnull("old_id") & is_distinct_from("old_id", "new_id"))
        .withColumn(
            "change_kind", F.when(F.isnull("new_id"), "cleared").otherwise("replaced")
        )
    )


def destination_rule_impact(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    destination_types: Sequence[int] | None = None,
) -> DataFrame:
    """Compare movement classes and validity under the current and proposed destination types.

    The default proposal adds all AC stockpile types, because classification recognizes one
    that is missing from the allowed destination types.
    """
    if destination_types is None:
        destination_types = sorted(
            {*rules.destination_types, *rules.ac_stockpile_types}
        )
    current = Enricher.from_folder(spark, data_dir, rules)
    proposed = Enricher(
        current.tables, replace(rules, destination_types=tuple(destination_types))
    )

    baseline = current.validate(current.route(current.flagged())).withColumnsRenamed(
        {
            "dest_unit_id": "old_dest_unit_id",
            "movement_class": "old_class",
            "is_valid": "was_valid",
        }
    )
    comparison = with_validity(proposed.classify(proposed.destination(baseline)), rules)
    return comparison.groupBy(
        class_label("old_class").alias("old_class"), class_label().alias("new_class")
    ).agg(
        count_loads(),
        sum_tonnes(),
        F.count_if(is_distinct_from("old_dest_unit_id", "dest_unit_id")).alias(
            "dest_changed"
        ),
        F.count_if("was_valid").alias("old_valid"),
        F.count_if("is_valid").alias("new_valid"),
    )


def missing_shift_worklist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize flagged movements without a shift by day and cause, including their time range.

    The `cause` is 'no_time', 'no_calendar_row', or 'no_shift_id' (calendar row with a null id).
    """
    enricher = Enricher.from_folder(spark, data_dir, rules)
    cause = (
        F.when(F.isnull("recorded_at"), "no_time")
        .when(~F.col("in_shift"), "no_calendar_row")
        .otherwise("no_shift_id")
    )
    return (
        enricher.shift(enricher.flagged())
        .where("shift_id IS NULL")
        .groupBy(
            F.col("recorded_at").cast("date").alias("recorded_date"),
            cause.alias("cause"),
        )
        .agg(count_loads(), sum_tonnes(), *first_and_last_seen())
    )
