"""Fleet activity reports: truck cycle times and loader dig runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import count_loads, is_distinct_from, sum_tonnes
from pitledger.functions.times import micros_to_minutes, to_micros, micros_between
from pitledger.operators.ordered import OrderedGroups
from pitledger.operators.spells import aggregate_time_slots

# Bounds on the time between a truck's dumps: anything shorter is a duplicate, longer is a break.
MIN_CYCLE_TIME = timedelta(minutes=5)
MAX_CYCLE_TIME = timedelta(minutes=120)


def daily_cycle_stats(
    df: DataFrame, shortest: timedelta, longest: timedelta
) -> DataFrame:
    """Aggregate cycle times (intervals between consecutive dumps) by truck and cycle end date."""
    # Slots are as wide as the minimum cycle time, so no cycle fits inside one. Only intervals
    # between slots matter, which bounds both the window size and the exact daily median's input.
    valid_movements = df.dropna(subset=["haul_equip_id", "recorded_at"])
    slots = aggregate_time_slots(
        valid_movements, ["haul_equip_id"], "recorded_at", shortest
    )
    previous_dump_at = F.lag("ended_at").over(
        Window.partitionBy("haul_equip_id").orderBy("slot")
    )
    return (
        slots.withColumn("cycle", micros_between(previous_dump_at, F.col("started_at")))
        .where(F.col("cycle").between(to_micros(shortest), to_micros(longest)))
        .groupBy("haul_equip_id", F.col("started_at").cast("date").alias("cycle_date"))
        .agg(
            F.count("cycle").alias("cycles"),
            micros_to_minutes(F.avg("cycle")).alias("mean_minutes"),
            micros_to_minutes(F.median("cycle")).alias("median_minutes"),
            micros_to_minutes(F.max("cycle")).alias("longest_minutes"),
        )
    )


def truck_cycle_times(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    shortest: timedelta = MIN_CYCLE_TIME,
    longest: timedelta = MAX_CYCLE_TIME,
) -> DataFrame:
    """Return each truck's daily cycle count and its mean, median and maximum cycle time."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    return daily_cycle_stats(enricher.truck(enricher.flagged()), shortest, longest)


def summarise_dig_runs(df: DataFrame) -> DataFrame:
    """Number and summarise each loader's runs of consecutive movements from the same source."""
    valid_movements = df.dropna(
        subset=["load_equip_id", "source_unit_id", "recorded_at"]
    ).select(
        "load_equip_id",
        "recorded_at",
        "movement_id",
        "source_unit_id",
        "haul_equip_id",
        "tonnes",
    )
    numbered = (
        OrderedGroups.of(
            valid_movements, ["load_equip_id"], ["recorded_at", "movement_id"]
        )
        .scan(previous={"last_source": F.col("source_unit_id")})
        .scan(
            totals={
                "run_no": is_distinct_from("source_unit_id", "last_source").cast("int")
            }
        )
    )
    run_no = F.col("run_no").cast("int").alias("run_no")
    return numbered.rows.groupBy("load_equip_id", run_no, "source_unit_id").agg(
        F.min("recorded_at").alias("started_at"),
        F.max("recorded_at").alias("ended_at"),
        count_loads(),
        F.count_distinct("haul_equip_id").alias("trucks"),
        sum_tonnes(),
    )


def loader_dig_runs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each loader's dig runs with their source, start and end times, and load totals."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    return summarise_dig_runs(enricher.equipment(enricher.source(enricher.flagged())))
