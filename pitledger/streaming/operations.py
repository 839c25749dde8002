"""Live operational views built from the stream of staged movements."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.enrichment.equipment import with_equipment
from pitledger.enrichment.scope import select_flagged
from pitledger.functions.measures import (
    count_loads,
    has_payload,
    is_not_voided,
    sum_tonnes,
)
from pitledger.functions.times import epoch_micros
from pitledger.operators.lookup import lookup
from pitledger.operators.spells import aggregate_time_slots, with_session_start
from pitledger.sources.ranges import RangedTable
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Draft, Store
from pitledger.streaming.runtime import publish_batches, replay

FEED_WINDOW = "60 minutes"
FEED_SLIDE = "15 minutes"

_TRUCK = "haul_equip_id"
_DAY = "unix_date(date({}))"

# Each range partition holds about a week of windows, or the sessions ending within a few days.
HOPPER_FEED = RangedTable(
    "hopper_feed", ("window_id", "dest_unit_id"), spacing=7 * 24 * 4
)
TRUCK_SESSIONS = RangedTable(
    "truck_sessions",
    (_TRUCK, "started_at", "ended_at"),
    _DAY.format("ended_at"),
    spacing=4,
)
# Metadata key for the maximum number of date boundaries that any session has crossed.
_LONGEST_SESSION_KEY = "longest_session_days"

# The movement columns that each job reads.
_TIPPING_COLUMNS = ("is_required", "is_active", "dest_name", "recorded_at", "tonnes")
_HAULING_COLUMNS = ("is_required", "haul_name", "haul_ext_id", "recorded_at", "tonnes")


def start_hopper_feed(
    movements: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `hopper_feed`, the loads and tonnes per hopper over a sliding window.

    Rows are counted however late they arrive, so the stored windows serve as the state. `window_id`
    is the window start in epoch microseconds, and lets a batch read only the time ranges it affects.
    """
    enricher.lookups.prepare("dest_names", "dest_aliases")
    agg_exprs = (F.sum("loads").alias("loads"), sum_tonnes())

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        windows = (
            enricher.destination(
                select_flagged(batch).where(is_not_voided() & has_payload())
            )
            .where(F.col("dest_type").isin(*enricher.rules.hopper_types))
            .withColumn(
                "window_start", F.window("recorded_at", FEED_WINDOW, FEED_SLIDE).start
            )
            .groupBy("dest_unit_id", "window_start")
            .agg(count_loads(), sum_tonnes())
            .withColumn("window_id", epoch_micros(F.col("window_start")))
        )
        HOPPER_FEED.accumulate(
            draft, windows, F.min("window_start").alias("window_start"), *agg_exprs
        )

    return publish_batches(movements, store, write_batch, every, _TIPPING_COLUMNS)


def stream_hopper_feed_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the staging table, and return each hopper's hourly feed at 15-minute intervals."""
    store = Store(spark, output_dir)
    replay(start_hopper_feed, "movements", data_dir, store, rules, _TIPPING_COLUMNS)
    return store.read("hopper_feed").drop("window_id")


def _read_adjacent_sessions(
    draft: Draft, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored sessions that could merge with the new spans.

    The read is pruned to the days on which such a session could end, so a very late row does not
    cause a scan of all the days in between.
    """
    truck_bounds = spans.groupBy(_TRUCK).agg(
        (F.min("started_at") - F.lit(gap)).alias("earliest"),
        (F.max("ended_at") + F.lit(gap)).alias("latest"),
    )
    margin_days = gap.days + 1
    end_day_ranges = spans.selectExpr(
        f"{_DAY.format('started_at')} - {margin_days} AS low",
        f"{_DAY.format('ended_at')} + {margin_days + draft.notes[_LONGEST_SESSION_KEY]} AS high",
    )
    stored = TRUCK_SESSIONS.covering(draft, end_day_ranges)
    overlaps_bounds = F.expr("ended_at >= earliest AND started_at <= latest")
    return lookup(stored, truck_bounds, _TRUCK, how="left_semi", where=overlaps_bounds)


def _merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge new spans with stored sessions (null `slot`), and return the sessions that changed.

    Each stored session merged into a changed one also yields a tombstone: its key with null `loads`.
    """
    sessionized = with_session_start(spans, [_TRUCK], gap)
    new_span_count = F.count("slot").over(Window.partitionBy(_TRUCK, "spell_start"))
    changed = sessionized.withColumn("new_spans", new_span_count).where("new_spans > 0")
    sessions = changed.groupBy(_TRUCK, F.col("spell_start").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("loads").alias("loads"), sum_tonnes()
    )
    tombstones = changed.where("slot IS NULL").select(*TRUCK_SESSIONS.key)
    return sessions.unionByName(tombstones, allowMissingColumns=True)


def start_truck_sessions(
    movements: DataFrame, enricher: Enricher, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `truck_sessions`, each truck's work sessions split by an inactivity gap.

    Spark's session windows cannot update their output without dropping late rows, so the stored
    sessions serve as the state. Sessions bridged by a late row are merged into one.
    """
    gap = timedelta(minutes=enricher.rules.session_gap_minutes)
    machines = checkpoint_to_parquet(enricher.lookups.machines(attributes=False))

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        hauls = with_equipment(select_flagged(batch), machines, ["haul"])
        hauls = hauls.dropna(subset=[_TRUCK, "recorded_at"])
        spans = aggregate_time_slots(
            hauls, [_TRUCK], "recorded_at", gap, count_loads(), sum_tonnes()
        )
        if draft.has(TRUCK_SESSIONS.name):
            spans = checkpoint_to_parquet(spans)
            spans = spans.unionByName(
                _read_adjacent_sessions(draft, spans, gap), allowMissingColumns=True
            )
        sessions = _merge_sessions(spans, gap)
        written = TRUCK_SESSIONS.upsert(draft, sessions, remove=F.isnull("loads"))
        (max_days,) = written.selectExpr(
            "max(datediff(date(ended_at), date(started_at)))"
        ).first()
        draft.notes[_LONGEST_SESSION_KEY] = max(
            draft.notes.get(_LONGEST_SESSION_KEY, 0), max_days or 0
        )

    return publish_batches(movements, store, write_batch, every, _HAULING_COLUMNS)


def stream_truck_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the staging table, and return each truck's sessions of continuous work."""
    store = Store(spark, output_dir)
    replay(start_truck_sessions, "movements", data_dir, store, rules, _HAULING_COLUMNS)
    return store.read("truck_sessions")
