"""Tests for how the streaming jobs handle late data, corrections and restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitledger import Enricher, Store
from pitledger.sources.files import TextFolder
from pitledger.sources.ranges import RangedTable
from pitledger.sources.store import Draft
from pitledger.streaming import deliveries, enrichment, operations
from pitledger.streaming.runtime import (
    publish_batches,
    read_stream,
    stream_stored_table,
)
from tests.support.small_mine import MORNING, make_delivery, movement
from tests.support.tables import (
    NO_BROADCAST,
    physical_plan,
    recorded_reads,
    settings,
    tuples,
    write_rows,
)


class StreamHarness:
    """Writes one input file at a time and restarts the streaming job for each file."""

    def __init__(
        self, start: Callable, table: str, enricher: Enricher, store: Store
    ) -> None:
        self.start = start
        self.table = table
        self.enricher = enricher
        self.store = store
        self.folder = Path(store.root).with_name("inbox")
        self.files = 0

    def land(self, *rows: dict) -> Store:
        self.files += 1
        write_rows(self.folder / f"{self.files}.parquet", self.table, rows)
        spark = self.store.spark
        stream = read_stream(spark, str(self.folder), self.table)
        self.start(
            stream, self.enricher, Store(spark, self.store.root)
        ).awaitTermination()
        return self.store


@pytest.fixture
def feed(spark, small_mine, store) -> Callable[[Callable, str], StreamHarness]:
    return lambda start, table: StreamHarness(
        start, table, Enricher.from_folder(spark, small_mine), store
    )


def hopper_movement(movement_id: int, offset_minutes: float, **overrides) -> dict:
    recorded_at = MORNING + timedelta(minutes=offset_minutes)
    return movement(movement_id, "SP1", "HOP1", recorded_at=recorded_at, **overrides)


def test_dump_classification_uses_evidence_from_earlier_and_later_batches(feed):
    def read_labels(store: Store) -> list[tuple]:
        return tuples(store.read("movements").select("movement_id", "ore_waste_id"))

    job = feed(enrichment.start_enrichment, "movements")
    planned_ore = [movement(n, "CC_A_1_HG01~new", "SP1", dump_id=n) for n in (1, 2)]
    assert read_labels(job.land(*planned_ore)) == [(1, 1501), (2, 1501)]
    evidence_only_row = movement(
        3, "", "", dump_id=1, is_required=0, spotted_name="CC_A_1_LG02"
    )
    assert read_labels(job.land(evidence_only_row)) == [(1, 1502), (2, 1501)]
    spotted_as_ore = movement(4, "CC_B_1_WS03", "SP1", dump_id=1)
    assert read_labels(job.land(spotted_as_ore)) == [(1, 1502), (2, 1501), (4, 1502)]


def test_upsert_keeps_latest_delivery(feed):
    job = feed(deliveries.start_upsert, "raw_movements")
    null_key_row = make_delivery(9, 0, movement(None, "", ""))
    job.land(
        make_delivery(5, 2, hopper_movement(1, 0)),
        make_delivery(6, 2, hopper_movement(2, 0)),
        null_key_row,
    )
    store = job.land(
        make_delivery(7, 1, hopper_movement(1, 0)),
        make_delivery(8, 2, hopper_movement(2, 0)),
        null_key_row,
    )
    assert tuples(store.read("current").select("movement_id", "delivery_id")) == [
        (1, 5),
        (2, 8),
    ]
    assert tuples(store.read("rejected").select("delivery_id")) == [(9,)]


@pytest.mark.parametrize("column", ["tonnes", "movement_id", "landed_at"])
def test_missing_column_fails_stream_until_file_is_fixed(feed, tmp_path, column):
    def ingest_without_column(missing_column: str) -> Store:
        pq.write_table(
            pq.read_table(valid_path).drop_columns(missing_column),
            job.folder / "late.parquet",
        )
        return job.land()

    job = feed(deliveries.start_upsert, "raw_movements")
    valid_path = tmp_path / "whole.parquet"
    store = job.land(make_delivery(1, 0, hopper_movement(1, 0)))
    write_rows(
        valid_path,
        "raw_movements",
        [make_delivery(2, 1, hopper_movement(1, 0, tonnes=Decimal(7)))],
    )
    with pytest.raises(
        StreamingQueryException, match=f"late.parquet: column {column} is missing"
    ):
        ingest_without_column(column)
    assert tuples(store.read("current").select("delivery_id", "tonnes")) == [(1, 100)]
    assert tuples(
        ingest_without_column("shot").read("current").select("delivery_id", "tonnes")
    ) == [(2, 7)]


def test_missing_column_check_accepts_extreme_values(feed):
    extreme_tonnes = Decimal("-999999.77")
    job = feed(deliveries.start_upsert, "raw_movements")
    store = job.land(make_delivery(1, 0, hopper_movement(1, 0, tonnes=extreme_tonnes)))
    assert tuples(store.read("current").select("tonnes")) == [(extreme_tonnes,)]


def test_missing_filter_only_column_fails_stream(feed):
    job = feed(operations.start_hopper_feed, "movements")
    write_rows(path := job.folder / "odd.parquet", "movements", [hopper_movement(1, 0)])
    pq.write_table(pq.read_table(path).drop_columns(["is_required", "remark"]), path)
    with pytest.raises(StreamingQueryException, match="column is_required is missing"):
        job.land()


def test_learned_aliases_are_deduplicated_across_batches(feed):
    job = feed(deliveries.start_alias_learning, "raw_movements")
    job.land(make_delivery(1, 0, movement(1, "SP1~N", "NOPE~1")))
    store = job.land(make_delivery(2, 0, movement(2, "sp1~n ", "SP2 ~S")))
    assert tuples(store.read("learned_aliases")) == [
        ("sp1~n", "sp1", 40),
        ("sp2 ~s", "sp2", 41),
    ]


def test_corrections_and_voids_retract_previous_values_from_totals(feed):
    def read_totals(store: Store) -> list[tuple]:
        return tuples(store.read("shift_tonnage").drop("shift_date"))

    job = feed(deliveries.start_shift_tonnage, "raw_movements")
    initial_rows = [
        hopper_movement(1, 0),
        hopper_movement(2, 0, source_site=None),
        hopper_movement(3, 0, source_site=None),
    ]
    store = job.land(*(make_delivery(n, 1, row) for n, row in enumerate(initial_rows)))
    assert read_totals(store) == [(None, 1, 2, 200), ("cinder crag", 1, 1, 100)]
    updated_rows = [
        hopper_movement(1, -180, tonnes=Decimal(70)),
        hopper_movement(2, 0, is_active=0),
    ]
    store = job.land(
        *(make_delivery(10 + n, 2, row) for n, row in enumerate(updated_rows))
    )
    assert read_totals(store) == [(None, 1, 1, 100), ("cinder crag", 2, 1, 70)]


def test_late_row_merges_two_sessions(feed):
    job = feed(operations.start_truck_sessions, "movements")
    assert (
        job.land(hopper_movement(1, 0), hopper_movement(2, 90), hopper_movement(3, 500))
        .read("truck_sessions")
        .count()
        == 3
    )
    sessions = job.land(hopper_movement(4, 45), hopper_movement(5, -45)).read(
        "truck_sessions"
    )
    minute = timedelta(minutes=1)
    assert tuples(sessions) == [
        (1, MORNING - 45 * minute, MORNING + 90 * minute, 4, 400),
        (1, MORNING + 500 * minute, MORNING + 500 * minute, 1, 100),
    ]


def test_batch_prunes_partitions_by_session_end_date(feed):
    job = feed(operations.start_truck_sessions, "movements")
    minutes_per_day = 24 * 60
    week_long_session = [
        hopper_movement(1000 + n, 20 * minutes_per_day + 30 * n) for n in range(7 * 48)
    ]
    store = job.land(
        *(hopper_movement(n, n * minutes_per_day) for n in range(200)),
        *week_long_session,
    )
    initial_folders = store.folders()["truck_sessions"]
    with recorded_reads() as scanned_folders:
        job.land(
            hopper_movement(2000, -9000 * minutes_per_day),
            hopper_movement(2001, 20 * minutes_per_day - 5),
            hopper_movement(2002, 199 * minutes_per_day + 5),
        )
    assert len(scanned_folders & set(initial_folders)) < len(initial_folders) / 4
    assert len(set(initial_folders) - set(store.folders()["truck_sessions"])) <= 3
    session_size_counts = store.read("truck_sessions").groupBy("loads").count()
    assert tuples(session_size_counts) == [(1, 192), (2, 1), (7 * 48 + 9, 1)]


def test_sliding_windows_include_arbitrarily_late_rows(spark, feed):
    job = feed(operations.start_hopper_feed, "movements")
    job.land(hopper_movement(1, 0), hopper_movement(2, 60 * 24 * 30))
    with settings(spark, NO_BROADCAST):
        windows = tuples(
            job.land(hopper_movement(3, 15)).read("hopper_feed").drop("window_id")
        )
    assert [loads for _, _, loads, _ in windows] == [1, 2, 2, 2, 1, 1, 1, 1, 1]


def test_committed_batch_is_not_double_counted_after_restart(feed, monkeypatch):
    original_create = TextFolder.create

    def fail_after_manifest_write(self: TextFolder, name: str, text: str) -> None:
        original_create(self, name, text)
        if name.endswith(".json"):
            raise ConnectionError

    job = feed(operations.start_hopper_feed, "movements")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TextFolder, "create", fail_after_manifest_write)
        job.land(hopper_movement(1, 0))
    assert (
        tuples(job.land(hopper_movement(2, 0)).read("hopper_feed").select("loads"))
        == [(2,)] * 4
    )


def test_duplicate_delivery_is_counted_once(feed):
    job = feed(deliveries.start_lateness, "raw_movements")
    late = make_delivery(1, 2, hopper_movement(1, 0))
    early = make_delivery(2, -1, hopper_movement(2, 0))
    job.land(late, late)
    counts = job.land(late, early).read("lateness").drop("site_key", "landed_date")
    assert tuples(counts) == [(2, 1, 1, 0, 120.0)]


@pytest.mark.parametrize("files", [1, 9])
def test_stored_table_is_fully_streamed_in_multiple_batches(store, tmp_path, files):
    rows = [hopper_movement(movement_id, 0) for movement_id in range(18)]
    for part in range(files):
        write_rows(
            tmp_path / f"movements.parquet/{part}.parquet",
            "movements",
            rows[part::files],
        )
    stream = stream_stored_table(store, str(tmp_path), "movements")
    query = stream.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [6, 6, 6]


def test_replay_resumes_after_failed_batch(spark, small_mine, store, monkeypatch):
    original_upsert = RangedTable.upsert

    def fail_in_second_batch(table: RangedTable, draft: Draft, *args, **kwargs):
        result = original_upsert(table, draft, *args, **kwargs)
        if draft.run_id == "batch-1":
            raise ConnectionError
        return result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RangedTable, "upsert", fail_in_second_batch)
        operations.stream_truck_sessions(spark, small_mine, store.root)
    assert tuples(store.read("truck_sessions")) == [(1, MORNING, MORNING, 6, 600)]
    sessions = operations.stream_truck_sessions(spark, small_mine, store.root)
    assert tuples(sessions) == [
        (1, MORNING, MORNING, 12, 1200),
        (2, MORNING, MORNING, 1, 100),
    ]


@pytest.mark.parametrize("files", [1, 8, 9])
def test_replay_reads_files_added_since_previous_run(spark, store, tmp_path, files):
    def write_and_replay(*record_ids: int) -> list[tuple]:
        for record_id in record_ids:
            path = tmp_path / f"raw_movements.parquet/{record_id}.parquet"
            write_rows(
                path,
                "raw_movements",
                [make_delivery(record_id, 2, hopper_movement(record_id, 0))],
            )
        return tuples(
            deliveries.stream_landing_lateness(spark, str(tmp_path), store.root)
        )

    for record_ids, total in ((range(files), files), ([files], files + 1)):
        assert [row[2:] for row in write_and_replay(*record_ids)] == [
            (total, total, 0, 0, 120)
        ]


def test_restaged_movement_is_not_reclassified_by_previous_dump(feed):
    job = feed(enrichment.start_enrichment, "movements")
    job.land(movement(1, "CC_A_1_HG01", "SP1", dump_id=0))
    job.land(movement(1, "CC_A_1_HG01", "SP1", dump_id=5))
    store = job.land(
        movement(3, "", "", dump_id=0, is_required=0, spotted_name="CC_A_1_LG02")
    )
    assert tuples(store.read("movements").select("dump_id", "ore_waste_id")) == [
        (5, 1501)
    ]


def test_batch_with_hot_and_null_join_keys_uses_skew_join(
    spark, small_mine, store, tmp_path
):
    dest_name_expr = (
        "CASE id % 3 WHEN 0 THEN 'HOP1' WHEN 1 THEN string(id % 999) END AS dest_name"
    )
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS load", dest_name_expr
    )
    skewed_df.write.parquet(str(tmp_path / "inbox"))
    enricher = Enricher.from_folder(spark, small_mine)
    plans = []

    def process_batch(batch_df, draft) -> None:
        resolved_df = enricher.destination(batch_df)
        assert resolved_df.toArrow().num_rows == 300_000
        plans.append(physical_plan(resolved_df))

    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        stream = spark.readStream.schema(skewed_df.schema).parquet(
            str(tmp_path / "inbox")
        )
        publish_batches(stream, store, process_batch).awaitTermination()
    assert "skew=true" in plans[0]
