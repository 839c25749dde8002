from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitledger import Rules, SchemaError, Store, Tables
from pitledger.plans.evolution import (
    LANDING_ADDITIONS,
    append_to_table,
    read_with_added_columns,
    with_missing_columns,
    add_missing_table_columns,
)
from pitledger.session import build_tables_concurrently
from pitledger.sources.files import TextFolder
from pitledger.sources.schemas import SCHEMAS
from pitledger.sources.scratch import (
    new_work_folder,
    get_checkpoint_folder,
    checkpoint_to_parquet,
)
from tests.support.small_mine import SMALL_MINE, movement
from tests.support.tables import create_df, to_arrow, tuples


def test_reports_all_missing_and_mistyped_columns(spark, small_mine):
    tables = Tables.from_folder(spark, small_mine)
    invalid_df = tables.units.drop("parent_id").withColumn("type_code", F.lit("4"))
    with pytest.raises(
        SchemaError, match="type_code is string, not int; parent_id is missing"
    ):
        tables.replace(units=invalid_df).units.count()


def load_table_from_files(spark, folder: Path, name: str, *arrow_tables):
    (folder / f"{name}.parquet").mkdir(parents=True)
    for index, arrow_table in enumerate(arrow_tables):
        pq.write_table(arrow_table, folder / f"{name}.parquet/part {index}.parquet")
    return getattr(Tables.from_folder(spark, str(folder)), name)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        *(
            ("movements", col)
            for col in ("source_name", "dump_id", "is_active", "shift_date")
        ),
        *(("raw_movements", col) for col in ("tonnes", "recorded_at")),
        ("equipment", "type_attrs"),
    ],
)
def test_rejects_file_with_missing_column_regardless_of_file_order(
    spark, tmp_path, name, column
):
    valid_table = to_arrow(SMALL_MINE[name], SCHEMAS[name])
    arrow_tables = [valid_table, valid_table.drop(column)]
    for order in (1, -1):
        with pytest.raises(SchemaError, match=f"{column} is missing"):
            load_table_from_files(
                spark, tmp_path / str(order), name, *arrow_tables[::order]
            )


def test_rejects_files_with_conflicting_column_types(spark, tmp_path):
    valid_table = to_arrow(SMALL_MINE["units"], SCHEMAS["units"])
    mistyped_table = valid_table.set_column(
        0, "unit_id", valid_table["unit_id"].cast("string")
    )
    with pytest.raises(SchemaError, match="disagree on a column's type"):
        load_table_from_files(spark, tmp_path, "units", valid_table, mistyped_table)


def test_reads_older_schemas_extra_columns_and_extreme_values(spark, tmp_path):
    row = movement(1, "", "", shot="7", tonnes=Decimal("-999999.77"))
    evolved = to_arrow([row], SCHEMAS["raw_movements"]).append_column("note", [["new"]])
    df = load_table_from_files(
        spark, tmp_path, "raw_movements", evolved.drop(["shot", "note"]), evolved
    )
    assert df.columns == evolved.column_names
    assert tuples(df.select("shot", "note")) == [(None, None), ("7", "new")]


def test_loads_tables_from_orc_and_catalog(spark, small_mine, tmp_path):
    equipment = Tables.from_folder(spark, small_mine).equipment
    equipment.write.orc(str(tmp_path / "equipment.orc"))
    equipment.createOrReplaceGlobalTempView("equipment")
    assert tuples(Tables.from_folder(spark, str(tmp_path), "orc").equipment) == tuples(
        equipment
    )
    assert tuples(Tables.from_catalog(spark, "global_temp").equipment) == tuples(
        equipment
    )


def test_rules_reject_unknown_and_mistyped_settings():
    assert Rules.from_settings({"hopper_types": [20, 21]}).hopper_types == (20, 21)
    for settings in ({"hoper_types": [20]}, {"hopper_types": 20}):
        with pytest.raises(ValueError, match="per_types"):
            Rules.from_settings(settings)


def test_checkpoints_are_written_to_checkpoint_folder(spark):
    (file_path,) = checkpoint_to_parquet(
        spark.range(0, 3, numPartitions=1)
    ).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file_path


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_spark)
    cluster_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_work_folder(cluster_spark).startswith("hdfs:///shared/pitledger-")


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def build_table(name: str):
        sc.setLocalProperty("own", name)
        barrier.wait(timeout=60)
        properties = tuple(map(sc.getLocalProperty, ("inherited", "own")))
        return create_df(spark, [properties], "inherited string, own string")

    sc.setLocalProperty("inherited", "yes")
    for name, df in build_tables_concurrently(spark, build_table, ["a", "b"]).items():
        assert tuples(df) == [("yes", name)]


def key_value_df(spark, *rows):
    return create_df(spark, rows, "k int, v string")


def test_failed_run_publishes_nothing(spark, store):
    with store.publish("first") as draft:
        draft.replace("a", key_value_df(spark, (1, "old")))
    with pytest.raises(ZeroDivisionError), store.publish("second") as draft:
        draft.replace("a", key_value_df(spark, (1, "new")))
        draft.append("b", key_value_df(spark, (2, "new")))
        raise ZeroDivisionError
    reader = Store(spark, store.root)
    assert tuples(reader.read("a")) == [(1, "old")]
    assert (
        reader.has_run("first") and not reader.has_run("second") and not reader.has("b")
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.publish("first") as draft:
        draft.replace("a", key_value_df(spark, (1, "x")))
    snapshot_df = store.read("a")
    with store.publish("second") as draft:
        draft.replace("a", snapshot_df.withColumn("k", F.col("k") + 1))
    assert (tuples(snapshot_df), tuples(store.read("a"))) == ([(1, "x")], [(2, "x")])


def test_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.publish("slow"):
        with Store(spark, store.root).publish("fast"):
            pass
    assert store.has_run("fast") and not store.has_run("slow")


def test_private_columns_apply_only_to_latest_write(spark, store):
    with store.publish("first") as draft:
        draft.replace("a", key_value_df(spark, (1, "new")), private=["v"])
        draft.notes["seen"] = 1
    assert tuples(store.read("a", private=True)) == [(1, "new")]
    with store.publish("second") as draft:
        draft.append("a", key_value_df(spark, (2, "new")).drop("v"))
    reader = Store(spark, store.root)
    assert tuples(reader.read("a", private=True)) == [(1,), (2,)]
    assert reader.latest().notes == {"seen": 1}


def test_publish_cleans_up_only_its_own_checkpoints(spark, store):
    def checkpoint_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = checkpoint_to_parquet(spark.range(1))
    with store.publish("first"):
        inner_df = build_tables_concurrently(
            spark, lambda _: checkpoint_to_parquet(outer_df), ["a"]
        )["a"]
        assert checkpoint_exists(inner_df)
    assert checkpoint_exists(outer_df) and not checkpoint_exists(inner_df)


def test_run_history_is_retained_after_many_commits(spark, store):
    with store.publish("first") as draft:
        draft.replace("a", key_value_df(spark, (1, "x")))
    for run_number in range(1001):
        with store.publish(str(run_number)) as draft:
            draft.tables.clear()
    assert tuples(Store(spark, store.root).as_of("first").read("a")) == [(1, "x")]
    assert store.has_run("first") and not store.has("a")


def test_run_is_not_committed_if_manifest_write_fails(store, monkeypatch):
    original_create = TextFolder.create

    def fail_on_manifest_write(self: TextFolder, name: str, text: str) -> None:
        if name.endswith(".json"):
            raise ConnectionError
        original_create(self, name, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError), store.publish(
        "stopped"
    ):
        patch.setattr(TextFolder, "create", fail_on_manifest_write)
    for run_id in ("other", "stopped"):
        assert not store.has_run("stopped")
        with store.publish(run_id):
            pass
    assert store.has_run("stopped")


def test_adding_table_columns_is_idempotent_and_does_not_rewrite_files(spark, tmp_path):
    key_value_df(spark, (1, "old")).write.saveAsTable(
        "widened", path=str(tmp_path / "t")
    )
    original_files = {
        path: path.read_bytes() for path in Path(tmp_path, "t").glob("*.parquet")
    }
    assert add_missing_table_columns(spark, "widened", LANDING_ADDITIONS) == ["shot"]
    assert add_missing_table_columns(spark, "widened", LANDING_ADDITIONS) == []
    append_to_table(
        create_df(spark, [(" 17 ", "new", 2)], "shot string, v string, k int"),
        "widened",
    )
    expected_rows = [(1, "old", None), (2, "new", " 17 ")]
    assert tuples(spark.table("widened")) == expected_rows
    assert (
        tuples(read_with_added_columns(spark, str(tmp_path / "t"), LANDING_ADDITIONS))
        == expected_rows
    )
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )


def test_with_missing_columns_rejects_type_mismatch(spark):
    evolved_df = with_missing_columns(key_value_df(spark, (1, "x")), LANDING_ADDITIONS)
    assert tuples(with_missing_columns(evolved_df, LANDING_ADDITIONS)) == [
        (1, "x", None)
    ]
    with pytest.raises(SchemaError, match="shot is int"):
        with_missing_columns(create_df(spark, [], "shot int"), LANDING_ADDITIONS)
