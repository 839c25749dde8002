from __future__ import annotations

import pytest

from pitledger.cli import main
from tests.support.small_mine import SMALL_MINE
from tests.support.tables import collect_by_key, tuples, write_rows


@pytest.mark.usefixtures("spark")
def test_run_loads_rules_from_file(small_mine, store, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('source_key_prefix = "Haul "\ndestination_types = [33, 41]\n')
    main(
        [
            "run",
            "release",
            "--input",
            small_mine,
            "--output",
            store.root,
            "--rules",
            str(rules_path),
        ]
    )
    keys = tuples(store.read("ledger").select("source_key"))
    assert keys == [("Haul 10",), ("Haul 9",)]


@pytest.mark.usefixtures("spark")
def test_stream_processes_available_files(store, tmp_path):
    input_file = tmp_path / "raw_movements.parquet" / "1.parquet"
    write_rows(input_file, "raw_movements", SMALL_MINE["raw_movements"])
    main(["stream", "upsert", "--input", str(tmp_path), "--output", store.root])
    assert sorted(collect_by_key(store.read("current"))) == [1, 12, 16]


@pytest.mark.usefixtures("spark")
def test_train_publishes_scores(small_mine, store):
    main(["train", "duties", "--input", small_mine, "--output", store.root])
    scores_by_truck = collect_by_key(store.read("scores"), "haul_equip_id")
    assert scores_by_truck[1]["duty_group"] != scores_by_truck[2]["duty_group"]


def test_report_writes_csv(spark, small_mine, tmp_path):
    output_dir = str(tmp_path / "report")
    path_args = ["--input", small_mine, "--output", output_dir]
    main(["report", "quarantine_reasons", *path_args, "--format", "csv"])
    assert tuples(
        spark.read.csv(output_dir, header=True).select("movement_id", "reasons")
    ) == [
        ("10", "destination"),
        ("12", "hauler"),
        ("13", "source,destination"),
        ("4", "no_class"),
        ("7", "loader"),
    ]


def test_rejects_unknown_setting(tmp_path, capsys):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("hoper_types = [20]\n")
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "enrich",
                "--input",
                "in",
                "--output",
                "out",
                "--rules",
                str(rules_path),
            ]
        )
    assert "unknown setting 'hoper_types'" in capsys.readouterr().err
