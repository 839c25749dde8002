"""Test batch job output across multiple runs, including interrupted runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from pitledger import Store, Tables
from pitledger.cli import main
from tests.support.small_mine import SMALL_MINE, make_delivery, movement
from tests.support.tables import (
    tuples,
    write_tables,
)

STATE_TABLES = ("movements", "aliases", "ledger", "held", "rejected")


class SimulatedFailure(Exception):
    pass


def fail_after(last_step: str):
    def after_step(step: str) -> None:
        if step == last_step:
            raise SimulatedFailure

    return after_step


@pytest.fixture(scope="module")
def tables(spark, small_mine) -> Tables:
    return Tables.from_folder(spark, small_mine)


@pytest.fixture(scope="module")
def redelivered_mine(tmp_path_factory) -> str:
    """Write processed movements with stored values, redelivering ID 1 unchanged and ID 2 corrected."""
    stored_values = {
        "is_required": 0,
        "source_key": "booked",
        "spotted_name": "CC_A_1_LG02",
    }
    dump_ids = {1: 1, 2: 2, 3: 2, 4: 4}
    rows = [
        movement(n, "CC_A_1_HG01", "SP1", dump_id=dump_ids[n], **stored_values)
        for n in dump_ids
    ]
    deliveries = [
        make_delivery(1, 1, rows[0]),
        make_delivery(2, 1, rows[1] | {"tonnes": Decimal(7)}),
    ]
    dataset = SMALL_MINE | {"movements": rows, "raw_movements": deliveries}
    return write_tables(tmp_path_factory.mktemp("redelivered"), dataset)


def staged_and_archived(store: Store) -> list[tuple]:
    return tuples(
        store.read("archive").drop("archive_month").union(store.read("movements"))
    )


def test_import_after_archive_preserves_stored_values_and_ore_waste_evidence(
    spark, redelivered_mine, store
):
    path_args = ["--input", redelivered_mine, "--output", store.root]
    main(["run", "archive", *path_args, "--run-id", "a"])
    main(["run", "import", *path_args, "--carry-over", "--run-id", "b"])
    main(["reconcile", "b", "--since-run", "a", *path_args])
    ledger_df = store.read("ledger").select(
        "movement_id", "source_key", "tonnes", "ore_waste_id"
    )
    assert tuples(ledger_df) == [(2, "booked", 7, 1502)]
    unchanged_df = Tables.from_folder(spark, redelivered_mine).movements.where(
        "dump_id <> 2"
    )
    assert tuples(store.read("archive").drop("archive_month")) == tuples(unchanged_df)
    assert [row[0] for row in staged_and_archived(store)] == [1, 2, 3, 4]
