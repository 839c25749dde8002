"""Test model accuracy on holdout data and check for data leakage."""

from __future__ import annotations

import bisect
import math
import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import fmean

import pytest

from pitledger import DEFAULT_RULES
from pitledger.models.categories import suggest_unit_categories
from pitledger.models.duties import cluster_truck_duties
from pitledger.models.locations import learn_location_matcher
from pitledger.models.payloads import estimate_missing_payloads
from pitledger.models.voids import predict_voided_dumps
from tests.support.tables import collect_by_key, read_tables, tuples, write_tables


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder) -> dict[str, list[dict]]:
    return read_tables(folder)


def is_before_cutoff(row: dict) -> bool:
    return (row["recorded_at"] or datetime.max) < DEFAULT_RULES.train_movements_before


def with_later_movements_changed(tables: dict, tmp_path, **overrides) -> str:
    """Write the tables with movements reversed and `overrides` applied from the training cutoff on."""
    movements = [
        row if is_before_cutoff(row) else row | overrides
        for row in reversed(tables["movements"])
    ]
    return write_tables(tmp_path / "changed", tables | {"movements": movements})


def test_payload_estimates(spark, folder, tables, store, tmp_path):
    valid_rows = [row for row in tables["movements"] if 0 < (row["tonnes"] or 0) <= 400]
    train_labels = [float(row["tonnes"]) for row in valid_rows if is_before_cutoff(row)]
    holdout_labels = {
        row["movement_id"]: float(row["tonnes"])
        for row in valid_rows
        if not is_before_cutoff(row)
    }

    scores = tuples(estimate_missing_payloads(spark, folder, store.root))
    assert len(scores) == len(tables["movements"]) - len(train_labels)
    assert {key for key, is_holdout, _ in scores if is_holdout} == holdout_labels.keys()
    mae = fmean(
        abs(estimate - holdout_labels[key])
        for key, is_holdout, estimate in scores
        if is_holdout
    )
    train_mean = fmean(train_labels)
    assert mae < 0.4 * fmean(
        abs(train_mean - tonnes) for tonnes in holdout_labels.values()
    )
    assert tuples(store.read("holdout_quality")) == [
        (len(holdout_labels), pytest.approx(mae))
    ]

    modified_folder = with_later_movements_changed(tables, tmp_path, tonnes=Decimal(1))
    rerun_scores = tuples(estimate_missing_payloads(spark, modified_folder))
    assert [row[::2] for row in rerun_scores] == [row[::2] for row in scores]


def test_void_probabilities(spark, folder, tables, store, tmp_path):
    is_active_by_id = {
        row["movement_id"]: row["is_active"] for row in tables["movements"]
    }
    scores = tuples(predict_voided_dumps(spark, folder, store.root))
    voided_probs, active_probs = (
        sorted(
            p
            for key, is_holdout, p in scores
            if is_holdout and is_active_by_id[key] == is_active
        )
        for is_active in (0, 1)
    )
    ranks = (
        bisect.bisect_left(active_probs, p) + bisect.bisect_right(active_probs, p)
        for p in voided_probs
    )
    auc = fmean(ranks) / 2 / len(active_probs)
    assert auc > 0.75
    assert fmean(voided_probs + active_probs) == pytest.approx(
        len(voided_probs) / len(voided_probs + active_probs), abs=0.01
    )
    assert store.read("holdout_quality").first()["area_under_roc"] == pytest.approx(auc)

    modified_folder = with_later_movements_changed(
        tables, tmp_path, is_active=0, scenario_code=6
    )
    rerun_scores = tuples(predict_voided_dumps(spark, modified_folder))
    assert [row[::2] for row in rerun_scores] == [row[::2] for row in scores]


def test_category_suggestions(spark, folder, tables, store, tmp_path):
    scores_df = suggest_unit_categories(spark, folder, store.root)
    is_correct = [
        label == prediction
        for _, label, prediction, _ in tuples(scores_df)
        if label is not None
    ]
    assert len(is_correct) > 100 and fmean(is_correct) > 0.9
    assert tuples(store.read("holdout_quality")) == [
        (len(is_correct), pytest.approx(fmean(is_correct)))
    ]

    created_at = {
        unit["unit_id"]: unit["created_at"] or datetime.max for unit in tables["units"]
    }
    train_unit_ids = {
        unit_id
        for unit_id, ts in created_at.items()
        if ts < DEFAULT_RULES.train_units_before
    }
    train_attrs = [
        row for row in tables["unit_attrs"] if row["unit_id"] in train_unit_ids
    ]
    unlabelled_folder = write_tables(
        tmp_path / "unlabelled", tables | {"unit_attrs": train_attrs}
    )
    rerun_scores_df = suggest_unit_categories(spark, unlabelled_folder)
    assert tuples(rerun_scores_df.drop("known_label")) == tuples(
        scores_df.drop("known_label")
    )


def group_means(
    profiles: list[tuple], cluster_ids: list[int]
) -> dict[int, list[float]]:
    clusters = defaultdict(list)
    for profile, cluster_id in zip(profiles, cluster_ids, strict=True):
        clusters[cluster_id].append(profile)
    return {
        cluster_id: [*map(fmean, zip(*rows, strict=True))]
        for cluster_id, rows in clusters.items()
    }


def within_cluster_sse(profiles: list[tuple], cluster_ids: list[int]) -> float:
    centroids = group_means(profiles, cluster_ids)
    return sum(
        math.dist(p, centroids[c]) ** 2
        for p, c in zip(profiles, cluster_ids, strict=True)
    )


def test_truck_duty_clusters(spark, folder, store):
    trucks = tuples(cluster_truck_duties(spark, folder, store.root))
    profiles = [row[2:6] for row in trucks]
    cluster_ids = [row[6] for row in trucks]
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert within_cluster_sse(profiles, cluster_ids) <= within_cluster_sse(
        profiles, [min(int(4 * p[0]), 3) for p in profiles]
    )

    centroids = group_means(profiles, cluster_ids)
    assert cluster_ids == [
        min(centroids, key=lambda c, p=p: math.dist(p, centroids[c])) for p in profiles
    ]
    for cluster_id, size, *centroid in tuples(store.read("duty_groups")):
        assert (size, centroid) == (
            cluster_ids.count(cluster_id),
            pytest.approx(centroids[cluster_id]),
        )


def test_location_matcher_recovers_corrupted_names(spark, tables, store, tmp_path):
    # Inject synthetic typos by overwriting two characters of a stockpile or block name, which is
    # more than spelling correction alone can fix.
    rng = random.Random(6)
    unit_names = {unit["unit_name"] for unit in tables["units"]}
    movements, expected = [], {}
    for row in tables["movements"]:
        if row["source_name"] in unit_names - {None} and rng.random() < 0.02:
            chars = list(row["source_name"].lower())
            for position in rng.sample(range(len(chars)), 2):
                chars[position] = "?"
            expected["".join(chars)] = row["source_name"].lower()
            row = row | {"source_name": "".join(chars)}
        movements.append(row)

    folder = write_tables(tmp_path / "garbled", tables | {"movements": movements})
    matches_df = learn_location_matcher(spark, folder, store.root).where(
        "side = 'source'"
    )
    actual = collect_by_key(matches_df, "name_key")
    assert (
        fmean(
            (actual[name]["unit_name"] or "").lower() == expected[name]
            for name in expected
        )
        > 0.8
    )
    assert store.read("holdout_quality").first()["accuracy"] > 0.85


@pytest.mark.parametrize(
    ("model", "column", "highest"),
    [
        (estimate_missing_payloads, "estimated_tonnes", 1000),
        (predict_voided_dumps, "void_probability", 1),
        (suggest_unit_categories, "confidence", 1),
    ],
)
def test_corrupt_rows_are_scored_within_bounds(spark, odd_mine, model, column, highest):
    scores = tuples(model(spark, odd_mine).select(column))
    assert scores and all(0 < score < highest for (score,) in scores)
