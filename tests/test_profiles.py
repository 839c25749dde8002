"""Test sketch-based approximate profiles against exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pitledger.definitions import get_sql_definition
from pitledger.sources.schemas import FEED_COLUMNS
from pitledger.stewardship import profiles
from tests.support.tables import read_tables, run_sql, tuples, write_tables


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def fold(text: str) -> str:
    return text.rstrip(" ").lower()


@pytest.fixture(scope="module")
def movements(odd_mine) -> list[dict]:
    return read_tables(odd_mine)["movements"]


def test_feed_profile(spark, odd_mine, movements):
    columns = {name: [row[name] for row in movements] for name in sorted(FEED_COLUMNS)}
    assert tuples(profiles.approx_feed_profile(spark, odd_mine)) == [
        (name, values.count(None), approx_count(len(set(values) - {None})))
        for name, values in columns.items()
    ]


def test_active_sources(spark, odd_mine, movements):
    daily_sources = defaultdict(list)
    for row in movements:
        if None not in (row["source_site"], row["source_name"], row["recorded_at"]):
            site_day = fold(row["source_site"]), row["recorded_at"].date()
            daily_sources[site_day].append(fold(row["source_name"]))

    def get_trailing_week_sources(site, day) -> set:
        return {
            name
            for offset in range(7)
            for name in daily_sources.get((site, day - timedelta(offset)), [])
        }

    assert tuples(profiles.approx_active_sources(spark, odd_mine)) == [
        (
            *key,
            len(names),
            approx_count(len(set(names))),
            approx_count(len(get_trailing_week_sources(*key))),
        )
        for key, names in sorted(daily_sources.items())
    ]


def test_payload_quantiles(spark, odd_mine):
    payloads = defaultdict(list)
    for row in run_sql(odd_mine, get_sql_definition("routed_movements")).to_pylist():
        if row["dest_unit_id"] is not None and (row["tonnes"] or 0) > 0:
            payloads[row["dest_unit_id"]].append(row["tonnes"])

    actual = tuples(profiles.approx_payload_quantiles(spark, odd_mine))
    assert [row[:2] for row in actual] == sorted(
        (unit_id, len(v)) for unit_id, v in payloads.items()
    )
    for unit_id, load_count, *quantiles in actual:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in payloads[unit_id]
            assert (
                sum(other < value for other in payloads[unit_id])
                <= (probability + 0.01) * load_count + 1
            )
            assert (
                sum(other <= value for other in payloads[unit_id])
                >= (probability - 0.01) * load_count - 1
            )


def test_frequent_locations_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    names = [f"Pad {number} " for number in range(1, 200) for _ in range(number)] + [
        ""
    ] * 500
    rows = [{"source_name": name, "dest_name": None} for name in names]
    rows += [
        {"source_name": f"a{number}", "dest_name": f"b{number}"}
        for number in range(90_000)
    ]
    counts = Counter(map(fold, names))
    total = len(names) + 180_000

    folder = write_tables(tmp_path, {"movements": rows})
    estimates = dict(tuples(profiles.approx_frequent_locations(spark, folder)))
    assert estimates.keys() >= {
        name for name, count in counts.items() if count >= 0.0005 * total
    }
    for name, estimate in estimates.items():
        assert counts[name] >= 0.0003 * total
        assert abs(estimate - counts[name]) <= 0.0001 * total


def test_profiles_handle_empty_table(spark, empty_mine):
    assert {
        row[1:] for row in tuples(profiles.approx_feed_profile(spark, empty_mine))
    } == {(0, 0)}
    assert tuples(profiles.approx_frequent_locations(spark, empty_mine)) == []
