"""Test range, window, median and similarity operators against brute-force results on random data."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitledger.operators.intervals import (
    find_conflicting_overlaps,
    flatten_intervals,
    segment_lookup,
)
from pitledger.operators.ordered import OrderedGroups
from pitledger.operators.quantiles import with_lower_median
from pitledger.operators.spells import aggregate_time_slots, with_session_start
from tests.support.tables import create_df, settings, tuples


def test_segment_lookup_returns_min_value_of_containing_intervals(spark):
    rng = random.Random(1)
    starts = [rng.randint(-60, 60) for _ in range(40)]
    intervals = [
        (rng.randrange(3), start, start + rng.randint(-2, 25), rng.randrange(9))
        for start in starts
    ]
    points = list(itertools.product(range(4), range(-70, 90)))

    intervals_df = create_df(
        spark, intervals, "k int, start bigint, end bigint, value int"
    )
    segments_df = flatten_intervals(intervals_df, ["k"], cell_width=8)
    result_df = segment_lookup(
        create_df(spark, points, "k int, x bigint"), segments_df, ["k"], F.col("x"), 8
    )
    assert tuples(result_df) == [
        (
            key,
            x,
            min(
                (v for k, s, e, v in intervals if k == key and s <= x < e), default=None
            ),
        )
        for key, x in points
    ]


@pytest.mark.parametrize("scale", [20, 10**17])
def test_conflicting_overlaps(spark, scale):
    rng = random.Random(scale)
    intervals = [
        (
            rng.randrange(2),
            *(rng.randint(-scale, scale) for _ in range(2)),
            item % 3,
            item,
        )
        for item in range(120)
    ]
    intervals_df = create_df(
        spark, intervals, "k int, start bigint, end bigint, label int, item int"
    )
    assert tuples(find_conflicting_overlaps(intervals_df, ["k"])) == sorted(
        (a[0], a[4], b[4])
        for a, b in itertools.combinations(intervals, 2)
        if a[0] == b[0] and a[3] != b[3] and max(a[1], b[1]) < min(a[2], b[2])
    )


def test_duplicate_intervals_with_same_label_are_not_paired(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "0 AS k", "3L AS start", "9L AS end", "id = 0 AS label", "id AS item"
    )
    assert find_conflicting_overlaps(duplicates_df, ["k"]).count() == 99_999


def test_ordered_groups_match_window_functions_and_split_skewed_group(spark):
    rng = random.Random(2)
    keys = [None, 1, 2, 2, 2, 2, 2, 3, *range(4, 9)]
    records = [
        (
            rng.choice(keys),
            t,
            rng.choice([None, 1, 5]),
            t if rng.random() < 0.01 else None,
        )
        for t in range(2000)
    ]
    df = create_df(spark, records, "k int, t int, amount int, rare int")
    partition_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        groups = OrderedGroups.of(df, ["k"], ["t"])
    assert groups.sliced.where("k = 2").select("_slice").distinct().count() > 5

    scanned = groups.scan(
        totals={"total": F.col("amount")},
        previous={"before": F.col("rare")},
        following={"after": F.col("rare")},
    )
    window = Window.partitionBy("k").orderBy("t")
    assert tuples(scanned.rows) == tuples(
        df.select(
            "*",
            F.sum("amount").over(window),
            F.max("rare").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.min("rare").over(window.rowsBetween(1, Window.unboundedFollowing)),
        )
    )


def test_gap_equal_to_timeout_does_not_end_session(spark):
    seconds = [0, 0, 59, 119, 179, 239.000001, 250, 600]
    start = datetime(1969, 12, 31, 23, 58, 30)
    gap = timedelta(seconds=60)
    records = [(1, start + timedelta(seconds=offset)) for offset in seconds]
    events_df = create_df(spark, records, "k int, t timestamp_ntz")
    slots_df = aggregate_time_slots(
        events_df, ["k"], "t", gap, F.count("t").alias("events")
    )
    sessions_df = (
        with_session_start(slots_df, ["k"], gap).groupBy("spell_start").sum("events")
    )
    assert [((t - start).total_seconds(), n) for t, n in tuples(sessions_df)] == [
        (0, 5),
        (239.000001, 2),
        (600, 1),
    ]


@search(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-3, 3), min_size=1), min_size=1, max_size=8))
def test_lower_median(spark, groups):
    counts = [
        (k, v, n) for k, values in enumerate(groups) for v, n in Counter(values).items()
    ]
    histogram_df = create_df(spark, counts, "k int, v int, count bigint")
    medians_df = with_lower_median(histogram_df, ["k"], F.col("v"), "median").select(
        "k", "median"
    )
    assert tuples(medians_df.distinct()) == list(
        enumerate(map(statistics.median_low, groups))
    )


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
