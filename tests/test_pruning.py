from __future__ import annotations

from pitledger.operators.pruning import (
    IdBloomFilter,
    build_id_range_filter,
    restriction,
    split_by_ids,
)
from tests.support.tables import (
    NO_BROADCAST,
    create_df,
    physical_plan,
    settings,
    tuples,
)


def ids(spark, *values):
    return create_df(spark, list(zip(values)), "id bigint")


def test_outlier_ids_do_not_widen_range_filter(spark):
    range_filter = build_id_range_filter(
        ids(spark, 0, 400_000, None, *range(990_000, 1_000_000))
    )
    assert spark.range(1_000_000).where(range_filter).count() == 10_002


def test_range_filter_merges_ranges_across_small_gaps(spark):
    range_filter = build_id_range_filter(
        spark.range(0, 100_001, 100).union(ids(spark, 150_000))
    )
    assert spark.range(200_000).where(range_filter).count() == 100_002


def test_restriction_matches_sparse_and_boundary_ids(spark):
    target_ids = [-(2**63), -7, *range(0, 3**39, 3**34), 2**63 - 1]
    df = ids(spark, *target_ids, *(value + 1 for value in target_ids[:-1]), None)
    assert tuples(restriction(ids(spark, *target_ids, *target_ids))(df)) == list(
        zip(target_ids)
    )
    assert tuples(restriction(ids(spark))(df)) == []


def test_split_by_ids_preserves_all_rows_with_and_without_broadcast(spark):
    df = ids(spark, 1, 5, 9, None)
    expected = [[(1,), (9,)], [(None,), (5,)]]
    for conf in ({}, NO_BROADCAST):
        with settings(spark, conf):
            assert list(map(tuples, split_by_ids(df, ids(spark, 1, 9, 12)))) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 10**12, 10**7).union(ids(spark, -(2**63), 2**63 - 1, None))
    might_contain = IdBloomFilter.of(ids_df).may_hold("id")
    assert ids_df.dropna().where(~might_contain).count() == 0
    assert spark.range(1, 10**6).where(might_contain).count() < 10**6 / 400


def test_bloom_filter_has_no_false_negatives_at_size_limit(spark, monkeypatch):
    monkeypatch.setattr("pitledger.operators.pruning._MAX_PAGES", 1)
    bloom_filter = IdBloomFilter.of(spark.range(200_000))
    assert bloom_filter.bitmap.selectExpr("size(bits)").first()[0] == 4096
    assert spark.range(200_000).where(bloom_filter.may_hold("id")).count() == 200_000


def test_split_by_sparse_ids_avoids_shuffle(spark):
    with settings(spark, NO_BROADCAST):
        candidates_df, unmatched_df = split_by_ids(
            spark.range(10**6), spark.range(0, 10**6, 100)
        )
        assert (
            10_000 <= candidates_df.count() < 12_500
            and candidates_df.count() + unmatched_df.count() == 10**6
        )
        assert unmatched_df.where("id % 100 = 0").count() == 0
    assert all(
        "Exchange" not in physical_plan(df) for df in (candidates_df, unmatched_df)
    )
