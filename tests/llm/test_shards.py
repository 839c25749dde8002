"""Tests for shuffling records into shards. Inline records are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitledger.llm.queries import read_table, sharded_documents
from pitledger.llm.shards import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import documents, with_colliding_columns, write_corpus
from tests.support.tables import NO_BROADCAST, settings, tuples


def assert_balanced_and_contiguous(df, num_shards: int) -> None:
    positions = tuples(df.select("shard", "slot"))
    counts = [
        sum(shard == row_shard for row_shard, _ in positions)
        for shard in range(num_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(4, seed)) for seed in range(-12_000, 12_000)
    )
    # Chi-squared test with 23 degrees of freedom: a uniform shuffle exceeds 50 with p < 0.001.
    assert (
        len(permutation_counts) == 24
        and sum((count - 1000) ** 2 / 1000 for count in permutation_counts.values())
        < 50
    )
    assert (fisher_yates(0, 1), fisher_yates(1, 1)) == ([], [0])


def test_order_matches_reference_two_pass_shuffle(spark):
    docs = documents(spark, [(n, f"text {n % 5}") for n in range(500)])
    key_expr = "xxhash64(struct(doc_id, text))"
    bucket_expr = f"int(pmod(xxhash64(7, {key_expr}, 0L), 16))"
    buckets = {}
    bucketed_df = docs.selectExpr(
        bucket_expr, f"xxhash64(7, {bucket_expr})", key_expr, "doc_id"
    )
    for *bucket_and_seed, _, doc_id in tuples(bucketed_df):
        buckets.setdefault(tuple(bucket_and_seed), []).append(doc_id)
    expected = [
        ids[n]
        for (_, seed), ids in buckets.items()
        for n in fisher_yates(len(ids), seed)
    ]
    for df in (docs, docs.repartition(5).sortWithinPartitions(F.desc("doc_id"))):
        actual = tuples(
            shuffle_into_shards(df, 3, seed=7).select("shard", "slot", "doc_id")
        )
        assert [doc_id for *_, doc_id in actual] == expected


def test_order_is_uncorrelated_with_input_and_across_seeds(spark):
    shuffles = (
        tuples(shuffle_into_shards(spark.range(5000), 1, seed)) for seed in (1, 2)
    )
    permutations = [[slot for *_, slot in rows] for rows in shuffles]
    assert np.abs(np.corrcoef([range(5000), *permutations]) - np.eye(3)).max() < 0.05


def test_heavily_duplicated_record_does_not_skew_buckets(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    with settings(spark, NO_BROADCAST):
        shuffled_df = shuffle_into_shards(docs, 7, seed=1, bucket_bytes=75_000)
        table = shuffled_df.withColumn("bucket", F.spark_partition_id()).toArrow()
    bucket_sizes = Counter(table["bucket"].to_pylist())
    assert len(bucket_sizes) > 25 and max(bucket_sizes.values()) < 1.2 * 30_000 / len(
        bucket_sizes
    )
    duplicates_per_shard = Counter(
        table.filter(table["doc_id"].is_null())["shard"].to_pylist()
    )
    assert (
        sum(duplicates_per_shard.values()) == 10_000
        and max(duplicates_per_shard.values()) < 1.1 * 10_000 / 7
    )
    assert_balanced_and_contiguous(spark.createDataFrame(table), 7)


def test_write_preserves_edge_case_rows_and_columns(spark, tmp_path):
    rows = [
        (1, "é" * 3_000_000),
        (None, None),
        (None, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
    ]
    hash_collision_rows = [(0, None), (None, "\0" * 8)]
    docs = with_colliding_columns(
        documents(spark, rows + hash_collision_rows)
    ).withColumns(
        {
            "record": F.expr("map('k', doc_id)"),
            "position": F.array("doc_id"),
            "slot": F.lit("old"),
        }
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 11, seed=1)
    assert tuples(sharded_df.drop("shard", "slot")) == tuples(docs.drop("slot"))
    assert_balanced_and_contiguous(sharded_df, 11)
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle_into_shards(docs, 0, seed=1)


def test_writes_all_sample_documents_in_slot_order(spark, samples, tmp_path):
    input_dir = str(samples / "sf0.01")
    index_df = sharded_documents(spark, input_dir, str(tmp_path / "shards"))
    texts = tuples(read_table(spark, input_dir, "documents").select("doc_id", "text"))
    assert tuples(index_df.drop("shard", "slot")) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    for shard in range(8):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(texts) // 8))


def test_null_text_is_treated_as_empty(spark, tmp_path):
    index_df = sharded_documents(
        spark, write_corpus(tmp_path, {"documents": [{"doc_id": 1}]})
    )
    assert tuples(index_df) == [(1, 1, 0, "rows", 0, 0, None)]
