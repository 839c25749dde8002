"""Shard records in random order with a two-pass external shuffle.

The first pass partitions the records into buckets by a seeded hash, with enough buckets for each to
fit in memory. The second pass applies a Fisher-Yates shuffle to each bucket. Concatenated buckets
form a uniformly random permutation (Rao, 1961; Sandelius, 1962), which is split into shards.

The records cross the network once. The order depends only on the seed and the records, so a retried
task produces the same rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.llm.blocks import map_partitions
from pitledger.llm.words import mix_hash64
from pitledger.operators.lookup import lookup
from pitledger.sources.scratch import checkpoint_to_parquet

# The target mean bucket size (a task holds two copies of a bucket) and the minimum bucket count.
BUCKET_BYTES, _FEW_BUCKETS = 2**25, 16
# Per-record overhead in a bucket, in addition to the record's values.
_RECORD_BYTES = 64
# The maximum number of copies per chunk when expanding duplicates, and of rows per output batch.
_CHUNK_SIZE = 1024


def fisher_yates(size: int, seed: int) -> list[int]:
    """Return a permutation of `range(size)` from a 64-bit seed, stable across library versions."""
    indices = np.arange(size, dtype=np.uint64)
    swap_indices = (
        mix_hash64(mix_hash64(indices) + np.uint64(seed % 2**64)) % (indices + 1)
    ).tolist()
    order = list(range(size))
    for i in reversed(range(size)):
        j = swap_indices[i]
        order[i], order[j] = order[j], order[i]
    return order


def _hashable_content(df: DataFrame) -> Column:
    """Return the fields of `record` as a struct that Spark can hash and compare."""
    record = F.col("record")
    fields = (
        (record[name], re.search("map<|variant", dtype)) for name, dtype in df.dtypes
    )
    return F.struct(
        *(field.cast("string") if needs_cast else field for field, needs_cast in fields)
    )


def _explode_copies(copy_ranges: DataFrame) -> DataFrame:
    """Emit a row per `copy` from `first_copy` to `last_copy`, splitting large ranges across tasks."""
    copy_numbers = F.expr(
        f"sequence(chunk, least(chunk + {_CHUNK_SIZE - 1}, last_copy))"
    )
    return (
        copy_ranges.withColumn(
            "chunk", F.expr(f"explode(sequence(first_copy, last_copy, {_CHUNK_SIZE}))")
        )
        .repartition(
            copy_ranges.sparkSession.sparkContext.defaultParallelism, "key", "chunk"
        )
        .withColumn("copy", F.explode(copy_numbers))
    )


def _with_copy_numbers(
    records: DataFrame, duplicate_keys: DataFrame, content: Column
) -> DataFrame:
    """Number the records that share a `key`, so that (`key`, `copy`) is unique.

    Exact duplicates are indistinguishable, so they are counted, then regenerated with copy numbers.
    """
    key_window = Window.partitionBy("key").orderBy("content")
    copy_ranges = (
        lookup(records, duplicate_keys, "key", how="left_semi")
        .groupBy("key", content.alias("content"))
        .agg(F.first("record").alias("record"), F.count("*").alias("copies"))
        .withColumn("last_copy", F.sum("copies").over(key_window) - 1)
        .selectExpr(
            "key", "record", "last_copy - copies + 1 AS first_copy", "last_copy"
        )
    )
    unique_records = lookup(records, duplicate_keys, "key", how="left_anti").selectExpr(
        "key", "0L", "record"
    )
    return (
        _explode_copies(copy_ranges)
        .select("key", "copy", "record")
        .union(unique_records)
    )


def _build_bucket_headers(
    keys: DataFrame, duplicate_keys: DataFrame, bucket: Column, seed: int
) -> DataFrame:
    """Build a header row per `bucket` with its shuffle `seed` and its first record's `position`.

    The unpartitioned window for the running total covers only one row per second-pass task.
    """
    copy_ranges = duplicate_keys.selectExpr(
        "key", "0L AS first_copy", "count - 1 AS last_copy"
    )
    unique_keys = lookup(keys, duplicate_keys, "key", how="left_anti").selectExpr(
        "key", "0L"
    )
    counts = (
        _explode_copies(copy_ranges)
        .select("key", "copy")
        .union(unique_keys)
        .groupBy(bucket)
        .count()
    )
    position = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    bucket_seed = F.xxhash64(F.lit(seed), "bucket")
    return counts.select(
        "bucket", bucket_seed.alias("seed"), position.alias("position")
    )


def _shuffle_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Shuffle a partition holding one bucket and its header, sorting it first for determinism."""
    if not (blocks := list(blocks)):
        return
    bucket = pa.concat_batches(blocks)
    blocks.clear()
    sort_keys = [("key", "ascending"), ("copy", "ascending")]
    header_index, *record_indices = pc.sort_indices(
        bucket, sort_keys, null_placement="at_start"
    ).to_pylist()
    order = [
        record_indices[i]
        for i in fisher_yates(len(record_indices), bucket["seed"][header_index].as_py())
    ]
    positions = bucket["position"][header_index].as_py() + np.arange(len(order))
    for start in range(0, len(order), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        yield [positions[chunk], bucket["record"].take(order[chunk])]


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows, adding a 0-based `shard` and a contiguous 0-based `slot` within it.

    Shard row counts differ by at most one, and existing `shard` or `slot` columns are replaced.
    All columns are treated alike. Nulls, identical texts and duplicate rows are distributed like
    any others, so a heavily duplicated record cannot skew a bucket. A very large record only adds
    its own size to its bucket. Empty input returns no rows. The input is read more than once, so it
    must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    content = _hashable_content(df)
    records = df.select(F.struct("*").alias("record")).withColumn(
        "key", F.xxhash64(content)
    )
    record_size = (
        F.octet_length(F.col("record").cast("string")).cast("long") + _RECORD_BYTES
    )
    keys = checkpoint_to_parquet(records.select("key", record_size.alias("bytes")))
    total_rows, total_bytes = keys.agg(F.count("*"), F.sum("bytes")).first()
    num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), _FEW_BUCKETS)
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), "key", "copy"), num_buckets)
        .cast("int")
        .alias("bucket")
    )

    duplicate_keys = checkpoint_to_parquet(
        keys.groupBy("key").count().where("count > 1")
    )
    bucketed = (
        _with_copy_numbers(records, duplicate_keys, content)
        .select("*", bucket)
        .unionByName(
            _build_bucket_headers(keys, duplicate_keys, bucket, seed),
            allowMissingColumns=True,
        )
        .repartitionById(num_buckets, "bucket")
    )
    schema = StructType().add("position", "long").add("record", df.schema)
    return (
        map_partitions(bucketed, _shuffle_bucket, schema)
        .withColumn(
            "shard", F.expr(f"int(position * {num_shards} div {max(total_rows, 1)})")
        )
        .withColumn(
            "slot",
            F.expr(
                f"position - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
            ),
        )
        .select("record.*", "shard", "slot")
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory as Parquet, and read it back.

    Each `shard=<n>` partition has one file per bucket. File part numbers, and the rows within each
    file, are in slot order.
    """
    shuffled = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return df.sparkSession.read.schema(shuffled.schema).parquet(output_dir)
