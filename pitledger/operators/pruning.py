"""Prune scans of a large table to the rows that match a batch of ids."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.operators.lookup import fits_broadcast, input_sizes, lookup
from pitledger.sources.scratch import checkpoint_to_parquet

# Maximum number of ranges in a filter; beyond this, the closest ranges are merged.
_MAX_RANGES = 32
# Each range adds a per-row check, so a gap must span this many ids and this fraction of those read.
_LEAST_GAP, _LEAST_GAP_SHARE = 1024, 1 / 256
# Ids are bucketed by bit length and leading bits, giving at most 64 * 2**12 buckets.
_LEADING_BITS = 12

# The Bloom filter has one 64-bit word per few ids, and each id sets several bits of a single word.
# It is assembled from pages of words and capped at 64 MiB, regardless of the number of ids.
_IDS_PER_WORD, _BITS_PER_ID = 3, 5
_PAGE_WORDS, _MAX_PAGES = 2**12, 2**11
# The filter passes through the driver, so it needs this many scanned bytes per id to be worthwhile.
_BLOOM_SCAN_BYTES_PER_ID = 48


def build_id_range_filter(ids: DataFrame) -> Column:
    """Build a predicate of a few ranges covering the integer ids in a single-column DataFrame.

    Predicate pushdown lets the scan skip the row groups and pages between the ranges, so a single
    late-arriving or placeholder id does not cause a full table scan.
    """
    (id_col,) = ids.columns
    shift_bits = F.greatest(F.length(F.bin(id_col)) - _LEADING_BITS, F.lit(0))
    buckets = ids.dropna().groupBy(
        shift_bits, F.call_function("shiftright", id_col, shift_bits)
    )
    spans = sorted(
        row[2:] for row in buckets.agg(F.min(id_col), F.max(id_col)).collect()
    )
    if not spans:
        return F.lit(False)
    gaps = {i: spans[i][0] - spans[i - 1][1] for i in range(1, len(spans))}
    coverage = sum(high - low for low, high in spans)
    eligible = (
        i
        for i, gap in gaps.items()
        if gap >= max(_LEAST_GAP, coverage * _LEAST_GAP_SHARE)
    )
    splits = [
        0,
        *sorted(heapq.nlargest(_MAX_RANGES - 1, eligible, key=gaps.get)),
        len(spans),
    ]
    ranges = (
        f"{id_col} BETWEEN {spans[a][0]} AND {spans[b - 1][1]}"
        for a, b in pairwise(splits)
    )
    return F.expr(" OR ".join(ranges))


@dataclass(frozen=True)
class IdBloomFilter:
    """A Bloom filter over ids, with no false negatives and a false positive rate below 1 in 400.

    Beyond 25 million ids its size is capped and the false positive rate rises. It is built by
    Spark and probed in generated code, with one memory access per row.
    """

    bitmap: DataFrame
    words: int

    @classmethod
    def of(cls, ids: DataFrame) -> IdBloomFilter:
        """Build a filter from a single-column DataFrame of integer ids, which is read twice."""
        return cls._sized(ids, ids.count())

    @classmethod
    def if_worthwhile(cls, ids: DataFrame, probe_df: DataFrame) -> IdBloomFilter | None:
        """Like `of`, but return None if there are too many ids to outperform a full shuffle."""
        num_ids = ids.count()
        is_worthwhile = num_ids * _BLOOM_SCAN_BYTES_PER_ID <= sum(input_sizes(probe_df))
        return cls._sized(ids, num_ids) if is_worthwhile else None

    @classmethod
    def _sized(cls, ids: DataFrame, num_ids: int) -> IdBloomFilter:
        num_words = _PAGE_WORDS * min(
            num_ids // (_IDS_PER_WORD * _PAGE_WORDS) + 1, _MAX_PAGES
        )
        zero_words = ids.sparkSession.range(num_words).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        bitmap = (
            zero_words.union(
                ids.dropna().select(*_word_and_mask(*ids.columns, num_words))
            )
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.expr(f"word div {_PAGE_WORDS} AS page"))
            .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(page, bits))).bits) AS bits"
                )
            )
        )
        return cls(checkpoint_to_parquet(bitmap), num_words)

    def may_hold(self, id_col: str) -> Column:
        """Return whether the set might contain the id in `id_col`. Never null."""
        word_index, mask = _word_and_mask(id_col, self.words)
        return (
            F.bitwise_not(F.get(self.bitmap.scalar(), word_index)).bitwiseAND(mask) == 0
        )


def _word_and_mask(id_col: str, num_words: int) -> tuple[Column, Column]:
    hashed = f"xxhash64(bigint({id_col}))"
    bits = (
        f"shiftleft(1L, int(({hashed} >> {6 * n}) & 63))" for n in range(_BITS_PER_ID)
    )
    return F.expr(f"int(shiftrightunsigned({hashed}, 32) % {num_words})"), F.expr(
        " | ".join(bits)
    )


def restriction(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to `ids` on the only column of `ids`."""
    range_filter = build_id_range_filter(ids)
    distinct_ids = ids.distinct()
    return lambda df: lookup(
        df.where(range_filter), distinct_ids, ids.columns, how="left_semi"
    )


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match the distinct `ids` and all others, without a shuffle.

    The split is exact if the ids can be broadcast. Otherwise it combines a range filter, which
    enables data skipping, with a Bloom filter, which also works for scattered ids.
    """
    if fits_broadcast(ids):
        return tuple(
            lookup(df, ids, ids.columns, how=how) for how in ("left_semi", "left_anti")
        )
    may_match = build_id_range_filter(ids) & IdBloomFilter.of(ids).may_hold(
        *ids.columns
    )
    return df.where(may_match), df.where(~may_match | F.isnull(ids.columns[0]))
