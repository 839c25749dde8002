"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit (Zhang et al., "HmSearch", 2013). A *cell* is the bucket of
fingerprints that share a segment value. Each cell is indexed by its one-bit wildcard variants, so
an equi-join finds the cells that differ by one bit. A variant belongs to at most two cells, so the
join has no hot keys. Candidate pairs within a cell and across neighbouring cells are then verified.

Fingerprints are deduplicated first. Oversized cells are split into blocks so that block pairs can
be verified on any executor. Each block pair emits a spanning forest rather than all of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.llm.blocks import (
    map_partitions,
    flat_map_values,
    text_key,
    sanitize_text,
)
from pitledger.operators.graphs import connected_components
from pitledger.operators.lookup import lookup, skew_join
from pitledger.sources.scratch import checkpoint_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 2048

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
# Up to this many pairs, brute-force comparison is faster than sorting. Both give the same edges.
_MAX_BRUTE_FORCE_PAIRS = 2**18


def _compute_simhash(text: bytes, shingle_words: int) -> Iterator[tuple[int]]:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    yield (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_key` and the signed 64-bit `fingerprint` of each row's full `text`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates. A text shorter than a
    shingle is treated as one shingle. Null texts and texts with no words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        "doc_id",
        text_key("text").alias("text_key"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    simhash_fn = partial(_compute_simhash, shingle_words=shingle_words)
    return flat_map_values(texts, "text", simhash_fn, "fingerprint long")


def _fingerprint_cells(fingerprint: Column, num_segments: int) -> Column:
    """Return one cell per segment. With n segments, segment s holds bits s, s + n, s + 2n, ..."""
    masks = [
        sum(1 << bit for bit in range(offset, 64, num_segments))
        for offset in range(num_segments)
    ]
    return F.array(
        [
            F.struct(
                F.lit(segment).alias("segment"),
                fingerprint.bitwiseAND(mask).alias("value"),
            )
            for segment, mask in enumerate(
                np.array(masks, np.uint64).view(np.int64).tolist()
            )
        ]
    )


def _neighbouring_cells(
    cells: DataFrame, num_segments: int, max_distance: int
) -> DataFrame:
    """Find cell pairs that differ by one bit and may have members within `max_distance`."""
    # The hint stops Spark from broadcasting variants based on the smaller pre-explode size.
    wildcard_expr = f"explode(sequence(segment, 63, {num_segments})) AS wildcard"
    variants = cells.selectExpr("*", wildcard_expr).hint("merge")

    def filter_variants(bit_value: int) -> DataFrame:
        return variants.where(f"getbit(value, wildcard) = {bit_value}").selectExpr(
            "wildcard",
            "value & ~shiftleft(1L, wildcard) AS variant",
            "ones",
            "mixed",
            "blocks",
        )

    # Bits that are constant within each cell but differ between them give a distance lower bound.
    min_distance = F.expr("bit_count((a.ones ^ b.ones) & ~(a.mixed | b.mixed))")
    return (
        filter_variants(0)
        .alias("a")
        .join(filter_variants(1).alias("b"), ["wildcard", "variant"])
        .where(min_distance <= max_distance)
        .selectExpr(
            f"wildcard % {num_segments} AS segment",
            "variant AS value",
            "a.blocks",
            "variant | shiftleft(1L, wildcard) AS other_value",
            "b.blocks AS other_blocks",
        )
    )


def _block_pairs(
    cell_pairs: DataFrame, members: DataFrame, cells: DataFrame
) -> DataFrame:
    """Expand cell pairs into block pairs, as the fingerprint arrays `own` and `other`."""
    oversized_cells = checkpoint_to_parquet(
        cells.where("blocks > 1").select("segment", "value", "blocks")
    )
    blocks = checkpoint_to_parquet(
        lookup(members, oversized_cells, ["segment", "value"])
        .withColumn(
            "block", F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
        )
        .groupBy("segment", "value", "block")
        .agg(F.collect_list("fingerprint").alias("own"))
    )
    left_blocks = skew_join(
        cell_pairs.selectExpr("*", "explode(sequence(0, blocks - 1)) AS block"),
        blocks,
        ["segment", "value", "block"],
    )
    right_block_ids = "sequence(if(value = other_value, block, 0), other_blocks - 1)"
    return skew_join(
        left_blocks.selectExpr(
            "segment",
            "other_value",
            "own",
            f"explode({right_block_ids}) AS other_block",
        ),
        blocks.withColumnRenamed("own", "other"),
        {"segment": "segment", "value": "other_value", "block": "other_block"},
    ).select("own", "other")


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance


def _prune_candidates(
    left_block: np.ndarray, right_block: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Filter two large blocks to the fingerprints that have a near duplicate in the other block.

    The varying bits are split into `max_distance + 1` bands, so near duplicates match exactly in
    at least one band, and only those candidates are compared. If a band has too many candidate
    pairs, the blocks are returned unchanged.
    """
    varying_mask = int(
        np.bitwise_or.reduce(np.r_[left_block, right_block] ^ left_block[0])
    )
    bit_masks = [1 << bit for bit in range(64) if varying_mask >> bit & 1]
    matches = []
    band_masks = [
        sum(bit_masks[offset :: max_distance + 1]) for offset in range(max_distance + 1)
    ]
    for mask in np.array(band_masks, np.uint64).view(np.int64):
        left, right = (
            block[np.argsort(block & mask)] for block in (left_block, right_block)
        )
        starts, ends = (
            np.searchsorted(right & mask, left & mask, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        if counts.sum() > _MAX_BRUTE_FORCE_PAIRS:
            return [left_block, right_block]
        right_indices = np.arange(counts.sum()) + (ends - counts.cumsum()).repeat(
            counts
        )
        pairs = np.stack([left.repeat(counts), right[right_indices]])
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        matches.append(pairs[:, (distances > 0) & (distances <= max_distance)])
    return list(map(np.unique, np.concatenate(matches, axis=1)))


def _spanning_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield spanning edges with the same components as the near-duplicate pairs of two blocks."""
    if len(left) * len(right) > _MAX_BRUTE_FORCE_PAIRS:
        left, right = _prune_candidates(left, right, max_distance)
    is_near = _within_hamming_distance(left, right, max_distance)
    unvisited = [left[is_near.any(axis=1)], right[is_near.any(axis=0)]]
    while len(unvisited[0]) and len(unvisited[1]):
        root, unvisited[0] = unvisited[0][0], unvisited[0][1:]
        frontier, side = np.array([root]), 1
        while len(frontier):
            is_near = _within_hamming_distance(
                frontier, unvisited[side], max_distance
            ).any(axis=0)
            frontier, unvisited[side] = (
                unvisited[side][is_near],
                unvisited[side][~is_near],
            )
            yield from ((root, node) for node in frontier if node != root)
            side = 1 - side


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as all pairs within `max_distance` bits.

    The input must be unique on `fingerprint`. `block_size` only limits memory use per task.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63 bits")
    num_segments = max_distance // 2 + 1
    members = fingerprints.select(
        "fingerprint", F.inline(_fingerprint_cells(F.col("fingerprint"), num_segments))
    )
    cells = checkpoint_to_parquet(
        members.groupBy("segment", "value").agg(
            F.bit_and("fingerprint").alias("ones"),
            F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("mixed"),
            F.ceil(F.count("*") / block_size).alias("blocks"),
        )
    )
    self_pairs = cells.where("mixed <> 0").select(
        "segment", "value", "blocks", "value", "blocks"
    )
    cell_pairs = _neighbouring_cells(cells, num_segments, max_distance).union(
        self_pairs
    )

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            edges = set()
            for pair in zip(batch["own"], batch["other"], strict=True):
                left, right = (np.sort(block.values.to_numpy()) for block in pair)
                edges.update(_spanning_links(left, right, max_distance))
            yield list(zip(*edges, strict=True))

    return map_partitions(
        _block_pairs(cell_pairs, members, cells), verify_candidates, "a long, b long"
    )


def _link_earlier_versions(
    fingerprints: DataFrame, earlier: DataFrame, shingle_words: int
) -> DataFrame:
    """Link each document's fingerprint (`a`) to its earlier version's (`b`), where they differ."""
    versions = compute_fingerprints(earlier, shingle_words).groupBy("doc_id")
    bounds = versions.agg(
        F.min("fingerprint").alias("b"), F.max("fingerprint").alias("last")
    )
    unambiguous = checkpoint_to_parquet(bounds.where("b = last").drop("last"))
    edges = lookup(fingerprints, unambiguous, "doc_id", how="inner").selectExpr(
        "fingerprint AS a", "b"
    )
    return checkpoint_to_parquet(edges.where("a <> b").distinct())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Reads only `doc_id` and `text`. Returns one row per input row, including duplicates, with the
    columns of `compute_fingerprints`, `component_id` (the group's smallest id) and `is_first`,
    which flags the text with that id. Null ids sort last, and ties are broken by `text_key`.
    Texts with no words are linked like any other text. Empty input gives an empty result.

    If `earlier` has exactly one other version of a document under the same id, the document is
    also matched on that version. This matters because cleaning can strip the content that near
    duplicates share, leaving only their differences.
    """
    fingerprints = checkpoint_to_parquet(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    if earlier is None:
        edges = link_fingerprints(distinct, max_distance, block_size)
    else:
        version_edges = _link_earlier_versions(fingerprints, earlier, shingle_words)
        nodes = checkpoint_to_parquet(
            distinct.select("fingerprint").union(version_edges.select("b")).distinct()
        )
        edges = link_fingerprints(nodes, max_distance, block_size).union(version_edges)
    components = connected_components(edges)
    members = checkpoint_to_parquet(
        lookup(distinct, components, {"node": "fingerprint"}, how="inner")
    )
    first_by_component = members.groupBy("component").agg(F.min("first").alias("first"))
    first_by_fingerprint = (
        lookup(members, first_by_component, "component")
        .select(distinct.columns)
        .union(distinct)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return lookup(fingerprints, first_by_fingerprint, "fingerprint").select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, earlier=earlier
    )
    retained_keys = groups.where("is_first").select(
        F.struct("doc_id", "text_key").alias("key")
    )
    join_key = F.struct("doc_id", text_key("text").alias("text_key"))
    # Duplicate rows are dropped before the only shuffle of the texts, which avoids hot keys.
    unique_docs = docs.select(
        join_key.alias("key"), F.struct("*").alias("doc")
    ).dropDuplicates(["key"])
    return unique_docs.join(retained_keys.distinct(), "key").select("doc.*")
