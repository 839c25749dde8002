"""Audit vocabulary divergence between the sources of each language.

For each (language, source) group, the audit reports its distance to every other source of the
language, and its most overused terms relative to the language as a whole.

Overused terms are found with a dominance skyband (Papadias et al., 2005). One term *dominates*
another if it is at least as frequent in the group, at most as frequent in the language, and earlier
in UTF-8 order. It then ranks higher regardless of the totals, so a term with k dominators cannot be
in the top k. Each partition keeps the terms with fewer than k dominators, these local skybands are
merged by the same rule, and only the remaining terms are scored and ranked.

Texts are read once and never shuffled. Term counts are pre-aggregated per batch before any shuffle,
so neither a hot source nor a frequent word causes task skew. All arithmetic is exact.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.llm.blocks import to_list_array, map_partitions, sanitize_text
from pitledger.llm.postings import (
    BATCH_BYTES,
    LETTERS,
    Postings,
    coalesce_batches,
    run_bounds,
)
from pitledger.operators.lookup import lookup
from pitledger.sources.scratch import checkpoint_to_parquet

_GROUP_KEYS = ["lang", "source"]

# Target number of terms per partition, and minimum number of partitions per group.
_PART_TERMS, _FEW_PARTS = 2**18, 2
# Distances are summed in tiles, each covering two panels of about `_PANEL_SOURCES` sources and a
# vocabulary slice in which each panel has about `_PANEL_COUNTS` term counts.
_PANEL_SOURCES, _PANEL_COUNTS = 32, 2**14


@dataclass(frozen=True)
class AuditRules:
    """Settings for vocabulary filtering, smoothing and the number of terms to report."""

    # Minimum document frequency for a term to be included in a language's vocabulary.
    min_documents: int = 30
    # Additive smoothing constant applied to every count.
    smoothing: int = 5
    # Fixed-point scale: shares are integers that sum to approximately this value.
    scale: int = 10**9
    top_terms: int = 50

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed relative frequency for a vocabulary of size `terms`; never 0."""
        numerator = f"{self.scale} * CAST({count} + {self.smoothing} AS DECIMAL(19))"
        return F.expr(
            f"1 + ({numerator}) div greatest({total} + {self.smoothing} * terms, 1)"
        )


DEFAULT_AUDIT_RULES = AuditRules()


class SourceAudit(NamedTuple):
    """Audit results, as two DataFrames of `lang`, `source`, `item`, `value` and `rank`.

    In `distances`, the item is another source of the language and the value is the L1 distance
    between their term shares. In `overused`, the item is a term and the value is its share in the
    group minus its share in the language. Ranks start at 1, ordered by descending value, then item.
    """

    distances: DataFrame
    overused: DataFrame


class Skyband:
    """Streaming k-skyband filter. Terms must arrive in UTF-8 order, so only earlier ones dominate.

    Each node of a Fenwick tree over the group counts stores the k lowest admitted language counts.
    Rejected terms need not be stored: anything they dominate, their k dominators also dominate.
    """

    def __init__(self, k: int) -> None:
        self._k = k
        self._nodes: dict[int, list[int]] = defaultdict(list)
        self._highest_count = 0

    def admits(self, count: int, lang_count: int) -> bool:
        """Return whether a term has fewer than k dominators so far, and record it if so.

        Both counts must be positive.
        """
        dominators, node = 0, count
        while node <= self._highest_count:
            dominators += bisect_right(self._nodes.get(node, ()), lang_count)
            if dominators >= self._k:
                return False
            node += node & -node
        node = count
        while node:
            insort(self._nodes[node], lang_count)
            del self._nodes[node][self._k :]
            node -= node & -node
        self._highest_count = max(self._highest_count, count)
        return True


def compute_skybands(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Return the rows whose `term` has fewer than k dominators among rows with the same keys.

    Rows are streamed in sorted order, keeping one tree in memory with up to k values per node.
    """

    def filter_dominated(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_key = skyband = None
        for batch in batches:
            mask = []
            columns = (
                batch[name].to_pylist() for name in ("count", "lang_count", *keys)
            )
            for count, lang_count, *key in zip(*columns, strict=True):
                if key != current_key:
                    current_key, skyband = key, Skyband(k)
                mask.append(skyband.admits(count, lang_count))
            yield batch.filter(mask).columns

    sorted_counts = counts.repartition(*keys).sortWithinPartitions(*keys, "term")
    return map_partitions(sorted_counts, filter_dominated, counts.schema)


def _count_terms_per_batch(texts: DataFrame) -> DataFrame:
    """Compute `documents`, `lang_count` and per-source `uses` for each batch, `lang` and `term`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for unsorted in coalesce_batches(batches, BATCH_BYTES):
            batch = unsorted.sort_by([(name, "ascending") for name in _GROUP_KEYS])
            postings = Postings.of(batch["text"], LETTERS)
            langs, sources = (
                batch[name].dictionary_encode().indices.to_numpy()[postings.texts]
                for name in _GROUP_KEYS
            )
            lang_bounds = run_bounds(postings.terms, langs)
            source_bounds = run_bounds(postings.terms, langs, sources)
            cumsum = np.r_[0, np.cumsum(postings.counts)]
            by_source = [
                batch["source"].take(postings.texts[source_bounds[:-1]]),
                np.diff(cumsum[source_bounds]),
            ]
            yield [
                batch["lang"].take(postings.texts[lang_bounds[:-1]]),
                postings.vocabulary.take(postings.terms[lang_bounds[:-1]]),
                np.diff(lang_bounds),
                np.diff(cumsum[lang_bounds]),
                to_list_array(
                    np.searchsorted(source_bounds, lang_bounds),
                    pa.StructArray.from_arrays(by_source, ["source", "count"]),
                ),
            ]

    schema = (
        "lang string, term string, documents long, lang_count long, "
        "uses array<struct<source: string, count: long>>"
    )
    return map_partitions(texts, count_terms, schema)


def _vocabulary_counts(
    texts: DataFrame, rules: AuditRules
) -> tuple[DataFrame, DataFrame]:
    """Return each language's vocabulary with `lang_count`, and each group's nonzero term counts."""
    batch_counts = checkpoint_to_parquet(_count_terms_per_batch(texts))
    vocabulary = checkpoint_to_parquet(
        batch_counts.groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("lang_count").alias("lang_count"),
        )
        .where(F.col("documents") >= rules.min_documents)
        .drop("documents")
    )
    counts = (
        lookup(
            batch_counts.select("lang", "term", "uses"),
            vocabulary,
            ["lang", "term"],
            how="inner",
        )
        .select("lang", "term", "lang_count", F.inline("uses"))
        .groupBy(*_GROUP_KEYS, "term", "lang_count")
        .agg(F.sum("count").alias("count"))
    )
    return vocabulary, checkpoint_to_parquet(counts)


def _group_totals(
    texts: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return `total` and `used_terms` per group, with its language's `lang_total` and `terms`."""
    lang_totals = vocabulary.groupBy("lang").agg(
        F.sum("lang_count").alias("lang_total"), F.count("*").alias("terms")
    )
    groups = (
        counts.select(*_GROUP_KEYS, "count")
        .unionByName(texts.select(_GROUP_KEYS), allowMissingColumns=True)
        .groupBy(_GROUP_KEYS)
        .agg(F.sum("count").alias("total"), F.count("count").alias("used_terms"))
    )
    return lookup(groups, lang_totals, "lang").fillna(0)


def _rank_overused_terms(
    counts: DataFrame, groups: DataFrame, rules: AuditRules
) -> DataFrame:
    parts = groups.selectExpr(
        *_GROUP_KEYS, f"used_terms div {_PART_TERMS} + {_FEW_PARTS} AS parts"
    )
    salted = lookup(counts, parts, _GROUP_KEYS).withColumn(
        "part", F.pmod(F.xxhash64("term"), "parts")
    )
    local = compute_skybands(
        salted.drop("parts"), [*_GROUP_KEYS, "part"], rules.top_terms
    )
    merged = compute_skybands(local.drop("part"), _GROUP_KEYS, rules.top_terms)
    excess = rules.share("count", "total") - rules.share("lang_count", "lang_total")
    scored = lookup(merged, groups, _GROUP_KEYS).withColumns(
        {"item": F.col("term"), "value": excess}
    )
    return _rank_within_group(scored.where("value > 0")).where(
        F.col("rank") <= rules.top_terms
    )


def _tile_distances(key: tuple, tile: pa.Table) -> pa.Table:
    """Compute partial distances between the sources of two panels over one vocabulary slice.

    A row with a null term holds a source's default share for unused terms. The first slice counts
    all the language's terms as unused by both sources; each slice then corrects for its own terms.
    """
    lang, vocab_size, low_panel, high_panel, slice_id = (value.as_py() for value in key)
    sources = tile.filter(tile["term"].is_null())
    used = tile.drop_null()
    names = sources["source"]
    panels = sources["panel"].to_numpy()
    defaults = sources["share"].to_numpy()
    slice_terms = used["term"].unique()
    shares = np.repeat(defaults[:, None], len(slice_terms), axis=1)
    cells = (pc.index_in(used["source"], names), pc.index_in(used["term"], slice_terms))
    shares[tuple(index.to_numpy() for index in cells)] = used["share"].to_numpy()
    unused_terms = (vocab_size if slice_id == 0 else 0) - len(slice_terms)

    is_pair = np.outer(panels == low_panel, panels == high_panel)
    left, right = np.nonzero(
        np.triu(is_pair, 1) if low_panel == high_panel else is_pair
    )
    distances = unused_terms * np.abs(defaults[left] - defaults[right])
    for i in np.unique(left):
        distances[left == i] += np.abs(shares[right[left == i]] - shares[i]).sum(axis=1)
    pairs = {"source": names.take(left), "item": names.take(right), "value": distances}
    return pa.table({"lang": pa.repeat(lang, len(left)), **pairs})


def _with_tiling(groups: DataFrame) -> DataFrame:
    """Add each group's `panel`, and the number of `panels` and `slices` for its language."""
    panels = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / _PANEL_SOURCES).alias("panels")
    )
    assigned = lookup(groups, panels, "lang").withColumn(
        "panel", F.pmod(F.hash("source"), "panels")
    )
    slices = (
        assigned.groupBy("lang", "panel")
        .agg(F.sum("used_terms").alias("counts"))
        .groupBy("lang")
        .agg(F.expr(f"max(counts) div {_PANEL_COUNTS} + 1 AS slices"))
    )
    return checkpoint_to_parquet(lookup(assigned, slices, "lang"))


def _compute_source_distances(
    counts: DataFrame, groups: DataFrame, rules: AuditRules
) -> DataFrame:
    groups = _with_tiling(groups)
    term_shares = lookup(counts, groups, _GROUP_KEYS).withColumns(
        {
            "share": rules.share("count", "total"),
            "slice": F.pmod(F.xxhash64("term"), "slices"),
        }
    )
    default_shares = groups.withColumn("share", rules.share("0", "total")).withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    pairs = (
        term_shares.unionByName(default_shares, allowMissingColumns=True)
        .withColumn("partner", F.expr("explode(sequence(0, panels - 1))"))
        .selectExpr(
            *(*_GROUP_KEYS, "terms", "panel", "slice", "term", "share"),
            "least(panel, partner) AS low_panel",
            "greatest(panel, partner) AS high_panel",
        )
        .groupBy("lang", "terms", "low_panel", "high_panel", "slice")
        .applyInArrow(
            _tile_distances, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs = "stack(2, source, item, item, source) AS (source, item)"
    return _rank_within_group(pairs.selectExpr("lang", symmetric_pairs, "value"))


def _rank_within_group(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), "item")
    return df.select(
        *_GROUP_KEYS, "item", "value", F.row_number().over(window).alias("rank")
    )


def audit_sources(
    docs: DataFrame, rules: AuditRules = DEFAULT_AUDIT_RULES
) -> SourceAudit:
    """Compare vocabularies across (`lang`, `source`) groups, using each row's full `text`.

    Terms are runs of ASCII letters and non-ASCII characters, with only A-Z lowercased. Nulls in the
    three columns are treated as empty, other columns are ignored, and every row counts as a
    document, including duplicates. A group without terms still has distances, which are 0 if its
    language has no vocabulary. Empty input gives empty results. Each task needs memory of about ten
    times the size of its longest text.
    """
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    vocabulary, counts = _vocabulary_counts(texts, rules)
    groups = checkpoint_to_parquet(_group_totals(texts, vocabulary, counts))
    return SourceAudit(
        _compute_source_distances(counts, groups, rules),
        _rank_overused_terms(counts, groups, rules),
    )
