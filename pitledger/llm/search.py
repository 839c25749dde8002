"""Exact BM25 search in integer arithmetic, over an inverted index stratified by document length.

A term's score contribution depends on the document only through the term frequency, tf, and the
document's length normaliser, m. Documents with equal m form a *stratum*, within which a term's
postings are stored in *runs* of equal tf, in descending order. Impacts are computed once per
stratum and tf, and the first run of each query term gives an upper bound on the stratum's scores.
Strata are scanned in descending order of bound, until a bound falls below the current k-th score.

The index is partitioned by document. Each batch of texts is indexed where it is read, as a
*segment* with its own strata. Texts are never shuffled, and segment size limits the skew from
frequent terms or large strata. A search shuffles the postings of its terms once per query block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.llm.blocks import (
    DerivedRows,
    to_list_array,
    map_column,
    map_partitions,
    text_bytes,
    text_key,
    sanitize_text,
)
from pitledger.llm.bloom import BloomFilter
from pitledger.llm.postings import (
    BATCH_BYTES,
    LETTERS_AND_DIGITS,
    Postings,
    coalesce_batches,
    run_bounds,
    split_terms,
)
from pitledger.llm.words import WordHashes
from pitledger.operators.lookup import lookup, skew_join
from pitledger.sources.scratch import checkpoint_to_parquet

# The approximate number of queries that a task holds in memory at a time.
BLOCK_QUERIES = 2048

# The index has one row per segment and term. `members` holds segment-local document indices,
# ordered by run. A sentinel row with an empty term holds the `doc_ids` that those indices map to.
_INDEX_FIELDS = (
    "segment long, term string, documents long, runs array<struct<m: long, tf: long, size: long>>, "
    "members array<int>, doc_ids array<long>"
)

# A query's current top hits, as sorted (negated score, doc_id is null, doc_id) tuples.
_HitList = list[tuple[int, bool, int | None]]


@dataclass(frozen=True)
class Bm25Params:
    """The BM25 parameters b, in percent, and k1, in tenths."""

    b_percent: int = 75
    k1_tenths: int = 8

    def normalisers(
        self, lengths: np.ndarray, num_docs: int, num_terms: int
    ) -> np.ndarray:
        """Return each length's normaliser m (100 at the mean). The product may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * num_docs) // max(num_terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths."""
        return 10**9 * tf // (1000 * tf + self.k1_tenths * m)

    @staticmethod
    def weight(doc_freq: Column, num_docs: int) -> Column:
        """Return the inverse document frequency, in thousandths."""
        return F.floor(1000 * F.ln((2 * num_docs + 2) / (2 * doc_freq + 1)))


DEFAULT_BM25 = Bm25Params()


def _expand_spans(
    offsets: np.ndarray, span_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the selected spans of `offsets`, and the size of each span."""
    sizes = offsets[span_indices + 1] - offsets[span_indices]
    shifts = offsets[span_indices + 1] - np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(shifts, sizes), sizes


class Segment:
    """A subset of one index segment's rows. A *list* holds the runs of one term in one stratum."""

    def __init__(self, batch: pa.RecordBatch, bm25: Bm25Params) -> None:
        m, tf, sizes = (field.to_numpy() for field in batch["runs"].flatten().flatten())
        run_terms = pc.list_parent_indices(batch["runs"]).to_numpy()
        self._normalisers, strata = np.unique(m, return_inverse=True)
        impact_keys, key_indices = np.unique(strata << 32 | tf, return_inverse=True)
        impacts = bm25.impacts(
            impact_keys & 0xFFFFFFFF, self._normalisers[impact_keys >> 32]
        )
        self._run_impacts = impacts[key_indices]
        self._run_members = np.r_[0, np.cumsum(sizes)]
        self._list_runs = run_bounds(run_terms, strata)
        self._list_strata = strata[self._list_runs[:-1]]
        self._term_lists = np.searchsorted(
            run_terms[self._list_runs[:-1]], range(len(batch) + 1)
        )
        self._members = batch["members"].flatten().to_numpy()
        self._doc_ids = batch["doc_ids"].flatten()

    def search(
        self, term_rows: np.ndarray, weights: np.ndarray, hits: _HitList, k: int
    ) -> None:
        """Update a query's top-k `hits` in place, given its terms' row indices and weights."""
        list_indices, sizes = _expand_spans(self._term_lists, term_rows)
        weights = np.repeat(weights, sizes)
        strata = self._list_strata[list_indices]
        upper_bounds = np.zeros(len(self._normalisers), np.int64)
        np.add.at(
            upper_bounds,
            strata,
            weights * self._run_impacts[self._list_runs[list_indices]],
        )
        pending, batch_size = np.argsort(-upper_bounds), k
        # Scan strata in growing batches. A bound equal to the k-th score may still win a tie-break.
        while len(
            pending := pending[
                upper_bounds[pending] >= (threshold := _top_k_threshold(hits, k))
            ]
        ):
            in_batch = np.isin(strata, pending[:batch_size], kind="table")
            scores = self.scores(list_indices[in_batch], weights[in_batch])
            candidates = np.flatnonzero(scores >= threshold)
            candidates = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            new_hits = zip(
                scores[candidates].tolist(),
                self._doc_ids.take(candidates).to_pylist(),
                strict=True,
            )
            hits[:] = sorted(
                [
                    *hits,
                    *((-score, doc_id is None, doc_id) for score, doc_id in new_hits),
                ]
            )[:k]
            pending = pending[batch_size:]
            batch_size = 3 * batch_size

    def scores(self, list_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weighted impacts of the given posting lists for each document."""
        runs, sizes = _expand_spans(self._list_runs, list_indices)
        contributions = np.repeat(weights, sizes) * self._run_impacts[runs]
        postings, sizes = _expand_spans(self._run_members, runs)
        scores = np.zeros(len(self._doc_ids), np.int64)
        np.add.at(scores, self._members[postings], np.repeat(contributions, sizes))
        return scores


def _top_k_threshold(hits: _HitList, k: int) -> int:
    return -hits[-1][0] if len(hits) == k else 1


def _term_hashes(terms: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(terms)
    return WordHashes.of_runs(data, offsets, np.ones(len(data), bool)).hashes.view(
        np.int64
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per distinct `query` and `term`, with its `repeats` count and `term_hash`."""

    def count_terms(texts: pa.Array) -> DerivedRows:
        postings = Postings.of(texts, LETTERS_AND_DIGITS)
        terms = postings.vocabulary.take(postings.terms)
        return postings.texts, [terms, postings.counts, _term_hashes(terms)]

    texts = queries.select(
        text_key("text").alias("query"), sanitize_text("text").alias("text")
    )
    fields = "term string, repeats long, term_hash long"
    return checkpoint_to_parquet(
        map_column(texts.distinct(), "text", count_terms, fields)
    )


def _corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts with at least one term, and the total term count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        num_docs = num_terms = 0
        for batch in batches:
            _, doc_indices = split_terms(batch["text"], LETTERS_AND_DIGITS)
            num_docs = num_docs + len(run_bounds(doc_indices)) - 1
            num_terms = num_terms + len(doc_indices)
        yield [[num_docs], [num_terms]]

    counts = map_partitions(
        texts.select("text"), count_partition, "documents long, terms long"
    )
    return tuple(total or 0 for total in counts.groupBy().sum().first())


def _build_posting_columns(
    postings: Postings, normalisers: np.ndarray, term_ids: np.ndarray
) -> list:
    """Build a segment's `term`, `documents`, `runs` and `members` columns for `term_ids`."""
    selected = np.flatnonzero(np.isin(postings.terms, term_ids, kind="table"))
    terms = postings.terms[selected]
    doc_indices = postings.texts[selected]
    tf = postings.counts[selected]
    order = np.lexsort((-tf, normalisers[doc_indices], terms))
    doc_indices, tf, m = doc_indices[order], tf[order], normalisers[doc_indices[order]]
    term_offsets = run_bounds(terms)
    run_offsets = run_bounds(terms, m, tf)
    fields = [m[run_offsets[:-1]], tf[run_offsets[:-1]], np.diff(run_offsets)]
    run_structs = pa.StructArray.from_arrays(fields, ["m", "tf", "size"])
    return [
        postings.vocabulary.take(terms[term_offsets[:-1]]),
        np.diff(term_offsets),
        to_list_array(np.searchsorted(run_offsets, term_offsets), run_structs),
        to_list_array(term_offsets, doc_indices.astype(np.int32)),
    ]


def _group_by_block_and_segment(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Regroup sorted rows into one (block id, batch) pair per query block and segment."""

    def keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            segment_ids = batch["segment"].to_numpy()
            for start, end in pairwise(run_bounds(block_ids, segment_ids)):
                yield (block_ids[start], segment_ids[start]), batch[start:end]

    for (block_id, _), group in groupby(keyed_slices(), itemgetter(0)):
        yield block_id, pa.concat_batches([batch for _, batch in group])


@dataclass(frozen=True)
class StratifiedIndex:
    """The persisted `postings` of a corpus, with its total counts of `documents` and `terms`."""

    postings: DataFrame
    documents: int
    terms: int
    bm25: Bm25Params

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        bm25: Bm25Params = DEFAULT_BM25,
        *,
        only_for: DataFrame | None = None,
        segment_bytes: int = BATCH_BYTES,
    ) -> StratifiedIndex:
        """Index each row's full `text` by `doc_id`, and write the index to the shared directory.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lower-cased.
        Null text has no terms, duplicate rows are separate documents, and other columns are
        ignored. A task needs memory of roughly ten times the size of its longest text.

        If the queries are known, pass them as `only_for` for a smaller index that serves only those.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        num_docs, num_terms = _corpus_size(texts)
        term_filter = (
            None
            if only_for is None
            else BloomFilter.of(_query_terms(only_for), "term_hash")
        )

        def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, unsorted in enumerate(
                coalesce_batches(batches, segment_bytes), first_segment_id
            ):
                # Sort so that local document indices follow the tie-break order.
                batch = unsorted.sort_by("doc_id")
                postings = Postings.of(batch["text"], LETTERS_AND_DIGITS)
                hashes = _term_hashes(postings.vocabulary)
                term_ids = (
                    np.arange(len(hashes))
                    if term_filter is None
                    else term_filter.find(hashes)
                )
                columns = _build_posting_columns(
                    postings,
                    bm25.normalisers(postings.lengths, num_docs, num_terms),
                    term_ids,
                )
                yield [
                    np.full(len(term_ids), segment_id),
                    *columns,
                    [[]] * len(term_ids),
                ]
                yield [
                    [segment_id],
                    [""],
                    [0],
                    [[]],
                    [[]],
                    to_list_array([0, len(batch)], batch["doc_id"]),
                ]

        return cls(
            checkpoint_to_parquet(
                map_partitions(texts, index_partition, _INDEX_FIELDS)
            ),
            num_docs,
            num_terms,
            bm25,
        )

    def search(
        self, queries: DataFrame, k: int, queries_per_block: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Find the top k documents with a positive score for each `item_id` and `text`.

        Returns `item_id`, 1-based `rank`, `doc_id` and `score`. Every occurrence of a query term
        counts. Ties are broken by ascending id, nulls last. Queries are deduplicated, and those
        with null text or no terms return no hits. The corpus and the queries may both be empty.
        """
        if k < 1:
            raise ValueError("a search returns at least one document per query")
        items = checkpoint_to_parquet(
            queries.select("item_id", text_key("text").alias("query")).distinct()
        )
        requests = self._requests(
            queries, max(math.ceil(items.count() / queries_per_block), 1)
        )
        matched_postings = (
            skew_join(self.postings.drop("documents"), requests, "term")
            .repartition("block", "segment")
            .sortWithinPartitions("block", "segment")
        )
        rank_window = Window.partitionBy("query").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = _top_k_per_partition(matched_postings, self.bm25, k).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_hits = ranked.where(F.col("rank") <= k)
        return skew_join(items, top_hits, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _requests(self, queries: DataFrame, num_blocks: int) -> DataFrame:
        """Return one row per query `block` and `term`, with its queries and weights in `askers`."""
        query_terms = _query_terms(queries)
        matched_postings = lookup(
            self.postings,
            query_terms.select("term").distinct(),
            "term",
            how="left_semi",
        )
        idf = self.bm25.weight(F.sum("documents"), self.documents)
        weights = (
            matched_postings.groupBy("term")
            .agg(idf.alias("weight"))
            .where("weight > 0")
        )
        requests = (
            lookup(query_terms, weights, "term", how="inner")
            .groupBy(F.pmod(F.xxhash64("query"), num_blocks).alias("block"), "term")
            .agg(
                F.expr(
                    "collect_list(struct(query, weight * repeats AS weight)) AS askers"
                )
            )
        )
        doc_id_requests = query_terms.sparkSession.range(num_blocks).select(
            "id", F.lit(""), F.array()
        )
        return checkpoint_to_parquet(requests.union(doc_id_requests))


def _group_by_query(
    queries_by_row: pa.ListArray,
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Invert the per-row query lists, yielding each query with its row indices and weights."""
    queries, weights = queries_by_row.flatten().flatten()
    queries = queries.dictionary_encode()
    weights = weights.to_numpy()
    query_indices = queries.indices.to_numpy()
    row_indices = pc.list_parent_indices(queries_by_row).to_numpy()
    order = np.argsort(query_indices)
    for query, span in zip(
        queries.dictionary, pairwise(run_bounds(query_indices[order])), strict=True
    ):
        positions = order[slice(*span)]
        yield query.as_py(), row_indices[positions], weights[positions]


def _top_k_per_partition(
    matched_postings: DataFrame, bm25: Bm25Params, k: int
) -> DataFrame:
    """Return each query's top k hits per partition, using earlier hits to prune later segments."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, segments in groupby(_group_by_block_and_segment(batches), itemgetter(0)):
            hits: dict[bytes, _HitList] = defaultdict(list)
            for _, batch in segments:
                segment = Segment(batch, bm25)
                for query, term_rows, weights in _group_by_query(batch["askers"]):
                    segment.search(term_rows, weights, hits[query], k)
            results = [
                (query, doc_id, -neg_score)
                for query in hits
                for neg_score, _, doc_id in hits[query]
            ]
            yield list(zip(*results, strict=True))

    return map_partitions(
        matched_postings.drop("term"),
        search_partition,
        "query binary, doc_id long, score long",
    )
