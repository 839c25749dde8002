"""Detect verbatim, edited or partial copies of benchmark items in training documents.

Uses seed-and-extend. One *seed* starts at each word of an item: the shortest n-gram that is rare
given corpus-wide word frequencies (the adaptive seeds of Kielbasa et al., 2011). Rarity is
estimated from unigrams, so an item stays rare however often it has leaked. Passages around seed
hits are joined to all items containing the seed, and each pair is scored by word-level
Smith-Waterman alignment, in a window wide enough for any alignment through the seed.

Items that share seeds with many others, such as through a common instruction, form a *class*. A
passage is aligned once against a class's shared words, and against a full item only if it contains
an item-specific seed. Work and output therefore scale with documents plus items, not their product.

The corpus is scanned twice and never shuffled; the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm.blocks import (
    DerivedRows,
    to_list_array,
    map_column,
    map_partitions,
    text_key,
    sanitize_text,
)
from pitledger.llm.bloom import BloomFilter
from pitledger.llm.words import WordHashes, mix_hash64
from pitledger.operators.lookup import lookup, skew_join
from pitledger.sources.scratch import checkpoint_to_parquet

# Alignment score for a matching word, and penalties for a substitution and an insertion/deletion.
MATCH, MISMATCH, GAP = 2, 1, 1
# An alignment with a positive score spans at most this many passage words per item word.
_MAX_SPAN_FACTOR = 1 + MATCH // GAP

# Hash buckets for word counts. A collision only overestimates a word's frequency.
_WORD_HASH_BUCKETS = 2**16
# Hash buckets for seed reach (how far its alignments can extend). Collisions only widen passages.
_REACH_HASH_BUCKETS = 2**20


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for seed rarity and for how much of an item must match to count as a copy."""

    # Minimum seed length in words. Shorter items are inconclusive, so they are only reported.
    seed_words: int = 3
    # An n-gram is rare if its probability at a given position is at most this value.
    max_chance: float = 1e-8
    # A copy must score at least as high as a verbatim run of this fraction of the item's words. The
    # run length is clamped between `min_words` and `sure_words`, then capped at the item's length.
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    # A seed shared by up to this many items maps to each item; otherwise it maps to their class.
    few_sharers: int = 8

    def run_length(self, n_words: int) -> int:
        """Return the number of consecutive words that count as a copy of an item of this length."""
        scaled_length = int(np.ceil(self.min_share * n_words))
        return min(n_words, max(self.min_words, min(scaled_length, self.sure_words)))


DEFAULT_MATCH_RULES = MatchRules()


def _find_best_alignment_ends(
    left: np.ndarray, right: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first end position in each word sequence."""
    if len(left) > len(right):
        score, right_end, left_end = _find_best_alignment_ends(right, left)
        return score, left_end, right_end
    gap_costs = GAP * np.arange(len(right) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for left_end, word in enumerate(left, start=1):
        diagonal = row[:-1] + np.where(right == word, MATCH, -MISMATCH)
        row = np.maximum(row - GAP, 0)
        np.maximum(row[1:], diagonal, out=row[1:])
        # With a linear gap penalty, gaps along the row reduce to a single running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        if row[right_end := int(row.argmax())] > best[0]:
            best = int(row[right_end]), left_end, right_end
    return best


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the Smith-Waterman score and the alignment's start and end in the passage."""
    score, item_end, end = _find_best_alignment_ends(item, passage)
    _, _, length = _find_best_alignment_ends(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _hash_ngrams(
    words: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 1 to `max_length` with the hashes of all n-grams of that length."""
    ngrams = words = words.view(np.uint64)
    for length in range(1, max_length + 1):
        if length > 1:
            ngrams = mix_hash64(ngrams[:-1]) + words[length - 1 :]
        yield length, ngrams.view(np.int64)


def _compute_word_log_probs(docs: DataFrame) -> np.ndarray:
    """Return the corpus-wide log probability of each word hash bucket."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in batches:
            buckets = WordHashes.of(batch[0]).hashes.view(np.int64) % _WORD_HASH_BUCKETS
            counts += np.bincount(buckets, minlength=_WORD_HASH_BUCKETS)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_partitions(
        docs.select(sanitize_text("text")), count_words, "slot long, uses long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    smoothed_counts = np.ones(_WORD_HASH_BUCKETS)
    smoothed_counts[totals["slot"].to_numpy()] += totals["uses"].to_numpy()
    return np.log(smoothed_counts / smoothed_counts.sum())


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate on `item_words`, keeping the smallest `item_id` and adding a hash as `item`."""

    def tokenize(texts: pa.Array) -> DerivedRows:
        words = WordHashes.of(texts)
        return range(len(texts)), [
            to_list_array(words.bounds, words.hashes.view(np.int64))
        ]

    texts = benchmark.select("item_id", sanitize_text("text").alias("text"))
    return (
        map_column(texts, "text", tokenize, "item_words array<long>")
        .where("size(item_words) > 0")
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("item_words"))
    )


def _extract_seeds(
    items: DataFrame, log_probs: np.ndarray, rules: MatchRules
) -> DataFrame:
    """Return the `seed` starting at each position (`place`) of each `item`, with its `length`.

    An n-gram that reaches the item's `run` length is a seed even if it is not rare, since it proves
    a copy by itself. `whole_run` is that n-gram, or null if it would extend past the item's end.
    """

    def find_candidate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            candidates = []
            for item, words in zip(
                batch["item"].to_numpy(), batch["item_words"], strict=True
            ):
                words = words.values.to_numpy()
                run = rules.run_length(len(words))
                sums = np.cumsum(np.r_[0, log_probs[words % _WORD_HASH_BUCKETS]])
                for length, ngrams in _hash_ngrams(words, run):
                    is_rare = sums[length:] - sums[:-length] <= np.log(rules.max_chance)
                    idx = np.flatnonzero(
                        is_rare & (length >= rules.seed_words) | (length == run)
                    )
                    candidates.append(
                        np.broadcast_arrays(item, run, idx, length, ngrams[idx])
                    )
            yield list(np.concatenate(candidates, axis=1))

    schema = "item long, run long, place long, length long, seed long"
    return (
        map_partitions(items, find_candidate_seeds, schema)
        .groupBy("item", "run", "place")
        .agg(
            F.min("length").alias("length"),
            F.min_by("seed", "length").alias("seed"),
            F.expr("max(seed) FILTER (WHERE length = run) AS whole_run"),
        )
    )


def _with_targets(seeds: DataFrame, rules: MatchRules) -> DataFrame:
    """Add each seed's `target`: either its item or the class of all items containing the seed.

    Items with different run lengths have different score thresholds, so they form separate classes.
    """
    grouped = seeds.select("seed", "run", "item").distinct().groupBy("seed", "run")
    seed_stats = grouped.agg(
        F.count("*").alias("sharers"), F.bit_xor("item").alias("item_class")
    )
    classes = seed_stats.where(F.col("sharers") > rules.few_sharers).drop("sharers")
    target = F.coalesce("item_class", "item")
    return lookup(seeds, classes, ["seed", "run"]).withColumn("target", target)


def _build_seed_index(seeds: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the index that maps seeds to their targets.

    A class's shared words may be too few to count as a copy. When a seed maps to a class, the full
    run from that position is also indexed, so no verbatim run of the required length is missed.
    """
    shortest_seeds = _with_targets(checkpoint_to_parquet(seeds), rules)
    run_seeds = shortest_seeds.where(
        "item_class IS NOT NULL AND whole_run <> seed"
    ).selectExpr("item", "run", "place", "run AS length", "whole_run AS seed")
    return shortest_seeds.drop("whole_run").unionByName(_with_targets(run_seeds, rules))


def _build_targets(items: DataFrame, index: DataFrame) -> DataFrame:
    """Return each `target` with the words to align, `run` length, `n_items` and first `item_id`.

    A class uses the words of its first item, masking any that the class's seeds do not cover.
    """
    covered = "collect_list(sequence(place, place + length - 1)) FILTER (WHERE target <> item)"
    spans = index.groupBy("target", "item_class", "run", "item").agg(
        F.expr(covered).alias("spans")
    )
    first_item = F.min(F.struct(F.isnull("item_id"), "item_id", "item", "spans"))
    representatives = (
        lookup(spans, items.select("item", "item_id"), "item")
        .groupBy("target", "item_class", "run")
        .agg(F.count("*").alias("n_items"), first_item.alias("first"))
        .select(
            "*", "first.item", F.expr("array_distinct(flatten(first.spans)) AS shared")
        )
    )
    masked_words = """transform(sequence(array_min(shared), array_max(shared)),
        place -> if(array_contains(shared, place), item_words[place], 0L))"""
    return lookup(representatives, items, "item").selectExpr(
        *(
            "target",
            "item_class",
            "run",
            "n_items",
            "item_id",
            "size(item_words) AS item_size",
        ),
        f"if(item_class IS NULL, item_words, {masked_words}) AS target_words",
    )


def _max_reach_per_bucket(seeds: DataFrame) -> np.ndarray:
    """Return the maximum `reach` of the seeds in each hash bucket."""
    buckets = (
        seeds.groupBy(F.pmod("seed", F.lit(_REACH_HASH_BUCKETS))).max("reach").toArrow()
    )
    reaches = np.zeros(_REACH_HASH_BUCKETS, np.int32)
    reaches[buckets[0].to_numpy()] = buckets[1].to_numpy()
    return reaches


def _extract_passages(
    texts: pa.Array, seeds: BloomFilter, lengths: set[int], reaches: Broadcast
) -> DerivedRows:
    """Extract passages around Bloom filter hits, with their start offsets and candidate seeds."""
    words = WordHashes.of(texts)
    hashes = words.hashes.view(np.int64)
    word_docs = words.owners
    hits = [np.empty((2, 0), np.int64)]
    for length, ngrams in _hash_ngrams(hashes, max(lengths, default=0)):
        if length in lengths:
            idx = seeds.find(ngrams)
            idx = idx[word_docs[idx] == word_docs[idx + length - 1]]
            hits.append(np.stack([idx, ngrams[idx]]))
    hit_pos, hit_seeds = np.unique(np.concatenate(hits, axis=1), axis=1)
    reach = reaches.value[hit_seeds % _REACH_HASH_BUCKETS]
    hit_docs = word_docs[hit_pos]
    lows = np.minimum.accumulate(
        np.maximum(hit_pos - reach, words.bounds[hit_docs])[::-1]
    )[::-1]
    highs = np.maximum.accumulate(
        np.minimum(hit_pos + reach + 1, words.bounds[hit_docs + 1])
    )
    splits = (
        [0, *(np.flatnonzero(lows[1:] >= highs[:-1]) + 1), len(hit_pos)]
        if len(hit_pos)
        else []
    )
    rows = []
    for first, end in pairwise(splits):
        low = lows[first]
        high = highs[end - 1]
        hit_slice = slice(first, end)
        start = low - words.bounds[hit_docs[first]]
        rows.append(
            (start, hashes[low:high], hit_seeds[hit_slice], hit_pos[hit_slice] - low)
        )
    return hit_docs[splits[:-1]], list(zip(*rows, strict=True))


def _find_candidate_windows(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join distinct passages to targets on seed, and slice the `window` that a copy could span.

    Hits are grouped into bands as wide as their reach. Windows are repartitioned by passage and
    target, so that a passage with many targets is aligned across many tasks.
    """
    hits = passages.selectExpr("passage", "inline(arrays_zip(seeds, places))")
    bands = (
        skew_join(hits, seeds, {"seed": "seeds"})
        .groupBy("passage", "target", F.expr("places div reach"))
        .agg(
            *map(
                F.expr,
                ["greatest(min(places - reach), 0) skip", "max(places + reach) stop"],
            )
        )
    )
    window = "slice(words, int(skip) + 1, int(stop - skip)) AS window"
    return (
        skew_join(bands, passages.select("passage", "words"), "passage")
        .selectExpr("passage", "target", "skip", window)
        .repartition("passage", "target")
    )


def _alignments(pairs: DataFrame) -> DataFrame:
    """Align each window with its target, and keep alignments that meet the score threshold."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            matches = []
            for passage, target, offset, run, window, words in zip(
                *batch.columns, strict=True
            ):
                score, start, end = align(
                    words.values.to_numpy(), window.values.to_numpy()
                )
                if score >= MATCH * run.as_py():
                    span = (offset.as_py() + start, offset.as_py() + end)
                    matches.append((passage.as_py(), target.as_py(), score, *span))
            yield list(zip(*matches, strict=True))

    inputs = pairs.select("passage", "target", "skip", "run", "window", "target_words")
    schema = "passage long, target long, score long, low long, high long"
    return map_partitions(inputs, align_partition, schema)


@dataclass(frozen=True)
class Contamination:
    """Results of searching documents for benchmark contamination."""

    # Document passages around seed hits, and the targets that each distinct `passage` matches.
    passages: DataFrame
    alignments: DataFrame
    # `item_class` and `item_id` for the members of every matched class.
    members: DataFrame
    # The `item_id` of each item that has words, but too few to be searched for.
    too_short: DataFrame

    @classmethod
    def search(
        cls,
        docs: DataFrame,
        benchmark: DataFrame,
        rules: MatchRules = DEFAULT_MATCH_RULES,
    ) -> Contamination:
        """Search documents (`doc_id`, `text`) for copies of benchmark items (`item_id`, `text`).

        Other columns, case, punctuation and spacing are ignored. An edited copy is found if it
        retains an item-specific seed, or if it matches a class's shared words and retains one of
        their seeds. A verbatim run of the required length is always found. Null texts are treated
        as empty, long texts are searched in full, and items with identical words are reported
        under their smallest ID. Either table may be empty.
        """
        unique_items = checkpoint_to_parquet(_deduplicate_items(benchmark))
        is_searchable = F.size("item_words") >= rules.seed_words
        items = unique_items.where(is_searchable)
        index = checkpoint_to_parquet(
            _build_seed_index(
                _extract_seeds(items, _compute_word_log_probs(docs), rules), rules
            )
        )
        targets = checkpoint_to_parquet(_build_targets(items, index))
        reach = targets.selectExpr(
            "target", f"{_MAX_SPAN_FACTOR} * size(target_words) AS reach"
        )
        seeds = checkpoint_to_parquet(
            lookup(index.select("seed", "target").distinct(), reach, "target")
        )
        extract = partial(
            _extract_passages,
            seeds=BloomFilter.of(seeds, "seed"),
            lengths=set(index.agg(F.collect_set("length")).first()[0]),
            reaches=docs.sparkSession.sparkContext.broadcast(
                _max_reach_per_bucket(seeds)
            ),
        )
        texts = docs.select(
            "doc_id",
            text_key("text").alias("text_key"),
            sanitize_text("text").alias("text"),
        )
        fields = "start long, words array<long>, seeds array<long>, places array<long>"
        passages = checkpoint_to_parquet(
            map_column(texts, "text", extract, fields).withColumn(
                "passage", F.xxhash64("words")
            )
        )
        # Deduplicate so that a passage shared by many documents is aligned only once.
        deduped = passages.select("passage", "words", "seeds", "places").dropDuplicates(
            ["passage"]
        )
        matches = _alignments(
            lookup(_find_candidate_windows(deduped, seeds), targets, "target")
        )
        matches = checkpoint_to_parquet(
            lookup(matches, targets.drop("target_words"), "target")
        )

        classes = matches.select("item_class").distinct()
        members = lookup(
            index.select("item_class", "item"), classes, "item_class", how="left_semi"
        )
        members = lookup(members.distinct(), items, "item").select(
            "item_class", "item_id"
        )
        return cls(
            passages,
            matches,
            members,
            unique_items.where(~is_searchable).select("item_id"),
        )

    def copies(self) -> DataFrame:
        """Return one row per document and matched item or class, omitting clean documents.

        Returns `doc_id`, `text_key`, `item_id`, the best alignment's `score`, its `similarity` (1
        for the whole item verbatim), and its `first_word` and exclusive `end_word`; ties go to the
        earliest alignment. A row with an `item_class` represents all `n_items` of its `members` and
        scores only their shared words. Null IDs are preserved, and duplicate rows count once.
        """
        best = "min(struct(-score AS loss, start + low AS first_word, start + high AS end_word))"
        target_cols = ("target", "item_id", "item_size", "item_class", "n_items")
        return (
            skew_join(self.passages, self.alignments, "passage")
            .groupBy("doc_id", "text_key", *target_cols)
            .agg(F.expr(best).alias("best"))
            .selectExpr(
                *("doc_id", "text_key", "item_id", "-best.loss AS score"),
                f"-best.loss / ({MATCH} * item_size) AS similarity",
                *("best.first_word", "best.end_word", "item_class", "n_items"),
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Run `Contamination.search` and return its `copies`."""
    return Contamination.search(docs, benchmark, rules).copies()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Drop rows whose text copies a benchmark item, preserving all columns and clean duplicates.

    Rows are filtered on their full text, regardless of ID. Null and empty texts are kept.
    """
    result = Contamination.search(docs, benchmark, rules)
    matched_keys = result.alignments.select("passage").distinct()
    matched_passages = lookup(result.passages, matched_keys, "passage", how="left_semi")
    contaminated_keys = checkpoint_to_parquet(
        matched_passages.select("text_key").distinct()
    )
    keyed_docs = docs.select(
        text_key("text").alias("text_key"), F.struct("*").alias("doc")
    )
    # An anti join would be pushed below the key projection, so a sort would keep recomputing it.
    flagged_docs = lookup(
        keyed_docs, contaminated_keys.withColumn("leaks", F.lit(True)), "text_key"
    )
    return flagged_docs.where("leaks IS NULL").select("doc.*")
