"""Tests for decontamination. The benchmark items and their edited copies are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitledger.llm import decontamination
from pitledger.llm.decontamination import (
    DEFAULT_MATCH_RULES,
    GAP,
    MATCH,
    MISMATCH,
    Contamination,
    MatchRules,
    align,
    drop_contaminated,
    find_contamination,
)
from pitledger.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support.tables import NO_BROADCAST, create_df, settings, tuples

WORDS = st.lists(st.integers(0, 3), max_size=12)


def benchmark_df(spark, rows):
    return create_df(spark, list(rows), CORPUS_SCHEMAS["benchmark"])


def contamination_pairs(result: Contamination) -> list[tuple]:
    """Return all matching (doc_id, item_id) pairs, expanding item classes to their members."""
    copies = result.copies()
    class_matches = copies.select("doc_id", "item_class").join(
        result.members, "item_class"
    )
    pair_columns = ["doc_id", "item_id"]
    return tuples(
        copies.select(pair_columns).union(class_matches.select(pair_columns)).distinct()
    )


def alignments(matches) -> list[tuple]:
    return tuples(matches.drop("text_key", "item_class", "n_items"))


def reference_score(item: list, passage: list) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (MATCH if word == passage_word else -MISMATCH)
            row.append(max(0, diagonal, prev_row[column + 1] - GAP, row[-1] - GAP))
        best, prev_row = max(best, *row), row
    return best


@given(WORDS, WORDS)
def test_align_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_edited_copy_detection_matches_brute_force(spark):
    rng = random.Random(1)
    items = [random_text(rng, rng.randrange(25, 60)).split() for _ in range(10)]
    edits = [
        lambda words: words,
        lambda words: words[5:19],
        lambda words: words[3:9],
        lambda words: words[15:] + words[:15],
        lambda words: ["other" if n % 6 == 5 else word for n, word in enumerate(words)],
        lambda words: [word for n, word in enumerate(words) if n % 7],
        lambda words: [
            f"{word} well" if n % 5 == 0 else word for n, word in enumerate(words)
        ],
        lambda words: [],
    ]
    copies = [" ".join(edit(item)) for item in items for edit in edits]
    texts = [
        f"{random_text(rng, rng.randrange(250))} {copy} {random_text(rng, 20)}"
        for copy in copies
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(item, text.split()))
        >= MATCH * DEFAULT_MATCH_RULES.run_length(len(item))
    ]
    with settings(spark, NO_BROADCAST):
        matches = find_contamination(
            documents(spark, enumerate(texts)),
            benchmark_df(spark, enumerate(map(" ".join, items))),
        )
        assert tuples(matches.select("doc_id", "item_id", "score")) == expected
    assert len(expected) == 60


def test_handles_frequently_copied_item_and_shared_template(spark):
    rng = random.Random(2)
    template = random_text(rng, 15)
    items = [f"{template} {random_text(rng, 30)}" for _ in range(40)]
    texts = [
        f"{random_text(rng, 40)} {[items[7], template, ''][n % 3]}" for n in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    result = Contamination.search(docs, benchmark_df(spark, enumerate(items)))
    pairs = tuples(result.copies().select("doc_id", "item_id", "similarity"))
    assert {doc_id for doc_id, *_ in pairs} == {n for n in range(300) if n % 3 < 2}
    assert {(n, 7, 1.0) for n in range(0, 300, 3)} <= set(pairs)
    expected_pairs = [
        (n, item_id) for n in range(300) if n % 3 < 2 for item_id in range(40)
    ]
    assert (
        contamination_pairs(result) == expected_pairs
        and len(pairs) < len(expected_pairs) / 8
    )


def test_alignment_count_scales_linearly_with_shared_prompt(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_alignments = decontamination._alignments
    prompt = random_text(rng, 15)
    items = benchmark_df(
        spark, [(n, f"{prompt} {random_text(rng, 30)}") for n in range(5000)]
    )
    texts = (
        f"{random_text(rng, 40)} {prompt} {random_text(rng, 9)}" for _ in range(200)
    )
    docs = documents(spark, enumerate(texts))

    def spy_alignments(pairs):
        pair_counts.append(pairs.count())
        return original_alignments(pairs)

    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    result = Contamination.search(docs, items)
    assert sum(pair_counts) < 5 * 200
    class_matches = result.copies().where("n_items = 5000")
    assert tuples(class_matches.select("doc_id")) == [(n,) for n in range(200)]
    members = result.members.join(class_matches, "item_class", "left_semi")
    assert tuples(members.select("item_id")) == [(n,) for n in range(5000)]


def test_detects_copy_containing_only_common_ngrams(spark):
    rng = random.Random(6)
    prefixes, suffixes = ([random_text(rng, 7) for _ in range(10)] for _ in range(2))
    combined = [
        f"{prefix} of a kind {suffix}" for prefix in prefixes for suffix in suffixes
    ]
    template = " {} ".join(random_text(rng, 7) for _ in range(4))
    templated = [template.format(n, n + 100, n + 200) for n in range(21)]
    texts = [combined[42], templated.pop(), prefixes[0]]
    docs = documents(
        spark, [(n, f"{random_text(rng, 500)} {text}") for n, text in enumerate(texts)]
    )
    pairs = contamination_pairs(
        Contamination.search(docs, benchmark_df(spark, enumerate(combined + templated)))
    )
    assert (0, 42) in pairs and [pair for pair in pairs if pair[0]] == [
        (1, item_id) for item_id in range(100, 120)
    ]


def test_alignment_extends_arbitrarily_far_from_seeds(spark):
    rng = random.Random(7)
    item = random_text(rng, 400).split()
    replaced = [
        "other" if n >= 20 and n % 3 == 2 else word for n, word in enumerate(item)
    ]
    padded = [word if n >= 380 else f"{word} other" for n, word in enumerate(item)]
    texts = [
        f"{random_text(rng, 1500)} {' '.join(c)} {random_text(rng, 1500)}"
        for c in (replaced, padded)
    ]
    items = benchmark_df(spark, [(1, " ".join(item))])
    matches = find_contamination(documents(spark, enumerate(texts)), items)
    assert tuples(matches.select("doc_id", "score", "first_word", "end_word")) == [
        (n, *align(np.array(item), np.array(text.split())))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("sharers", [9, 40])
def test_shared_passage_detection_matches_brute_force(spark, sharers):
    rng = random.Random(4)
    passage = random_text(rng, 60)
    edited = " ".join(
        "other" if n % 12 == 11 else word for n, word in enumerate(passage.split())
    )
    items = [
        f"{random_text(rng, n % 4)} {passage} {random_text(rng, 10 + n)}"
        for n in range(sharers)
    ]
    copies = [edited, passage, items[3], " ".join(passage.split()[20:26]), ""]
    texts = [f"{random_text(rng, 80)} {copy} {random_text(rng, 30)}" for copy in copies]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (score := reference_score(item, text.split()))
        >= MATCH * DEFAULT_MATCH_RULES.run_length(len(item))
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = benchmark_df(spark, enumerate(items))
    with settings(spark, NO_BROADCAST):
        assert tuples(drop_contaminated(docs, benchmark).select("doc_id")) == [
            (3,),
            (4,),
        ]
        assert contamination_pairs(Contamination.search(docs, benchmark)) == [
            pair[:2] for pair in expected
        ]
        matches = find_contamination(docs, benchmark, MatchRules(few_sharers=sharers))
        assert tuples(matches.select("doc_id", "item_id", "score")) == expected
    assert len(expected) == 3 * sharers


def test_detects_long_item_at_end_of_very_long_document(spark):
    rng = random.Random(3)
    item = random_text(rng, 1500)
    docs = documents(spark, [(1, f"{random_text(rng, 200_000)} {item}")])
    matches = find_contamination(docs, benchmark_df(spark, [(1, item)]))
    assert alignments(matches) == [(1, 1, 3000, 1.0, 200_000, 201_500)]


def test_handles_nulls_duplicates_normalization_and_column_collisions(spark):
    item = "Which é river runs through three capitals?"
    copy = "so so: “WHICH É”—river\nruns through three capitals"
    doc_rows = [
        (1, copy),
        (1, copy),
        (1, "so so"),
        (None, "A, B, C"),
        (2, None),
        (3, ""),
    ]
    item_rows = [(9, item), (4, item.upper()), (5, None), (6, "so so"), (None, "a b c")]
    docs = with_colliding_columns(documents(spark, doc_rows))
    items = with_colliding_columns(benchmark_df(spark, item_rows))
    result = Contamination.search(docs, items)
    assert alignments(result.copies()) == [
        (None, None, 6, 1.0, 0, 3),
        (1, 4, 14, 1.0, 2, 9),
    ]
    assert tuples(result.too_short) == [(6,)]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert tuples(clean_docs.select("doc_id", "text")) == [
        (1, "so so"),
        (2, None),
        (3, ""),
    ]


def test_detects_sample_leaks_without_false_positives(spark, samples):
    data_dir = str(samples / "sf0.01")
    texts = tuples(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    items = tuples(read_table(spark, data_dir, "benchmark"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and tuples(benchmark_leaks(spark, data_dir).select("doc_id", "item_id"))
        == expected
    )
