from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pitledger.llm.queries import read_table, simhash_components
from pitledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, random_text, with_colliding_columns
from tests.support.tables import NO_BROADCAST, create_df, settings, tuples


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + size]).encode(), 42)
        for n in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def near_pairs(fingerprints: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def test_fingerprints_match_reference_implementation(spark):
    long_text = random_text(random.Random(1), 150_000)
    texts = [
        None,
        "",
        " \x0b\r",
        "One",
        "a B\tc",
        "a b c d e",
        "É é \x1c x",
        "x " * 9,
        long_text,
    ]
    fingerprints_df = compute_fingerprints(documents(spark, enumerate(texts))).select(
        "doc_id", "fingerprint"
    )
    assert [value % 2**64 for _, value in tuples(fingerprints_df)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 2048), (4, 16), (1, 16), (7, 64)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}

    def flip_bits(value: int, bits: Iterable[int]) -> int:
        return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63

    for _ in range(80):
        value = rng.getrandbits(64)
        for _ in range(8):
            value = flip_bits(
                value, rng.sample(range(64), distance + rng.choice([0, 0, 1]))
            )
            fingerprints.add(value)
    fingerprints |= {
        flip_bits(value, rng.sample(range(0, 64, 3), rng.randrange(9)))
        for _ in range(400)
    }
    fingerprints_df = create_df(spark, list(zip(fingerprints)), "fingerprint long")
    with settings(spark, NO_BROADCAST):
        edges = tuples(link_fingerprints(fingerprints_df, distance, block_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, distance)
    )


def test_finds_near_pairs_in_buckets_skewed_by_collisions(spark):
    rng, fingerprints = random.Random(5), set()
    free_bits = [bit for bit in range(64) if bit % 3 != 1]
    for _ in range(900):
        value = sum(1 << bit for bit in [1, *free_bits] if rng.random() < 0.5)
        flip_mask = sum(1 << bit for bit in rng.sample(free_bits, rng.randint(1, 5)))
        fingerprints |= {value, value ^ flip_mask ^ rng.choice([0, 2])}
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = tuples(
        link_fingerprints(create_df(spark, list(zip(fingerprints)), "fingerprint long"))
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, 4)
    )


def test_dense_component_yields_few_edges(spark):
    edges_df = link_fingerprints(spark.range(4096).toDF("fingerprint"))
    assert len(set(reference_components(range(4096), tuples(edges_df)).values())) == 1
    # Emitting every near pair would produce 1,624,064 edges.
    assert edges_df.count() < 20 * 4096


def test_handles_null_ids_ties_duplicates_and_column_collisions(spark):
    base_text = random_text(random.Random(2), 3000)
    unrelated_text = random_text(random.Random(3), 50)
    rows = [
        (None, base_text),
        (7, f"{base_text} more"),
        *[(5, base_text.title())] * 2,
        (5, unrelated_text),
    ]
    docs = with_colliding_columns(
        documents(spark, [*rows, (8, None), (9, " "), (None, "alone")])
    )
    components_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert tuples(components_df) == [
        (None, None),
        (None, 5),
        *[(5, 5)] * 3,
        (7, 5),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(tuples(deduplicated_df.select("doc_id", "text", "key"))) == {
        (None, "alone", "extra"),
        (5, base_text.title(), "extra"),
        (5, unrelated_text, "extra"),
        (8, None, "extra"),
    }
    assert deduplicated_df.count() == 4


def test_sample_components_match_brute_force(spark, samples):
    input_dir = str(samples / "sf0.01")
    texts = tuples(read_table(spark, input_dir, "documents").select("doc_id", "text"))
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    components = reference_components(
        fingerprints.values(), near_pairs(set(fingerprints.values()), 4)
    )
    min_id_by_fingerprint = {
        value: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    assert any(len(component) > 1 for component in components.values())
    assert tuples(simhash_components(spark, input_dir)) == [
        (
            doc_id,
            f"{value:016x}",
            min(map(min_id_by_fingerprint.get, components[value])),
        )
        for doc_id, value in fingerprints.items()
    ]
