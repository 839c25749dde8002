"""Test graph operators against brute-force implementations on random graphs and long chains."""

from __future__ import annotations

import random

import pytest

from pitledger.operators.graphs import (
    find_ancestor_paths,
    connected_components,
    find_nearest_targets,
)
from tests.support.tables import create_df, tuples


def reference_ancestor_path(parents: dict, node: int) -> tuple[list[int], str]:
    path = [node]
    while (parent := parents[path[-1]]) is not None:
        if parent not in parents:
            return path, "orphaned"
        if parent in path:
            return path, "cyclic"
        path.append(parent)
    return path, "rooted"


@pytest.fixture
def parents() -> dict:
    rng = random.Random(3)
    random_parents = {
        n: rng.choice([None, 999, n, *rng.sample(range(80), 9)]) for n in range(80)
    }
    chain = {1000 + step: 1001 + step for step in range(32)}
    long_cycle = {200 + step: 200 + (step + 1) % 150 for step in range(150)}
    return random_parents | chain | long_cycle


def test_ancestor_paths_match_reference_and_detect_cycles(spark, parents):
    paths = tuples(
        find_ancestor_paths(
            create_df(spark, list(parents.items()), "node bigint, parent bigint")
        )
    )
    assert len(paths) == len(parents)
    for node, path, status in paths:
        expected_path, expected_status = reference_ancestor_path(parents, node)
        assert status == expected_status
        assert path == expected_path or status == "cyclic"


def test_ancestor_paths_have_no_depth_limit(spark):
    chain_df = spark.range(2100).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    lengths_df = find_ancestor_paths(chain_df).selectExpr(
        "node", "size(path)", "ending"
    )
    assert tuples(lengths_df) == [(node, node + 1, "rooted") for node in range(2100)]


def breadth_first_search(
    edges: list[tuple[int, int]], targets: dict[int, int]
) -> list[tuple]:
    nearest: dict[int, tuple[int, int]] = {}
    frontier, hops = targets, 1
    while frontier:
        candidates = sorted(
            (frontier[b], a) for a, b in edges if b in frontier and a not in nearest
        )
        frontier = {node: target for target, node in reversed(candidates)}
        nearest |= {node: (hops, target) for node, target in frontier.items()}
        hops += 1
    return sorted((node, *result) for node, result in nearest.items())


def test_nearest_targets(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(330)]
    edges += [(1000 + step, 1001 + step) for step in range(3000)] + [(4000, 0)]
    edges += [(5000 + step, 5000 + (step + 1) % 7) for step in range(7)]
    edges += [
        (6000 + n, 6000 + n + offset) for n in range(1, 900) for offset in (-1, 1)
    ] + [(6000, 1)]
    targets = {node: 100 - node for node in range(12)}
    result_df = find_nearest_targets(
        create_df(spark, edges, "node bigint, next bigint"),
        create_df(spark, list(targets.items()), "node bigint, target bigint"),
    )
    assert tuples(result_df) == breadth_first_search(edges, targets)


def test_connected_components(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [*zip(chain, chain[1:], strict=False), (7000, 7000)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    assert tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )
