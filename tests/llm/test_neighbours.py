from __future__ import annotations

import math

import numpy as np
import pytest

from pitledger.llm.kdtree import KdTree
from pitledger.llm.neighbours import ProjectionIndex, SearchRules, chi_square_quantile
from pitledger.llm.queries import embedding_neighbours, read_table
from tests.llm.corpus import CORPUS_SCHEMAS, with_colliding_columns
from tests.support.tables import create_df, tuples

SMALL_TASK_RULES = SearchRules(sample_rows=500, cell_rows=200, block_rows=60)


def embeddings_df(spark, rows):
    return create_df(spark, list(rows), CORPUS_SCHEMAS["embeddings"])


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Compute recall@k against brute force for every 20th vector, checking ranks and scores."""
    hits, queries = 0, range(0, len(vectors), 20)
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in queries for rank in range(k)
    ]
    for i, query in enumerate(queries):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        _, _, ids, actual_scores = zip(*results[i * k : (i + 1) * k], strict=True)
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(np.lexsort((ids, np.negative(actual_scores)))) == list(range(k))
        assert len(set(ids)) == k
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(queries)


def test_chi_square_quantiles_match_reference_values():
    for probability, degrees, expected in [
        (0.95, 1, 3.841),
        (0.5, 2, 1.386),
        (0.99, 12, 26.217),
    ]:
        assert chi_square_quantile(probability, degrees) == pytest.approx(
            expected, abs=1e-3
        )


def test_leaf_bounding_box_distance_is_lower_bound_on_point_distance():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(333, 3)).round(1)
    queries = rng.normal(size=(20, 3))
    tree = KdTree.build(points, 10)
    assert sorted(tree.members[tree.members >= 0]) == list(range(333))
    leaf_ids = tree.locate(points)
    assert ((tree.low[leaf_ids] <= points) & (points <= tree.high[leaf_ids])).all()
    _, *results = tree.nearest_leaves(queries, np.full(20, np.inf), len(tree))
    by_query = (column.reshape(20, len(tree)) for column in results)
    for query, leaves, distances in zip(queries, *by_query, strict=True):
        assert list(distances) == sorted(distances)
        for members, distance in zip(tree.members[leaves], distances, strict=True):
            assert ((points[members[members >= 0]] - query) ** 2).sum(
                axis=1
            ).min() >= distance


@pytest.mark.parametrize("count", [1, 3, 8, 1000])
def test_nearest_leaves_match_brute_force(count):
    rng = np.random.default_rng(5)
    # Integer coordinates give exact distances and many ties.
    points, queries = (
        rng.integers(-6, 7, (size, 4)).astype(float) for size in (2000, 60)
    )
    tree = KdTree.build(points, 10)
    max_dists = rng.choice([-1, 0, 4, 30, np.inf], 60)
    expected = []
    for row, query in enumerate(queries):
        dists = ((query - query.clip(tree.low, tree.high)) ** 2).sum(axis=1)
        nearest = np.argsort(dists, kind="stable")[:count]
        expected += [
            (row, leaf, dists[leaf])
            for leaf in nearest
            if dists[leaf] <= max_dists[row]
        ]
    assert (
        list(zip(*tree.nearest_leaves(queries, max_dists, count), strict=True))
        == expected
    )


def test_handles_many_queries_against_single_cell(spark):
    rng = np.random.default_rng(6)
    points, queries = (
        rng.normal(size=(size, 16)).astype(np.float32) for size in (5, 30_000)
    )
    index = ProjectionIndex.build(embeddings_df(spark, enumerate(points.tolist())))
    results = tuples(
        index.search(embeddings_df(spark, enumerate(queries.tolist(), 5)), 5)
    )
    expected = np.argsort(-queries.astype(float) @ points.astype(float).T)
    assert [vec_id for _, _, vec_id, _ in results] == expected.ravel().tolist()


@pytest.mark.parametrize(
    "shape", ["random", "clustered", "uneven norms", "a third alike"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    if shape == "clustered":
        vectors = rng.normal(size=(30, 32))[rng.integers(30, size=3000)] + vectors / 5
    elif shape == "uneven norms":
        vectors *= rng.lognormal(size=(3000, 1))
    elif shape == "a third alike":
        vectors[::3] = 2 * vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = ProjectionIndex.build(df, SMALL_TASK_RULES).search(
        df.where("vec_id % 20 = 0"), 20
    )
    assert recall(tuples(result_df), vectors, 20) >= 0.95


def test_early_stopping_prunes_distant_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    visit_counts = []
    original_visit = ProjectionIndex._visit
    vectors = rng.normal(size=(30, 32))[rng.integers(30, size=3000)]
    vectors += rng.normal(size=vectors.shape) / 100
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1)[:, None])
        .astype(np.float32)
        .astype(float)
    )

    def visit_spy(index, probes_df, k):
        visit_counts.append(probes_df.count())
        return original_visit(index, probes_df, k)

    monkeypatch.setattr(ProjectionIndex, "_visit", visit_spy)
    df = embeddings_df(spark, enumerate(vectors.tolist()))
    index = ProjectionIndex.build(df, SMALL_TASK_RULES)
    assert (
        recall(tuples(index.search(df.where("vec_id % 20 = 0"), 5)), vectors, 5) >= 0.95
    )
    assert sum(visit_counts) < 150 * len(index.top) / 4


@pytest.mark.parametrize("norms", ["one long vector", "lognormal"])
def test_prunes_most_cells_with_skewed_norms(spark, monkeypatch, norms):
    rng = np.random.default_rng(4)
    visit_counts = []
    original_visit = ProjectionIndex._visit
    vectors = rng.normal(size=(30, 32))[rng.integers(30, size=12_000)]
    vectors += rng.normal(size=vectors.shape) / 100
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 3
    if norms == "lognormal":
        vectors *= rng.lognormal(sigma=0.5, size=(len(vectors), 1))
    vectors = vectors.astype(np.float32).astype(float)

    def visit_spy(index, probes_df, k):
        visit_counts.append(probes_df.count())
        return original_visit(index, probes_df, k)

    monkeypatch.setattr(ProjectionIndex, "_visit", visit_spy)
    df = embeddings_df(spark, enumerate(vectors.tolist()))
    index = ProjectionIndex.build(df, SMALL_TASK_RULES)
    assert (
        recall(tuples(index.search(df.where("vec_id % 20 = 0"), 20)), vectors, 20)
        >= 0.95
    )
    assert sum(visit_counts) < 600 * len(index.top) / 4


def test_handles_invalid_vectors_ties_duplicates_and_colliding_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(2, [2.0])] * 2,
        (1, [-1.0, 1.0]),
        (None, [9.0]),
    ]
    df = with_colliding_columns(
        embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    result_df = ProjectionIndex.build(df).search(
        df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert tuples(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_recall_on_sample_data(spark, samples):
    folder = str(samples / "sf0.1")
    rows = tuples(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    assert recall(tuples(embedding_neighbours(spark, folder)), vectors, 20) >= 0.95
