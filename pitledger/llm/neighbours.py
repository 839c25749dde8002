"""Approximate maximum inner product search using Gaussian random projections.

Based on Sun et al., "SRS" (2014). Projecting vectors onto m Gaussian directions multiplies a
squared distance by a chi-square variable with m degrees of freedom. Each query traverses a kd-tree
of the projections nearest first, scores candidates on the original vectors, and terminates early
once any vector beating its k-th best would have been found with high probability. Inner products
are reduced to distances by adding the extra coordinate of Bachrach et al. (2014).

That coordinate dominates when norms vary widely, so vectors are grouped into *bands* of similar
norm, each scaled by its maximum norm (Yan et al., "Norm-Ranging LSH", 2018). Each band's top-level
tree is fitted on a bounded sample, and the leaves, called *cells*, partition all vectors. Queries
probe their best cell first, then more cells in each round, using their k-th best score so far as a
pruning threshold. Each task loads a bounded part of one cell and streams a block of queries
against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitledger.llm.blocks import to_list_array, map_partitions
from pitledger.llm.kdtree import KdTree, select_by_row_rank
from pitledger.llm.postings import coalesce_batches, run_bounds
from pitledger.operators.lookup import lookup
from pitledger.sources.scratch import checkpoint_to_parquet

_LEAF_SIZE = 128
# Each probe round multiplies the number of leaves or cells covered by this factor.
_PROBE_GROWTH_FACTOR = 8
# Maximum number of elements in a working array.
_WORKING_SET_SIZE = 2**20
# Tolerance on the unit sphere, so that rounding errors never drop a duplicate or a tie.
_ROUNDING_TOLERANCE = 1e-9

# Number of log-scale buckets per doubling of the norm. Sparse buckets are merged into one band.
_NORM_STEPS = 8

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
# A tile is the unit of work: one part of a cell's points and one block of its queries.
_TILE_KEYS = ("cell", "part", "block")


@dataclass(frozen=True)
class SearchRules:
    """Settings for the recall/cost trade-off and per-task size limits."""

    projections: int = 12
    # Minimum probability of finding a true neighbour before the query terminates.
    confidence: float = 0.97
    seed: int = 1
    # Maximum sample size for fitting the top-level trees. All vectors are still indexed.
    sample_rows: int = 2**16
    # Target number of vectors per cell, and of queries per replica of a cell. Queries are
    # streamed, so `block_rows` bounds a task's runtime rather than its memory.
    cell_rows: int = 8192
    block_rows: int = 2**17


DEFAULT_SEARCH_RULES = SearchRules()


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF with `dof` degrees of freedom by bisection."""
    low, high = 0.0, dof + 20 * math.sqrt(dof) + 100
    powers = dof / 2 + np.arange(math.ceil(2 * high))
    log_factorials = np.array([math.lgamma(power + 1) for power in powers])
    while high - low > 1e-9:
        middle = (low + high) / 2
        cdf = np.exp(powers * math.log(middle / 2) - middle / 2 - log_factorials).sum()
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _ProjectionSpace:
    """Maps vectors and queries to a unit sphere, where closer means a larger inner product."""

    directions: np.ndarray
    largest_norm: float
    stretch: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a zero-padded float64 matrix with one row per vector."""
        vectors = pa.chunked_array(vectors).combine_chunks()
        mask = (
            np.arange(len(self.directions) - 1)
            < vectors.value_lengths().to_numpy()[:, None]
        )
        padded = np.zeros(mask.shape)
        padded[mask] = vectors.flatten().to_numpy()
        return padded

    def project_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1)[:, None] @ self.directions[:-1]

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return the upper bound on each query's score."""
        return np.linalg.norm(queries, axis=1) * self.largest_norm

    def reach(self, scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius for `scores`, used for early termination."""
        return self.stretch * (2 - 2 * scores / max_scores) + _ROUNDING_TOLERANCE


@dataclass(frozen=True)
class _NormBands:
    """Top-level trees, one per band, by ascending maximum norm. Cell ids run across all trees."""

    norms: np.ndarray
    trees: list[KdTree]

    def __len__(self) -> int:
        return sum(map(len, self.trees))

    def cell_norms(self) -> np.ndarray:
        return np.repeat(self.norms, list(map(len, self.trees)))

    def locate(self, bands: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each projected point, given its band."""
        cells = np.cumsum([0, *map(len, self.trees)])[bands]
        for band in np.unique(bands):
            cells[bands == band] += self.trees[band].locate(points[bands == band])
        return cells

    def promising_cells(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        space: _ProjectionSpace,
        ranks: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending query indices and the candidate cells that may meet their `min_scores`.

        Each query ranks cells by the highest score that the early termination test allows in them.
        Only cells whose rank falls within `ranks` are returned.
        """
        projected = space.project_queries(queries)
        query_norms = np.linalg.norm(queries, axis=1)
        candidates, cell_offset = [], 0
        for norm, tree in zip(self.norms, self.trees, strict=True):
            max_scores = query_norms * norm
            sq_radii = space.reach(min_scores, max_scores)
            rows, leaves, sq_dists = tree.nearest_leaves(
                projected, sq_radii, ranks.stop
            )
            bounds = max_scores[rows] * (
                1 - (sq_dists - _ROUNDING_TOLERANCE) / (2 * space.stretch)
            )
            candidates.append((rows, cell_offset + leaves, bounds))
            cell_offset += len(tree)
        rows, cells, bounds = map(np.concatenate, zip(*candidates, strict=True))
        selected = select_by_row_rank(rows, -bounds, ranks)
        return rows[selected], cells[selected]


def _band_norms(df: DataFrame, cell_rows: int) -> np.ndarray:
    """Return the maximum norm of each band, in ascending order.

    The collect is bounded, since the range of a double spans fewer than 20,000 buckets.
    """
    buckets = df.groupBy(F.round(F.log2("norm") * _NORM_STEPS)).agg(
        F.max("norm"), F.count("*")
    )
    norms, band_size = [], 0
    for _, norm, count in sorted(buckets.collect(), reverse=True):
        band_size += count
        if not norms or band_size > cell_rows:
            norms.append(norm)
            band_size = count
    return np.array(norms[::-1] or [1.0])


def _project_in_bands(
    batch: pa.RecordBatch, space: _ProjectionSpace, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each `vector` to a band by its `norm` and project it at that band's scale."""
    bands = np.searchsorted(norms, batch["norm"].to_numpy())
    return bands, space.project_points(
        space.matrix(batch["vector"]) / norms[bands, None]
    )


def _probe_batches(count: int) -> Iterator[slice]:
    """Yield exponentially growing rank slices that cover `count` leaves or cells, nearest first."""
    ranks = slice(0, 1)
    while ranks.start < count:
        yield ranks
        ranks = slice(ranks.stop, ranks.stop * _PROBE_GROWTH_FACTOR)


class _TreeTraversal:
    """Tracks the top-k results for a batch of queries during a kd-tree traversal."""

    def __init__(
        self, query_batch: pa.RecordBatch, space: _ProjectionSpace, k: int
    ) -> None:
        self.space = space
        self.own_ids = query_batch["vec_id"].to_numpy()
        self.queries = space.matrix(query_batch["vector"])
        self.origins = space.project_queries(self.queries)
        self.ceilings = space.ceilings(self.queries)
        self.floors = np.array(query_batch["floor"])
        self.ids = np.zeros((len(query_batch), k), np.int64)
        self.scores = np.full((len(query_batch), k), -np.inf)

    def reach(self, rows: np.ndarray | slice) -> np.ndarray:
        return self.space.reach(self.floors[rows], self.ceilings[rows])[:, None]

    def meet(
        self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score a leaf's vectors against the queries in `rows` and update their top-k results.

        `points` holds the projected vectors. Only those within a query's search radius qualify.
        """
        query_points = self.origins[rows]
        partial_sq_dists = (points**2).sum(axis=1) - 2 * query_points @ points.T
        in_radius = (
            partial_sq_dists
            <= self.reach(rows) - (query_points**2).sum(axis=1)[:, None]
        )
        rows, in_radius = rows[in_radius.any(axis=1)], in_radius[in_radius.any(axis=1)]
        cutoffs = self.floors[rows] - _ROUNDING_TOLERANCE * self.ceilings[rows]
        row_idx, vec_idx = np.nonzero(
            in_radius & (self.queries[rows] @ vectors.T >= cutoffs[:, None])
        )
        not_self = ids[vec_idx] != self.own_ids[rows[row_idx]]
        rows, vec_idx = rows[row_idx[not_self]], vec_idx[not_self]
        # Rounding in a matrix product depends on position, so rescore the candidates pairwise.
        # This gives duplicate vectors identical scores regardless of their position.
        chunk_size = max(1, _WORKING_SET_SIZE // vectors.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            scores = np.einsum(
                "pd,pd->p", self.queries[rows[chunk]], vectors[vec_idx[chunk]]
            )
            self._keep_best(rows[chunk], ids[vec_idx[chunk]], scores)

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed, k = np.unique(rows), self.ids.shape[1]
        rows = np.concatenate([changed.repeat(k), rows])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[top_k], scores[top_k]
        self.floors[changed] = np.maximum(self.floors[changed], scores[top_k[:, -1]])


def _search_cell(
    points: pa.RecordBatch,
    query_batches: Iterable[pa.RecordBatch],
    space: _ProjectionSpace,
    k: int,
) -> Iterator[tuple]:
    """Build a kd-tree over `points` and search it nearest first, batching queries by leaf."""
    ids = points["vec_id"].to_numpy()
    vectors = space.matrix(points["vector"])
    projected = space.project_points(vectors)
    tree = KdTree.build(projected, _LEAF_SIZE)
    leaf_indices = (padded[padded >= 0] for padded in tree.members)
    leaf_data = [(ids[idx], projected[idx], vectors[idx]) for idx in leaf_indices]
    for batch in coalesce_batches(query_batches, _WORKING_SET_SIZE):
        for chunk in pa.table(batch).to_batches(_WORKING_SET_SIZE // _LEAF_SIZE):
            state = _TreeTraversal(chunk, space, k)
            for ranks in _probe_batches(len(tree)):
                sq_radii = state.reach(slice(None)).ravel()
                rows, leaves, sq_dists = tree.nearest_leaves(
                    state.origins, sq_radii, ranks.stop
                )
                selected = select_by_row_rank(rows, sq_dists, ranks)
                rows, leaves = rows[selected], leaves[selected]
                for leaf in np.unique(leaves):
                    state.meet(rows[leaves == leaf], *leaf_data[leaf])
            found = state.scores > -np.inf
            yield state.own_ids[found.nonzero()[0]], state.ids[found], state.scores[
                found
            ]


def _split_by_tile_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches into slices keyed by tile and by whether the rows are queries."""
    for batch in batches:
        *tile_cols, is_query = (
            np.asarray(batch[name]) for name in (*_TILE_KEYS, "is_visitor")
        )
        for start, end in pairwise(run_bounds(*tile_cols, is_query)):
            yield (
                tuple(column[start] for column in tile_cols),
                is_query[start],
            ), batch[start:end]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and `norm` for the valid vectors, deduplicated by id."""
    sq_norm_sql = (
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))"
    )
    return (
        df.selectExpr(
            "bigint(vec_id)", "embedding AS vector", f"sqrt({sq_norm_sql}) AS norm"
        )
        .where("vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')")
        .groupBy("vec_id")
        .agg(F.min(F.struct("vector", "norm")).alias("least"))
        .select("vec_id", "least.*")
    )


@dataclass(frozen=True)
class ProjectionIndex:
    """Reusable search index that assigns each valid vector to a `cell` of the `top` trees."""

    points: DataFrame
    space: _ProjectionSpace
    top: _NormBands
    rules: SearchRules

    @classmethod
    def build(
        cls, vectors: DataFrame, rules: SearchRules = DEFAULT_SEARCH_RULES
    ) -> ProjectionIndex:
        """Index the `embedding` of each integer `vec_id`; other columns are ignored.

        Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
        non-finite component. Shorter vectors are zero-padded. For duplicate ids, the smallest
        vector in array sort order is kept.
        """
        valid_df = checkpoint_to_parquet(_select_valid_vectors(vectors))
        count, dim = valid_df.selectExpr("count(*)", "max(size(vector))").first()
        shape = ((dim or 0) + 1, rules.projections)
        quantile = chi_square_quantile(rules.confidence, rules.projections)
        space = _ProjectionSpace(
            np.random.default_rng(rules.seed).normal(size=shape), 1.0, quantile
        )
        norms = _band_norms(valid_df, rules.cell_rows)

        def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                bands, coords = _project_in_bands(batch, space, norms)
                offsets = np.arange(len(batch) + 1) * rules.projections
                yield [batch["vec_id"], bands, to_list_array(offsets, coords.ravel())]

        sample_ids = (
            valid_df.select("vec_id")
            .orderBy(F.xxhash64("vec_id"))
            .limit(rules.sample_rows)
        )
        sample = valid_df.join(F.broadcast(sample_ids), "vec_id")
        projected = map_partitions(
            sample, project_batches, "vec_id long, band long, at array<double>"
        )
        _, bands, coords = projected.toArrow().sort_by("vec_id").columns
        points = (
            coords.combine_chunks().flatten().to_numpy().reshape(-1, rules.projections)
        )
        leaf_size = rules.cell_rows * len(points) / max(count, 1)
        origin = np.zeros((1, shape[1]))
        by_band = (points[bands.to_numpy() == band] for band in range(len(norms)))
        top = _NormBands(
            norms, [KdTree.build(p if len(p) else origin, leaf_size) for p in by_band]
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                cells = top.locate(*_project_in_bands(batch, space, norms))
                yield [batch["vec_id"], batch["vector"], cells]

        schema = valid_df.drop("norm").schema.add("cell", "long")
        return cls(
            checkpoint_to_parquet(map_partitions(valid_df, assign_cells, schema)),
            space,
            top,
            rules,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to `k` approximate nearest neighbours by inner product for each query.

        Queries use the same schema and validation as indexed rows, and never match their own id.
        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, computed in double precision on
        the original vectors. Ties are broken by the smaller id. An empty index returns no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        # Truncate to the index dimension; extra components do not affect the inner product.
        truncated = F.slice("vector", 1, len(self.space.directions) - 1).alias("vector")
        queries = _select_valid_vectors(queries).select(
            F.col("vec_id").alias("query_id"), truncated
        )
        queries = checkpoint_to_parquet(
            queries.where(F.exists("vector", lambda x: x != 0))
        )
        top_k = queries.sparkSession.createDataFrame([], f"{_RESULT_SCHEMA}, rank int")
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        for ranks in _probe_batches(len(self.top)):
            min_scores = top_k.where(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            probes = checkpoint_to_parquet(
                self._route(lookup(queries, min_scores, "query_id"), ranks)
            )
            if probes.isEmpty():
                break
            candidates = top_k.drop("rank").union(self._visit(probes, k))
            ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
            top_k = checkpoint_to_parquet(ranked.where(F.col("rank") <= k))
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _route(self, queries: DataFrame, ranks: slice) -> DataFrame:
        """Return one row per query and `cell` in its search radius, for cells ranked in `ranks`."""
        space, top = self.space, self.top
        chunk_size = max(
            1, _WORKING_SET_SIZE // min(len(top), ranks.stop * len(top.trees))
        )

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(chunk_size):
                    vectors = space.matrix(chunk["vector"])
                    min_scores = chunk["floor"].to_numpy()
                    rows, cells = top.promising_cells(vectors, min_scores, space, ranks)
                    offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
                    yield [*chunk.columns, to_list_array(offsets, cells)]

        queries = queries.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
        schema = queries.withColumn("cell", F.lit(None).cast("array<long>")).schema
        return map_partitions(queries, route_queries, schema).withColumn(
            "cell", F.explode("cell")
        )

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Co-partition each part of a cell with each block of its queries and search each tile."""

        def count_splits(df: DataFrame, split_rows: int, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / split_rows).alias(output_col)
            )

        # Small enough to broadcast: one row per cell, and no more cells than sampled vectors.
        parts = count_splits(self.points, 2 * self.rules.cell_rows, "parts")
        layout = checkpoint_to_parquet(
            parts.join(count_splits(probes, self.rules.block_rows, "blocks"), "cell")
        )
        points = self.points.join(F.broadcast(layout), "cell").selectExpr(
            "pmod(xxhash64(vec_id), parts) AS part",
            "explode(sequence(0, blocks - 1)) AS block",
            *("cell", "false AS is_visitor", "vec_id", "vector"),
        )
        queries = probes.join(F.broadcast(layout), "cell").selectExpr(
            "explode(sequence(0, parts - 1)) AS part",
            "pmod(xxhash64(query_id), blocks) AS block",
            *("cell", "true AS is_visitor", "query_id AS vec_id", "vector", "floor"),
        )
        space, norms = self.space, self.top.cell_norms()

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            current_tile = tile_points = None
            for (tile, is_query), group in groupby(
                _split_by_tile_and_side(batches), itemgetter(0)
            ):
                tile_batches = map(itemgetter(1), group)
                if not is_query:
                    current_tile = tile
                    tile_points = pa.concat_batches(list(tile_batches))
                elif tile == current_tile:
                    band_space = replace(space, largest_norm=norms[tile[0]])
                    yield from _search_cell(tile_points, tile_batches, band_space, k)

        tiles = points.unionByName(queries, allowMissingColumns=True).repartition(
            *_TILE_KEYS
        )
        sorted_tiles = tiles.sortWithinPartitions(*_TILE_KEYS, "is_visitor", "vec_id")
        return map_partitions(sorted_tiles, search_tiles, _RESULT_SCHEMA)
