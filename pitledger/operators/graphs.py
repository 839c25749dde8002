"""Graph algorithms implemented as iterative joins.

None has a depth limit. Each halves the chain length per iteration, aggregates a node's neighbours
instead of collecting them, and checkpoints every iteration to the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.operators.lookup import lookup, min_per_key
from pitledger.sources.scratch import checkpoint, checkpoint_to_parquet

# Pointer jumping over a branching node splits a route in two, so nodes with more open routes than
# this defer the jump. The result is exact either way.
_MAX_JUMP_OUT_DEGREE = 8


def find_ancestor_paths(edges: DataFrame) -> DataFrame:
    """Follow `parent` from every `node` by pointer jumping, doubling the distance per iteration.

    Returns `node`, `path` (the node, then each ancestor once) and `ending`: 'rooted' at a null
    parent, 'orphaned' at a parent without a row, or 'cyclic'. The path of a cyclic node may
    not include the full cycle.
    """
    paths = edges.selectExpr(
        "node",
        "array(node) AS path",
        "parent AS next",
        "if(parent IS NULL, 'rooted', NULL) AS ending",
    )
    while True:
        suffixes = paths.select(
            "node", F.struct("path", "next", "ending").alias("onward")
        )
        # A native checkpoint keeps Spark's size estimate, which each self-join would square.
        paths = checkpoint_to_parquet(
            lookup(paths, suffixes, {"node": "next"})
            .selectExpr(
                "node",
                "coalesce(array_union(path, onward.path), path) AS path",
                "onward.next AS next",
                "coalesce(ending, if(onward IS NULL, 'orphaned', onward.ending)) AS ending",
                "ending IS NULL AS was_open",
            )
            .withColumns(
                {
                    "ending": F.expr(
                        "if(array_contains(path, next), 'cyclic', ending)"
                    ),
                    "next": F.expr("if(array_contains(path, next), NULL, next)"),
                }
            )
        )
        if paths.where("ending IS NULL").isEmpty():
            break
        # Each iteration resolves the shortest open acyclic path. If none was, the rest are cyclic.
        if paths.where("was_open AND ending <> 'cyclic'").isEmpty():
            break
    return paths.selectExpr("node", "path", "coalesce(ending, 'cyclic') AS ending")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the shortest distance, of at least one hop, from each node to a target.

    `edges` has `node` and `next`; `targets` has one row per `node`, with its `target` label.
    Returns `node`, `hops` and the smallest `target` at that distance, for nodes that reach one.
    """
    # A route is either complete (it reached a target) or open (it continues from the node `via`).
    first_hops = lookup(edges, targets, {"node": "next"}).selectExpr(
        "node",
        "if(target IS NULL, next, NULL) AS via",
        "1 AS hops",
        "target",
        "true AS improved",
    )
    routes = _shortest_routes(first_hops)
    while not (
        routes.where("improved").isEmpty() or routes.where("via IS NOT NULL").isEmpty()
    ):
        routes = _shortest_routes(_extend_routes(routes))
    return routes.where("via IS NULL").select("node", "hops", "target")


def _shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep the best route per node and `via`, preferring the existing route on an exact tie."""
    return checkpoint(
        routes.where("NOT via <=> node")
        .groupBy("node", "via")
        .agg(F.min(F.struct("hops", "target", "improved")).alias("route"))
        .select("node", "via", "route.*")
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Complete routes whose `via` reached a target, and jump over a `via` with low out-degree."""
    step = F.struct("hops", "target", "via")
    is_open = F.isnotnull("via")
    summary = F.struct(
        F.min(F.when(~is_open, step)).alias("arrival"),
        F.min(F.when(is_open, step)).alias("first_exit"),
        F.max(F.when(is_open, step)).alias("last_exit"),
        F.count("via").alias("exits"),
    )
    node_summaries = routes.groupBy("node").agg(summary.alias("own"))
    joined = lookup(routes, node_summaries, "node")
    joined = lookup(
        joined, node_summaries.withColumnRenamed("own", "ahead"), {"node": "via"}
    )

    can_jump = is_open & F.expr(
        f"ahead IS NULL OR ahead.exits < 2 OR (ahead.exits = 2 AND own.exits <= {_MAX_JUMP_OUT_DEGREE})"
    )
    jump_steps = F.array("ahead.arrival", "ahead.first_exit", "ahead.last_exit")
    deferred_steps = F.array(
        "ahead.arrival", F.struct(F.lit(0).alias("hops"), "target", "via")
    )
    return (
        joined.where("via IS NULL OR own.arrival IS NULL OR hops < own.arrival.hops")
        .withColumn(
            "step", F.explode(F.when(can_jump, jump_steps).otherwise(deferred_steps))
        )
        .where("step IS NOT NULL")
        .selectExpr(
            "node",
            "step.via",
            "hops + step.hops AS hops",
            "step.target",
            "via IS NOT NULL AND step.via IS NULL AS improved",
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`'s smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    """

    def with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
        return lookup(
            edges, min_per_key(edges, "high", "low", "lowest"), {"high": endpoint_col}
        )

    all_edges = checkpoint(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    edges = all_edges.where("high <> low")
    while True:
        large_star = with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = with_min_neighbour(large_star, "high").selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        edges = checkpoint(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            break
    self_loops = all_edges.selectExpr("explode(array(high, low)) AS high").selectExpr(
        "high", "high AS low"
    )
    return min_per_key(
        edges.drop("moved").union(self_loops), {"node": "high"}, "low", "component"
    )
