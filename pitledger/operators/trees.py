"""Subtree aggregation for trees of any depth, without materializing the transitive closure.

Uses binary lifting: jump tables hold each node's ancestors 1, 2, 4, ... edges up. Depths, lowest
common ancestors and subtree sums then take one join per level, on one row per node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.operators.lookup import lookup
from pitledger.sources.scratch import checkpoint_to_parquet


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build one table per level k: `node`, its 2**k-th ancestor `above`, and its `depth` so far.

    Stops when every path has passed its root or found the `head` (smallest node) of its cycle.
    A cycle is detected when two consecutive path segments have the same smallest node.
    """
    jumps = edges.selectExpr(
        "node",
        "parent AS above",
        "bigint(parent IS NOT NULL) AS depth",
        "node AS lowest",
        "nullif(node, node) AS head",
    )
    levels = [checkpoint_to_parquet(jumps)]
    while not levels[-1].where("above IS NOT NULL AND head IS NULL").isEmpty():
        next_jumps = levels[-1].select("node", F.struct("*").alias("onward"))
        jumps = lookup(levels[-1], next_jumps, {"node": "above"}).selectExpr(
            "node",
            "onward.above",
            "depth + coalesce(onward.depth, 0) AS depth",
            "least(lowest, onward.lowest) AS lowest",
            "coalesce(head, onward.head, if(lowest = onward.lowest, lowest, NULL)) AS head",
        )
        levels.append(checkpoint_to_parquet(jumps))
    return levels


def _join_level_column(
    df: DataFrame, level: DataFrame, column: str, node_col: str
) -> DataFrame:
    """Look up a level's `column` using `node_col` as the join key, as `<node_col>_<column>`."""
    values = level.select("node", F.col(column).alias(f"{node_col}_{column}"))
    return lookup(df, values, {"node": node_col})


@dataclass(frozen=True)
class Forest:
    """A parent-child hierarchy. A node's subtree (branch) is the node and all its descendants.

    A parent with no row of its own is treated as null. A cycle is broken by removing the parent
    edge of its smallest node, and every node in the cycle then shares that node's subtree.
    """

    levels: list[DataFrame]
    # Edges removed to break cycles: each cycle's `head`, with its former parent as `node`.
    cuts: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Forest:
        """Build a forest from an edge list with one row per `node` and its `parent`."""
        known_nodes = edges.selectExpr("node", "node AS known")
        edges = lookup(edges, known_nodes, {"node": "parent"}).selectExpr(
            "node", "known AS parent"
        )
        levels = _build_jump_tables(edges)
        cycle_heads = levels[-1].where("node = head").select("node", "head")
        edges = lookup(levels[0].select("node", "above"), cycle_heads, "node")
        if not cycle_heads.isEmpty():
            levels = _build_jump_tables(
                edges.selectExpr("node", "if(head IS NULL, above, NULL) AS parent")
            )
        return cls(
            levels, edges.dropna(subset="head").selectExpr("above AS node", "head")
        )

    def with_common_ancestor(
        self, pairs: DataFrame, left_col: str, right_col: str, output_col: str
    ) -> DataFrame:
        """Add each pair's lowest common ancestor as `output_col`, or null if there is none.

        If the ancestor lies in a cycle, the result is one of that cycle's nodes.
        """
        df = pairs.withColumns({"_a": F.col(left_col), "_b": F.col(right_col)})
        for node_col in ("_a", "_b"):
            df = _join_level_column(df, self.levels[-1], "depth", node_col)
        df = df.selectExpr(
            *pairs.columns,
            "if(_a_depth < _b_depth, _b, _a) AS _a",
            "if(_a_depth < _b_depth, _a, _b) AS _b",
            "abs(_a_depth - _b_depth) AS _lead",
        )
        # Lift the deeper node to the other's depth, then lift both while their ancestors differ.
        for k, level in enumerate(self.levels[:-1]):
            lifted = F.expr(f"if(getbit(_lead, {k}) = 1, _a_above, _a)")
            df = _join_level_column(df, level, "above", "_a").withColumn("_a", lifted)
        df = checkpoint_to_parquet(df)
        for level in reversed(self.levels[:-1]):
            df = _join_level_column(
                _join_level_column(df, level, "above", "_a"), level, "above", "_b"
            ).withColumns(
                {
                    c: F.expr(f"if(_a_above <> _b_above, {c}_above, {c})")
                    for c in ("_a", "_b")
                }
            )
        df = _join_level_column(df, self.levels[0], "above", "_a")
        ancestor = F.expr(
            "CASE WHEN _lead IS NULL THEN NULL WHEN _a = _b THEN _a ELSE _a_above END"
        )
        return df.select(*pairs.columns, ancestor.alias(output_col))

    def branch_sums(self, amounts: DataFrame) -> DataFrame:
        """Sum the value columns of `amounts` over each `node`'s subtree; null if it has no values."""
        value_cols = amounts.drop("node").columns
        # Propagating `head` upwards from its former parent tags exactly the nodes in its cycle.
        aggregates = [
            *(F.sum(name).alias(name) for name in value_cols),
            F.max("head").alias("head"),
        ]
        tagged = amounts.unionByName(self.cuts, allowMissingColumns=True)
        sums = checkpoint_to_parquet(tagged.groupBy("node").agg(*aggregates))
        for level in self.levels[:-1]:
            node_and_ancestor = F.explode(
                F.array_compact(F.array("node", "node_above"))
            )
            propagated = _join_level_column(sums, level, "above", "node").withColumn(
                "node", node_and_ancestor
            )
            sums = checkpoint_to_parquet(propagated.groupBy("node").agg(*aggregates))
        nodes = _join_level_column(self.levels[0].select("node"), sums, "head", "node")
        totals = lookup(nodes, sums, {"node": F.coalesce("node_head", "node")})
        return totals.select("node", *value_cols)
