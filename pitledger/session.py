"""Recommended Spark settings and helpers for running small jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect only performance and disk usage, never results.
RECOMMENDED_SETTINGS = {
    # Joins to master data that is too large to broadcast rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every lookup partition fits, to avoid sorting the movements.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative operators checkpoint on every pass; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording a Python call site for every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates more classes than the default cache holds; a stream reuses them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every completed stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently. Their jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Wrap each action separately; threads sharing a wrapper would share its local properties.
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]


def build_tables_concurrently(
    spark: SparkSession,
    build_table: Callable[[str], DataFrame],
    table_names: Sequence[str],
) -> dict[str, DataFrame]:
    """Build the tables concurrently and return them keyed by name."""
    tables = run_concurrently(
        spark, *(partial(build_table, name) for name in table_names)
    )
    return dict(zip(table_names, tables, strict=True))
