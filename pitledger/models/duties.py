"""Cluster trucks by their mix of haul types using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment.enricher import Enricher
from pitledger.functions.measures import count_loads
from pitledger.plans.job import new_run_id
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import Store

DUTY_GROUPS = 4

# The movement classes counted in each share column of a truck's profile.
_SHARE_CLASSES = {
    "pit_share": ("mining", "direct_feed"),
    "rehandle_share": ("rehandle",),
    "reclaim_share": ("reclaim",),
    "ac_share": ("ac_rehandle", "ac_to_opf"),
}
# Profiles within this squared distance differ only by rounding error.
_DISTANCE_TOLERANCE = 1e-18

Profile = Sequence[float]


def build_duty_profiles(classified: DataFrame) -> DataFrame:
    """Count each truck's classified loads and compute the share of each duty type."""
    shares = (
        F.avg(F.col("movement_class").isin(*classes).cast("int")).alias(share)
        for share, classes in _SHARE_CLASSES.items()
    )
    hauls = classified.dropna(subset=["haul_equip_id", "movement_class"])
    return hauls.groupBy("haul_equip_id").agg(count_loads(), *shares)


def _mean_share_columns() -> list[Column]:
    """Average each share using exact decimal sums, so the result is independent of row order."""
    return [
        F.expr(f"double(avg(CAST({name} AS decimal(13, 12)))) AS {name}")
        for name in _SHARE_CLASSES
    ]


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    """Return the squared `distance` and the `index` of each row's nearest centroid."""
    candidates = []
    for index, centroid in enumerate(centroids):
        shares = zip(_SHARE_CLASSES, centroid, strict=True)
        squared_diffs = (f"power({name} - {value!r}D, 2)" for name, value in shares)
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {index} AS index)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def with_duty_group(profiles: DataFrame, groups: int = DUTY_GROUPS) -> DataFrame:
    """Add `duty_group` using Lloyd's algorithm, collecting one mean per cluster each iteration.

    Clusters are initialized from equal-width `pit_share` bins rather than at random, so the result
    is reproducible and never worse than those bins. Iteration stops when no truck is closer to
    another cluster's centroid.
    """
    cluster_id = F.least(F.floor(F.col("pit_share") * groups), F.lit(groups - 1)).cast(
        "int"
    )
    centroid_history = []
    while True:
        clustered = profiles.withColumn("duty_group", cluster_id)
        means = clustered.groupBy("duty_group").agg(*_mean_share_columns()).collect()
        if not means:
            return clustered
        centroids = [mean[1:] for mean in sorted(means)]
        if len(centroids) < groups:
            # Reseed an empty cluster with the truck farthest from its nearest centroid.
            distance_and_profile = F.struct(
                _nearest_centroid(centroids)["distance"], *_SHARE_CLASSES
            )
            (farthest,) = profiles.agg(F.max(distance_and_profile)).first()
            if farthest[0] > _DISTANCE_TOLERANCE:
                centroids.append(farthest[1:])
        # The clustering has converged once the centroids repeat.
        if centroids in centroid_history:
            return clustered
        centroid_history.append(centroids)
        cluster_id = _nearest_centroid(centroids)["index"]


def cluster_truck_duties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    groups: int = DUTY_GROUPS,
) -> DataFrame:
    """Return each truck's profile and duty group, and publish the centroids as `duty_groups`."""
    enricher = Enricher.from_folder(spark, data_dir, rules)
    classified = enricher.truck(enricher.classify(enricher.route(enricher.flagged())))
    trucks = with_duty_group(
        checkpoint_to_parquet(build_duty_profiles(classified)), groups
    )
    store = Store(spark, output_dir)
    with store.publish(new_run_id()) as draft:
        clusters = draft.replace("scores", trucks).groupBy("duty_group")
        draft.replace(
            "duty_groups",
            clusters.agg(F.count(F.lit(1)).alias("trucks"), *_mean_share_columns()),
        )
    return store.read("scores")
