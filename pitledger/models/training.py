"""Shared training utilities: a time-based split and a reproducible logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.functions.times import timestamp_ntz_literal
from pitledger.sources.store import Draft, Store


def is_training(has_label: Column, time_col: str, cutoff: datetime) -> Column:
    """Return whether a row is labelled and earlier than the cutoff. Never null."""
    return F.coalesce(
        has_label & (F.col(time_col) < timestamp_ntz_literal(cutoff)), F.lit(False)
    )


def model_path(run: Draft | Store) -> str:
    """Return the Spark ML model path for a draft, or for a store's latest run."""
    return f"{run.root}/models/{run.run_id}"


def train_logistic(train_df: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit a logistic regression on the boolean `label` and save it to a new path.

    Every feature must have low cardinality. Identical examples are aggregated into weighted rows
    in one pass, so the solver's input does not grow with the data.
    """
    columns = [*features, "label"]
    observed = train_df.select(*(F.col(name).cast("double") for name in columns))
    # One all-zero example per class keeps the fit finite if a class is missing from the data.
    prior = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        *(F.lit(0.0) for _ in features), F.col("id").cast("double")
    )
    weighted_df = (
        observed.union(prior)
        .groupBy(*columns)
        .count()
        .repartition(1)
        .sortWithinPartitions(*columns)
        .select(array_to_vector(F.array(*features)).alias("features"), "label", "count")
    )
    LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
        weighted_df
    ).save(path)


def logistic_score(path: str, features: Sequence[str]) -> Column:
    """Return the saved model's probability as a native expression, so it supports codegen."""
    model = LogisticRegressionModel.load(path)
    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(name).cast("double") * w for name, w in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))
