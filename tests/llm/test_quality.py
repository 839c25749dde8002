"""Tests for the quality classifier. Inline texts and ratings are synthetic and include junk data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitledger.llm import quality
from pitledger.llm.quality import (
    fit_grade_model,
    grade_documents,
    sample_ratings,
    select_documents,
)
from pitledger.llm.queries import read_table
from tests.llm.corpus import documents, random_text, with_colliding_columns
from tests.support.tables import create_df, tuples

RATED_SCHEMA = "text string, grade int"


def test_fit_recovers_generating_model(spark):
    rng = random.Random(1)
    noise_rng = np.random.default_rng(1)
    effects = {"dull": -3.0, "plain": 0.0, "lucid": 3.0}
    thresholds = np.array([-2.0, 0.0, 2.5])
    grades = np.array([1, 2, 3, 5])
    rows = [
        (
            f"{random_text(rng, 20)} {word}",
            int(grades[(effect + noise_rng.logistic() > thresholds).sum()]),
        )
        for word, effect in effects.items()
        for _ in range(1500)
    ]
    model = fit_grade_model(create_df(spark, rows, RATED_SCHEMA))
    assert np.diff(model.thresholds) == pytest.approx(np.diff(thresholds), abs=0.2)
    unseen_docs = documents(
        spark, enumerate(f"some new text {word}" for word in effects)
    )
    predictions = tuples(
        grade_documents(unseen_docs, model, min_grade=3, min_probability=0.7)
    )
    for (_, expected_grade, tail_probability, keep), effect in zip(
        predictions, effects.values(), strict=True
    ):
        true_tail_probs = 1 / (1 + np.exp(thresholds - effect))
        assert tail_probability == pytest.approx(true_tail_probs[1], abs=0.05)
        assert expected_grade == pytest.approx(
            grades[0] + true_tail_probs @ np.diff(grades), abs=0.15
        )
        assert keep == (effect > 0)


def test_sparse_fit_matches_dense_numerical_gradient_descent():
    rng = np.random.default_rng(2)
    features = rng.random((300, 6)) * (rng.random((300, 6)) < 0.5)
    levels = np.digitize(
        features @ [3, -3, 1, 0, 2, -1] + rng.logistic(size=300), [-1, 0.5, 2]
    )

    def loss(params: np.ndarray) -> float:
        cumulative_probs = 1 / (
            1 + np.exp((features @ params[3:])[:, None] - params[:3])
        )
        likelihoods = np.diff(cumulative_probs, prepend=0, append=1)[range(300), levels]
        return 0.1 / 2 * (params[3:] ** 2).sum() - np.log(likelihoods).sum()

    params = np.r_[-1.0, 0.0, 1.0, np.zeros(6)]
    for _ in range(2000):
        gradient = [
            (loss(params + step) - loss(params - step)) / 2e-5
            for step in np.eye(9) * 1e-5
        ]
        params -= 0.005 * np.array(gradient)
    sparse_features = quality._FeatureMatrix(
        300, *features.nonzero(), features[features.nonzero()]
    )
    assert np.concatenate(
        quality._fit_ordinal_regression(sparse_features, levels, 0.1)
    ) == pytest.approx(params, abs=0.01)


def test_classifies_held_out_documents_correctly(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), n) for n in ("documents", "labels")
    )
    ratings = labels.withColumn("grade", F.expr("quality + 1 - toxic"))
    is_held_out = F.pmod(F.hash("text"), F.lit(4)) == 0
    model = fit_grade_model(sample_ratings(docs.where(~is_held_out), ratings))
    graded_df = grade_documents(docs.where(is_held_out), model, 2).join(
        ratings, "doc_id"
    )
    keep_rates_df = graded_df.groupBy("quality", "toxic").agg(
        F.avg(F.col("keep").cast("int"))
    )
    keep_rates = {row[:2]: row[2] for row in tuples(keep_rates_df)}
    assert (
        keep_rates[1, 0] > 0.99 and keep_rates[0, 0] < 0.03 and keep_rates[1, 1] < 0.08
    )
    means = [
        mean for _, mean in tuples(graded_df.groupBy("grade").avg("expected_grade"))
    ]
    assert means == sorted(means)


def test_grades_unseen_word_forms_by_stem(spark):
    rng = random.Random(4)
    rows = [(f"{random_text(rng, 30)} wretch{i}", 0) for i in range(100)]
    rows += [(f"{random_text(rng, 30)} writer{i}", 1) for i in range(100)]
    unseen_docs = documents(
        spark, enumerate(f"{random_text(rng, 30)} {w}" for w in ("wretched", "writers"))
    )
    graded_df = grade_documents(
        unseen_docs, fit_grade_model(create_df(spark, rows, RATED_SCHEMA)), 1
    )
    assert [row[2] for row in tuples(graded_df)] == pytest.approx([0, 1], abs=0.05)


def test_sample_respects_max_rows_and_fit_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rated_df = create_df(
        spark,
        [(random_text(rng, 9) + "!!" * (n % 2), n % 2) for n in range(300)],
        RATED_SCHEMA,
    )
    single_partition_model, multi_partition_model = (
        fit_grade_model(rated_df.repartition(n), max_rows=100) for n in (1, 7)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    assert not np.array_equal(
        single_partition_model.thresholds, fit_grade_model(rated_df).thresholds
    )
    ratings = spark.range(300).selectExpr("id AS doc_id", "1 AS grade")
    docs = documents(spark, ((doc_id, "x") for doc_id in range(300)))
    assert sample_ratings(docs, ratings.union(ratings), max_rows=100).count() == 100


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    rng = random.Random(3)
    rows = [(random_text(rng, 50), 1) for _ in range(50)] + [
        (None, 0),
        ("unrated", None),
    ]
    rows += [(random_text(rng, 50).upper().replace(" ", "!! "), 0) for _ in range(50)]
    model = fit_grade_model(create_df(spark, rows, RATED_SCHEMA))
    texts = [
        *[(None, random_text(rng, 30))] * 2,
        (1, None),
        (2, " \n"),
        (3, "BUY!! NOW!! " * 200_000),
    ]
    docs = with_colliding_columns(
        documents(spark, [*texts, (4, random_text(rng, 200_000))])
    )
    graded_df = grade_documents(docs, model, 1)
    assert graded_df.where("tail_probability BETWEEN 0 AND 1").count() == 6
    assert tuples(graded_df.where("keep").select("doc_id")) == [(None,), (None,), (4,)]
    selected_df = select_documents(docs, model, 1)
    assert selected_df.columns == docs.columns
    assert tuples(selected_df.select("doc_id", "keep")) == [
        (None, "extra"),
        (None, "extra"),
        (4, "extra"),
    ]


def test_fit_handles_empty_input_single_grade_and_empty_texts(spark):
    docs = documents(spark, [(1, "words")])
    for rows, expected in (
        ([], (None, None, True)),
        ([("a", 0), ("b", 0)], (0.0, 0.0, False)),
        ([(None, 0), ("", 1)], (0.5, 0.5, True)),
    ):
        model = fit_grade_model(create_df(spark, rows, RATED_SCHEMA))
        assert tuples(grade_documents(docs, model, 1)) == [(1, *expected)]
