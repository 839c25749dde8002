"""Document quality grading with ordinal cumulative-link regression on hashed text features.

A single weight vector gives each text a score s, and ordered thresholds t convert it to grade
probabilities: P(grade > k) = logistic(s - t[k]) (McCullagh, 1980). The model is fitted on a bounded
sample of rated documents, and applied to all documents in one scan without a shuffle.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.llm.blocks import (
    DerivedRows,
    to_list_array,
    split_batches,
    map_column,
    map_partitions,
    text_bytes,
    sanitize_text,
)
from pitledger.llm.words import WordHashes
from pitledger.sources.scratch import checkpoint_to_parquet

SAMPLE_ROWS = 20_000

# Word prefixes of these byte lengths are features too, so that inflected forms share weights.
_STEM_BYTES = (4, 6)

# Feature index layout: hashed words, hashed token shapes, then one for consecutive repeated words.
_WORD_FEATURES, _SHAPE_FEATURES = 2**20, 2**12
_REPETITION_FEATURE_INDEX = _WORD_FEATURES + _SHAPE_FEATURES
_NUM_FEATURES = _REPETITION_FEATURE_INDEX + 1

# Above this many distinct words, word features are scaled down so that length does not dominate.
_FULL_WEIGHT_WORDS = 100
# Minimum G-test statistic between a word and the grades for the word to be selected (p ~ 0.001).
_MIN_EVIDENCE = 14.0

# A token's shape keeps its punctuation, with 'a', 'A' or '0' for each run of letters or digits.
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SHAPE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_TO_SHAPE[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_TO_SHAPE[[*string.digits.encode()]] = ord("0")
_IS_COLLAPSIBLE_SHAPE = np.isin(np.arange(256), [*b"aA0"])


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse feature matrix in coordinate (COO) format, with one row per text, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _FeatureMatrix:
        """Extract word and stem presence, and the square root of relative token shape frequency."""
        words = WordHashes.of(texts, _STEM_BYTES)
        shapes = _token_shapes(texts)
        buckets = np.stack([words.hashes, *words.stems]) % _WORD_FEATURES
        word_keys, *stem_keys = words.owners * _NUM_FEATURES + buckets.view(np.int64)
        shape_keys = shapes.owners * _NUM_FEATURES + (
            shapes.hashes % _SHAPE_FEATURES
        ).view(np.int64)
        repetition_keys = (
            words.owners[1:][np.diff(word_keys) == 0] * _NUM_FEATURES
            + _REPETITION_FEATURE_INDEX
        )
        keys = np.concatenate(
            [word_keys, *stem_keys, shape_keys + _WORD_FEATURES, repetition_keys]
        )
        keys, counts = np.unique(keys, return_counts=True)
        rows, columns = np.divmod(keys, _NUM_FEATURES)
        is_word = columns < _WORD_FEATURES
        vocab_sizes = np.bincount(rows[is_word], minlength=len(texts)).clip(
            min=_FULL_WEIGHT_WORDS
        )
        ratios = np.where(
            is_word,
            _FULL_WEIGHT_WORDS / vocab_sizes[rows],
            counts / shapes.counts[rows],
        )
        return cls(len(texts), rows, columns, np.sqrt(ratios.clip(max=1)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def _token_shapes(texts: pa.Array) -> WordHashes:
    data, offsets = text_bytes(texts)
    shapes = _BYTE_TO_SHAPE[data]
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (shapes[1:] == shapes[:-1]) & _IS_COLLAPSIBLE_SHAPE[shapes[1:]]
    is_repeat[offsets] = False
    run_starts = np.flatnonzero(~is_repeat[:-1])
    return WordHashes.of_runs(
        shapes[run_starts],
        np.searchsorted(run_starts, offsets),
        shapes[run_starts] > ord(" "),
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class GradeModel:
    """A fitted model: ascending `grades`, the `thresholds` between them, and non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column, min_grade: float) -> Column:
        """Return a struct of `expected_grade` and `tail_probability`, P(grade >= `min_grade`).

        Both are null if the model was fitted without any ratings.
        """

        @F.arrow_udf("expected_grade double, tail_probability double")
        def predict_grade(texts: pa.Array) -> pa.Array:
            weights = np.zeros(_NUM_FEATURES)
            weights[self.features] = self.weights
            batches = split_batches([pa.record_batch([texts], ["text"])])
            scores = np.concatenate(
                [[], *(_FeatureMatrix.of(b[0]).times(weights) for b in batches)]
            )
            probs = np.diff(
                _logistic(self.thresholds - scores[:, None]), prepend=0, append=1
            )
            results = [
                probs @ self.grades,
                probs[:, self.grades >= min_grade].sum(axis=1),
            ]
            return pa.StructArray.from_arrays(
                results, ["expected_grade", "tail_probability"]
            )

        return (
            predict_grade(text)
            if len(self.grades)
            else F.lit(None).cast(predict_grade.returnType)
        )


def sample_ratings(
    docs: DataFrame, ratings: DataFrame, max_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return `text` and `grade` for at most `max_rows` ratings, sampled by a hash of `doc_id`.

    Ratings with a null id or grade are dropped, and the rest are deduplicated.
    """
    sampled_ratings = (
        ratings.select("doc_id", "grade")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(checkpoint_to_parquet(sampled_ratings)), "doc_id"
    )


def _sample_examples(rated_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample examples with their `draw` (sampling hash), `grade`, feature `columns` and `values`."""

    def featurise(texts: pa.Array) -> DerivedRows:
        matrix = _FeatureMatrix.of(texts)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        flat_arrays = (
            matrix.columns.astype(np.int32),
            matrix.values.astype(np.float32),
        )
        return range(len(texts)), [
            to_list_array(offsets, values) for values in flat_arrays
        ]

    texts = rated_docs.select(
        F.col("grade").cast("double"), sanitize_text("text").alias("text")
    ).dropna()
    texts = texts.withColumn("draw", F.xxhash64("text", "grade"))
    examples = checkpoint_to_parquet(
        map_column(texts, "text", featurise, "columns array<int>, values array<float>")
    )
    sampled_hashes = examples.select("draw").distinct().orderBy("draw").limit(max_rows)
    return checkpoint_to_parquet(
        examples.join(F.broadcast(sampled_hashes), "draw").dropDuplicates(["draw"])
    )


def _select_features(
    examples: DataFrame, entry_counts: Mapping[float, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features and their scales, given the non-zero entry count per grade.

    A word's scale is its information about the grade per occurrence, and a larger scale means
    weaker regularisation. Most words are noise, and under a uniform penalty they would outweigh
    the few predictive ones.
    """
    counts_by_grade = F.map_from_arrays(
        F.lit(list(entry_counts)), F.lit(list(entry_counts.values()))
    )
    grade_prior = counts_by_grade[F.col("grade")] / sum(entry_counts.values())
    observed, total = F.col("count"), F.sum("count")
    # Decimal sums are exact, so the result does not depend on row order.
    information = F.sum(
        (observed * F.log(observed / grade_prior)).cast("decimal(24, 9)")
    ) - total * F.log(total)
    is_significant = 2 * information > _MIN_EVIDENCE
    relevance = F.when(F.col("feature") >= _WORD_FEATURES, 1.0)
    table = (
        examples.select(F.explode("columns").alias("feature"), "grade")
        .groupBy("feature", "grade")
        .count()
        .groupBy("feature")
        .agg(
            relevance.when(is_significant, information / (total + 2)).alias("relevance")
        )
        .dropna()
        .toArrow()
        .sort_by("feature")
    )
    return table["feature"].to_numpy(), table["relevance"].to_numpy()


def _collect_training_data(
    examples: DataFrame, features: np.ndarray, scales: np.ndarray
) -> tuple[_FeatureMatrix, np.ndarray]:
    """Collect the scaled values of `features` and the grades, in a deterministic row order."""

    def filter_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for sample_hashes, grades, columns, values in (
            batch.columns for batch in batches
        ):
            feature_ids = columns.flatten().to_numpy()
            selected = np.flatnonzero(np.isin(feature_ids, features))
            offsets = np.searchsorted(
                selected, np.r_[0, np.cumsum(columns.value_lengths())]
            )
            column_indices = np.searchsorted(features, feature_ids[selected]).astype(
                np.int32
            )
            flat_arrays = (column_indices, values.flatten().take(selected))
            yield [
                sample_hashes,
                grades,
                *(to_list_array(offsets, entries) for entries in flat_arrays),
            ]

    examples = examples.select("draw", "grade", "columns", "values")
    table = (
        map_partitions(examples, filter_features, examples.schema)
        .toArrow()
        .sort_by("draw")
    )
    rows = pc.list_parent_indices(table["columns"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        _FeatureMatrix(len(table), rows, columns, values * scales[columns]),
        table["grade"].to_numpy(),
    )


def _minimise(loss_fn: Callable[[np.ndarray], tuple], params: np.ndarray) -> np.ndarray:
    """Minimise a non-negative loss with L-BFGS, stopping when the improvement is negligible."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = loss_fn(params)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = step * np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        else:
            step = step / max(np.linalg.norm(step), 1)
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )
        while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= 1e-6 * max(loss, 1):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _fit_ordinal_regression(
    matrix: _FeatureMatrix, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the L2-penalised likelihood."""
    num_thresholds = levels.max()
    num_features = matrix.columns.max(initial=-1) + 1

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = np.r_[-np.inf, params[:num_thresholds], np.inf]
        weights = params[num_thresholds:]
        scores = matrix.times(weights)
        upper, lower = (
            _logistic(thresholds[levels + offset] - scores) for offset in (1, 0)
        )
        probs = upper - lower
        # Out-of-order thresholds give a non-positive probability; infinite loss rejects the step.
        if probs.min() <= 0:
            return np.inf, params
        threshold_grad = np.bincount(levels, lower * (1 - lower) / probs)[1:]
        threshold_grad -= np.bincount(levels, upper * (1 - upper) / probs)[:-1]
        entry_grad = matrix.values * (1 - upper - lower)[matrix.rows]
        weight_grad = (
            np.bincount(matrix.columns, entry_grad, num_features) + penalty * weights
        )
        loss = penalty / 2 * weights @ weights - np.log(probs).sum()
        return loss, np.r_[threshold_grad, weight_grad]

    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    solution = _minimise(
        loss_and_gradient, np.r_[np.log(cdf / (1 - cdf)), np.zeros(num_features)]
    )
    return solution[:num_thresholds], solution[num_thresholds:]


def fit_grade_model(
    rated_docs: DataFrame, max_rows: int = SAMPLE_ROWS, penalty: float = 0.1
) -> GradeModel:
    """Fit on at most `max_rows` distinct pairs of `text` and numeric `grade`, sampled by hash.

    Supports any number of grades. Rows with a null grade are dropped, and null text is treated as
    empty. If the sample contains only one grade, the model always predicts it.
    """
    examples = _sample_examples(rated_docs, max_rows)
    entry_counts = dict(
        examples.groupBy("grade").agg(F.sum(F.size("columns"))).collect()
    )
    grades = np.array(sorted(entry_counts))
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    features, relevance = _select_features(examples, entry_counts)
    matrix, labels = _collect_training_data(examples, features, relevance)
    thresholds, weights = _fit_ordinal_regression(
        matrix, np.searchsorted(grades, labels), penalty
    )
    return GradeModel(grades, thresholds, features, weights * relevance)


def _is_selected(tail_probability: Column, min_probability: float) -> Column:
    meets_threshold = F.coalesce(tail_probability >= min_probability, F.lit(True))
    return sanitize_text("text").rlike(r"\S") & meets_threshold


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `keep` for every input row.

    `keep` is true if P(grade >= `min_grade`) is at least `min_probability`, or if the model was
    fitted without any ratings. Null or blank `text` is graded as empty and never kept. Long texts
    are not truncated, so a few bad words affect them less. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    prediction = model.predict(sanitize_text("text"), min_grade)
    return docs.select("doc_id", "text", prediction.alias("grade")).select(
        "doc_id",
        "grade.*",
        _is_selected(F.col("grade.tail_probability"), min_probability).alias("keep"),
    )


def select_documents(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that `grade_documents` marks as `keep`, preserving all columns."""
    tail_probability = model.predict(sanitize_text("text"), min_grade)[
        "tail_probability"
    ]
    return docs.where(_is_selected(tail_probability, min_probability))
