"""Score document quality by kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-length dot product, so
fitting needs only the normal equations, which each partition accumulates over its own rows. They are accumulated per
fold, so no extra training pass is needed to cross-validate the ridge penalty or to get out-of-fold scores, which
isotonic regression calibrates into probabilities. All labelled rows are used, without sampling.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    pmod,
    stddev_pop,
    xxhash64,
)

from playlake.llm.sums import sum_over_partitions
from playlake.llm.text_statistics import text_statistics
from playlake.runtime.scratch import scratch_scope, materialize

N_FOLDS = 4
RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

# Features computed as the ratio of two text statistics: (numerator, denominator).
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_words", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_FEATURES = len(RATIO_FEATURES) + 1

# Ridge scores are calibrated in bins of this width between -1 and 2, which bounds the rows collected to the driver.
_SCORE_STEP = 0.002


def extract_quality_features(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `features`: the log word count and `RATIO_FEATURES`, all zero for a null text."""
    stats = documents.select("doc_id", text_statistics("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
    ratios = [
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator in RATIO_FEATURES
    ]
    return stats.select("doc_id", array(log1p("n_words"), *ratios).alias("features"))


@dataclass(frozen=True)
class RandomFourierFeatures:
    """A random feature map whose dot product approximates a Gaussian kernel, plus a constant intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, waves: int, seed: int) -> RandomFourierFeatures:
        """Sample a map for the kernel exp(-d^2 / 2), where d is the distance after dividing inputs by `scales`."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(scales), waves)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, waves),
        )

    def __call__(self, features: pa.ListArray) -> np.ndarray:
        inputs = features.flatten().to_numpy().reshape(-1, len(self.frequencies))
        components = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([components, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityClassifier:
    """A calibrated classifier fitted by `fit_quality_classifier`."""

    fourier: RandomFourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray
    """Calibrated probability of label 1 at each of the ascending `ridge_scores`."""

    def score(self, features: Column | str) -> Column:
        """Return the probability of label 1, in [0, 1]. Identical features get identical scores."""

        @arrow_udf("double")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.fourier(vectors) @ self.weights,
                    self.ridge_scores,
                    self.probabilities,
                )
            )

        # Round so that floating-point summation order does not give duplicates different scores.
        return F.round(predict_proba(features), 9)


def fit_quality_classifier(
    features: DataFrame, labels: DataFrame, waves: int = 256, seed: int = 0
) -> QualityClassifier:
    """Fit on the rows from `extract_quality_features` that have a `quality` of 0 or 1 in `labels` (doc_id, quality).

    Null ids and all other labels, including nulls, are ignored. Multiple labels for a document are averaged, and
    duplicate documents count once per occurrence. If there are no labelled rows, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    labelled = features.join(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("label")), "doc_id"
    )
    # Keep duplicates in the same fold to avoid leakage between training and held-out rows.
    fold = pmod(xxhash64("features"), lit(N_FOLDS))
    with scratch_scope(features.sparkSession):
        examples = materialize(labelled.select("features", "label", fold.alias("fold")))
        stddevs = examples.agg(
            *[stddev_pop(col("features")[i]) for i in range(N_FEATURES)]
        ).first()
        scales = np.array([max(stddev or 0.0, 0.01) for stddev in stddevs]) * np.sqrt(
            N_FEATURES
        )
        fourier = RandomFourierFeatures.draw(scales, waves, seed)
        weights, fold_weights = _fit_ridge_cv(
            _compute_normal_equations(examples, fourier)
        )
        return QualityClassifier(
            fourier, weights, *_fit_calibration(examples, fourier, fold_weights)
        )


def fit_isotonic_regression(
    values: Iterable[float], weights: Iterable[float]
) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to `values`, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.array([mean for mean, _, size in pools for _ in range(size)])


def _compute_normal_equations(
    examples: DataFrame, fourier: RandomFourierFeatures
) -> np.ndarray:
    """Compute the Gram matrix of each fold's design matrix, with the label appended as the last column."""
    n_columns = len(fourier.phases) + 2

    def accumulate_grams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        fold_grams = np.zeros((N_FOLDS, n_columns, n_columns))
        for batch in batches:
            design = np.column_stack(
                [fourier(batch["features"]), batch["label"].to_numpy()]
            )
            for fold in range(N_FOLDS):
                rows = design[batch["fold"].to_numpy() == fold]
                fold_grams[fold] += rows.T @ rows
        return fold_grams

    return sum_over_partitions(
        examples, accumulate_grams, (N_FOLDS, n_columns, n_columns)
    )


def _fit_ridge_cv(fold_grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select the ridge penalty by cross-validation and return the full-data and leave-one-fold-out weights."""
    total_gram = fold_grams.sum(axis=0)

    def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = [
            np.append(solve_ridge(total_gram - gram, penalty), -1)
            for gram in fold_grams
        ]
        return sum(
            coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, fold_grams)
        )

    best_penalty = min(RIDGE_PENALTIES, key=compute_cv_error)
    return solve_ridge(total_gram, best_penalty), np.array(
        [solve_ridge(total_gram - gram, best_penalty) for gram in fold_grams]
    )


def _fit_calibration(
    examples: DataFrame, fourier: RandomFourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @arrow_udf("double")
    def score_out_of_fold(features: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", fourier(features), fold_weights[folds.to_numpy()]
            ).clip(-1, 2)
        )

    binned = examples.select(
        F.round(score_out_of_fold("features", "fold") / _SCORE_STEP).alias("step"),
        "label",
    )
    rows = sorted(binned.groupBy("step").agg(avg("label"), count("*")).collect())
    bins, positive_rates, counts = zip(*rows or [(0.0, 0.5, 1)])
    return np.array(bins) * _SCORE_STEP, fit_isotonic_regression(positive_rates, counts)
