"""Score document quality using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to one linear system.
Its normal equations are sums over rows: tasks compute partial sums, Spark aggregates them, and only a fixed-size
matrix is collected to the driver. Isotonic regression on out-of-fold scores then calibrates the ridge scores into
probabilities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from offerlens.llm.tasks import Columns, map_batches, map_column
from offerlens.llm.text_statistics import N_STATISTICS, compute_text_statistics
from offerlens.llm.vectors import as_matrix
from offerlens.llm.words import select_texts
from offerlens.sources.workspace import materialize, scope

N_FOLDS = 3
N_SCORE_BINS = 200
MAX_DEVIATIONS = 6
# Features are quantized to multiples of 1/1024, so their sums are exact and the fit is independent of partitioning.
FEATURE_QUANTIZATION_STEPS = 1024
STATISTICS_BATCH_BYTES = 1 << 20

CalibrationCurve = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of the standardised statistics. Their inner products approximate the Gaussian kernel."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return a feature row per statistics vector. The first feature is constant and serves as the intercept."""
        z_scores = (as_matrix(statistics, N_STATISTICS) - self.means) / self.deviations
        angles = (
            np.clip(z_scores, -MAX_DEVIATIONS, MAX_DEVIATIONS) @ self.frequencies
            + self.phases
        )
        return np.rint(np.cos(angles) * FEATURE_QUANTIZATION_STEPS)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: CalibrationCurve

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` per row: the probability of label 1, based only on the text statistics."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], self._chances(batch["statistics"])

        return map_batches(
            statistics,
            score_batch,
            "doc_id BIGINT, score DOUBLE",
            STATISTICS_BATCH_BYTES,
        )

    def score_of(self, text: Column) -> Column:
        """Score a text column. Recomputing statistics is cheaper than shuffling the text to join stored scores."""
        return map_column(
            coalesce(text, lit("")),
            lambda texts: self._chances(_compute_batch_statistics(texts)),
            "DOUBLE",
        )

    def _chances(self, statistics: pa.Array) -> np.ndarray:
        return np.interp(
            self.features.of(statistics) @ self.weights, *self.curve
        ).round(9)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        compute_text_statistics(texts).astype(np.float32).ravel(), N_STATISTICS
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and full-text ``statistics`` for use in both fitting and scoring.

    Null text is treated as empty and scored normally. Duplicate rows are preserved, rows with a null ``doc_id`` are
    dropped, other columns are ignored, and empty input produces empty output.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _compute_batch_statistics(batch["text"])

    return materialize(
        map_batches(
            select_texts(docs),
            featurize_batch,
            "doc_id BIGINT, statistics ARRAY<FLOAT>",
        ),
        "statistics",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit on all documents whose ``quality`` in ``labels`` is 0 or 1. Conflicting labels resolve to 0.

    The kernel width is ``bandwidth`` standard deviations per statistic, computed over all documents. If there are no
    labelled documents, every score is 0.5.
    """
    features = _sample_fourier_features(statistics, n_features, bandwidth, seed)
    label = col("quality").cast("INT")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    with scope(statistics.sparkSession):
        examples = statistics.join(valid_labels, "doc_id").distinct()
        examples = materialize(
            examples.withColumn("fold", pmod(xxhash64("statistics"), lit(N_FOLDS))),
            "examples",
        )
        gram_matrices = _build_normal_equations(examples, features)
        alpha = penalty * n_features * FEATURE_QUANTIZATION_STEPS**2 / 2
        fold_weights = np.array(
            [
                _solve_ridge(gram_matrices.sum(axis=0) - held_out, alpha)
                for held_out in gram_matrices
            ]
        )
        return QualityModel(
            features,
            _solve_ridge(gram_matrices.sum(axis=0), alpha),
            _calibrate(examples, features, fold_weights),
        )


def _sample_fourier_features(
    statistics: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    by_statistic = statistics.select(posexplode("statistics")).groupBy("pos")
    means = np.zeros(N_STATISTICS)
    stddevs = np.ones(N_STATISTICS)
    for pos, mean, stddev in by_statistic.agg(avg("col"), stddev_pop("col")).collect():
        means[pos], stddevs[pos] = round(mean, 6), max(round(stddev, 6), 0.01)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(N_STATISTICS, n_features)) / (
        bandwidth * math.sqrt(N_STATISTICS)
    )
    phases = rng.uniform(0, 2 * math.pi, n_features)
    frequencies[:, 0], phases[0] = 0, 0
    return FourierFeatures(means, stddevs, frequencies, phases)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label (-1 or 1) appended as the last column."""
    size = len(features.phases) + 1
    upper = np.triu_indices(size)

    def compute_partial_sums(batch: pa.RecordBatch) -> Columns:
        augmented = np.column_stack(
            [features.of(batch["statistics"]), 2 * batch["label"].to_numpy() - 1]
        )
        folds = [augmented[batch["fold"].to_numpy() == fold] for fold in range(N_FOLDS)]
        return list(range(N_FOLDS)), [
            (fold.T @ fold)[upper].astype(np.int64) for fold in folds
        ]

    # A batch's partial sums are as large as a few thousand rows, so partitions should not be smaller than that.
    n_partitions = math.ceil(
        (examples.count() + 1) * N_STATISTICS * 4 / STATISTICS_BATCH_BYTES
    )
    partial_sums = map_batches(
        examples.repartition(n_partitions),
        compute_partial_sums,
        "fold INT, sums ARRAY<BIGINT>",
        STATISTICS_BATCH_BYTES,
    )
    totals = (
        partial_sums.select("fold", posexplode("sums"))
        .groupBy("fold", "pos")
        .sum("col")
        .toArrow()
    )
    folds, positions, values = (column.to_numpy() for column in totals.columns)
    gram_matrices = np.zeros((N_FOLDS, size, size))
    gram_matrices[folds, upper[0][positions], upper[1][positions]] = gram_matrices[
        folds, upper[1][positions], upper[0][positions]
    ] = values
    return gram_matrices


def _solve_ridge(gram_matrix: np.ndarray, alpha: float) -> np.ndarray:
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + alpha * np.eye(len(gram_matrix) - 1),
        gram_matrix[:-1, -1],
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> CalibrationCurve:
    """Fit an isotonic calibration curve to the labels using binned out-of-fold scores."""

    def bin_scores(batch: pa.RecordBatch) -> Columns:
        scores = (
            features.of(batch["statistics"]) * fold_weights[batch["fold"].to_numpy()]
        ).sum(axis=1)
        return (
            np.rint(np.clip(scores, -2, 2) * N_SCORE_BINS / 4).astype(np.int32),
            batch["label"],
        )

    scored = map_batches(
        examples, bin_scores, "bin INT, label INT", STATISTICS_BATCH_BYTES
    )
    bins = sorted(scored.groupBy("bin").agg(F.sum("label"), count("*")).collect())
    scores, probabilities = fit_isotonic_curve(
        [
            (4 * bin_index / N_SCORE_BINS, n_positive, n_rows)
            for bin_index, n_positive, n_rows in bins
        ]
    )
    # Add a small slope to preserve the ridge score ranking within flat segments of the curve.
    scores, probabilities = np.array([-3, *scores, 3]), np.array(
        [probabilities[0], *probabilities, probabilities[-1]]
    )
    return scores, 0.999 * probabilities + 0.001 * (scores + 3) / 6


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Run pool-adjacent-violators on ascending (score, positives, rows) bins and return scores and probabilities."""
    pools = []
    for _, n_positive, n_rows in bins:
        pool = np.array([n_positive, n_rows, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    probabilities = [
        n_positive / n_rows
        for n_positive, n_rows, n_bins in pools
        for _ in range(n_bins)
    ]
    return ([score for score, _, _ in bins], probabilities) if bins else ([0.0], [0.5])
