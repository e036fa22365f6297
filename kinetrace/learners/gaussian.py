"""Classifiers that model each class as a normal distribution: naive Bayes, LDA and QDA.

Training needs only per-class counts, means and scatter matrices: two scans and no shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kinetrace.functions.matrices import OuterProducts, softmax_rows, to_matrix
from kinetrace.learners.base import MatrixClassifier, MatrixModel
from kinetrace.learners.linear import SoftmaxScorer
from kinetrace.learners.training_set import Examples
from kinetrace.operators.blocks import Block

SCATTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Moments:
    """Weighted ``counts``, ``means`` and sums of squared deviations; the last axis is features."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def per_class(cls, data: Examples) -> Moments:
        """Compute moments of shape fits x classes x features in a single scan."""
        shape = (*data.counts.shape, data.width)

        def compute_block_moments(block: Block) -> Moments:
            counts = np.zeros((*shape[:2], 1))
            means = np.zeros(shape)
            sum_squares = np.zeros(shape)
            for target in np.unique(block["target"]):
                row_mask = block["target"] == target
                weights = block["weights"][row_mask].T.astype(float)
                values = block["features"][row_mask]
                # Shift by the first row so a constant feature's variance stays exactly zero.
                offsets = values - values[0]
                count = counts[:, target] = weights.sum(axis=1, keepdims=True)
                mean_offset = weights @ offsets / np.maximum(count, 1)
                means[:, target] = values[0] + mean_offset
                sum_squares[:, target] = np.maximum(
                    weights @ offsets**2 - count * mean_offset**2, 0
                )
            return cls(counts, means, sum_squares)

        size_bytes = 16 * int(np.prod(shape))
        return data.shared(
            "moments",
            lambda: data.scan().total(compute_block_moments, size_bytes, cls.merge),
        )

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan et al. 1983)."""
        counts = self.counts + other.counts
        other_fraction = other.counts / np.maximum(counts, 1)
        delta = other.means - self.means
        sum_squares = (
            self.squares + other.squares + delta**2 * self.counts * other_fraction
        )
        return Moments(counts, self.means + delta * other_fraction, sum_squares)

    def __getitem__(self, index) -> Moments:
        return Moments(self.counts[index], self.means[index], self.squares[index])

    def pooled(self) -> Moments:
        """Merge the moments of all groups along the first axis."""
        total = self[0]
        for group in range(1, len(self.counts)):
            total = total.merge(self[group])
        return total

    @property
    def variances(self) -> np.ndarray:
        """Population variances."""
        return self.squares / np.maximum(self.counts, 1)

    @property
    def log_priors(self) -> np.ndarray:
        """Log prior probability of each group; ``-inf`` for empty groups."""
        with np.errstate(divide="ignore"):
            return np.log(self.counts[:, 0] / self.counts.sum())


class DensityScorer(ABC):
    """Compute posterior probabilities from class-conditional densities."""

    @abstractmethod
    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return the joint log-likelihood, log(prior * density), as a rows x classes array."""

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return softmax_rows(self.log_joint(features))


def log_score(model: MatrixModel) -> Column:
    """Return the highest joint log-likelihood, which is low for rows unlike any training class."""

    @arrow_udf("double")
    def max_log_joint(features: pa.Array) -> pa.Array:
        return pa.array(
            model.scorer.log_joint(to_matrix(features, model.width)).max(axis=1)
        )

    return max_log_joint("features")


@dataclass(frozen=True)
class IndependentNormals(DensityScorer):
    """One normal distribution per class and feature."""

    log_priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        squared_distances = [
            np.vecdot(np.square(features - mean), 1 / variance)
            for mean, variance in zip(self.means, self.variances)
        ]
        log_dets = np.log(2 * np.pi * self.variances).sum(axis=1)
        return self.log_priors - 0.5 * (log_dets + np.stack(squared_distances, axis=1))


@dataclass(frozen=True)
class CorrelatedNormals(DensityScorer):
    """One multivariate normal per class, with its covariance stored as a whitening matrix."""

    offsets: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        squared_distances = [
            np.square((features - mean) @ whitener).sum(axis=1)
            for mean, whitener in zip(self.means, self.whiteners)
        ]
        return self.offsets - 0.5 * np.stack(squared_distances, axis=1)


@dataclass(eq=False)
class GaussianNaiveBayes(MatrixClassifier):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest variance to every variance."""

    smoothing: float = 1e-9

    def scorers(self, data: Examples, fits: list[int]) -> list[IndependentNormals]:
        def build_scorer(moments: Moments) -> IndependentNormals:
            epsilon = self.smoothing * (moments.pooled().variances.max() or 1.0)
            return IndependentNormals(
                moments.log_priors, moments.means, moments.variances + epsilon
            )

        return [build_scorer(Moments.per_class(data)[fit]) for fit in fits]


def _compute_weighted_deviations(
    block: Block, weights: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return rows whose outer products sum to the weighted scatter around the class ``means``."""
    rows = np.flatnonzero(weights)
    deviations = block["features"][rows] - means[block["target"][rows]]
    return deviations * np.sqrt(weights[rows, None])


@dataclass(eq=False)
class LinearDiscriminant(MatrixClassifier):
    """LDA with a shared covariance; eigenvalues below ``cutoff`` times the largest are ignored."""

    cutoff: float = 1e-10

    def fits_at_once(self, data: Examples) -> int:
        return SCATTER_BYTES // (8 * data.width**2)

    def scorers(self, data: Examples, fits: list[int]) -> list[SoftmaxScorer]:
        moments = Moments.per_class(data)[fits]

        def compute_scatter_matrices(block: Block) -> tuple[OuterProducts, ...]:
            weights_and_means = zip(block["weights"].T[fits], moments.means)
            return tuple(
                OuterProducts.of(_compute_weighted_deviations(block, *args))
                for args in weights_and_means
            )

        scatter_matrices = data.scan().total(
            compute_scatter_matrices, 8 * data.width**2 * len(fits)
        )
        return [
            self._solve(moments[i], scatter)
            for i, scatter in enumerate(scatter_matrices)
        ]

    def _solve(self, moments: Moments, scatter: OuterProducts) -> SoftmaxScorer:
        degrees_of_freedom = max(
            moments.counts.sum() - np.count_nonzero(moments.counts), 1
        )
        eigenvalues, eigenvectors = scatter.principal_axes(self.cutoff)
        global_mean = moments.pooled().means
        centred_means = moments.means - global_mean
        weights = (
            centred_means @ eigenvectors * (degrees_of_freedom / eigenvalues)
        ) @ eigenvectors.T
        intercepts = moments.log_priors - np.vecdot(
            weights, global_mean + centred_means / 2
        )
        return SoftmaxScorer(weights, intercepts)


@dataclass(eq=False)
class QuadraticDiscriminant(MatrixClassifier):
    """QDA with per-class covariances; ``ridge`` on the diagonal regularises small classes."""

    ridge: float = 0.1

    def fits_at_once(self, data: Examples) -> int:
        return 1

    def model_bytes(self, data: Examples) -> int:
        return 8 * data.width**2 * len(data.classes)

    def scorers(self, data: Examples, fits: list[int]) -> list[CorrelatedNormals]:
        return [self._scorer(data, fit) for fit in fits]

    def _scorer(self, data: Examples, fit: int) -> CorrelatedNormals:
        moments = Moments.per_class(data)[fit]

        def compute_scatter_matrices(block: Block) -> np.ndarray:
            row_masks = block["target"] == np.arange(len(moments.means))[:, None]
            weights_by_class = row_masks * block["weights"][:, fit]
            deviations_by_class = (
                _compute_weighted_deviations(block, weights, moments.means)
                for weights in weights_by_class
            )
            return np.stack(
                [deviations.T @ deviations for deviations in deviations_by_class]
            )

        scatter_matrices = data.scan().total(
            compute_scatter_matrices, 8 * data.width**2 * len(data.classes)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter_matrices / np.maximum(moments.counts - 1, 1)[:, None]
        )
        eigenvalues = np.maximum(eigenvalues + self.ridge, np.finfo(float).eps)
        offsets = moments.log_priors - 0.5 * np.log(2 * np.pi * eigenvalues).sum(axis=1)
        return CorrelatedNormals(
            offsets, moments.means, eigenvectors / np.sqrt(eigenvalues)[:, None]
        )
