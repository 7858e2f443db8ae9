"""Support vector machines with a Gaussian (RBF) kernel for classification, regression and anomaly detection.

An exact kernel machine needs the full pairwise kernel matrix. Here the decision function uses kernel values against
a fixed number of landmark rows (the Nystroem approximation), while the loss still covers every training row.

All three losses are sums of hinge terms, ``max(0, sign * (value - knot))``, minimized by iteratively reweighted least
squares (IRLS). Each iteration replaces every hinge with a quadratic upper bound at the current fit, leaving a small
weighted least-squares problem whose normal equations Spark aggregates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.hashing import uniform
from sensorloom.functions.vectors import argmax
from sensorloom.models.base import PREDICTION, Model, get_distinct_labels
from sensorloom.models.outliers import ThresholdModel
from sensorloom.operators.matrices import (
    map_vectors,
    moments,
    squared_distances,
    sum_over_batches,
    to_matrix,
)
from sensorloom.operators.partitioning import spread
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL, ROW_ID
from sensorloom.preparation.prepared import Examples

# Maps a batch's labels to the (sign, knot) pairs of its hinge terms, with one column per output.
Hinges = Callable[[np.ndarray], list[tuple[np.ndarray | float, np.ndarray]]]

_SMOOTHING = 1e-4
_NEGLIGIBLE_SIMILARITY = 1e-8
_BLOCK_ROWS = 512
# Smaller kernel values do not affect the sums, but their products are subnormal floats, which are very slow on CPUs.
_MIN_EXPONENT = -150.0


@persistent
@dataclass(frozen=True)
class KernelSum:
    """Weighted sums of a row's kernel values at the landmarks. The last row of ``weights`` holds the intercepts."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray

    @classmethod
    def start(
        cls,
        examples: Examples,
        n_outputs: int,
        gamma: float | str,
        n_landmarks: int,
        seed: int,
    ) -> Self:
        """Sample landmarks by hashing row ids and initialize the weights to zero."""
        examples.require_rows()
        rand = uniform(ROW_ID, seed=seed + 1)
        sample = (
            examples.rows.filter(rand < (2 * n_landmarks + 64) / examples.size)
            .orderBy(rand)
            .limit(n_landmarks)
        )
        landmarks = np.unique(
            to_matrix(sample.select(FEATURES).toArrow()[FEATURES]), axis=0
        )
        return cls(
            landmarks,
            _resolve_gamma(examples, gamma),
            np.zeros((len(landmarks) + 1, n_outputs)),
        )

    def design(self, points: np.ndarray) -> np.ndarray:
        """Return the design matrix: each point's kernel values at the landmarks, followed by a 1 for the intercept."""
        similarities = np.exp(-self.gamma * squared_distances(points, self.landmarks))
        return np.column_stack([similarities, np.ones(len(points))])

    def design_blocks(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the transposed design matrix in blocks that fit the CPU cache, each with its slice of the points."""
        points = points - self.landmarks[0]
        landmarks = self.landmarks - self.landmarks[0]
        augmented = np.column_stack(
            [points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
        )
        factors = np.column_stack(
            [-2 * landmarks, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
        )
        # A final exponent of 0 produces the 1 for the intercept.
        factors = np.vstack([-self.gamma * factors, np.zeros(factors.shape[1])])
        buffer = np.empty(len(factors) * _BLOCK_ROWS)
        for start in range(0, len(points), _BLOCK_ROWS):
            row_slice = slice(start, start + _BLOCK_ROWS)
            block = buffer[: len(factors) * len(augmented[row_slice])].reshape(
                len(factors), -1
            )
            np.dot(factors, augmented[row_slice].T, out=block)
            yield row_slice, np.exp(
                block.clip(_MIN_EXPONENT, 0.0, out=block), out=block
            )

    def values(self) -> Column:
        """Return an array column with one decision function value per output."""
        return map_vectors(FEATURES, self._evaluate, "array<double>")

    def _evaluate(self, points: np.ndarray) -> np.ndarray:
        # Avoid a matrix product, whose rounding can depend on batch position, so equal rows get equal values.
        sums = np.tile(self.weights[-1], (len(points), 1))
        points_t = np.ascontiguousarray(points.T)
        for landmark, weights in zip(self.landmarks, self.weights):
            sq_distances = sum(
                (values - coordinate) ** 2
                for values, coordinate in zip(points_t, landmark)
            )
            sums += np.exp(-self.gamma * sq_distances)[:, None] * weights
        return sums


def _resolve_gamma(examples: Examples, gamma: float | str) -> float:
    """Resolve ``gamma`` to a number: 'scale' is 1 / total feature variance and 'auto' is 1 / number of features."""
    if gamma == "scale":
        return 1 / (float(np.trace(moments(examples.rows, FEATURES).covariance)) or 1.0)
    return 1 / examples.width if gamma == "auto" else float(gamma)


def _compute_loss_and_normal_equations(
    function: KernelSum, hinges: Hinges, batch: np.ndarray
) -> np.ndarray:
    """Return a batch's hinge loss, normal-equation right-hand side and flattened Gram matrix for each output."""
    n_terms, n_outputs = function.weights.shape
    losses = np.zeros(n_outputs)
    rhs = np.zeros((n_terms, n_outputs))
    grams = np.zeros((n_outputs, n_terms, n_terms))
    for row_slice, design in function.design_blocks(batch[:, :-1]):
        values = design.T @ function.weights
        sample_weights = weighted_targets = 0.0
        for sign, knot in hinges(batch[row_slice, -1:]):
            residual = sign * (values - knot)
            abs_residual = np.maximum(np.abs(residual), _SMOOTHING)
            losses += np.maximum(residual, 0.0).sum(axis=0)
            sample_weights += 1 / (2 * abs_residual)
            weighted_targets += (knot - sign * abs_residual) / (2 * abs_residual)
        rhs += design @ weighted_targets
        for gram, sqrt_weights in zip(grams, np.sqrt(sample_weights.T)):
            # Multiplying a matrix by its own transpose takes half the work of a general matrix product.
            scaled = np.multiply(
                design, sqrt_weights, out=design if n_outputs == 1 else None
            )
            gram += scaled @ scaled.T
    return np.column_stack([losses, rhs.T, grams.reshape(n_outputs, -1)])


def _minimize(
    function: KernelSum,
    batches: DataFrame,
    hinges: Hinges,
    C: float,
    max_iter: int,
    tol: float,
    lift: float = 0.0,
) -> KernelSum:
    """Minimize ``C`` * the total hinge loss + half the function's squared norm + ``lift`` * its intercept.

    The quadratic upper bounds make each step conservative, so iterations are accelerated with momentum, which is
    reset whenever the objective increases.
    """
    n_terms, n_outputs = function.weights.shape
    penalty = np.zeros((n_terms, n_terms))
    linear_term = np.append(np.zeros(n_terms - 1), lift)
    penalty[:-1, :-1] = function.design(function.landmarks)[
        :, :-1
    ] + _NEGLIGIBLE_SIMILARITY * np.eye(n_terms - 1)

    def run_irls_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective at ``weights`` and the updated weights."""
        aggregate_batch = partial(
            _compute_loss_and_normal_equations,
            replace(function, weights=weights),
            hinges,
        )
        sums = C * sum_over_batches(batches, "example", aggregate_batch).reshape(
            n_outputs, -1
        )
        losses, rhs, grams = np.split(sums, [1, 1 + n_terms], axis=1)
        solution = np.linalg.solve(
            grams.reshape(-1, n_terms, n_terms) + penalty,
            (rhs - linear_term)[..., None],
        )
        return (
            losses.sum()
            + (weights * (penalty @ weights)).sum() / 2
            + (linear_term @ weights).sum(),
            solution[..., 0].T,
        )

    best = candidate = function.weights
    best_objective, momentum_steps = math.inf, 0
    for _ in range(max_iter):
        objective, updated = run_irls_step(candidate)
        if objective > best_objective and momentum_steps:
            candidate, momentum_steps = best, 0
            continue
        best, candidate = updated, updated + momentum_steps / (momentum_steps + 2) * (
            updated - best
        )
        if momentum_steps and best_objective - objective <= tol * abs(objective):
            break
        best_objective = objective
        momentum_steps = momentum_steps + 1
    return replace(function, weights=best)


def _example(label: str | Column) -> Column:
    return F.concat(FEATURES, F.array(label)).alias("example")


@persistent
@dataclass(frozen=True)
class KernelClassifier(Model):
    """Kernel SVM classifier. Binary models also output ``margin``, which is positive for the second class."""

    function: KernelSum
    classes: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = spread(df).withColumn("_margins", self.function.values())
        margins = F.col("_margins")
        if len(self.classes) > 2:
            output_cols = {PREDICTION: F.lit(list(self.classes))[argmax(margins)]}
        else:
            prediction = F.when(margins[0] > 0, self.classes[-1]).otherwise(
                self.classes[0]
            )
            output_cols = {PREDICTION: prediction, "margin": margins[0]}
        return scored_df.withColumns(output_cols).drop("_margins")


def kernel_svc(
    examples: Examples,
    C: float = 1.0,
    gamma: float | str = "scale",
    n_landmarks: int = 128,
    max_iter: int = 50,
    tol: float = 5e-3,
    seed: int = 42,
) -> KernelClassifier:
    """Fit a kernel SVM classifier. Multiclass problems use one-vs-rest, with all classes fitted in the same passes."""
    classes = get_distinct_labels(examples.rows)
    positive_classes = np.array(classes if len(classes) > 2 else classes[-1:])

    def get_hinges(labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        signed_labels = np.where(labels == positive_classes, 1.0, -1.0)
        return [(-signed_labels, signed_labels)]

    function = KernelSum.start(
        examples, len(positive_classes), gamma, n_landmarks, seed
    )
    with examples.cached(_example(LABEL), packed=True) as batches:
        return KernelClassifier(
            _minimize(function, batches, get_hinges, C, max_iter, tol), classes
        )


@persistent
@dataclass(frozen=True)
class KernelRegressor(Model):
    function: KernelSum

    def predict(self, df: DataFrame) -> DataFrame:
        return spread(df).withColumn(PREDICTION, self.function.values()[0])


def kernel_svr(
    examples: Examples,
    C: float = 1.0,
    epsilon: float = 0.1,
    gamma: float | str = "scale",
    n_landmarks: int = 128,
    max_iter: int = 50,
    tol: float = 5e-3,
    seed: int = 42,
) -> KernelRegressor:
    """Fit a kernel SVM regressor with epsilon-insensitive loss. ``epsilon`` is on the scale of the training label."""

    def get_hinges(labels: np.ndarray) -> list[tuple[float, np.ndarray]]:
        return [(1.0, labels + epsilon), (-1.0, labels - epsilon)]

    function = KernelSum.start(examples, 1, gamma, n_landmarks, seed)
    with examples.cached(_example(LABEL), packed=True) as batches:
        return KernelRegressor(
            _minimize(function, batches, get_hinges, C, max_iter, tol)
        )


@persistent
@dataclass(frozen=True)
class KernelBoundary(ThresholdModel):
    """One-class SVM. The decision function is positive for inliers, so the anomaly score is its negation."""

    function: KernelSum
    threshold: float = 0.0

    def score(self) -> Column:
        return -self.function.values()[0]


def one_class_svm(
    examples: Examples,
    nu: float = 0.5,
    gamma: float | str = "scale",
    n_landmarks: int = 128,
    max_iter: int = 100,
    tol: float = 3e-4,
    seed: int = 42,
) -> KernelBoundary:
    """Fit a one-class SVM whose nonlinear boundary excludes a fraction ``nu`` of the training rows.

    The boundary keeps moving after the objective plateaus, so this needs a tighter ``tol`` than SVC or SVR.
    """
    if not 0 < nu < 1:
        raise ValueError(f"nu must lie between 0 and 1, not {nu}")
    function = KernelSum.start(examples, 1, gamma, n_landmarks, seed)
    with examples.cached(_example(F.lit(0.0)), packed=True) as batches:
        cost = 1 / (nu * examples.size)
        fitted = _minimize(
            function,
            batches,
            lambda zeros: [(-1.0, zeros)],
            cost,
            max_iter,
            tol,
            lift=1.0,
        )
    return KernelBoundary(fitted).calibrated(examples, nu)
