"""Linear regression. Ordinary and regularized least squares are solved from moments computed in a single pass."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import weighted_sum
from sensorloom.models.base import PREDICTION, Model
from sensorloom.operators.matrices import SINGULARITY_TOLERANCE, Moments, moments
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.prepared import Examples

_MAX_SWEEPS = 100_000


@persistent
@dataclass(frozen=True)
class LinearModel(Model):
    """Predicts a weighted sum of the features plus an intercept."""

    weights: np.ndarray
    intercept: float

    def fitted_value(self) -> Column:
        return weighted_sum(FEATURES, self.weights, self.intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, self.fitted_value())


@dataclass(frozen=True)
class NormalEquations:
    """Feature and label moments, from which multiple linear models can be fitted without rescanning the data."""

    moments: Moments

    @classmethod
    def of(cls, examples: Examples) -> Self:
        return cls(moments(examples.rows, F.concat(FEATURES, F.array(LABEL))))

    def ridge(self, alpha: float = 1.0) -> LinearModel:
        """Minimize the sum of squared errors plus ``alpha`` times the squared L2 norm of the weights."""
        return self.solve(l2=alpha / self.moments.count)

    def elastic_net(self, alpha: float = 1.0, l1_ratio: float = 0.5) -> LinearModel:
        return self.solve(alpha * l1_ratio, alpha * (1 - l1_ratio))

    def solve(self, l1: float = 0.0, l2: float = 0.0) -> LinearModel:
        """Solve for the minimum-norm weights that minimize MSE / 2 + l1 * sum(|w|) + l2 / 2 * sum(w^2)."""
        mean = self.moments.mean
        covariance = self.moments.covariance
        gram = covariance[:-1, :-1] + l2 * np.eye(len(mean) - 1)
        rhs = covariance[:-1, -1]
        weights = (
            _coordinate_descent(gram, rhs, l1)
            if l1
            else np.linalg.pinv(gram, SINGULARITY_TOLERANCE, hermitian=True) @ rhs
        )
        return LinearModel(weights, float(mean[-1] - mean[:-1] @ weights))


def _coordinate_descent(gram: np.ndarray, rhs: np.ndarray, l1: float) -> np.ndarray:
    """Run coordinate descent with soft thresholding, which sets the weights of unselected features to exactly 0."""
    weights = np.zeros(len(rhs))
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for i in np.flatnonzero(np.diag(gram) > 0):
            residual_cov = rhs[i] - gram[i] @ weights + gram[i, i] * weights[i]
            weights[i] = (residual_cov - np.clip(residual_cov, -l1, l1)) / gram[i, i]
        if np.abs(weights - prev_weights).max(initial=0.0) <= 1e-13 * np.abs(
            weights
        ).max(initial=0.0):
            return weights
    raise RuntimeError("The penalized fit did not converge")


def least_squares(examples: Examples) -> LinearModel:
    return NormalEquations.of(examples).solve()


def ridge(examples: Examples, alpha: float = 1.0) -> LinearModel:
    return NormalEquations.of(examples).ridge(alpha)


def lasso(examples: Examples, alpha: float = 1.0) -> LinearModel:
    return NormalEquations.of(examples).elastic_net(alpha, l1_ratio=1.0)


def elastic_net(
    examples: Examples, alpha: float = 1.0, l1_ratio: float = 0.5
) -> LinearModel:
    return NormalEquations.of(examples).elastic_net(alpha, l1_ratio)


def robust_linear(
    examples: Examples, transition: float = 1.35, max_iter: int = 100, tol: float = 1e-5
) -> LinearModel:
    """Fit a linear model with Huber loss, which grows linearly beyond ``transition`` times the residual scale."""
    estimator = LinearRegression(
        labelCol=LABEL, loss="huber", epsilon=transition, maxIter=max_iter, tol=tol
    )
    with examples.cached(
        array_to_vector(FEATURES).alias("features"), LABEL
    ) as train_df:
        model = estimator.fit(train_df)
    return LinearModel(model.coefficients.toArray(), model.intercept)
