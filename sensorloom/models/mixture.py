"""Gaussian mixture model with full covariance matrices for soft clustering."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import argmax
from sensorloom.models.base import PREDICTION, Model
from sensorloom.models.clustering import fit_kmeans_centres, nearest_centre
from sensorloom.operators.matrices import map_vectors, sum_over_batches
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES
from sensorloom.preparation.prepared import Examples


@persistent
@dataclass(frozen=True)
class GaussianMixture(Model):
    """Predicts the most likely component, and adds ``memberships`` (posterior probabilities) and ``log_density``."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def posterior(self, points: np.ndarray) -> np.ndarray:
        """Return each point's log density followed by its posterior probability for each component."""
        log_joints = []
        for weight, mean, chol in zip(
            self.weights, self.means, np.linalg.cholesky(self.covariances)
        ):
            sq_distances = (((points - mean) @ np.linalg.inv(chol).T) ** 2).sum(axis=1)
            log_joints.append(
                math.log(weight)
                - np.log(np.diag(chol) * math.sqrt(2 * math.pi)).sum()
                - sq_distances / 2
            )
        log_density = np.logaddexp.reduce(log_joints)
        return np.column_stack([log_density, *np.exp(log_joints - log_density)])

    def predict(self, df: DataFrame) -> DataFrame:
        memberships = F.slice("_posterior", 2, len(self.weights))
        output_cols = {
            PREDICTION: argmax(memberships),
            "memberships": memberships,
            "log_density": F.col("_posterior")[0],
        }
        scored_df = df.withColumn(
            "_posterior", map_vectors(FEATURES, self.posterior, "array<double>")
        )
        return scored_df.withColumns(output_cols).drop("_posterior")


def _run_em_step(
    points: DataFrame, posterior: Callable[[np.ndarray], np.ndarray], ridge: np.ndarray
) -> tuple[GaussianMixture, float]:
    """Run one EM step in a single pass, returning the updated mixture and the mean log density from ``posterior``."""

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        log_density, *responsibilities = posterior(batch).T
        augmented = np.column_stack([np.ones(len(batch)), batch])
        return np.append(
            [(augmented.T * resp) @ augmented for resp in responsibilities],
            log_density.sum(),
        )

    sums = sum_over_batches(points, FEATURES, aggregate_batch)
    products = sums[:-1].reshape(-1, len(ridge) + 1, len(ridge) + 1)
    sizes = products[:, 0, 0] + 1e-15
    means = products[:, 0, 1:] / sizes[:, None]
    covariances = (
        products[:, 1:, 1:] / sizes[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    return (
        GaussianMixture(sizes / sizes.sum(), means, covariances + ridge),
        sums[-1] / sizes.sum(),
    )


def gaussian_mixture(
    examples: Examples,
    n_components: int = 1,
    max_iter: int = 100,
    tol: float = 1e-3,
    reg_covar: float = 1e-6,
    seed: int = 42,
) -> GaussianMixture:
    """Fit a Gaussian mixture by expectation-maximization (EM).

    Initializing from k-means rather than random rows reaches a better fit in fewer passes.
    """
    ridge = reg_covar * np.eye(examples.width)
    with examples.cached(FEATURES) as points:
        centres = fit_kmeans_centres(
            points, max(n_components, 2), max_iter=100, tol=1e-3, seed=seed
        )[:n_components]

        def get_hard_assignments(batch: np.ndarray) -> np.ndarray:
            nearest = nearest_centre(batch, centres)[:, :1]
            return np.column_stack(
                [np.full(len(batch), -np.inf), nearest == np.arange(n_components)]
            )

        mixture, prev_log_likelihood = _run_em_step(points, get_hard_assignments, ridge)
        for _ in range(max_iter):
            mixture, log_likelihood = _run_em_step(points, mixture.posterior, ridge)
            if log_likelihood - prev_log_likelihood < tol:
                break
            prev_log_likelihood = log_likelihood
    return mixture
