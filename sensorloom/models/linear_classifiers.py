"""Logistic regression and linear SVM classifiers, fitted with Spark ML and scored with column expressions.

Sensor channels are often highly correlated, which slows the convergence of Spark's solvers. The features are therefore
rotated onto their principal axes for fitting, and the weights are rotated back afterwards. Rotation preserves the L2
norm of the weights, so the penalty and the optimum are unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import argmax, weighted_sum
from sensorloom.models.base import PREDICTION, Model, class_label, warn_if_not_converged
from sensorloom.operators.matrices import map_vectors, moments
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.prepared import Examples
from sensorloom.session import run_concurrently

_SOLVER_PARAMS = {"featuresCol": "_turned", "labelCol": LABEL, "standardization": False}


@persistent
@dataclass(frozen=True)
class LinearClassifier(Model):
    """Predicts the class with the highest linear score.

    Binary models need only one score, and also output the second class's ``probability`` (logistic) or ``margin``.
    """

    weights: np.ndarray
    intercepts: np.ndarray
    is_logistic: bool

    def predict(self, df: DataFrame) -> DataFrame:
        scores = [
            weighted_sum(FEATURES, weights, bias)
            for weights, bias in zip(self.weights, self.intercepts)
        ]
        if len(scores) > 1:
            return df.withColumn(PREDICTION, argmax(F.array(*scores)))
        if self.is_logistic:
            probability = 1 / (1 + F.exp(-scores[0]))
            return df.withColumns(
                {
                    PREDICTION: (probability > 0.5).cast("int"),
                    "probability": probability,
                }
            )
        return df.withColumns(
            {PREDICTION: (scores[0] > 0).cast("int"), "margin": scores[0]}
        )


@contextmanager
def _rotate_to_principal_axes(
    examples: Examples,
) -> Iterator[tuple[DataFrame, np.ndarray]]:
    """Yield the cached examples with rotated features, and a matrix with one principal axis per row."""
    _, axes = moments(examples.rows, FEATURES).principal_axes()
    axes = axes if len(axes) else np.eye(examples.width)
    rotated = map_vectors(FEATURES, lambda points: points @ axes.T, "array<double>")
    with examples.cached(
        array_to_vector(rotated).alias(_SOLVER_PARAMS["featuresCol"]), LABEL
    ) as train_df:
        yield train_df, axes


def logistic(
    examples: Examples, C: float = 1.0, max_iter: int = 200, tol: float = 1e-9
) -> LinearClassifier:
    """Fit logistic regression, minimizing ``C`` times the total log loss plus half the weights' squared L2 norm."""
    with _rotate_to_principal_axes(examples) as (train_df, axes):
        estimator = LogisticRegression(
            regParam=1 / (C * examples.size),
            maxIter=max_iter,
            tol=tol,
            **_SOLVER_PARAMS
        )
        model = estimator.fit(train_df)
    warn_if_not_converged("logistic", model.summary.totalIterations, max_iter)
    return LinearClassifier(
        model.coefficientMatrix.toArray() @ axes, model.interceptVector.toArray(), True
    )


def linear_svc(
    examples: Examples, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-4
) -> LinearClassifier:
    """Fit a linear SVM, minimizing ``C`` times the total hinge loss plus half the weights' squared L2 norm.

    Multiclass problems use one-vs-rest.
    """
    with _rotate_to_principal_axes(examples) as (train_df, axes):

        def fit_class(index: int) -> LinearSVCModel:
            estimator = LinearSVC(
                regParam=1 / (C * examples.size),
                maxIter=max_iter,
                tol=tol,
                **_SOLVER_PARAMS
            )
            return estimator.fit(
                train_df.select(
                    _SOLVER_PARAMS["featuresCol"], class_label(F.col(LABEL) == index, 2)
                )
            )

        classes = range(examples.n_classes) if examples.n_classes > 2 else [1]
        models = run_concurrently(train_df.sparkSession, fit_class, classes)
    warn_if_not_converged(
        "support-vector",
        max(model.summary().totalIterations for model in models),
        max_iter,
    )
    weights = np.array([model.coefficients.toArray() for model in models]) @ axes
    return LinearClassifier(
        weights, np.array([model.intercept for model in models]), False
    )
