"""Gaussian naive Bayes, fitted with a single grouped aggregation and scored with a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import argmax, squared_distance
from sensorloom.models.base import PREDICTION, Model
from sensorloom.operators.small_tables import collect_small
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.prepared import Examples
from sensorloom.preparation.targets import MAX_CLASSES


@persistent
@dataclass(frozen=True)
class NaiveBayes(Model):
    """Gaussian naive Bayes classifier. Also adds ``log_joint``, the joint log-likelihood of the predicted class."""

    classes: np.ndarray
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def predict(self, rows: DataFrame) -> DataFrame:
        constants = np.log(self.priors) - 0.5 * np.log(2 * np.pi * self.variances).sum(
            axis=1
        )
        joint_log_likelihoods = [
            float(constant) - squared_distance(FEATURES, mean, 0.5 / variance)
            for constant, mean, variance in zip(constants, self.means, self.variances)
        ]
        predicted_class = F.lit(self.classes.tolist())[argmax("_joints")]
        scored = rows.withColumn("_joints", F.array(*joint_log_likelihoods))
        return scored.withColumns(
            {PREDICTION: predicted_class, "log_joint": F.array_max("_joints")}
        ).drop("_joints")


def naive_bayes(examples: Examples, var_smoothing: float = 1e-9) -> NaiveBayes:
    """Fit the classifier, adding ``var_smoothing`` times the largest overall feature variance to every variance."""
    examples.require_rows()
    features = [F.expr(f"{FEATURES}[{axis}]") for axis in range(examples.width)]
    aggregates = (
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.var_pop, features)),
    )
    class_stats = examples.rows.groupBy(LABEL).agg(*aggregates)
    classes, counts, means, variances = map(
        np.array, zip(*sorted(collect_small(class_stats, MAX_CLASSES, "classes")))
    )
    priors = counts / counts.sum()
    total_variances = priors @ (variances + (means - priors @ means) ** 2)
    return NaiveBayes(
        classes,
        priors,
        means,
        variances + var_smoothing * (total_variances.max() or 1.0),
    )
