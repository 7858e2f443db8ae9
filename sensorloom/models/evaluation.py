"""Task-specific evaluation metrics logged for each run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column
from sensorloom.models.base import ANOMALY, PREDICTION, as_points
from sensorloom.models.predictor import Predictor
from sensorloom.operators.cluster_quality import (
    compute_centroids,
    estimate_silhouette,
    compute_separation_scores,
    compute_silhouettes,
)
from sensorloom.operators.metrics import classification_report, regression_errors
from sensorloom.operators.small_tables import collect_small
from sensorloom.preparation.targets import MAX_CLASSES
from sensorloom.validation import require_one_of

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class Silhouette:
    """Silhouette score settings. The 'exact' method takes quadratic time in the number of test rows.

    The 'sampled' method compares about ``scored`` rows with about ``compared`` rows per cluster, or all if fewer exist.
    """

    method: str = "sampled"
    scored: int = 8192
    compared: int = 8192

    def __post_init__(self):
        require_one_of(self.method, ("sampled", "exact"), "silhouette method")

    def of(self, points: DataFrame, centroids: DataFrame) -> float | None:
        if self.method == "exact":
            return compute_silhouettes(points).agg(F.avg("silhouette")).first()[0]
        return estimate_silhouette(points, self.compared, self.scored, sizes=centroids)


def evaluate(
    predictor: Predictor, scored_df: DataFrame, silhouette: Silhouette = Silhouette()
) -> Metrics:
    """Compute test metrics. With multiple horizons, report each separately and their mean under the unsuffixed name."""
    if predictor.task in ("clustering", "anomaly_detection"):
        return _unsupervised_metrics(
            scored_df,
            predictor.task,
            len(predictor.preparation.encoder.names),
            silhouette,
        )
    if predictor.targets[0] is None:
        return {}
    metric_fn = (
        _classification_metrics
        if predictor.task == "classification"
        else _regression_metrics
    )
    per_target = [
        metric_fn(scored_df, target.name, output)
        for target, output in zip(predictor.targets, predictor.outputs)
    ]
    if len(per_target) == 1:
        return per_target[0]
    metrics = {}
    for name in per_target[0]:
        values = [scores.get(name) for scores in per_target]
        metrics[name] = None if None in values else sum(values) / len(values)
        metrics |= {
            f"{name}_{horizon}": value
            for horizon, value in zip(predictor.horizons, values)
        }
    return metrics


def _classification_metrics(rows: DataFrame, truth: str, predicted: str) -> Metrics:
    report = classification_report(
        rows, truth, column(predicted).try_cast(rows.schema[truth].dataType)
    )
    classes = collect_small(report, 2 * MAX_CLASSES, "classes")
    return {
        **{f"n_predicted_{row.class_label}": row.n_predicted for row in classes},
        "n_correct": sum(row.n_correct for row in classes),
        "test_accuracy": classes[0].accuracy,
        "test_precision_weighted": classes[0].weighted_precision,
        "test_recall_weighted": classes[0].weighted_recall,
        "test_f1_weighted": classes[0].weighted_f1,
    }


def _regression_metrics(rows: DataFrame, truth: str, predicted: str) -> Metrics:
    errors = regression_errors(rows, truth, predicted).first()
    return {
        "test_mse": errors.mse,
        "test_rmse": errors.rmse,
        "test_mae": errors.mae,
        "test_r2_score": errors.r2,
    }


def _unsupervised_metrics(
    rows: DataFrame, task: str, n_features: int, silhouette: Silhouette
) -> Metrics:
    """Compute counts and separation scores. The label -1 marks anomalies or noise and is not counted as a cluster."""
    points = as_points(rows, F.col(PREDICTION).alias("cluster"))
    centroids = compute_centroids(points, n_features)
    outlier_size = F.expr(f"if(cluster = {ANOMALY}, size, 0)")
    n_rows, n_labels, n_outliers = centroids.agg(
        F.sum("size"), F.count("*"), F.sum(outlier_size)
    ).first()
    if task == "anomaly_detection":
        counts = {"n_anomalous": n_outliers, "n_normal": n_rows - n_outliers}
    else:
        counts = {"n_clusters": n_labels - bool(n_outliers)}
    if n_labels < 2:
        log.warning(
            "The test rows all fall into one group, so there is no separation to score"
        )
        return counts

    scores = compute_separation_scores(points, n_features, centroids)
    return {
        **counts,
        "silhouette_score": silhouette.of(points, centroids),
        "davies_bouldin_score": scores.davies_bouldin,
        "calinski_harabasz_score": scores.calinski_harabasz,
    }
