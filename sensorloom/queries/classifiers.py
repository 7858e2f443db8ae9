"""Classification queries: fire alarms from detector channels, and air-quality levels from the five measures."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.predictor import train
from sensorloom.operators.small_tables import small_table
from sensorloom.preparation.splits import is_test
from sensorloom.queries.tables import prepare_air_readings, prepare_alarm_readings
from sensorloom.storage import Files, new_folder_path

log = logging.getLogger(__name__)


def _predict_alarms(
    spark: SparkSession, folder: str, model: str, confidence: str, **params: Any
) -> DataFrame:
    dataset = prepare_alarm_readings(spark, folder)
    scored = train(dataset, model, params).predict(dataset.rows)
    return scored.select(
        "serial_number",
        "fire_alarm",
        is_test().alias("is_test"),
        confidence,
        "prediction",
    )


def _predict_levels(
    spark: SparkSession, folder: str, model: str, **params: Any
) -> DataFrame:
    dataset = prepare_air_readings(spark, folder, "aqi_level")
    scored = train(dataset, model, params).predict(dataset.rows)
    return scored.withColumns(
        {"is_test": is_test(), "predicted_level": F.col("prediction")}
    )


def _predict_latest_levels(
    spark: SparkSession, folder: str, model: str, score_col: str
) -> DataFrame:
    dataset = prepare_air_readings(spark, folder, "aqi_level", split="ordered")
    scored = train(dataset, model).predict(dataset.test_rows())
    return scored.select(
        "reading_id",
        "aqi_level",
        F.col("prediction").alias("predicted_level"),
        score_col,
    )


def logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fire probability for the latest 20% of detector readings with regularized logistic regression."""
    dataset = prepare_alarm_readings(spark, folder, split="ordered")
    scored = train(dataset, "logistic").predict(dataset.test_rows())
    return scored.select("serial_number", "fire_alarm", "probability", "prediction")


def randomized_trees_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fire probability with 100 randomized trees, each fitted on the full training set."""
    return _predict_alarms(
        spark, folder, "randomized_trees", "probability", n_estimators=100, max_depth=6
    )


def boosted_trees_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fire probability with gradient-boosted trees."""
    params = {"n_estimators": 15, "learning_rate": 0.1, "max_depth": 3}
    return _predict_alarms(spark, folder, "boosted_trees", "probability", **params)


def max_margin_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fire alarms with a linear SVM and include each reading's margin."""
    return _predict_alarms(spark, folder, "linear_svc", "margin")


def kernel_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fire alarms with a Gaussian (RBF) kernel SVM, which allows a nonlinear decision boundary."""
    return _predict_alarms(spark, folder, "kernel_svc", "margin")


def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict air-quality levels with a shallow, interpretable decision tree and include each reading's leaf."""
    scored = _predict_levels(spark, folder, "decision_tree", max_depth=5)
    return scored.select(
        "reading_id",
        "aqi_level",
        "is_test",
        F.col("leaf").cast("int"),
        "predicted_level",
    )


def neural_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict air-quality levels using a dense neural network with hidden layers of 64 and 32 units."""
    scored = _predict_levels(
        spark, folder, "dense_network", layers=(64, 32), batch_size=64
    )
    return scored.select(
        "reading_id", "aqi_level", "is_test", "predicted_level", "confidence"
    )


def naive_bayes_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict air-quality levels for the latest 20% of readings with Gaussian naive Bayes."""
    return _predict_latest_levels(spark, folder, "naive_bayes", "log_joint")


def knn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict air-quality levels for the latest 20% of readings with k-NN (k=5) fitted on the earlier readings."""
    return _predict_latest_levels(spark, folder, "knn", "votes")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank detector channels by random forest feature importance and write the importances as JSON."""
    dataset = prepare_alarm_readings(spark, folder, scale_on=None)
    importances = train(
        dataset, "random_forest", {"n_estimators": 100, "max_depth": 5}
    ).importances()
    log.info("Most important channels: %s", list(importances.items())[:5])
    Files(spark).create(
        f"{new_folder_path(spark, 'importances')}/feature_importance.json",
        json.dumps(importances, indent=2),
    )
    ranked = [
        (name, importance, rank, rank <= 5)
        for rank, (name, importance) in enumerate(importances.items(), 1)
    ]
    return small_table(
        spark,
        ranked,
        "feature string, importance double, place int, in_top_five boolean",
    )
