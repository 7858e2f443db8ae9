"""Regression queries that predict the air-quality index (AQI) from the five measures and PM2.5 from particle counts."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.linear import NormalEquations
from sensorloom.models.predictor import train
from sensorloom.operators.small_tables import small_table
from sensorloom.preparation.recipes import Preparation
from sensorloom.preparation.splits import is_test
from sensorloom.queries.tables import (
    DETECTOR_PREPARATION,
    MEASURES,
    read_detector_readings,
    prepare_air_readings,
)
from sensorloom.session import run_concurrently


def _predict_aqi(
    spark: SparkSession,
    folder: str,
    model_name: str,
    task: str = "regression",
    **params: Any
) -> DataFrame:
    prepared = prepare_air_readings(spark, folder, "aqi")
    scored_df = train(prepared, model_name, params, task).predict(prepared.rows)
    return scored_df.select(
        "reading_id", "aqi", is_test().alias("is_test"), "prediction"
    )


def penalized_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return coefficients and test RMSE for ridge, lasso and elastic net, all fitted from one pass over the data."""
    prepared = prepare_air_readings(
        spark, folder, "aqi", split="ordered", scale_target_on=None
    )
    equations = NormalEquations.of(prepared.examples(prepared.fitted.targets[0]))
    models = {
        "ridge": equations.ridge(alpha=1.0),
        "lasso": equations.elastic_net(alpha=1.0, l1_ratio=1.0),
        "elastic_net": equations.elastic_net(alpha=1.0, l1_ratio=0.5),
    }
    rmse_exprs = [
        F.sqrt(F.avg((model.fitted_value() - F.col("aqi")) ** 2))
        for model in models.values()
    ]
    coefficient_rows = [
        (name, term, coefficient, rmse)
        for (name, model), rmse in zip(
            models.items(), prepared.test_rows().agg(*rmse_exprs).first()
        )
        for term, coefficient in zip(
            [*MEASURES, "intercept"], [*model.weights, model.intercept]
        )
    ]
    return small_table(
        spark,
        coefficient_rows,
        "model_name string, term string, coefficient double, test_rmse double",
    )


def tree_and_forest_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI with a decision tree and a 10-tree random forest trained on the same split."""
    prepared = prepare_air_readings(spark, folder, "aqi", scale_target_on=None)
    model_params = {
        "decision_tree": {"max_depth": 8},
        "random_forest": {"n_estimators": 10, "max_depth": 8},
    }
    tree, forest = run_concurrently(
        spark,
        lambda name: train(prepared, name, model_params[name]),
        list(model_params),
    )
    scored_df = forest.predict(
        tree.predict(prepared.rows).withColumnRenamed("prediction", "tree_prediction")
    )
    prediction_cols = [
        "tree_prediction",
        F.col("prediction").alias("forest_prediction"),
    ]
    return scored_df.select(
        "reading_id", "aqi", is_test().alias("is_test"), *prediction_cols
    )


def robust_linear_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI with a linear model that is robust to outliers such as sensor spikes and dropouts."""
    return _predict_aqi(spark, folder, "robust_linear")


def kernel_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI using support vector regression with an RBF kernel."""
    return _predict_aqi(spark, folder, "kernel_svr")


def neural_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI with a dense network trained for 10 epochs on the full training set."""
    return _predict_aqi(
        spark,
        folder,
        "dense_network",
        "deep_learning",
        layers=(64, 32),
        epochs=10,
        batch_size=64,
    )


def lstm_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI with a 50-unit LSTM layer."""
    return _predict_aqi(
        spark, folder, "lstm", "deep_learning", units=50, epochs=10, batch_size=64
    )


def convolutional_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI with a CNN whose first layer is a 32-filter 1D convolution over the measures."""
    return _predict_aqi(
        spark, folder, "cnn", "deep_learning", filters=32, epochs=10, batch_size=64
    )


def knn_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predict PM2.5 for the latest 20% of detector readings as the mean of the five nearest training neighbours."""
    prepare_config = {
        **DETECTOR_PREPARATION,
        "features": ["temperature_c", "humidity_pct", "nc0_5", "nc1_0"],
    }
    preprocessor = Preparation(
        "pm2_5", split="ordered", scale_target_on=None, **prepare_config
    )
    prepared = preprocessor.fit(read_detector_readings(spark, folder))
    scored_df = train(prepared, "knn").predict(prepared.test_rows())
    return scored_df.select("serial_number", "pm2_5", "prediction")
