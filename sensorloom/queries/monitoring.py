"""Model monitoring queries: run history, forecast errors, classification metrics and drift."""

from pyspark.sql import Column, DataFrame, SparkSession

from sensorloom.functions.numeric import finite
from sensorloom.functions.rules import Rule, rule_label
from sensorloom.functions.text import fill_unknown
from sensorloom.operators import drift, forecasts, history, metrics
from sensorloom.operators.ordering import last_per_key
from sensorloom.queries.tables import (
    MEASURED_AT,
    MEASURES,
    NEW_DATA_FROM,
    STATION_VERSIONS,
    air_readings,
    read,
)

COMPARED_METRICS = [
    "test_accuracy",
    "test_f1_weighted",
    "test_rmse",
    "test_r2_score",
    "silhouette_score",
    "train_loss",
]

# Exclusive lower PM2.5 bound for each AQI level.
LEVEL_THRESHOLDS = {"Fair": 24, "Moderate": 52, "Poor": 80, "Severe": 115}


def _read_pm10(spark: SparkSession, folder: str) -> DataFrame:
    return air_readings(spark, folder).select(
        "station_id", MEASURED_AT, "received_at", "reading_id", "pm10"
    )


def _level_from_thresholds() -> Column:
    return rule_label(
        [
            Rule("pm2_5", ">", threshold, level)
            for level, threshold in LEVEL_THRESHOLDS.items()
        ],
        default="Good",
    )


def latest_run_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's latest run, whose model is served by default."""
    runs_df = read(spark, folder, "training_runs")
    return history.latest_runs(
        runs_df.select(
            "experiment_id", "run_id", "model_name", "run_status", "start_time"
        )
    )


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each experiment's runs, latest first, with one column per final metric."""
    id_cols = ["run_id", "experiment_id"]
    name_cols = ["run_name", "model_name"]
    runs_df = read(spark, folder, "training_runs").select(
        *id_cols, "start_time", *name_cols
    )
    comparison_df = history.compare_runs(
        runs_df, read(spark, folder, "run_metrics"), COMPARED_METRICS
    )
    return comparison_df.select(
        *id_cols, "recency", *name_cols, "n_metrics", *COMPARED_METRICS
    )


def run_step_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count planned, executed and failed job steps per experiment."""
    return history.step_summary(read(spark, folder, "training_runs"))


def latest_prediction_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently saved prediction for each station."""
    order_cols = [
        "prediction_time",
        MEASURED_AT,
        "prediction",
        "run_id",
        "forecast_horizon",
    ]
    forecasts_df = read(spark, folder, "saved_forecasts").withColumn(
        "prediction", finite("prediction")
    )
    return last_per_key(
        forecasts_df.select("station_id", *order_cols),
        ["station_id"],
        order_cols,
        count="n_saved",
    )


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Combine saved forecasts and actual PM10 values into one timeline per station."""
    forecasts_df = read(spark, folder, "saved_forecasts")
    timeline_df = forecasts.comparison_timeline(
        forecasts_df, _read_pm10(spark, folder), STATION_VERSIONS, "pm10"
    )
    lineage_cols = ["reading_id", "run_id", "forecast_horizon"]
    return timeline_df.select(
        "station_id", MEASURED_AT, *lineage_cols, "actual", "predicted", "is_forecast"
    )


def forecast_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast error metrics against actual PM10 values per run and horizon."""
    forecasts_df = read(spark, folder, "saved_forecasts")
    joined_df = forecasts.join_actuals(
        forecasts_df, _read_pm10(spark, folder), STATION_VERSIONS, "pm10"
    )
    group_cols = [
        fill_unknown(name).alias(name) for name in ("run_id", "forecast_horizon")
    ]
    return metrics.regression_errors(joined_df, "actual", "prediction", group_cols)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the PM2.5 threshold rules against the reported AQI levels."""
    return metrics.classification_report(
        air_readings(spark, folder), "aqi_level", _level_from_thresholds()
    )


def predicted_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings, including unlabelled ones, per AQI level predicted by the PM2.5 threshold rules."""
    return metrics.prediction_distribution(
        air_readings(spark, folder), _level_from_thresholds()
    )


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each measure's weekly drift in March relative to the preceding training period."""
    return drift.weekly_stability(
        air_readings(spark, folder), MEASURED_AT, MEASURES, "2025-03-03"
    )


def drift_by_station_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov distance between new and historical values per station and measure."""
    readings_df = air_readings(spark, folder)
    return drift.approximate_ks_distances(
        readings_df, MEASURED_AT, MEASURES, NEW_DATA_FROM, ["station_id"]
    )
