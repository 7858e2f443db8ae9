"""End-to-end training jobs (extract, prepare, train, evaluate, predict, save), each tracked as a run."""

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.numeric import finite
from sensorloom.functions.times import instant
from sensorloom.models.registry import register_model
from sensorloom.operators.json_fields import declare_fields, with_json_fields
from sensorloom.operators.small_tables import small_table, with_totals
from sensorloom.plans.job import run_job
from sensorloom.plans.scoring import Scorer, score_documents
from sensorloom.plans.settings import Settings, load_settings
from sensorloom.plans.steps import Job
from sensorloom.plans.training import (
    compare_classifiers,
    train_and_save_model,
    train_from_settings,
    train_on_shared_split,
)
from sensorloom.preparation.presets import register_preparation
from sensorloom.preparation.splits import is_test
from sensorloom.queries import tables
from sensorloom.queries.extensions import RobustPreparation, majority
from sensorloom.queries.job_settings import (
    LABELLED_ALARMS_QUERY,
    READINGS_QUERY,
    read_job_output,
    sql_source,
    build_training_job,
)
from sensorloom.queries.tables import (
    AIR_PREPARATION,
    ALARM_PREPARATION,
    MEASURED_AT,
    MEASURES,
)
from sensorloom.sources.documents import DOCUMENT_ID_FIELD, DocumentStore
from sensorloom.storage import Files, new_folder_path
from sensorloom.tracking import RunHistory


def _predict_all_rows(job: Job) -> DataFrame:
    """Score the job's training and test rows and add an ``is_test`` flag."""
    return (
        job["predictor"].predict(job["prepared"].rows).withColumn("is_test", is_test())
    )


def _round_trip_settings(spark: SparkSession, settings: Settings) -> Settings:
    """Write the settings to YAML with a new run history path, then load them as the CLI does."""
    base_path = new_folder_path(spark, settings["experiment"])
    Files(spark).create(
        f"{base_path}/settings.yaml",
        yaml.safe_dump({**settings, "history": f"{base_path}/history"}),
    )
    return load_settings(spark, f"{base_path}/settings.yaml")


def forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast PM2.5 1h and 24h ahead, returning each station's test and latest readings with two future rows each."""
    query = f"SELECT reading_id, station_id, {MEASURED_AT}, {', '.join(MEASURES)} FROM air_readings"
    prepare_config = {
        **AIR_PREPARATION,
        "target": "pm2_5",
        "horizons": ["1h", "24h"],
        "series_by": ["station_id"],
    }
    train_config = {
        "model": "decision_tree",
        "params": {"max_depth": 7, "min_samples_leaf": 20},
    }
    settings = build_training_job(
        spark, "dust-forecast", sql_source(folder, query), prepare_config, train_config
    )
    run_job(spark, settings)
    forecast_cols = ["split", "forecast_horizon", "is_forecast", "pm2_5", "prediction"]
    return read_job_output(spark, settings).select(
        "reading_id", MEASURED_AT, "station_id", *forecast_cols
    )


def fire_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fire alarms from the 12 detector channels with a 10-tree random forest."""
    source = sql_source(folder, LABELLED_ALARMS_QUERY, snapshot=True)
    train_config = {
        "task": "classification",
        "model": "random_forest",
        "params": {"n_estimators": 10, "max_depth": 8},
    }
    job = run_job(
        spark,
        build_training_job(
            spark, "fire-alarms", source, ALARM_PREPARATION, train_config
        ),
    )
    return _predict_all_rows(job).select(
        "serial_number", "device_id", "fire_alarm", "is_test", "prediction"
    )


def air_level_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI levels with a random forest.

    The target is a string column, so the job infers classification and decodes the predicted labels.
    """
    prepare_config = {**AIR_PREPARATION, "target": "aqi_level"}
    train_config = {
        "model": "random_forest",
        "params": {"n_estimators": 10, "max_depth": 7},
    }
    job = run_job(
        spark,
        build_training_job(
            spark,
            "air-levels",
            sql_source(folder, READINGS_QUERY),
            prepare_config,
            train_config,
        ),
    )
    label_index = job["predictor"].targets[0].encode().cast("int").alias("label_index")
    predicted_level = F.col("prediction").alias("predicted_level")
    return _predict_all_rows(job).select(
        "reading_id", "station_id", "aqi_level", label_index, "is_test", predicted_level
    )


def aqi_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict AQI on its original scale for the latest 20% of readings with linear regression."""
    prepare_config = {**AIR_PREPARATION, "target": "aqi", "split": "ordered"}
    settings = build_training_job(
        spark,
        "air-quality-index",
        sql_source(folder, READINGS_QUERY),
        prepare_config,
        {"model": "linear"},
    )
    run_job(spark, settings)
    output_df = read_job_output(spark, settings).withColumnRenamed(
        "prediction", "prediction_aqi"
    )
    return output_df.select(
        "reading_id", "station_id", MEASURED_AT, "pm2_5", "aqi", "prediction_aqi"
    )


def pollution_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster readings into three pollution patterns with k-means for root-cause analysis."""
    train_config = {
        "task": "clustering",
        "model": "kmeans",
        "params": {"n_clusters": 3},
    }
    settings = build_training_job(
        spark,
        "pollution-patterns",
        sql_source(folder, READINGS_QUERY),
        AIR_PREPARATION,
        train_config,
    )
    scored_df = _predict_all_rows(run_job(spark, settings))
    return scored_df.select(
        "reading_id",
        "station_id",
        "is_test",
        F.col("prediction").alias("cluster"),
        "distance",
    )


def sensor_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the most anomalous 5% of readings with an isolation forest to identify unreliable sensors."""
    train_config = {
        "task": "anomaly_detection",
        "model": "isolation_forest",
        "params": {"contamination": 0.05},
    }
    settings = build_training_job(
        spark,
        "sensor-anomalies",
        sql_source(folder, READINGS_QUERY),
        AIR_PREPARATION,
        train_config,
    )
    scored_df = _predict_all_rows(run_job(spark, settings))
    return scored_df.select(
        "reading_id", "station_id", "is_test", "score", "prediction"
    )


def train_from_config(spark: SparkSession, folder: str) -> DataFrame:
    """Train a fire-alarm random forest from a settings file, as the ``train`` command does, and summarize the run."""
    forest_params = {"n_estimators": 100, "max_depth": 5, "seed": 42}
    settings = {
        "experiment": "configured-forest",
        "source": sql_source(
            folder, LABELLED_ALARMS_QUERY, table="smoke_readings", snapshot=True
        ),
        "prepare": {**ALARM_PREPARATION, "correlations": False},
        "train": {
            "task": "classification",
            "model": "random_forest",
            "params": forest_params,
        },
    }
    job = train_from_settings(spark, _round_trip_settings(spark, settings))
    metric_types = {
        "n_train": "bigint",
        "n_test": "bigint",
        "n_correct": "bigint",
        "test_accuracy": "double",
    }
    summary_df = job.history.summary(
        job.run.run_id, metric_types, params={"n_estimators": "int", "max_depth": "int"}
    )
    metric_exprs = [
        "n_train + n_test AS n_rows",
        "n_test",
        "n_correct",
        "test_accuracy AS accuracy",
    ]
    return summary_df.selectExpr(
        "run_id", "run_status", "task_type", "n_estimators", "max_depth", *metric_exprs
    )


def retrain_with_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain as the ``retrain`` command does and return each feature's drift and coefficient with the test metrics."""
    unscaled_target_config = {
        "target": "aqi",
        "split": "ordered",
        "scale_target_on": None,
        "correlations": False,
    }
    settings = {
        "experiment": "index-retraining",
        "source": sql_source(
            folder, f"{READINGS_QUERY} WHERE abs(aqi) < double('inf')"
        ),
        "drift": {
            "time": MEASURED_AT,
            "cutoff": tables.NEW_DATA_FROM,
            "measures": MEASURES,
        },
        "prepare": {**AIR_PREPARATION, **unscaled_target_config},
        "train": {"model": "linear"},
    }
    job = train_from_settings(
        spark, _round_trip_settings(spark, settings), check_drift=True
    )
    predictor = job["predictor"]
    coefficients = (
        predictor.models[0].weights / predictor.preparation.encoder.deviations
    )
    coefficients_df = small_table(
        spark, zip(MEASURES, coefficients), "feature string, coefficient double"
    )
    feature_stats_df = (
        job["drift"]
        .withColumnRenamed("measure", "feature")
        .join(coefficients_df, "feature")
    )
    summary_df = job.history.summary(
        job.run.run_id, {"test_mse": "double", "test_r2_score": "double"}
    )
    return with_totals(
        feature_stats_df, summary_df.selectExpr("test_mse", "test_r2_score AS test_r2")
    )


def model_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train three built-in classifiers and a custom baseline on the same split and rank them from the run history."""
    register_model("classification", "majority", majority)
    candidates = {
        "logistic": {"tol": 1e-6},
        "decision_tree": {"max_depth": 6},
        "random_forest": {"n_estimators": 10, "max_depth": 6},
        "majority": {},
    }
    history = RunHistory(spark, new_folder_path(spark, "model-comparison"))
    prepared = tables.prepare_alarm_readings(spark, folder, split="ordered")
    return compare_classifiers(history, "alarm-models", prepared, candidates)


def resume_from_saved_step(spark: SparkSession, folder: str) -> DataFrame:
    """Predict PM2.5 from particle counts, stopping the job after the prepare step and resuming from saved state."""
    particle_count_cols = ["nc0_5", "nc1_0", "nc2_5"]
    source = sql_source(
        folder,
        f"SELECT DISTINCT serial_number, utc, pm2_5, {', '.join(particle_count_cols)} FROM smoke_readings",
    )
    prepare_config = {
        **tables.DETECTOR_PREPARATION,
        "target": "pm2_5",
        "features": particle_count_cols,
        "split": "ordered",
    }
    settings = build_training_job(
        spark, "dust-mass", source, prepare_config, {"model": "linear"}
    )
    settings["state"] = new_folder_path(spark, "job-state")
    run_job(spark, settings, stop_after=2)
    run_job(spark, settings, start_at=3)
    return read_job_output(spark, settings).select(
        "serial_number", "utc", "pm2_5", "prediction"
    )


def custom_preprocessor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on historical readings with a custom preprocessor, then score new readings.

    The preprocessor's fitted medians and bounds are saved with the run and reloaded for scoring.
    """
    register_preparation("robust", RobustPreparation)
    is_before_cutoff = f"{MEASURED_AT} < timestamp '{tables.NEW_DATA_FROM} 00:00:00Z'"
    prepare_config = {"preset": "robust", "target": "aqi", **AIR_PREPARATION}
    source = sql_source(folder, f"{READINGS_QUERY} WHERE {is_before_cutoff}")
    job = run_job(
        spark,
        build_training_job(
            spark, "robust-index", source, prepare_config, {"model": "linear"}
        ),
    )
    new_readings_df = tables.air_readings(spark, folder).filter(
        f"({is_before_cutoff}) IS NOT TRUE"
    )
    scored_df = Scorer.load(job.history, run_id=job.run.run_id).score(new_readings_df)
    return scored_df.select(
        "reading_id", "station_id", MEASURED_AT, "aqi", "prediction"
    )


def network_training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-epoch loss of three dense AQI networks with different loss and optimizer combinations."""
    history = RunHistory(spark, new_folder_path(spark, "network-history"))
    prepared = tables.prepare_air_readings(
        spark, folder, "aqi", split="ordered", scale_target_on="all"
    )
    loss_optimizer_pairs = [("mse", "adam"), ("mae", "adam"), ("mse", "sgd")]
    param_sets = [
        {"loss": loss, "optimizer": optimizer, "epochs": 10, "batch_size": 32}
        for loss, optimizer in loss_optimizer_pairs
    ]
    train_configs = [
        {"model": "dense_network", "params": params} for params in param_sets
    ]
    train_on_shared_split(history, "index-networks", prepared, train_configs)
    epochs_df = history.epochs(
        ["epoch_rows", "train_loss", "train_mae"], ["loss", "optimizer"]
    )
    return epochs_df.selectExpr(
        "loss",
        "optimizer",
        "epoch",
        "bigint(epoch_rows) AS n_train",
        "train_loss",
        "train_mae",
    )


def document_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train a PM10 model on all numeric fields of historical air documents, then score new documents.

    Predictions are appended to a collection and read back.
    """
    base_path = new_folder_path(spark, "document-model")
    history = RunHistory(spark, f"{base_path}/history")
    store = DocumentStore(spark, f"{base_path}/collections")
    air_docs_df = tables.read_json_table(spark, folder, "sensor_documents").filter(
        "collection_name = 'air'"
    )
    is_before_cutoff = F.col("stored_at") < instant(tables.NEW_DATA_FROM)
    prepare_config = {
        "preset": "documents",
        "text": "doc_json",
        "target": "PM10",
        "leave_out": [DOCUMENT_ID_FIELD, "TimeInstant"],
    }
    job = train_and_save_model(
        history,
        "document-dust",
        air_docs_df.filter(is_before_cutoff),
        "linear",
        key="doc_key",
        **prepare_config,
    )
    scorer = Scorer.load(history, run_id=job.run.run_id)
    score_documents(
        scorer,
        air_docs_df.filter(~is_before_cutoff),
        "doc_key",
        "doc_json",
        store,
        "scored",
    )

    fields = declare_fields(
        "value", {"doc_key": "string", "PM10": "number", "prediction": "number"}
    )
    output_df = (
        with_json_fields(store.lines("scored"), fields)
        .drop("value")
        .toDF("doc_key", "pm10", "prediction")
    )
    feature_names = F.lit(scorer.predictor.preparation.encoder.names).cast(
        "array<string>"
    )
    return output_df.withColumns({"pm10": finite("pm10"), "features": feature_names})
