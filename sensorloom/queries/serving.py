"""Jobs that apply rules or saved models to readings and requests, and append the results to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.rules import RuleClassifier
from sensorloom.plans.alerts import append_new_alerts
from sensorloom.plans.job import run_job
from sensorloom.plans.scoring import RequestLayout, Scorer, score_requests, score_table
from sensorloom.plans.training import train_and_save_model
from sensorloom.queries import tables
from sensorloom.queries.job_settings import (
    READINGS_QUERY,
    read_job_output,
    build_job_with_save,
    sql_source,
)
from sensorloom.queries.tables import ALERT_RULES, CHANNELS, MEASURED_AT
from sensorloom.sources.folders import FolderStore
from sensorloom.sources.versioned import VersionedTable
from sensorloom.storage import new_folder_path
from sensorloom.tracking import RunHistory

ALARM_SCORE_EXPERIMENT = "alarm-score"

# Daily alert run times. The second repeats to simulate a retry after a crash; None processes all remaining readings.
ALERT_RUN_TIMES = ("2025-03-30 14:30", "2025-03-31 14:30", "2025-03-31 14:30", None)


def _record_alarm_model(
    history: RunHistory, readings_df: DataFrame, feature_cols: list[str]
) -> None:
    labelled_df = readings_df.filter("fire_alarm IN (0, 1)")
    train_and_save_model(
        history,
        ALARM_SCORE_EXPERIMENT,
        labelled_df,
        "linear",
        target="fire_alarm",
        features=feature_cols,
        key="serial_number",
    )


def rule_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label all raw readings with threshold rules, write them to the alert table and read them back."""
    steps = [
        {"type": "extract", **sql_source(folder, READINGS_QUERY)},
        {"type": "label", "rules": ALERT_RULES},
    ]
    settings = build_job_with_save(
        spark, "rule-alerts", steps, table="alerts", store_type="parquet"
    )
    run_job(spark, settings)
    source_cols = ["station_id", MEASURED_AT, "pm10", "co2"]
    return read_job_output(spark, settings).select(
        "reading_id", "prediction", *source_cols, "model_type", "run_id"
    )


def scheduled_alert_append(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings and alerts per station for each of three incremental daily runs, retrying the second run."""
    readings_df = tables.air_readings(spark, folder).select(
        "reading_id", "station_id", "received_at", *ALERT_RULES
    )
    alerts_table = VersionedTable(spark, new_folder_path(spark, "daily-alerts"))
    for cutoff in ALERT_RUN_TIMES:
        append_new_alerts(
            readings_df,
            "received_at",
            RuleClassifier(ALERT_RULES),
            alerts_table,
            cutoff,
        )
    count_exprs = F.count("*").alias("n_readings"), F.sum("prediction").alias(
        "n_alerts"
    )
    return alerts_table.read().groupBy("run_number", "station_id").agg(*count_exprs)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save two models to one experiment and batch score all detector readings with the latest."""
    readings_df = tables.read_detector_readings(spark, folder)
    base_path = new_folder_path(spark, "batch-scoring")
    history = RunHistory(spark, f"{base_path}/history")
    store = FolderStore(spark, f"{base_path}/tables")
    _record_alarm_model(history, readings_df, ["temperature_c"])
    _record_alarm_model(history, readings_df, CHANNELS)
    score_table(
        Scorer.load(history, ALARM_SCORE_EXPERIMENT),
        readings_df.drop("fire_alarm"),
        store,
        "predictions",
    )
    return store.read("predictions").select(
        "serial_number", "device_id", "utc", "prediction", "prediction_time"
    )


def score_prediction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score all valid requests with a saved model. Invalid requests are quarantined with a rejection reason."""
    base_path = new_folder_path(spark, "request-scoring")
    history = RunHistory(spark, f"{base_path}/history")
    store = FolderStore(spark, f"{base_path}/tables")
    _record_alarm_model(history, tables.read_detector_readings(spark, folder), CHANNELS)
    field_to_column = {field: column for column, field in tables.CHANNEL_FIELDS.items()}
    layout = RequestLayout(
        "request_id",
        "request_json",
        tables.RECORD_FIELDS,
        {**field_to_column, "UTC": "utc"},
        time="UTC",
    )
    requests_df = tables.read_json_table(spark, folder, "prediction_requests")
    score_requests(
        Scorer.load(history, ALARM_SCORE_EXPERIMENT),
        requests_df,
        layout,
        store,
        "predictions",
        "rejected",
    )
    return store.read("predictions").select(
        "request_id", "record_index", "day_ahead", "utc", "prediction"
    )
