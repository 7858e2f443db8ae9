"""Streaming jobs that each process a stored table in multiple micro-batches.

Each job stores its checkpoint and output tables in the ``home`` directory (a new one by default). A job restarted
with the same ``home`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.numeric import is_finite
from sensorloom.functions.rules import rules_from_settings
from sensorloom.functions.times import instant
from sensorloom.plans.scoring import Scorer
from sensorloom.plans.training import train_and_save_model
from sensorloom.preparation.cleaning import drop_incomplete
from sensorloom.queries import tables
from sensorloom.queries.tables import MEASURED_AT, STATION_SERIES
from sensorloom.session import allow_duplicate_json_keys, estimate_task_count
from sensorloom.sources.folders import FolderStore
from sensorloom.storage import new_folder_path
from sensorloom.streaming import alerts, forecast_errors, ingest, summaries
from sensorloom.streaming.feeds import backfill_feed
from sensorloom.streaming.output import StreamOutput, await_all
from sensorloom.tracking import RunHistory

READING_SCHEMA = "reading_id bigint, station_id bigint, dateissuedutc timestamp, received_at timestamp"
DETECTOR_SCHEMA = """serial_number bigint, device_id bigint, utc bigint, temperature_c double, humidity_pct double,
    tvoc_ppb bigint, eco2_ppm bigint, raw_h2 bigint, raw_ethanol bigint, pressure_hpa double, pm1_0 double,
    pm2_5 double, nc0_5 double, nc1_0 double, nc2_5 double"""
DOCUMENT_SCHEMA = (
    "doc_key string, collection_name string, stored_at timestamp, doc_json string"
)
FORECAST_SCHEMA = """station_id bigint, dateissuedutc timestamp, forecast_horizon string, prediction double,
    run_id string, prediction_time timestamp"""

ROWS_PER_STATE_PARTITION = 500_000
STATIONS_PER_BUCKET = 100_000


def _create_stateful_output(
    spark: SparkSession, folder: str, table: str, home: str
) -> StreamOutput:
    """Create a stream output whose state partition count is based on the source table's row count."""
    row_count = tables.read(spark, folder, table).count()
    return StreamOutput(
        spark,
        home,
        state_partitions=estimate_task_count(
            spark, row_count, ROWS_PER_STATE_PARTITION
        ),
    )


def _station_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the number of buckets per day for a table with one row per station and hour."""
    return 1 + tables.read(spark, folder, "stations").count() // STATIONS_PER_BUCKET


def _read_table_stream(
    output: StreamOutput, folder: str, table: str, schema: str, arrival_col: str
) -> DataFrame:
    path = FolderStore(output.spark, folder).location(table)
    return backfill_feed(
        output.spark, path, schema, arrival_col, f"{output.folder}/feeds/{table}"
    )


def _read_air_stream(
    output: StreamOutput, folder: str, *measure_cols: str
) -> DataFrame:
    schema = ", ".join([READING_SCHEMA, *[f"{name} double" for name in measure_cols]])
    return _read_table_stream(output, folder, "air_readings", schema, "received_at")


def _read_forecast_stream(output: StreamOutput, folder: str) -> DataFrame:
    return _read_table_stream(
        output, folder, "saved_forecasts", FORECAST_SCHEMA, "prediction_time"
    )


def stream_rule_alerts(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Emit threshold alerts for streaming readings, enriched with station name and district."""
    output = StreamOutput(spark, home or new_folder_path(spark, "live-alerts"))
    rules = tables.ALERT_RULES
    stations_df = tables.read(spark, folder, "stations").select(
        "station_id", "station_name", "district"
    )
    stream_df = _read_air_stream(output, folder, *rules)
    await_all(
        alerts.raise_rule_alerts(
            stream_df, output, rules_from_settings(rules), stations_df, ["station_id"]
        )
    )
    return output.read(alerts.ALERTS).select(
        "reading_id", *stations_df.columns, MEASURED_AT, "fired_by", "fired_value"
    )


def stream_anomaly_alerts(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Emit one alert per streaming detector reading flagged as anomalous by a saved model of normal air."""
    output = _create_stateful_output(
        spark,
        folder,
        "smoke_readings",
        home or new_folder_path(spark, "live-anomalies"),
    )
    history = RunHistory(spark, f"{output.folder}/history")
    if not history.has_model("normal-air"):
        normal_df = drop_incomplete(
            tables.read_detector_readings(spark, folder, "fire_alarm = 0"),
            tables.CHANNELS,
        )
        train_and_save_model(
            history, "normal-air", normal_df, "elliptic", **tables.DETECTOR_PREPARATION
        )
    predictor = Scorer.load(history, "normal-air").predictor
    stream_df = _read_table_stream(
        output, folder, "smoke_readings", DETECTOR_SCHEMA, "utc"
    )
    await_all(
        alerts.raise_anomaly_alerts(
            stream_df, output, predictor, "serial_number", ["device_id", "utc"]
        )
    )
    return output.read(alerts.ALERTS)


def stream_model_scoring(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Predict the air quality index for each streaming reading using a saved linear model."""
    output = StreamOutput(spark, home or new_folder_path(spark, "live-scoring"))
    history = RunHistory(spark, f"{output.folder}/history")
    if not history.has_model("live-index"):
        historical_df = tables.air_readings(spark, folder).filter(
            F.col(MEASURED_AT) < instant(tables.NEW_DATA_FROM)
        )
        train_and_save_model(
            history,
            "live-index",
            historical_df,
            "linear",
            target="aqi",
            **tables.AIR_PREPARATION,
        )
    stream_df = _read_air_stream(output, folder, *tables.MEASURES)
    await_all(alerts.score_feed(stream_df, output, Scorer.load(history, "live-index")))
    return output.read(alerts.PREDICTIONS).select(
        "reading_id", "station_id", "prediction", "prediction_time"
    )


def stream_hourly_averages(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Maintain hourly PM10 and PM2.5 averages per station, excluding readings that arrive over two hours late."""
    output = StreamOutput(spark, home or new_folder_path(spark, "live-averages"))
    pm_cols = ["pm10", "pm2_5"]
    stream_df = _read_air_stream(output, folder, *pm_cols)
    n_buckets = _station_bucket_count(spark, folder)
    await_all(
        summaries.keep_averages(
            stream_df,
            output,
            STATION_SERIES,
            "received_at",
            pm_cols,
            key_buckets=n_buckets,
        )
    )
    averages_df = output.read(summaries.AVERAGES)
    return averages_df.select(
        "station_id", F.col("bucket_start").alias("hour_start"), "n_readings", *pm_cols
    )


def stream_station_freshness(
    spark: SparkSession,
    folder: str,
    home: str | None = None,
    now: str = tables.REPORT_TIME,
) -> DataFrame:
    """Track each station's latest measurement in the stream and flag stale stations."""
    output = _create_stateful_output(
        spark, folder, "air_readings", home or new_folder_path(spark, "live-freshness")
    )
    await_all(
        summaries.keep_freshness(
            _read_air_stream(output, folder), output, STATION_SERIES, now
        )
    )
    return output.read(summaries.FRESHNESS)


def stream_document_ingest(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Ingest streaming documents and return the outcome of each: a typed reading or a quarantine reason."""
    allow_duplicate_json_keys(spark)
    output = StreamOutput(spark, home or new_folder_path(spark, "live-documents"))
    layout = ingest.DocumentLayout(
        "doc_json", "station", "TimeInstant", {"pm10": "PM10", "pm2_5": "PM2.5"}
    )
    stream_df = _read_table_stream(
        output, folder, "sensor_documents", DOCUMENT_SCHEMA, "stored_at"
    )
    await_all(ingest.ingest_documents(stream_df, output, layout))
    readings_df = output.read(ingest.READINGS).withColumn("outcome", F.lit("ok"))
    outcomes_df = readings_df.unionByName(
        output.read(ingest.QUARANTINE), allowMissingColumns=True
    )
    return outcomes_df.select(
        "doc_key", "outcome", "station", "measured_at", *layout.measures
    )


def stream_forecast_upsert(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Upsert the stream of saved forecasts, keeping the latest per station, time and horizon."""
    output = StreamOutput(spark, home or new_folder_path(spark, "live-forecasts"))
    stream_df = _read_forecast_stream(output, folder).filter(is_finite("prediction"))
    n_buckets = _station_bucket_count(spark, folder)
    key_cols = ["station_id", "forecast_horizon"]
    order_cols = ["prediction_time", "prediction", "run_id"]
    await_all(
        summaries.keep_newest(
            stream_df, output, key_cols, MEASURED_AT, order_cols, key_buckets=n_buckets
        )
    )
    return output.read(summaries.CURRENT).select(stream_df.columns)


def stream_forecast_errors(
    spark: SparkSession, folder: str, home: str | None = None
) -> DataFrame:
    """Compute forecast errors with a stream-stream join of forecasts and on-time readings on station and time."""
    output = _create_stateful_output(
        spark, folder, "air_readings", home or new_folder_path(spark, "live-errors")
    )
    on_time_df = _read_air_stream(output, folder, "pm10").filter(
        summaries.is_on_time(MEASURED_AT, "received_at")
    )
    actuals_df = on_time_df.withColumnRenamed("pm10", "actual").drop("received_at")
    await_all(
        forecast_errors.join_forecasts_with_actuals(
            _read_forecast_stream(output, folder), actuals_df, output, STATION_SERIES
        )
    )
    result_cols = [
        "reading_id",
        "run_id",
        "forecast_horizon",
        "prediction",
        "actual",
        "forecast_error",
    ]
    return output.read(forecast_errors.ERRORS_TABLE).select(
        "station_id", MEASURED_AT, *result_cols
    )
