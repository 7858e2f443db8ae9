"""Queries that apply the preprocessing presets. Each saves its fitted state."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom import persistence
from sensorloom.functions.times import instant
from sensorloom.preparation import FEATURES, SPLIT
from sensorloom.preparation.prepared import Prepared
from sensorloom.preparation.presets import preparation
from sensorloom.preparation.scaler import Scaler
from sensorloom.preparation.splits import is_test
from sensorloom.queries import tables
from sensorloom.queries.tables import MEASURED_AT, MEASURES
from sensorloom.storage import new_folder_path


def _prepare_and_save(rows: DataFrame, preset: str, **settings: Any) -> Prepared:
    prepared = preparation(preset, **settings).fit(rows)
    persistence.save(
        rows.sparkSession,
        prepared.fitted,
        new_folder_path(rows.sparkSession, "preparation"),
    )
    return prepared


def _scaled_feature_columns(feature_names: list[str]) -> list[Column]:
    return [
        F.col(FEATURES)[index].alias(f"z_{name}")
        for index, name in enumerate(feature_names)
    ]


def prepare_default(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardize labelled readings, encode the AQI level and hold out a random 20% for testing."""
    readings_df = tables.with_station_attributes(
        tables.air_readings(spark, folder), folder, "district"
    )
    prepared = _prepare_and_save(
        readings_df, "default", target="aqi_level", **tables.AIR_PREPARATION
    )
    label_index = prepared.fitted.targets[0].encode().cast("int").alias("label_index")
    return prepared.rows.select(
        "reading_id",
        "district",
        *_scaled_feature_columns(MEASURES),
        label_index,
        is_test().alias("is_test"),
    )


def prepare_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare readings for a 4h PM10 forecast, including battery and RSSI as features."""
    prepared = _prepare_and_save(
        tables.read_finite_readings(
            spark, folder, "pm10", "temperature", "humidity", "attrs"
        ),
        "full",
        target="pm10",
        horizons="4h",
        features=[
            "pm10",
            "temperature",
            "humidity",
            "attrs_battery",
            "attrs_signal_rssi",
        ],
        json_fields={"attrs": {"battery": "number", "signal.rssi": "number"}},
        detect_json=False,
        key="reading_id",
        time=MEASURED_AT,
        series_by=["station_id"],
    )
    feature_cols = _scaled_feature_columns(
        ["pm10", "temperature", "humidity", "battery", "rssi"]
    )
    target = prepared.fitted.targets[0].encode().alias("z_target")
    return prepared.rows.select(
        "reading_id", "station_id", F.col(SPLIT).alias("split"), *feature_cols, target
    )


def prepare_minimal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop incomplete detector rows and standardize the rest using training set statistics only."""
    readings_df = tables.read_detector_readings(spark, folder)
    prepared = _prepare_and_save(
        readings_df, "minimal", target="fire_alarm", **tables.DETECTOR_PREPARATION
    )
    features = F.col(FEATURES).alias("features")
    return prepared.rows.select(
        "serial_number", "fire_alarm", is_test().alias("is_test"), features
    )


def apply_saved_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on historical readings, save and reload it, then standardize new readings."""
    readings_df = tables.air_readings(spark, folder)
    scaler_path = new_folder_path(spark, "scaler")
    is_before_cutoff = F.col(MEASURED_AT) < instant(tables.NEW_DATA_FROM)
    persistence.save(
        spark, Scaler.fit(readings_df.filter(is_before_cutoff), MEASURES), scaler_path
    )
    new_readings_df = readings_df.filter(
        ~is_before_cutoff | F.col(MEASURED_AT).isNull()
    )
    return new_readings_df.select(
        "reading_id", *persistence.load(spark, scaler_path).scaled(new_readings_df)
    )
