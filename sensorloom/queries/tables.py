"""Readers for the sensor network's tables, and derived views shared by several analyses."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.numeric import is_finite, measured
from sensorloom.functions.times import bucket_start, utc_date
from sensorloom.operators.ordering import INDEX, with_index
from sensorloom.operators.partitioning import lookup_join
from sensorloom.operators.series import Series
from sensorloom.preparation.prepared import Prepared
from sensorloom.preparation.recipes import Preparation
from sensorloom.session import allow_duplicate_json_keys
from sensorloom.sources.folders import FolderStore
from sensorloom.storage import materialize

MEASURED_AT = "dateissuedutc"
MEASURES = ["pm10", "pm2_5", "co2", "temperature", "humidity"]
POLLUTANTS = ["pm10", "pm2_5", "co2"]
STATION_SERIES = Series(MEASURED_AT, ["station_id"], ["reading_id"])
STATION_VERSIONS = Series(MEASURED_AT, ["station_id"], ["received_at", "reading_id"])

# Maps the column name of each of the twelve detector channels to its field name in device payloads.
CHANNEL_FIELDS = {
    "temperature_c": "Temperature[C]",
    "humidity_pct": "Humidity[%]",
    "tvoc_ppb": "TVOC[ppb]",
    "eco2_ppm": "eCO2[ppm]",
    "raw_h2": "Raw H2",
    "raw_ethanol": "Raw Ethanol",
    "pressure_hpa": "Pressure[hPa]",
    "pm1_0": "PM1.0",
    "pm2_5": "PM2.5",
    "nc0_5": "NC0.5",
    "nc1_0": "NC1.0",
    "nc2_5": "NC2.5",
}
CHANNELS = list(CHANNEL_FIELDS)
RECORD_FIELDS = {
    "Serial Number": "integer",
    "UTC": "integer",
    **dict.fromkeys(CHANNEL_FIELDS.values(), "number"),
    "CNT": "integer",
}

ALERT_RULES = {"pm10": {">": 100}, "co2": {">": 1000}}
NEW_DATA_FROM = "2025-03-16"
REPORT_TIME = "2025-04-01"
MIN_SERIES_HOURS = 100

AIR_PREPARATION = {"features": MEASURES, "key": "reading_id", "time": MEASURED_AT}
DETECTOR_PREPARATION = {"features": CHANNELS, "key": "serial_number", "time": "utc"}
ALARM_PREPARATION = {
    **DETECTOR_PREPARATION,
    "target": "fire_alarm",
    "task": "classification",
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return FolderStore(spark, folder).read(table)


def read_json_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table containing JSON strings, allowing duplicate JSON keys in the session by default."""
    allow_duplicate_json_keys(spark)
    return read(spark, folder, table)


def air_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "air_readings")


def with_station_attributes(
    df: DataFrame, folder: str, *attribute_cols: str
) -> DataFrame:
    """Left-join the given station attributes on ``station_id``. Unknown stations get nulls."""
    return lookup_join(
        df,
        read(df.sparkSession, folder, "stations").select("station_id", *attribute_cols),
        ["station_id"],
    )


def read_finite_readings(
    spark: SparkSession, folder: str, value_col: str, *extra_cols: str
) -> DataFrame:
    """Return the ID, station, timestamp and requested columns of readings where ``value_col`` is finite."""
    readings_df = air_readings(spark, folder).filter(is_finite(value_col))
    return readings_df.select(
        "reading_id", "station_id", MEASURED_AT, value_col, *extra_cols
    )


def read_detector_readings(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    """Return detector readings matching a SQL condition, deduplicated because some are loaded twice."""
    return materialize(
        read(spark, folder, "smoke_readings").filter(condition).distinct()
    )


def prepare_air_readings(
    spark: SparkSession, folder: str, target: str | None = None, **settings: Any
) -> Prepared:
    """Prepare air readings with the five measures as standardized features."""
    return Preparation(target, **{**AIR_PREPARATION, **settings}).fit(
        air_readings(spark, folder).drop("attrs")
    )


def prepare_alarm_readings(
    spark: SparkSession, folder: str, **settings: Any
) -> Prepared:
    """Prepare labelled detector readings with the twelve channels as standardized features."""
    labelled_df = read_detector_readings(spark, folder, "fire_alarm IN (0, 1)")
    return Preparation(**{**ALARM_PREPARATION, **settings}).fit(labelled_df)


def prepare_detector_readings(spark: SparkSession, folder: str) -> Prepared:
    """Prepare all detector readings with the twelve channels as standardized features and no test split."""
    return Preparation(test_share=0, **DETECTOR_PREPARATION).fit(
        read_detector_readings(spark, folder)
    )


def pollution_means(df: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
    """Average each pollutant per group, ignoring sensor dropouts. Groups missing any pollutant are dropped."""
    return (
        df.groupBy(*group_cols)
        .agg(*[F.avg(measured(name)).alias(name) for name in POLLUTANTS])
        .dropna()
    )


def prepare_station_days(spark: SparkSession, folder: str) -> Prepared:
    """Prepare standardized pollutant means per station and UTC day, with row IDs ordered by station and day."""
    daily_df = pollution_means(
        air_readings(spark, folder),
        ["station_id", utc_date(MEASURED_AT).alias("reading_day")],
    )
    indexed_df = with_index(daily_df, ["station_id", "reading_day"]).withColumnRenamed(
        INDEX, "day_id"
    )
    return Preparation(features=POLLUTANTS, key="day_id", test_share=0).fit(indexed_df)


def hourly_pm2_5(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean PM2.5 as ``actual`` per station and ``hour_start``, for stations with ``n_hours`` of at least 100.

    The result has at most one row per station and hour, so downstream windows can safely partition by station.
    """
    hour_start = bucket_start(MEASURED_AT, "hour").alias("hour_start")
    hourly_df = (
        air_readings(spark, folder)
        .groupBy("station_id", hour_start)
        .agg(F.avg(measured("pm2_5")).alias("actual"))
    )
    with_counts_df = hourly_df.dropna().withColumn(
        "n_hours", F.count("*").over(Window.partitionBy("station_id"))
    )
    return with_counts_df.filter(F.col("n_hours") >= MIN_SERIES_HOURS)
