"""Particulate matter forecasts, using either a global multivariate model or a univariate model per station."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import add_hours, hours_between
from sensorloom.models.predictor import train
from sensorloom.operators.forecasts import generate_future_periods
from sensorloom.operators.series import Series
from sensorloom.plans.job import run_job
from sensorloom.preparation import SPLIT
from sensorloom.preparation.prepared import FittedPreparation, Prepared
from sensorloom.preparation.recipes import Preparation
from sensorloom.preparation.scaler import Scaler
from sensorloom.preparation.splits import TEST, TRAIN, split_by_position
from sensorloom.preparation.targets import NumberTarget
from sensorloom.queries.job_settings import build_training_job
from sensorloom.queries.tables import MEASURED_AT, hourly_pm2_5, read_finite_readings
from sensorloom.storage import materialize

STATION_HOURS = {"time": "hour_start", "series_by": ["station_id"]}


def _prepare_hourly_series(hourly_df: DataFrame, split: Column) -> Prepared:
    """Prepare hourly PM2.5 as the unscaled target of a time-series model with no exogenous features."""
    fitted = FittedPreparation(
        Scaler.identity([]), [NumberTarget("actual")], "actual", **STATION_HOURS
    )
    return Prepared.counted(
        fitted.transform(materialize(hourly_df.withColumn(SPLIT, split))), fitted
    )


def _forecast_with_arima(
    hourly_df: DataFrame, split: Column, **arima_params: tuple[int, ...]
) -> DataFrame:
    dataset = _prepare_hourly_series(hourly_df, split)
    return train(dataset, "arima", arima_params, "time_series").predict(
        dataset.test_rows()
    )


def boosted_forecast_4h(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast PM10 four hours ahead with gradient-boosted trees for each station's held-out and latest readings."""
    features = ["pm10", "temperature", "humidity"]
    series = {"key": "reading_id", "time": MEASURED_AT, "series_by": ["station_id"]}
    preparation = Preparation(
        "pm10",
        features=features,
        horizons="4h",
        scale_on=None,
        scale_target_on=None,
        **series
    )
    dataset = preparation.fit(read_finite_readings(spark, folder, *features))
    params = {"n_estimators": 10, "learning_rate": 0.3, "max_depth": 4}
    scored = train(dataset, "boosted_trees", params).predict(dataset.held_out_rows())
    forecast = F.col("prediction_4h").alias("prediction")
    return scored.select(
        "reading_id", "station_id", F.col(SPLIT).alias("split"), "target_4h", forecast
    )


def trend_season_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last 20% of each station's hourly PM2.5 with a trend and seasonality model in a tracked job."""
    prepare_config = {
        "target": "actual",
        "features": [],
        "split": "ordered",
        "scale_target_on": None,
        **STATION_HOURS,
    }
    settings = build_training_job(
        spark,
        "trend-and-season",
        None,
        prepare_config,
        {"task": "time_series", "model": "trend_season"},
    )
    result = run_job(
        spark,
        settings,
        {"rows": materialize(hourly_pm2_5(spark, folder).drop("n_hours"))},
    )
    return result["rows"].select(
        "station_id", "hour_start", "actual", "trend", "season", "prediction"
    )


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast PM2.5 for the 24 hours after each station's last hour, fitting trend and seasonality on all history."""
    dataset = _prepare_hourly_series(hourly_pm2_5(spark, folder), F.lit(TRAIN))
    history_df = dataset.rows.select("station_id", "hour_start")
    future_df = generate_future_periods(
        history_df, Series("hour_start", ["station_id"]), periods=24, grain="hour"
    )
    return train(dataset, "trend_season", task="time_series").score(future_df)


def arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last 20% of each station's hourly PM2.5 with a per-station ARIMA(1,1,1) model."""
    row_index = (
        F.row_number().over(Window.partitionBy("station_id").orderBy("hour_start")) - 1
    )
    split = split_by_position(row_index, F.col("n_hours"), 0.2)
    scored = _forecast_with_arima(hourly_pm2_5(spark, folder), split, order=(1, 1, 1))
    coefficients = [F.col(name)[0].alias(name) for name in ("ar", "ma")]
    return scored.select(
        "station_id", "hour_start", "step_ahead", "actual", *coefficients, "prediction"
    )


def seasonal_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each station's last day of hourly PM2.5 using seasonal ARIMA with a 24-hour period.

    Seasonal models require evenly spaced observations, so missing hours are forward-filled.
    """
    window = Window.partitionBy("station_id")
    hour = F.col("hour_start")
    gap_hours = F.coalesce(
        hours_between(hour, F.lead(hour).over(window.orderBy(hour))).cast("int") - 1,
        F.lit(0),
    )
    hourly_df = hourly_pm2_5(spark, folder).withColumns(
        {"absent": gap_hours, "last_hour": F.max(hour).over(window)}
    )
    filled_df = hourly_df.withColumn("later", F.explode(F.sequence(F.lit(0), "absent")))
    filled_df = filled_df.withColumn("hour_start", add_hours(hour, F.col("later")))
    split = F.when(hour > add_hours("last_hour", -24), TEST).otherwise(TRAIN)
    scored = _forecast_with_arima(
        filled_df, split, order=(1, 1, 1), seasonal_order=(0, 1, 0, 24)
    )
    return scored.select(
        "station_id", "step_ahead", "hour_start", "actual", "prediction"
    )
