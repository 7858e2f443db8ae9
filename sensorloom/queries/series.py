"""Time series queries: sampling intervals, lag features, forecast targets and future rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.numeric import is_finite
from sensorloom.functions.text import fill_unknown
from sensorloom.operators import forecasts, series
from sensorloom.queries.tables import (
    MEASURED_AT,
    STATION_SERIES,
    air_readings,
    read,
    read_finite_readings,
    with_station_attributes,
)


def moving_average_7(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a trailing seven-point moving average of PM2.5 per station."""
    readings_df = air_readings(spark, folder).select(
        "reading_id", "station_id", MEASURED_AT, "pm2_5"
    )
    return series.with_moving_average(readings_df, STATION_SERIES, "pm2_5", 7).drop(
        "pm2_5"
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add per-station PM2.5 lag features for autoregressive models."""
    lagged_df = series.with_lags(
        read_finite_readings(spark, folder, "pm2_5"),
        STATION_SERIES,
        "pm2_5",
        [1, 2, 3, 24],
    )
    return lagged_df.drop(MEASURED_AT)


def sampling_step(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and maximum sampling interval per station."""
    return series.summarize_sampling_intervals(
        air_readings(spark, folder), STATION_SERIES
    )


def sampling_step_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the median sampling interval per site type with a quantile sketch over its stations' intervals."""
    gaps_df = with_station_attributes(
        series.compute_time_gaps(air_readings(spark, folder), STATION_SERIES).dropna(),
        folder,
        "site_type",
    )
    return gaps_df.groupBy(fill_unknown("site_type").alias("site_type")).agg(
        F.count("*").alias("n_gaps"),
        F.percentile_approx("gap_ms", 0.5, 1000).alias("median_gap_ms"),
    )


def forecast_targets_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Add per-station PM10 forecast targets for the 1h, 6h and 1d horizons."""
    readings_df = read_finite_readings(spark, folder, "pm10")
    targets_df = series.with_forecast_targets(
        readings_df, STATION_SERIES, "pm10", "1h,6h,1d"
    )
    return targets_df.select(
        *readings_df.columns, "target_1h", "target_6h", "target_1d", "is_latest"
    )


def forecast_targets_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """Add temperature forecast targets to a single time series with no partition key."""
    readings_df = read(spark, folder, "smoke_readings").filter(
        is_finite("temperature_c")
    )
    deduplicated_df = readings_df.select(
        "serial_number", "utc", "temperature_c"
    ).distinct()
    series_spec = series.Series("utc", tie_break=["serial_number"], epoch_unit="s")
    targets_df = series.with_forecast_targets(
        deduplicated_df, series_spec, "temperature_c", ["1h", "6h"]
    )
    horizon_cols = ["shift_1h", "shift_6h", "target_1h", "target_6h"]
    return targets_df.select(
        "serial_number", "row_index", "temperature_c", *horizon_cols
    )


def expand_horizon_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode raw multi-horizon model output into a timeline of scored rows and future rows."""
    outputs_df = read(spark, folder, "horizon_outputs")
    expanded_df = forecasts.expand_horizons(
        outputs_df, MEASURED_AT, "pm10", "horizons", "predictions"
    )
    forecast_cols = ["forecast_horizon", "is_forecast", "prediction"]
    return expanded_df.select(
        "output_id", "horizon_index", "station_id", MEASURED_AT, "pm10", *forecast_cols
    )


def horizon_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Convert raw multi-horizon model output to wide format, with prediction and forecast time columns per horizon."""
    outputs_df = read(spark, folder, "horizon_outputs")
    wide_df = forecasts.with_horizon_columns(
        outputs_df, MEASURED_AT, "horizons", "predictions", ["1h", "6h", "1d"]
    )
    return wide_df.drop(*set(outputs_df.columns) - {"output_id"})


def extend_future_days(spark: SparkSession, folder: str) -> DataFrame:
    """Generate seven days of future input rows per detector by forward-filling its latest reading."""
    forward_fill_cols = [
        "serial_number",
        "temperature_c",
        "humidity_pct",
        "tvoc_ppb",
        "pm2_5",
    ]
    readings_df = read(spark, folder, "smoke_readings").select(
        "device_id", "utc", *forward_fill_cols
    )
    future_df = forecasts.generate_future_days(
        readings_df, series.Series("utc", ["device_id"], ["serial_number"]), 7
    )
    return future_df.select("device_id", "day_ahead", "utc", *forward_fill_cols)
