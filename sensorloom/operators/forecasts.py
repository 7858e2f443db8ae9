"""Forecast post-processing: generate future rows and timestamps, and compare forecasts with actuals."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, columns
from sensorloom.functions.horizons import split_horizons, horizon_hours, parse_horizons
from sensorloom.functions.numeric import finite, finite_or_zero, is_finite
from sensorloom.functions.times import advanced, as_timestamp, add_time_buckets
from sensorloom.operators.ordering import last_per_key
from sensorloom.operators.partitioning import balanced_join
from sensorloom.operators.series import Series
from sensorloom.storage import materialize

SECONDS_PER_DAY = 86_400


def expand_horizons(
    df: DataFrame,
    time_col: str,
    target_col: str,
    horizons: str | Column,
    predictions: str | Column,
) -> DataFrame:
    """Keep every row and add one forecast row per valid horizon, so that history and forecasts share a timeline.

    ``horizons`` holds a comma-separated list and ``predictions`` holds one value per entry. Forecast rows have a
    shifted timestamp and a null target, and set ``forecast_horizon``, ``is_forecast`` and ``prediction``.
    ``horizon_index`` is the entry's 1-based position, or 0 for the original row.
    """
    padded_horizons = F.array_prepend(
        F.coalesce(split_horizons(horizons), F.array()), F.lit(None)
    )
    horizon_cols = ["horizon_index", "forecast_horizon"]
    exploded_df = df.drop(*horizon_cols).select(
        "*", F.posexplode(padded_horizons).alias(*horizon_cols)
    )
    is_forecast = F.col("horizon_index") > 0
    hours = F.col("_hours")
    forecast_cols = {
        time_col: advanced(df, time_col, F.when(is_forecast, hours).otherwise(0)),
        target_col: F.when(~is_forecast, column(target_col)),
        "is_forecast": F.when(is_forecast, True),
        "prediction": finite(F.get(column(predictions), F.col("horizon_index") - 1)),
    }
    valid_df = exploded_df.withColumn(
        "_hours", horizon_hours(F.col("forecast_horizon"))
    ).filter(~is_forecast | hours.isNotNull())
    return valid_df.withColumns(forecast_cols).drop("_hours")


def with_horizon_columns(
    df: DataFrame,
    time_col: str,
    horizons: str | Column,
    predictions: str | Column,
    requested_horizons: str | Iterable[str],
) -> DataFrame:
    """Add ``prediction_<h>`` and ``timestamp_<h>`` for each requested horizon present in a row's horizon list.

    Predictions can be mapped to horizons only if there is exactly one per listed horizon, which ``named`` flags.
    """
    horizon_array = F.col("_entries")
    prediction_array = column(predictions)
    sizes_match = F.coalesce(
        F.array_size(horizon_array) == F.array_size(prediction_array), F.lit(False)
    )
    prediction_cols, timestamp_cols = {}, {}
    for horizon in parse_horizons(requested_horizons):
        position = F.array_position(horizon_array, horizon.name).cast("int")
        has_horizon = sizes_match & (position > 0)
        prediction_cols[f"prediction_{horizon.name}"] = F.when(
            has_horizon, finite(F.get(prediction_array, position - 1))
        )
        timestamp_cols[f"timestamp_{horizon.name}"] = F.when(
            has_horizon, advanced(df, time_col, horizon.hours)
        )
    parsed_df = df.withColumn("_entries", split_horizons(horizons))
    return parsed_df.withColumns(
        {"named": sizes_match, **prediction_cols, **timestamp_cols}
    ).drop("_entries")


def add_epoch_days(epoch_seconds: Column, days: Column) -> Column:
    return F.try_add(epoch_seconds, days.cast("bigint") * SECONDS_PER_DAY)


def _repeat_last_rows(
    df: DataFrame, series: Series, n_repeats: int, index_col: str
) -> DataFrame:
    if n_repeats < 1:
        raise ValueError("At least one future row is needed")
    latest_df = series.timed(
        last_per_key(series.timed(df), series.by, series.order(df))
    )
    return latest_df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), F.lit(n_repeats)))
    )


def generate_future_days(df: DataFrame, series: Series, days: int) -> DataFrame:
    """Build future model input by repeating each series' last row per ``day_ahead`` and shifting its epoch seconds."""
    repeated_df = _repeat_last_rows(df, series, days, "day_ahead")
    return repeated_df.withColumn(
        series.time, add_epoch_days(column(series.time), F.col("day_ahead"))
    )


def generate_future_periods(
    df: DataFrame, series: Series, periods: int, grain: str
) -> DataFrame:
    """Repeat each series' last row per ``period_ahead``, timestamped at the start of that hour, day, week or month."""
    repeated_df = _repeat_last_rows(df, series, periods, "period_ahead")
    last_timestamp = as_timestamp(df, series.time, series.epoch_unit)
    return repeated_df.withColumn(
        series.time, add_time_buckets(last_timestamp, grain, F.col("period_ahead"))
    )


def comparison_timeline(
    forecasts_df: DataFrame,
    history_df: DataFrame,
    series: Series,
    value_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Join forecasts and measurements at millisecond precision into ``actual``, ``predicted`` and ``is_forecast``.

    Every forecast is kept and matched to the last measurement at its timestamp by ``series.tie_break``, if any.
    Measurements with no matching forecast are also kept. Missing values in either input are treated as 0.
    The history is joined once and materialized, so pass only the required columns.
    """
    join_keys = [*series.by, "_millis"]

    def prepare_for_join(df: DataFrame, source_col: str, output_col: str) -> DataFrame:
        valid_df = df.filter(column(series.time).isNotNull()).withColumnRenamed(
            source_col, output_col
        )
        return valid_df.withColumns(
            {
                "_millis": F.unix_millis(column(series.time)),
                output_col: finite_or_zero(output_col),
            }
        )

    predicted_df = prepare_for_join(forecasts_df, prediction_col, "predicted")
    actuals_df = prepare_for_join(history_df, value_col, "actual")
    forecast_keys_df = (
        predicted_df.select(*columns(join_keys))
        .distinct()
        .withColumn("_has_forecast", F.lit(True))
    )
    flagged_actuals_df = materialize(
        balanced_join(actuals_df, forecast_keys_df, join_keys)
    )
    matched_df = flagged_actuals_df.filter("_has_forecast").drop(
        "_has_forecast", series.time
    )
    joined_df = balanced_join(
        predicted_df,
        last_per_key(matched_df, join_keys, series.tie_break or ["actual"]),
        join_keys,
    )
    unmatched_df = flagged_actuals_df.filter("_has_forecast IS NULL").drop(
        "_has_forecast"
    )
    timeline_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return timeline_df.withColumn("is_forecast", F.col("actual").isNull()).drop(
        "_millis"
    )


def join_actuals(
    forecasts_df: DataFrame,
    history_df: DataFrame,
    series: Series,
    value_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Inner join each forecast to the last measurement at its timestamp as ``actual``, where both values are finite."""
    join_keys = [*series.by, series.time]
    deduped_df = last_per_key(
        series.timed(history_df).select(*columns([*series.columns, value_col])),
        join_keys,
        series.tie_break,
    )
    actuals_df = deduped_df.filter(is_finite(value_col)).select(
        *columns(join_keys), column(value_col).alias("actual")
    )
    return balanced_join(
        series.timed(forecasts_df).filter(is_finite(prediction_col)),
        actuals_df,
        join_keys,
        "inner",
    )
