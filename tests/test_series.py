"""Tests for lags, sampling intervals, forecast targets and future row generation."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorloom.operators import forecasts, series, windows
from sensorloom.operators.freshness import freshness, warn_if_stale
from sensorloom.operators.series import Series
from tests.support import NAN, assert_rows, at, collect_sorted_rows, table

STATION_SERIES = Series("time", ["station"], ["id"])


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed readings: station 0 has half the rows, thousands of tied timestamps, and spans several chunks."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 7 END AS station",
        "timestamp_seconds(CASE WHEN id BETWEEN 5000 AND 15000 THEN 5000 ELSE id END * 30) AS time",
        "double(hash(id) % 100) AS value",
    )


def test_lags_and_moving_averages_match_per_series_windows(readings, many_partitions):
    window = Window.partitionBy("station").orderBy("time", "id")
    lagged_df = series.with_lags(readings, STATION_SERIES, "value", [1, 24])
    expected_df = readings.select(
        "id", F.lag("value").over(window), F.lag("value", 24).over(window)
    )
    assert_rows(lagged_df.select("id", "lag_1", "lag_24"), expected_df)
    smoothed_df = series.with_moving_average(readings, STATION_SERIES, "value", 7)
    assert_rows(
        smoothed_df.select("id", "ma7"),
        readings.select("id", F.avg("value").over(window.rowsBetween(-6, 0))),
    )
    assert (
        max(
            size
            for _, size in smoothed_df.groupBy(F.spark_partition_id())
            .agg(F.count("ma7"))
            .collect()
        )
        < 10_000
    )


def test_forecast_targets_match_lead_within_each_series(readings, many_partitions):
    shifted_df = series.with_forecast_targets(
        readings, STATION_SERIES, "value", "4d"
    ).cache()
    window = Window.partitionBy("station").orderBy("time", "id")
    lead_value = F.when(
        F.col("station") == 0, F.lead("value", 5760).over(window)
    ).otherwise(F.lead("value", 822).over(window))
    assert_rows(
        shifted_df.select("id", "target_4d", "is_latest"),
        readings.select("id", lead_value, lead_value.isNull()),
    )
    shifted_df.unpersist()


def test_multi_horizon_forecast_targets_on_hourly_series():
    df = table("time timestamp, `PM2.5` long", [(at(hour), hour) for hour in range(48)])
    shifted_df = series.with_forecast_targets(
        df, Series("time"), "PM2.5", ["1h", "6h", "1d"]
    )
    actual_rows = collect_sorted_rows(
        shifted_df, "row_index", "target_1h", "target_6h", "target_1d", "is_latest"
    )
    assert actual_rows[0] == (0, 1, 6, 24, False) and actual_rows[46] == (
        46,
        47,
        None,
        None,
        True,
    )
    assert sum(row[-1] for row in actual_rows) == 24


def test_shift_is_at_least_one_and_assumes_hourly_sampling_without_positive_interval():
    times = {1: [0, 5, 10], 2: [3, 3, 3], 3: [0], 4: [0, 0.25, 1]}
    df = table(
        "id int, station int, time timestamp",
        [(i, s, at(h)) for s in times for i, h in enumerate(times[s])],
    )
    shifted_df = series.with_forecast_targets(df, STATION_SERIES, "id", "2h")
    assert_rows(
        shifted_df.select("station", "shift_2h").distinct(),
        [(1, 1), (2, 2), (3, 2), (4, 4)],
    )
    expected_intervals = [
        (1, 2, 18e6, 18e6),
        (2, 2, 0.0, 0.0),
        (3, 0, None, None),
        (4, 2, 1.8e6, 2.7e6),
    ]
    assert_rows(
        series.summarize_sampling_intervals(df, STATION_SERIES), expected_intervals
    )


def test_expand_horizons_preserves_epoch_unit():
    predictions = [(1_700_000_000_000, 1.0, [2.0, 3.0]), (1_700_000_000, 4.0, [NAN])]
    df = table("time long, y double, p array<double>", predictions)
    expanded_df = forecasts.expand_horizons(
        df, "time", "y", F.lit("1h,1d"), "p"
    ).select("time", "y", "prediction")
    expected_millis = [
        (1_700_000_000_000, 1.0, None),
        (1_700_003_600_000, None, 2.0),
        (1_700_086_400_000, None, 3.0),
    ]
    expected_seconds = [
        (1_700_000_000, 4.0, None),
        (1_700_003_600, None, None),
        (1_700_086_400, None, None),
    ]
    assert_rows(expanded_df, expected_millis + expected_seconds)


def test_generate_future_days_for_single_series():
    df = table("utc long, value double", [(10, 1.0), (20, None), (None, 3.0)])
    assert_rows(
        forecasts.generate_future_days(df, Series("utc"), 2),
        [(86_420, None, 1), (172_820, None, 2)],
    )
    assert (
        forecasts.generate_future_days(
            df.filter("utc IS NULL"), Series("utc"), 2
        ).count()
        == 0
    )


def test_timeline_keeps_all_forecasts_and_unmatched_duplicates(many_partitions):
    schema = "station int, time timestamp, "
    history = [
        (1, at(0), 1, 5.0),
        (1, at(0, microseconds=7), 2, None),
        (1, at(1), 3, 7.0),
        (1, at(1), 4, 8.0),
    ]
    forecast_df = table(
        schema + "prediction double",
        [(1, at(0), 6.0), (1, at(0), 6.0), (1, at(2), NAN), (1, None, 1.0)],
    )
    timeline_df = forecasts.comparison_timeline(
        forecast_df, table(schema + "id int, y double", history), STATION_SERIES, "y"
    )
    expected = [(2, 0.0, 6.0, False)] * 2 + [
        (None, None, 0.0, True),
        (3, 7.0, None, False),
        (4, 8.0, None, False),
    ]
    assert_rows(
        timeline_df.select("id", "actual", "predicted", "is_forecast"), expected
    )


def test_data_is_stale_after_two_hours(caplog):
    df = table(
        "sender string, time timestamp",
        [("a", at(0)), ("a", None), ("b", at(1)), ("c", None), ("d", at(4))],
    )
    freshness_df = freshness(df, F.col("time"), at(3), ["sender"]).drop("latest_time")
    expected_with_timestamps = [
        ("a", 2, 1, 3.0, True),
        ("b", 1, 1, 2.0, False),
        ("d", 1, 1, -1.0, False),
    ]
    assert_rows(freshness_df, [*expected_with_timestamps, ("c", 1, 0, None, None)])
    assert warn_if_stale(df, "time", at(6)) == 2 and not caplog.text
    assert warn_if_stale(df, "time", at(7)) == 3 and "3.0 hours old" in caplog.text


def test_forecast_targets_keep_partition_size_bounded(spark, monkeypatch):
    station_expr = "if(id < 8000, -1, id div 100) AS station"
    time_expr = "timestamp_seconds(id * 3600) AS time"
    df = spark.range(40_000).selectExpr(
        "id", station_expr, time_expr, "double(id) AS value"
    )
    monkeypatch.setattr(windows, "TASK_ROWS", 1000)
    shifted_df = series.with_forecast_targets(
        df, Series("time", ["station"], ["id"]), "value", "1h,6h"
    )
    window = Window.partitionBy("station").orderBy("id")
    expected_df = df.select(
        "id", *[F.lead("value", hours).over(window) for hours in (1, 6)]
    )
    assert_rows(shifted_df.select("id", "target_1h", "target_6h"), expected_df)
    sizes_df = shifted_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("target_6h")
    )
    assert max(size for _, size, _ in sizes_df.collect()) <= 2000
