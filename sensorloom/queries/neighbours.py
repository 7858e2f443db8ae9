"""Nearest-neighbour search and outlier detection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.base import ANOMALY, as_points
from sensorloom.models.predictor import train
from sensorloom.operators import explore
from sensorloom.operators.neighbours import knn_join
from sensorloom.preparation import SPLIT
from sensorloom.preparation.prepared import Prepared
from sensorloom.preparation.splits import TEST, TRAIN
from sensorloom.queries.tables import (
    MEASURED_AT,
    prepare_air_readings,
    prepare_detector_readings,
    prepare_station_days,
)

_PAIR_COLUMNS = ["id", "rank", "neighbour_id", "distance"]


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact five nearest neighbours in the training set for each of the latest 20% of readings."""
    prepared = prepare_air_readings(spark, folder, split="ordered")
    pairs_df = knn_join(
        as_points(prepared.test_rows()), as_points(prepared.training_rows()), 5
    )
    return pairs_df.select(_PAIR_COLUMNS).toDF(
        "reading_id", "neighbour_rank", "neighbour_id", "distance"
    )


def nearest_neighbours_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours per detector reading in 12 dimensions, pruning unlikely regions."""
    points = as_points(prepare_detector_readings(spark, folder).rows)
    pairs_df = knn_join(points, points, 5, exclude_self=True, slack=1.0)
    return pairs_df.select(_PAIR_COLUMNS).toDF(
        "serial_number", "neighbour_rank", "neighbour_serial", "distance"
    )


def local_outlier_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Score the last week's station-days by local outlier factor against their 20 nearest training neighbours."""
    station_days = prepare_station_days(spark, folder)
    n_neighbours = 20
    split = F.when(F.col("reading_day") < "2025-03-25", TRAIN).otherwise(TEST)
    station_days = Prepared.counted(
        station_days.rows.withColumn(SPLIT, split), station_days.fitted
    )
    test_df = station_days.test_rows().filter(
        F.lit(station_days.n_train > n_neighbours)
    )
    scored_df = train(
        station_days, "local_outlier_factor", {"n_neighbors": n_neighbours}
    ).predict(test_df)
    return scored_df.select("station_id", "reading_day", "lof", "prediction")


def _score_test_rows(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    prepared = prepare_air_readings(spark, folder, split="ordered", scale_on="train")
    predictor = train(prepared, model_name, {"contamination": 0.05})
    threshold = F.lit(predictor.models[0].threshold).alias("threshold")
    return predictor.predict(prepared.test_rows()).select(
        "reading_id", "station_id", "score", threshold, "prediction"
    )


def elliptic_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest 20% of readings with an elliptic envelope fitted on earlier readings (5% contamination)."""
    return _score_test_rows(spark, folder, "elliptic")


def one_class_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest 20% of readings with a one-class SVM fitted on earlier readings (5% contamination)."""
    return _score_test_rows(spark, folder, "one_class_svm")


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean PM2.5 of normal and anomalous readings per station and day."""
    prepared = prepare_air_readings(spark, folder, test_share=0)
    scored_df = train(prepared, "elliptic", {"contamination": 0.05}).predict(
        prepared.rows
    )
    return explore.anomaly_timeline(
        scored_df,
        F.col("prediction") == ANOMALY,
        MEASURED_AT,
        "pm2_5",
        "day",
        ["station_id"],
    )
