"""Unsupervised learning queries: clustering, cluster quality metrics, PCA and topic modelling."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.models.base import as_points
from sensorloom.models.dbscan import run_dbscan
from sensorloom.models.predictor import train
from sensorloom.models.reduction import extract_text_topics
from sensorloom.operators.cluster_quality import (
    estimate_silhouette,
    compute_separation_scores,
    compute_silhouettes,
)
from sensorloom.operators.small_tables import small_table
from sensorloom.preparation.recipes import Preparation
from sensorloom.queries import tables
from sensorloom.storage import materialize

log = logging.getLogger(__name__)


def _points_by_level(spark: SparkSession, folder: str) -> DataFrame:
    labelled = tables.air_readings(spark, folder).filter(F.col("aqi_level").isNotNull())
    return as_points(
        Preparation(**tables.AIR_PREPARATION).fit(labelled).rows,
        F.col("aqi_level").alias("cluster"),
    )


def cluster_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Davies-Bouldin and Calinski-Harabasz scores, treating air-quality levels as clusters."""
    scores = compute_separation_scores(
        _points_by_level(spark, folder), len(tables.MEASURES)
    )
    schema = "n_points bigint, n_clusters int, davies_bouldin double, calinski_harabasz double"
    return small_table(spark, [astuple(scores)], schema)


def silhouette_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the silhouette score of the air-quality levels, as computing all pairwise distances is too expensive."""
    points = _points_by_level(spark, folder)
    counts = points.agg(
        F.count("*").alias("n_points"),
        F.count_distinct("cluster").cast("int").alias("n_clusters"),
    )
    return counts.withColumn(
        "silhouette", F.lit(estimate_silhouette(points)).cast("double")
    )


def station_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's exact silhouette score to measure how well site types separate by pollution."""
    means = tables.pollution_means(tables.air_readings(spark, folder), ["station_id"])
    labels = (
        tables.read(spark, folder, "stations")
        .select("station_id", F.col("site_type").alias("cluster"))
        .dropna()
    )
    stations = materialize(means.join(labels, "station_id"))
    points = as_points(
        Preparation(features=tables.POLLUTANTS, key="station_id").fit(stations).rows,
        "cluster",
    )
    scores = materialize(compute_silhouettes(points))
    mean_score = (
        F.lit(scores.agg(F.avg("silhouette")).first()[0])
        .cast("double")
        .alias("overall")
    )
    station_scores = points.join(scores, "id").withColumnsRenamed(
        {"id": "station_id", "cluster": "site_type"}
    )
    return station_scores.select("station_id", "site_type", "silhouette", mean_score)


def dbscan_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster station-days by pollution with DBSCAN, which finds arbitrary shapes and labels outliers as noise."""
    points = as_points(
        tables.prepare_station_days(spark, folder).rows, "station_id", "reading_day"
    )
    labelled = run_dbscan(points, len(tables.POLLUTANTS), radius=0.5, min_points=5)
    assignments = materialize(
        labelled.select("station_id", "reading_day", "point_role", "cluster")
    )
    log.info(
        "Found %d clusters besides noise",
        assignments.agg(F.max("cluster") + 1).first()[0] or 0,
    )
    return assignments


def mean_shift_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the modes of daily pollution with mean shift and assign each station-day to the nearest one."""
    dataset = tables.prepare_station_days(spark, folder)
    predictor = train(dataset, "mean_shift", {"bandwidth": 1.0})
    assignments = predictor.predict(dataset.rows).withColumnRenamed(
        "prediction", "cluster"
    )
    centre = F.get(F.lit(predictor.models[0].centres.tolist()), "cluster")
    return assignments.select(
        "station_id", "reading_day", "cluster", centre.alias("centre")
    )


def gaussian_mixture_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station-day's membership probabilities in a three-component Gaussian mixture of pollution."""
    dataset = tables.prepare_station_days(spark, folder)
    scored = train(dataset, "gaussian_mixture", {"n_components": 3}).predict(
        dataset.rows
    )
    cluster = F.col("prediction").alias("cluster")
    return scored.select(
        "station_id", "reading_day", cluster, "memberships", "log_density"
    )


def hierarchical_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the readings hierarchically and cut the tree into two, three and four clusters."""
    dataset = tables.prepare_air_readings(spark, folder, test_share=0)
    predictor = train(dataset, "hierarchical")
    cluster_cols = [predictor.models[0].cut(k).alias(f"cluster_{k}") for k in (2, 3, 4)]
    return predictor.predict(dataset.rows).select(
        "reading_id", "station_id", *cluster_cols
    )


def summary_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the readings as compact subclusters, then group those into three clusters."""
    dataset = tables.prepare_air_readings(spark, folder, test_share=0)
    scored = train(
        dataset, "summary_clusters", {"n_clusters": 3, "threshold": 0.5}
    ).predict(dataset.rows)
    cluster = F.col("prediction").alias("cluster")
    return scored.select(
        "reading_id", "station_id", "subcluster", "subcluster_size", cluster
    )


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the detector readings onto their first two principal components, e.g. for a cluster plot."""
    dataset = tables.prepare_detector_readings(spark, folder)
    pca = train(dataset, "pca", {"n_components": 2})
    component_cols = [F.col("prediction")[i - 1].alias(f"pc{i}") for i in (1, 2)]
    explained_variance = enumerate(pca.models[0].explained.tolist(), 1)
    variance_cols = [
        F.lit(ratio).alias(f"explained_{i}") for i, ratio in explained_variance
    ]
    return pca.predict(dataset.rows).select(
        "serial_number", *component_cols, *variance_cols
    )


def cluster_plot_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station-day's k-means cluster and 2D PCA coordinates for a cluster plot."""
    dataset = tables.prepare_station_days(spark, folder)
    kmeans = train(dataset, "kmeans", {"n_clusters": 3})
    pca = train(dataset, "pca", {"n_components": 2})
    projected = pca.predict(
        kmeans.predict(dataset.rows).withColumnRenamed("prediction", "cluster")
    )
    return projected.selectExpr(
        "station_id",
        "reading_day",
        "cluster",
        "prediction[0] AS pc1",
        "prediction[1] AS pc2",
    )


def topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ten topic weights per document with latent Dirichlet allocation (LDA)."""
    return extract_text_topics(
        tables.read(spark, folder, "documents"), "doc_id", "text", n_topics=10
    )
