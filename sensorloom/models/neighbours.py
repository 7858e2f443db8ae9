"""Nearest-neighbour models that store the training data as a distributed DataFrame and query it with a join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.models.base import PREDICTION, Model, as_points, flag_above
from sensorloom.models.outliers import upper_quantile
from sensorloom.operators.neighbours import knn_join
from sensorloom.operators.partitioning import lookup_join
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.prepared import Examples
from sensorloom.storage import materialize

# A local outlier factor above this marks an anomaly unless a contamination is given.
LOF_THRESHOLD = 1.5

_QUERY = "_query"


def as_queries(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the input with a query id that is unique even for duplicate rows, and the corresponding query points."""
    keyed_df = materialize(df.withColumn(_QUERY, F.monotonically_increasing_id()))
    return keyed_df, keyed_df.select(
        F.col(_QUERY).alias("id"), F.col(FEATURES).alias("vector")
    )


def join_query_results(keyed_df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results, at most one row per query ``id``, back to the keyed rows from ``as_queries``."""
    results = results.withColumnRenamed("id", _QUERY)
    return (
        keyed_df.drop(*set(results.columns) - {_QUERY})
        .join(results, _QUERY, "left")
        .drop(_QUERY)
    )


@persistent
@dataclass(frozen=True)
class NeighbourVote(Model):
    """Predicts the most common label among the k nearest neighbours, with its ``votes``. Ties use the lowest label."""

    points: DataFrame
    k: int

    works_on_streams = False

    def predict(self, df: DataFrame) -> DataFrame:
        keyed_df, queries = as_queries(df)
        votes = knn_join(queries, self.points, self.k).groupBy("id", "payload").count()
        prediction = F.min_by("payload", F.struct(-F.col("count"), "payload")).alias(
            PREDICTION
        )
        return join_query_results(
            keyed_df,
            votes.groupBy("id").agg(
                prediction, F.max("count").cast("int").alias("votes")
            ),
        )


@persistent
@dataclass(frozen=True)
class NeighbourMean(Model):
    """Predicts the mean label of the k nearest neighbours."""

    points: DataFrame
    k: int

    works_on_streams = False

    def predict(self, df: DataFrame) -> DataFrame:
        keyed_df, queries = as_queries(df)
        means = (
            knn_join(queries, self.points, self.k)
            .groupBy("id")
            .agg(F.avg("payload").alias(PREDICTION))
        )
        return join_query_results(keyed_df, means)


def knn_classifier(examples: Examples, n_neighbors: int = 5) -> NeighbourVote:
    return NeighbourVote(
        as_points(examples.rows, F.col(LABEL).alias("payload")), n_neighbors
    )


def knn_regressor(examples: Examples, n_neighbors: int = 5) -> NeighbourMean:
    return NeighbourMean(
        as_points(examples.rows, F.col(LABEL).alias("payload")), n_neighbors
    )


def _join_neighbour_stats(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    return lookup_join(
        pairs, stats.withColumnRenamed("id", "neighbour_id"), ["neighbour_id"], "inner"
    )


def _local_reachability_density() -> Column:
    """Return an aggregate for the inverse of the mean reachability distance, max(distance, neighbour's k-distance)."""
    return 1 / (F.avg(F.greatest("distance", "k_distance")) + 1e-10)


def _compute_outlier_factors(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    return (
        _join_neighbour_stats(pairs, stats)
        .groupBy("id")
        .agg((F.avg("density") / _local_reachability_density()).alias("lof"))
    )


@persistent
@dataclass(frozen=True)
class LocalOutlierFactor(Model):
    """Scores each row by ``lof``, the ratio of its nearest training neighbours' mean local density to its own."""

    points: DataFrame
    densities: DataFrame
    k: int
    threshold: float

    works_on_streams = False

    def predict(self, df: DataFrame) -> DataFrame:
        keyed_df, queries = as_queries(df)
        factors = _compute_outlier_factors(
            knn_join(queries, self.points, self.k), self.densities
        )
        return join_query_results(keyed_df, factors).withColumn(
            PREDICTION, flag_above(F.col("lof"), self.threshold)
        )


def local_outlier_factor(
    examples: Examples, n_neighbors: int = 20, contamination: float | str = "auto"
) -> LocalOutlierFactor:
    """Fit LOF by storing each training row's local density. New rows are compared only with training rows."""
    points = materialize(as_points(examples.rows).dropDuplicates(["id"]))
    pairs = materialize(knn_join(points, points, n_neighbors, exclude_self=True))
    k_distance = F.max_by("distance", "rank").alias("k_distance")
    neighbours = _join_neighbour_stats(
        pairs, materialize(pairs.groupBy("id").agg(k_distance))
    )
    densities = materialize(
        neighbours.groupBy("id").agg(
            k_distance, _local_reachability_density().alias("density")
        )
    )
    threshold = LOF_THRESHOLD
    if contamination != "auto":
        factors = materialize(
            _compute_outlier_factors(pairs, densities).toDF("id", "score")
        )
        threshold = upper_quantile(factors, factors.count(), contamination)
    return LocalOutlierFactor(points, densities, n_neighbors, threshold)
