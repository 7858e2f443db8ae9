"""Centroid-based clustering: k-means, Ward hierarchical clustering and clustering of subcluster summaries."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import grid_cell, squared_distance
from sensorloom.models.base import PREDICTION, Model, warn_if_not_converged
from sensorloom.operators.matrices import map_vectors, sum_over_batches
from sensorloom.operators.partitioning import lookup_join
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, ROW_ID
from sensorloom.preparation.prepared import Examples
from sensorloom.storage import materialize

# Above this many coordinates, Spark's generated code becomes too large for the JVM to compile.
_MAX_INLINED_TERMS = 96


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of and distance to each point's nearest centre. Identical points get identical results."""
    nearest = np.zeros(len(points))
    min_sq_dists = np.full(len(points), np.inf)
    by_axis = np.ascontiguousarray(points.T)
    for index, centre in enumerate(centres):
        sq_dists = sum(
            (values - coordinate) ** 2 for values, coordinate in zip(by_axis, centre)
        )
        nearest[sq_dists < min_sq_dists] = index
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    return np.column_stack([nearest, np.sqrt(min_sq_dists)])


@persistent
@dataclass(frozen=True)
class Centres(Model):
    """Assigns each row to its nearest centre and adds the Euclidean ``distance`` to it."""

    centres: np.ndarray

    def predict(self, rows: DataFrame) -> DataFrame:
        centres = self.centres
        if centres.size <= _MAX_INLINED_TERMS:
            scored = rows.withColumn(
                "_squares",
                F.array(*[squared_distance(FEATURES, centre) for centre in centres]),
            )
            min_sq_dist = F.array_min("_squares")
            outputs = {
                PREDICTION: (F.array_position("_squares", min_sq_dist) - 1).cast("int"),
                "distance": F.sqrt(min_sq_dist),
            }
            return scored.withColumns(outputs).drop("_squares")
        nearest = map_vectors(
            FEATURES, lambda points: nearest_centre(points, centres), "array<double>"
        )
        outputs = {
            PREDICTION: F.col("_nearest")[0].cast("int"),
            "distance": F.col("_nearest")[1],
        }
        return (
            rows.withColumn("_nearest", nearest).withColumns(outputs).drop("_nearest")
        )


def _cluster_sums(
    rows: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and feature sums of the rows nearest to each centre."""

    def aggregate_batch(points: np.ndarray) -> np.ndarray:
        nearest = nearest_centre(points, centres)[:, 0].astype(int)
        return np.column_stack(
            [np.bincount(nearest, values, len(centres)) for values in (None, *points.T)]
        )

    sums = sum_over_batches(rows, FEATURES, aggregate_batch).reshape(len(centres), -1)
    return sums[:, 0], sums[:, 1:]


def _distinct_points_within_limit(
    points: DataFrame, max_points: int
) -> np.ndarray | None:
    """Return the distinct points, or None if there are more than ``max_points``.

    The first few rows usually exceed the limit already, which avoids deduplicating the full dataset.
    """
    features = points.select(FEATURES)
    for candidates in (
        features.limit(20 * max_points),
        features.distinct().limit(max_points + 1),
    ):
        distinct_points = np.unique(
            [vector for (vector,) in candidates.collect()], axis=0
        )
        if len(distinct_points) > max_points:
            return None
    return distinct_points


def fit_kmeans_centres(
    points: DataFrame,
    n_clusters: int,
    max_iter: int,
    tol: float,
    seed: int,
    n_init: int = 1,
) -> np.ndarray:
    """Run k-means ``n_init`` times and return the centres with the lowest training cost.

    Rows are weighted by the ``size`` column, if present. If there are at most ``n_clusters`` distinct points, they
    are returned as the centres.
    """
    if (
        distinct_points := _distinct_points_within_limit(points, n_clusters)
    ) is not None:
        return distinct_points
    vectors = points.withColumn(FEATURES, array_to_vector(FEATURES))
    estimator = KMeans(
        featuresCol=FEATURES, k=n_clusters, maxIter=max_iter, tol=math.sqrt(tol)
    )
    if "size" in points.columns:
        estimator.setWeightCol("size")
    models = [
        estimator.setSeed(seed + attempt).fit(vectors) for attempt in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged("k-means", best_model.summary.numIter, max_iter)
    return np.array(best_model.clusterCenters())


def kmeans(
    examples: Examples,
    n_clusters: int = 8,
    n_init: int | str = "auto",
    max_iter: int = 300,
    tol: float = 1e-4,
    seed: int = 42,
) -> Centres:
    """Fit k-means, converging when no centre moves by a squared distance above ``tol``. ``n_init="auto"`` runs once."""
    with examples.cached(FEATURES) as points:
        return Centres(
            fit_kmeans_centres(
                points,
                n_clusters,
                max_iter,
                tol,
                seed,
                1 if n_init == "auto" else n_init,
            )
        )


def _ward_levels(sizes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Merge centres greedily by Ward linkage. Row k - 1 of the result holds each centre's label for k clusters."""
    sizes, centres, labels = sizes.copy(), centres.copy(), np.arange(len(sizes))
    levels = [labels.copy()]
    while len(active := np.unique(labels)) > 1:
        sq_dists = ((centres[active, None] - centres[active]) ** 2).sum(axis=2)
        cost = sq_dists / (1 / sizes[active, None] + 1 / sizes[active]) + np.diag(
            np.full(len(active), np.inf)
        )
        pair = active[list(np.unravel_index(cost.argmin(), cost.shape))]
        centres[pair[0]], sizes[pair[0]] = (
            np.average(centres[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        labels[labels == pair[1]] = pair[0]
        levels.append(np.unique(labels, return_inverse=True)[1])
    return np.array(levels[::-1])


@persistent
@dataclass(frozen=True)
class Hierarchy(Model):
    """Assigns rows to their nearest leaf cluster (``twig``). Leaves are merged bottom-up, so all cuts are nested."""

    twigs: Centres
    levels: np.ndarray
    n_clusters: int

    def cut(self, n_clusters: int) -> Column:
        """Return the cluster label of each scored row when the hierarchy is cut into ``n_clusters``."""
        return F.lit(self.levels[min(n_clusters, len(self.levels)) - 1].tolist())[
            F.col("twig")
        ]

    def predict(self, rows: DataFrame) -> DataFrame:
        assigned = (
            self.twigs.predict(rows)
            .drop("distance")
            .withColumn("twig", F.col(PREDICTION))
        )
        return assigned.withColumn(PREDICTION, self.cut(self.n_clusters))


def hierarchical(
    examples: Examples,
    n_clusters: int = 2,
    n_twigs: int = 48,
    max_iter: int = 300,
    tol: float = 1e-3,
    seed: int = 42,
) -> Hierarchy:
    """Apply Ward's method to ``n_twigs`` k-means leaf clusters, avoiding pairwise distances between all rows."""
    with examples.cached(FEATURES) as points:
        leaves = fit_kmeans_centres(
            points, max(n_twigs, n_clusters), max_iter, tol, seed
        )
        sizes, sums = _cluster_sums(points, leaves)
    nonempty = sizes > 0
    return Hierarchy(
        Centres(leaves[nonempty]),
        _ward_levels(sizes[nonempty], sums[nonempty] / sizes[nonempty, None]),
        n_clusters,
    )


@persistent
@dataclass(frozen=True)
class SummaryClusters(Model):
    """Clusters rows by subcluster, and also adds ``subcluster`` and ``subcluster_size``.

    Each row is assigned using its subcluster's mean, falling back to its own features if it is in no subcluster.
    """

    side: float
    subclusters: DataFrame
    centres: Centres

    def predict(self, rows: DataFrame) -> DataFrame:
        with_cells = rows.withColumn(
            "_cell", grid_cell(FEATURES, self.centres.centres.shape[1], self.side)
        )
        joined = lookup_join(
            with_cells.drop("subcluster", "subcluster_size"),
            self.subclusters,
            ["_cell"],
        )
        with_means = joined.withColumns(
            {"_own": F.col(FEATURES), FEATURES: F.coalesce("_mean", FEATURES)}
        )
        assigned = self.centres.predict(with_means).withColumn(FEATURES, F.col("_own"))
        return assigned.drop("_cell", "_mean", "_own", "distance")


def summary_clusters(
    examples: Examples, n_clusters: int = 3, threshold: float = 0.5, seed: int = 42
) -> SummaryClusters:
    """Aggregate rows into subclusters with a radius of at most ``threshold``, then run weighted k-means on those.

    Subclusters are grid cells whose half-diagonal equals the threshold, so a single aggregation computes them.
    """
    cell_size = 2 * threshold / math.sqrt(examples.width)
    mean = F.array(
        *[F.expr(f"avg({FEATURES}[{axis}])") for axis in range(examples.width)]
    )
    by_cell = examples.rows.groupBy(
        grid_cell(FEATURES, examples.width, cell_size).alias("_cell")
    )
    cells = materialize(
        by_cell.agg(
            F.min(ROW_ID).alias(ROW_ID),
            F.count("*").alias("size"),
            mean.alias(FEATURES),
        )
    )
    with Examples(cells, cells.count(), examples.width).cached(
        FEATURES, "size"
    ) as summaries:
        centres = Centres(
            fit_kmeans_centres(summaries, n_clusters, max_iter=100, tol=1e-4, seed=seed)
        )
    return SummaryClusters(
        cell_size,
        cells.toDF("_cell", "subcluster", "subcluster_size", "_mean"),
        centres,
    )
