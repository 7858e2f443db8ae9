"""Clustering quality metrics. Input points have ``id``, ``cluster`` and ``vector`` columns."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sensorloom.functions.hashing import uniform
from sensorloom.functions.vectors import squared_distance
from sensorloom.operators.matrices import squared_distances, to_matrix
from sensorloom.operators.partitioning import lookup_join
from sensorloom.session import get_shuffle_partitions
from sensorloom.storage import materialize

TILE_POINTS = 4096


@dataclass(frozen=True)
class SeparationScores:
    n_points: int
    n_clusters: int
    davies_bouldin: float | None = None
    calinski_harabasz: float | None = None


def compute_centroids(points: DataFrame, width: int) -> DataFrame:
    """Return the ``size`` and ``centroid`` of each ``cluster``. ``width`` is the vector dimension."""
    means = ", ".join(f"avg(vector[{axis}])" for axis in range(width))
    return materialize(
        points.groupBy("cluster").agg(
            F.count("*").alias("size"), F.expr(f"array({means}) AS centroid")
        )
    )


def compute_separation_scores(
    points: DataFrame,
    width: int,
    centroids: DataFrame | None = None,
    tile_points: int = TILE_POINTS,
) -> SeparationScores:
    """Compute the Davies-Bouldin and Calinski-Harabasz scores. Both are None with fewer than two clusters.

    Clusters are compared on the driver if they fit in one tile, and tile by tile on the executors otherwise.
    """
    centroids = compute_centroids(points, width) if centroids is None else centroids
    sq_distance = F.expr(
        " + ".join(
            f"pow(vector[{axis}] - centroid[{axis}], 2)" for axis in range(width)
        )
    )
    by_cluster = lookup_join(points, centroids, ["cluster"], "inner").groupBy(
        "cluster", "size", "centroid"
    )
    scatter = by_cluster.agg(
        F.avg(F.sqrt(sq_distance)).alias("spread"), F.sum(sq_distance).alias("squares")
    )
    clusters = scatter.selectExpr(
        "string(cluster) AS id", "centroid AS vector", "size", "spread", "squares"
    )
    local_stats = clusters.limit(tile_points + 1).toArrow()
    if local_stats.num_rows > tile_points:
        return _compute_tiled_separation(materialize(clusters), width, tile_points)
    sizes = local_stats["size"].to_numpy()
    centres = to_matrix(local_stats["vector"])
    if len(sizes) < 2:
        return SeparationScores(int(sizes.sum()), len(sizes))
    between_ss = sizes @ ((centres - sizes @ centres / sizes.sum()) ** 2).sum(axis=1)
    davies_bouldin = (
        _max_similarity_ratios(local_stats, local_stats)["ratio"].to_numpy().mean()
    )
    return _build_separation_scores(
        int(sizes.sum()),
        len(sizes),
        davies_bouldin,
        between_ss,
        local_stats["squares"].to_numpy().sum(),
    )


def _compute_tiled_separation(
    clusters: DataFrame, width: int, tile_points: int
) -> SeparationScores:
    mean_exprs = [
        F.expr(f"sum(size * vector[{axis}]) / sum(size)") for axis in range(width)
    ]
    n_points, n_clusters, within_ss, *centre = clusters.agg(
        F.sum("size"), F.count("*"), F.sum("squares"), *mean_exprs
    ).first()
    between_ss = clusters.agg(
        F.sum(F.col("size") * squared_distance("vector", centre))
    ).first()[0]
    ratios = _map_tiles(
        clusters,
        clusters,
        tile_points,
        _max_similarity_ratios,
        "id string, ratio double",
    )
    davies_bouldin = (
        ratios.groupBy("id")
        .agg(F.max("ratio").alias("ratio"))
        .agg(F.avg("ratio"))
        .first()[0]
    )
    return _build_separation_scores(
        n_points, n_clusters, davies_bouldin, between_ss, within_ss
    )


def _build_separation_scores(
    n_points: int,
    n_clusters: int,
    davies_bouldin: float,
    between_ss: float,
    within_ss: float,
) -> SeparationScores:
    has_variance = within_ss > 1e-24 * n_points
    variance_ratio = (
        (between_ss / (n_clusters - 1)) / (within_ss / (n_points - n_clusters))
        if has_variance
        else 1.0
    )
    return SeparationScores(
        n_points, n_clusters, float(davies_bouldin), float(variance_ratio)
    )


def _max_similarity_ratios(scored: pa.Table, others: pa.Table) -> pa.Table:
    """Return each scored cluster's maximum Davies-Bouldin similarity ratio. Coincident centroids have a ratio of 0."""
    centres = to_matrix(others["vector"])
    spreads = others["spread"].to_numpy()
    max_ratios = np.zeros(scored.num_rows)
    if others.num_rows:
        for i, (centre, spread) in enumerate(
            zip(to_matrix(scored["vector"]), scored["spread"].to_numpy())
        ):
            distances = np.linalg.norm(centres - centre, axis=1)
            max_ratios[i] = (
                (spreads + spread) / np.where(distances > 1e-12, distances, np.inf)
            ).max()
    return pa.table({"id": scored["id"], "ratio": max_ratios})


def _sum_distances(scored: pa.Table, others: pa.Table) -> pa.Table:
    """Return the sum and count of distances from each scored point to the points of each cluster in the tile."""
    others = others.sort_by("cluster")
    _, offsets, sizes = np.unique(
        others["cluster"].to_numpy(), return_index=True, return_counts=True
    )
    totals = np.zeros((scored.num_rows, len(offsets)))
    if totals.size:
        queries = to_matrix(scored["vector"])
        points = to_matrix(others["vector"])
        tolerance = 1e-14 * ((queries - points[0]) ** 2).sum(axis=1, keepdims=True)
        for batch_idx in np.array_split(
            np.arange(len(queries)), len(queries) // 128 + 1
        ):
            sq_distances = squared_distances(queries[batch_idx], points)
            sq_distances[sq_distances <= tolerance[batch_idx]] = 0.0
            totals[batch_idx] = np.add.reduceat(
                np.sqrt(sq_distances, out=sq_distances), offsets, axis=1
            )
    point_idx, cluster_idx = np.indices(totals.shape).reshape(2, -1)
    stats = {
        "other": others["cluster"].take(offsets[cluster_idx]),
        "total": totals.ravel(),
        "size": sizes[cluster_idx],
    }
    return pa.table(
        {
            "id": scored["id"].take(point_idx),
            "cluster": scored["cluster"].take(point_idx),
            **stats,
        }
    )


def _map_tiles(
    scored: DataFrame,
    others: DataFrame,
    tile_points: int,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile of the pairwise matrix with ``scored`` as rows and ``others`` as columns."""
    inputs = {"row": scored, "column": others}
    block_counts = {
        axis: max(1, math.ceil(df.count() / tile_points)) for axis, df in inputs.items()
    }
    n_partitions = min(
        2 * math.prod(block_counts.values()),
        get_shuffle_partitions(scored.sparkSession),
    )

    def group_by_tile(axis: str, other_axis: str) -> GroupedData:
        """Hash each point to a block on ``axis`` and replicate it to every tile along ``other_axis``."""
        replicated_df = inputs[axis].selectExpr(
            *[f"{name} AS {name}" for name in inputs[axis].columns],
            f"pmod(hash(id), {block_counts[axis]}) AS {axis}",
            f"explode(sequence(0, {block_counts[other_axis] - 1})) AS {other_axis}",
        )
        return replicated_df.repartition(n_partitions, *block_counts).groupBy(
            *block_counts
        )

    return (
        group_by_tile("row", other_axis="column")
        .cogroup(group_by_tile("column", other_axis="row"))
        .applyInArrow(tile_fn, schema)
    )


def _compute_silhouettes(
    scored: DataFrame, others: DataFrame, tile_points: int
) -> DataFrame:
    """Compute the silhouette of each scored point against ``others``, which must include the scored points."""
    inputs = [
        df.selectExpr("id", "vector", "string(cluster) AS cluster")
        for df in (scored, others)
    ]
    schema = "id bigint, cluster string, other string, total double, size bigint"
    tile_sums = _map_tiles(*inputs, tile_points, _sum_distances, schema)
    sums = tile_sums.groupBy("id", "cluster", "other").agg(
        F.sum("total").alias("total"), F.sum("size").alias("size")
    )
    means = sums.groupBy("id", "cluster").agg(
        F.expr(
            "max(CASE WHEN other = cluster THEN try_divide(total, size - 1) END) AS a"
        ),
        F.expr("min(CASE WHEN other != cluster THEN total / size END) AS b"),
    )
    score = "CASE WHEN b IS NOT NULL THEN coalesce(try_divide(b - a, greatest(a, b)), 0) END AS silhouette"
    return means.selectExpr("id", "cluster", score)


def compute_silhouettes(points: DataFrame, tile_points: int = TILE_POINTS) -> DataFrame:
    """Return each point's ``id`` and exact Euclidean ``silhouette``, which is null if there is only one cluster.

    This needs all pairwise distances, so the cost is quadratic. Use it on stations or other aggregates, and use
    ``estimate_silhouette`` on readings. Distances are summed within each tile, so pairs are never materialized as rows.
    """
    return _compute_silhouettes(points, points, tile_points).drop("cluster")


def estimate_silhouette(
    points: DataFrame,
    compared: int = 8192,
    scored: int = 8192,
    seed: int = 42,
    sizes: DataFrame | None = None,
) -> float | None:
    """Estimate the mean silhouette from a stratified sample whose size does not grow with the number of points.

    About ``scored`` points, sampled across all clusters, are compared with about ``compared`` points per cluster;
    small clusters are included in full. With the defaults, the standard error is about 0.005. Passing precomputed
    cluster ``sizes`` saves a scan.
    """
    sizes = (compute_centroids(points, width=0) if sizes is None else sizes).select(
        "cluster", "size"
    )
    n_points = sizes.agg(F.sum("size")).first()[0]
    if not n_points:
        return None
    draw, size = F.col("draw"), F.col("size")
    candidates = lookup_join(points, sizes, ["cluster"], "inner").withColumn(
        "draw", uniform("id", seed=seed + 1)
    )
    sample = materialize(
        candidates.filter(draw < compared / size).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    scores = _compute_silhouettes(
        sample.filter(draw < F.greatest(F.lit(scored / n_points), 64 / size)),
        sample,
        TILE_POINTS,
    )
    cluster_means = scores.groupBy("cluster").agg(F.avg("silhouette").alias("mean"))
    cluster_stats = cluster_means.join(
        sizes.withColumn("cluster", F.col("cluster").cast("string")), "cluster"
    )
    return cluster_stats.agg(
        F.round(F.sum(F.col("mean") * size) / F.sum(size), 9)
    ).first()[0]
