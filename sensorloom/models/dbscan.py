"""Exact DBSCAN that avoids enumerating point pairs in dense regions.

Space is partitioned into grid cells whose diagonal is just under the radius, so all points in a cell are neighbours.
Points in dense cells are core points without any distance computation; only sparse cells need a neighbour search.
Clusters are then the connected components of cells rather than of points.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.numeric import sql_double
from sensorloom.functions.vectors import grid_cell
from sensorloom.models.base import PREDICTION, Model, as_points
from sensorloom.models.neighbours import as_queries, join_query_results
from sensorloom.operators.components import connected_components
from sensorloom.operators.neighbours import knn_join, radius_join
from sensorloom.operators.ordering import INDEX, with_index
from sensorloom.operators.partitioning import lookup_join
from sensorloom.persistence import persistent
from sensorloom.preparation.prepared import Examples
from sensorloom.storage import materialize

NOISE = -1


def _length(differences: list[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({difference}, 2)" for difference in differences)
        + ")"
    )


def _box_distance(
    low: str, high: str, other_low: str, other_high: str, n_features: int
) -> Column:
    """Return the distance between two bounding boxes, each given by its minimum and maximum corner columns."""
    gaps = [
        f"greatest({other_low}[{i}] - {high}[{i}], {low}[{i}] - {other_high}[{i}], 0D)"
        for i in range(n_features)
    ]
    return F.expr(_length(gaps))


def _core_cells(core: DataFrame, n_features: int) -> DataFrame:
    """Aggregate each cell's core points into their minimum ``id``, bounding box and extreme points (``outposts``)."""
    axes = [F.col("vector")[i] for i in range(n_features)]
    extreme_points = [
        agg_fn("vector", axis) for axis in axes for agg_fn in (F.min_by, F.max_by)
    ]
    return core.groupBy("cell").agg(
        F.min("id").alias("id"),
        F.array(*map(F.min, axes)).alias("low"),
        F.array(*map(F.max, axes)).alias("high"),
        F.array_distinct(F.array(*extreme_points)).alias("outposts"),
    )


def _find_nearby_cell_pairs(
    cells: DataFrame, radius: float, n_features: int
) -> DataFrame:
    """Return the cell pairs ``a`` and ``b`` whose bounding boxes are within the radius of each other.

    A pair is ``linked`` if the cells also have extreme points within the radius of each other.
    """
    centres = cells.select(
        "id",
        F.zip_with("low", "high", lambda low, high: (low + high) / 2).alias("vector"),
    )
    pairs = radius_join(centres, centres, 2 * radius).filter("id < neighbour_id")
    cell_pairs = pairs.join(cells.select("id", F.struct("*").alias("a")), "id").join(
        cells.select(F.col("id").alias("neighbour_id"), F.struct("*").alias("b")),
        "neighbour_id",
    )
    distance_sql = _length([f"p[{i}] - q[{i}]" for i in range(n_features)])
    linked = F.expr(
        f"exists(a.outposts, p -> exists(b.outposts, q -> {distance_sql} <= {sql_double(radius)}))"
    )
    nearby = cell_pairs.filter(
        _box_distance("a.low", "a.high", "b.low", "b.high", n_features) <= radius
    )
    return nearby.select(
        *[F.col(name).dropFields("outposts").alias(name) for name in "ab"],
        linked.alias("linked"),
    )


def _verify_cell_pairs(
    pairs: DataFrame, core: DataFrame, radius: float, n_features: int
) -> DataFrame:
    """Return an edge for each cell pair that has two core points within the radius of each other.

    A single nearest-neighbour join checks all pairs. Each cell's grid index is appended to its points' coordinates,
    scaled so that a query can only match points in its target cell.
    """

    def augment_vector(cell_col: str) -> Column:
        return F.concat(
            "vector", F.transform(cell_col, lambda index: index * (2.0 * radius))
        ).alias("vector")

    sources = lookup_join(
        core, pairs.select(F.col("a.cell").alias("cell"), "a", "b"), ["cell"], "inner"
    )
    nearby = sources.filter(
        _box_distance("vector", "vector", "b.low", "b.high", n_features) <= radius
    )
    edge_cols = F.col("a.id").alias("a"), F.col("b.id").alias("b")
    queries = materialize(
        nearby.select(
            F.monotonically_increasing_id().alias("id"),
            augment_vector("b.cell"),
            *edge_cols,
        )
    )
    targets = lookup_join(
        core, pairs.select("b.cell").distinct(), ["cell"], "left_semi"
    ).select("id", augment_vector("cell"))
    return queries.join(
        knn_join(queries, targets, 1, radius=radius), "id", "left_semi"
    ).select("a", "b")


def _cell_components(
    cells: DataFrame, core: DataFrame, radius: float, n_features: int
) -> DataFrame:
    """Return the connected components of cells, comparing points only for nearby cells not already connected."""
    pairs = materialize(_find_nearby_cell_pairs(cells, radius, n_features))
    components = connected_components(
        pairs.filter("linked").selectExpr("a.id AS a", "b.id AS b")
    )
    unlinked = pairs.filter("NOT linked")
    for side in "ab":
        side_components = components.toDF(f"node_{side}", f"component_{side}")
        unlinked = unlinked.join(
            side_components, F.col(f"{side}.id") == F.col(f"node_{side}"), "left"
        )
    candidates = materialize(
        unlinked.filter(
            "coalesce(component_a, a.id) != coalesce(component_b, b.id)"
        ).select("a", "b")
    )
    if candidates.isEmpty():
        return components
    return connected_components(
        components.toDF("a", "b").union(
            _verify_cell_pairs(candidates, core, radius, n_features)
        )
    )


def _assign_cluster_ids(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each cell a zero-based ``cluster`` id, ordered by the minimum id of each component."""
    labelled = cells.join(components.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.select(
        "cell", "id", F.coalesce("component", "id").alias("component")
    )
    indices = with_index(
        labelled.groupBy("component").agg(F.min("id").alias("first")), ["first"]
    )
    return materialize(
        lookup_join(labelled, indices, ["component"]).selectExpr(
            "cell", f"int({INDEX}) AS cluster"
        )
    )


def run_dbscan(
    points: DataFrame, n_features: int, radius: float, min_points: int
) -> DataFrame:
    """Add ``point_role`` ('core', 'border' or 'noise') and ``cluster`` to points with a unique ``id`` and a ``vector``.

    Clusters are numbered from 0 in order of their minimum core point id. A border point takes the lowest cluster id
    among the core points within the radius. Noise is labelled -1.
    """
    cell_size = radius / math.sqrt(n_features) * (1 - 1e-9)
    binned = points.withColumn("cell", grid_cell("vector", n_features, cell_size))
    sparse_cells = materialize(
        binned.groupBy("cell").count().filter(F.col("count") < min_points)
    )
    sparse_points = lookup_join(binned, sparse_cells, ["cell"], "left_semi")
    # A non-core point has fewer than min_points neighbours, so this join returns all of them.
    neighbours = materialize(knn_join(sparse_points, binned, min_points, radius=radius))
    non_core_ids = (
        neighbours.groupBy("id")
        .count()
        .filter(F.col("count") < min_points)
        .select("id", F.lit(False).alias("is_core"))
    )
    flagged = materialize(
        binned.join(non_core_ids, "id", "left").fillna({"is_core": True})
    )
    core = flagged.filter("is_core").select("id", "vector", "cell")

    cells = materialize(_core_cells(core, n_features))
    cell_clusters = _assign_cluster_ids(
        cells, _cell_components(cells, core, radius, n_features)
    )
    clustered = lookup_join(flagged.filter("is_core"), cell_clusters, ["cell"])

    core_neighbours = neighbours.join(
        clustered.select(F.col("id").alias("neighbour_id"), "cluster"), "neighbour_id"
    )
    min_cluster_ids = core_neighbours.groupBy("id").agg(
        F.min("cluster").alias("cluster")
    )
    non_core = flagged.filter("NOT is_core").join(min_cluster_ids, "id", "left")
    role = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    labelled = clustered.unionByName(non_core).withColumn("point_role", role)
    return labelled.fillna({"cluster": NOISE}).drop("cell", "is_core")


@persistent
@dataclass(frozen=True)
class DensityClusters(Model):
    """Assigns each row to the cluster of its nearest core point within the radius, or noise (-1) if there is none."""

    core: DataFrame
    radius: float

    works_on_streams = False

    def predict(self, df: DataFrame) -> DataFrame:
        keyed_df, queries = as_queries(df)
        nearest_core = knn_join(queries, self.core, 1, radius=self.radius)
        predictions = nearest_core.select(
            "id", F.col("payload").cast("int").alias(PREDICTION)
        )
        return join_query_results(keyed_df, predictions).withColumn(
            PREDICTION, F.coalesce(PREDICTION, F.lit(NOISE))
        )


def dbscan(
    examples: Examples, eps: float = 0.5, min_samples: int = 5
) -> DensityClusters:
    """Fit DBSCAN. A core point has at least ``min_samples`` rows within ``eps``, including itself."""
    points = with_index(as_points(examples.rows), ["id"]).select(
        F.col(INDEX).alias("id"), "vector"
    )
    core = run_dbscan(points, examples.width, float(eps), min_samples).filter(
        "point_role = 'core'"
    )
    return DensityClusters(
        materialize(core.select("id", "vector", F.col("cluster").alias("payload"))), eps
    )
