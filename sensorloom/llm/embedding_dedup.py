"""Find near-duplicate embeddings with an exact epsilon grid order join.

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, and so do their
projections onto the leading principal axes. Vectors are sorted by label and by their cell in an epsilon-width grid on
those axes. The sorted sequence is then self-joined recursively: a pair of intervals is pruned if they share no label
or their bounding boxes are more than epsilon apart, and is subdivided otherwise. Spark runs the recursion down to
block pairs, and each task continues it within its pair.

Pruning depends on the data. No exact method can prune much when vectors are spread uniformly over many dimensions.
The work within a label is then quadratic, but it is evenly distributed and the pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Batches
from sensorloom.llm.linking import with_component_representatives
from sensorloom.operators.components import union_components
from sensorloom.operators.matrices import moments, to_list_array, to_matrix
from sensorloom.operators.ordering import INDEX, with_index
from sensorloom.operators.partitioning import balanced_join
from sensorloom.session import get_shuffle_partitions
from sensorloom.storage import materialize

THRESHOLD = 0.93
GRID_AXES = 8

# PCA uses at most this many vector components. Truncation only shortens distances, so no link is missed.
_MAX_PROJECTED_COMPONENTS = 1024
_MIN_BLOCK_ROWS = 2048
_MAX_BLOCK_COMPONENTS = 4 << 20
_FAN_OUT = 16
_LEAF_ROWS = 512
_ROUNDING_TOLERANCE = 1e-9


def group_similar_embeddings(
    vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int | None = None
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of linked rows), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether that id is the row's own).

    Similarity is computed in double precision. A row has no links if its label is null or its vector is null, empty,
    zero or has a null or non-finite component. Vectors of different dimensions never link. Duplicate rows are
    preserved and link to each other. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored. ``block_rows`` only controls task size, and by default is derived from the table size.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    group = F.when(
        F.expr(is_valid), F.expr("concat(size(embedding), ':', string(label))")
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), group.alias("group"), "embedding"
    )
    rows = rows.withColumn(
        "key", F.expr("struct(xxhash64(group, embedding), xxhash64(embedding, group))")
    )
    distinct_vectors = materialize(
        rows.filter("group IS NOT NULL").groupBy("key", "group", "embedding").count()
    )
    dim_counts = distinct_vectors.groupBy(F.size("embedding").alias("width")).agg(
        F.count("*").alias("n")
    )
    n_vectors, dim = dim_counts.agg(
        F.sum("n"), F.max_by("width", F.struct("n", "width"))
    ).first()
    if not n_vectors:
        return rows.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept"
        )
    rows_per_partition = max(
        n_vectors // get_shuffle_partitions(vectors.sparkSession), _MIN_BLOCK_ROWS
    )
    block_rows = block_rows or min(
        rows_per_partition, max(_MAX_BLOCK_COMPONENTS // dim, 1)
    )

    ordered = _with_grid_order(distinct_vectors, dim, threshold).withColumn(
        "block", F.expr(f"node DIV {block_rows}")
    )
    pairs = find_candidate_block_pairs(
        ordered, math.ceil(n_vectors / block_rows), threshold
    )
    tiles = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    ).join(ordered, "block")
    links = (
        tiles.drop("key")
        .groupBy("one", "other")
        .applyInArrow(
            lambda tile: _link_block_pair(tile, threshold),
            "node bigint, root bigint, n_links bigint",
        )
    )
    links = materialize(links)
    degrees = ordered.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    degrees = degrees.selectExpr(
        "key", "node", "coalesce(n_links, 0) + count - 1 AS n_links"
    )
    members = materialize(
        balanced_join(rows.select("vec_id", "key"), degrees, ["key"]).drop("key")
    )
    return with_component_representatives(
        members, links.selectExpr("node AS a", "root AS b"), "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "leader AS component_id",
        "vec_id <=> leader AS kept",
    )


def find_candidate_block_pairs(
    ordered: DataFrame, n_blocks: int, threshold: float
) -> DataFrame:
    """Return block pairs (``one`` <= ``other``) that may contain a link, by descending a tree of block intervals."""
    boxes = ordered.selectExpr(
        "block AS id",
        "group AS first",
        "group AS last",
        "point AS low",
        "point AS high",
    )
    boxes = materialize(_merge_bounding_boxes(boxes, 1))
    span = _FAN_OUT ** next(
        height for height in range(n_blocks) if _FAN_OUT**height >= n_blocks
    )
    pairs = ordered.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    gaps = (
        f"greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0)"
        for axis in range(GRID_AXES)
    )
    is_candidate = f"b.first <= a.last AND {' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {_max_squared_distance(threshold)}"
    while span := span // _FAN_OUT:
        intervals = _merge_bounding_boxes(boxes, span).select(
            "id", F.struct("first", "last", "low", "high")
        )
        for id_col, box_col in (("one", "a"), ("other", "b")):
            children = F.expr(
                f"explode(sequence({id_col} * {_FAN_OUT}, ({id_col} + 1) * {_FAN_OUT} - 1))"
            )
            pairs = pairs.withColumn(id_col, children).join(
                intervals.toDF(id_col, box_col), id_col
            )
        pairs = pairs.filter(f"one <= other AND {is_candidate}").select("one", "other")
    return pairs


def _max_squared_distance(threshold: float) -> float:
    return 2 - 2 * threshold + _ROUNDING_TOLERANCE


def _with_grid_order(
    distinct_vectors: DataFrame, dim: int, threshold: float
) -> DataFrame:
    """Add ``point``, the projection onto the principal axes, and ``node``, the row index in grid order."""
    leading_components = _leading_unit_components(min(dim, _MAX_PROJECTED_COMPONENTS))
    _, axes = moments(distinct_vectors, leading_components).principal_axes()
    basis = np.pad(axes[:GRID_AXES], ((0, max(GRID_AXES - len(axes), 0)), (0, 0))).T

    def project(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.drop_columns("point").append_column(
                "point", to_list_array(to_matrix(batch["point"]) @ basis)
            )

    unprojected = distinct_vectors.withColumn("point", leading_components)
    projected = unprojected.mapInArrow(project, unprojected.schema)
    cells = [
        F.floor(F.col("point")[axis] / math.sqrt(_max_squared_distance(threshold)))
        for axis in range(GRID_AXES)
    ]
    return with_index(projected, ["group", *cells, "key"]).withColumnRenamed(
        INDEX, "node"
    )


def _leading_unit_components(dim: int) -> Column:
    padded = f"slice(concat(CAST(embedding AS array<double>), array_repeat(0D, {dim})), 1, {dim})"
    return F.expr(
        f"aggregate(embedding, 0D, (norm, x) -> hypot(norm, x), norm -> transform({padded}, x -> x / norm))"
    )


def _merge_bounding_boxes(boxes: DataFrame, span: int) -> DataFrame:
    def agg_bound(col_name: str, agg_func: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_func}({col_name}[{axis}])' for axis in range(GRID_AXES))}) AS {col_name}"
        )

    return boxes.groupBy(F.expr(f"id DIV {span} AS id")).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        agg_bound("low", "min"),
        agg_bound("high", "max"),
    )


def _link_block_pair(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each vector that has a link in this block pair."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes, counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "count", "block")
    )
    groups = pc.dictionary_encode(tile["group"]).indices.to_numpy()
    points = to_matrix(tile["point"])
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    @cache
    def get_unit_vectors(interval: range) -> np.ndarray:
        matrix = to_matrix(tile["embedding"][interval.start : interval.stop]).astype(
            np.float64
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        return points[interval.start : interval.stop].min(axis=0), points[
            interval.start : interval.stop
        ].max(axis=0)

    def split_interval(interval: range) -> list[range]:
        """Split at a label boundary if there is one, otherwise in half. Short single-label intervals are not split."""
        labels = groups[interval.start : interval.stop]
        if labels[0] == labels[-1] and len(interval) <= _LEAF_ROWS:
            return [interval]
        split_idx = (
            np.searchsorted(labels, (labels[0] + labels[-1] + 1) // 2)
            or len(interval) // 2
        )
        return [interval[:split_idx], interval[split_idx:]]

    all_rows = range(len(tile))
    boundary = np.searchsorted(block_ids, block_ids[-1])
    stack = [(all_rows[:boundary] or all_rows, all_rows[boundary:])]
    while stack:
        left, right = stack.pop()
        (left_low, left_high), (right_low, right_high) = get_bounding_box(
            left
        ), get_bounding_box(right)
        gap = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if groups[left[-1]] < groups[right[0]] or gap @ gap > _max_squared_distance(
            threshold
        ):
            continue
        child_pairs = [
            (a, b)
            for a in split_interval(left)
            for b in split_interval(right)
            if a.start <= b.start
        ]
        if child_pairs != [(left, right)]:
            stack += child_pairs
            continue
        left_idx, right_idx = np.nonzero(
            get_unit_vectors(left) @ get_unit_vectors(right).T >= threshold
        )
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
        np.add.at(
            n_links,
            np.append(left_idx, right_idx),
            counts[np.append(right_idx, left_idx)],
        )
        roots = union_components(roots, left_idx, right_idx)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )
