"""Nearest-neighbour and radius joins in Euclidean space, without a cross join.

Space is partitioned into cells with equal numbers of indexed points. A query first searches its own cell to get an
upper bound on the distance to its neighbours, and is then routed only to the other cells within that bound.

The top-level tree of cells is sent to every task, so its size is capped. If that leaves cells too large, each is
subpartitioned by its own subtree, which only that cell's tasks build. A task holds the points of one block in memory
at a time and processes the block's requests in fixed-size batches.

Points are rows of ``id`` (bigint), ``vector`` (array<double>) and optionally a ``payload`` (double).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorloom.functions.hashing import uniform
from sensorloom.operators.kd_tree import KdTree
from sensorloom.operators.matrices import map_vectors, to_matrix
from sensorloom.operators.ordering import first_n_per_group
from sensorloom.operators.tile_search import (
    TIE_DECIMALS,
    TIE_TOLERANCE,
    TileIndex,
    drop_excess_duplicates,
)
from sensorloom.session import get_shuffle_partitions
from sensorloom.storage import materialize

TILE_POINTS = 1_000_000
MAX_CELLS = 16_384
REQUEST_SLICE = 32_768

_SAMPLE_PER_CELL = 48
_MIN_TILE_REQUESTS = 1024
_PART_BITS = 32
_STORED_SCHEMA = "id bigint, vector array<double>, payload double, block bigint"
_MATCH_SCHEMA = "id bigint, neighbour_id bigint, distance double, payload double"
_ROUTE_SCHEMA = "vector array<double>, bound double, block bigint"
_RUN_KEY_COLUMNS = ("block", "copy", "is_request")

# A handler factory takes a block's indexed points and returns the handler for each batch of that block's requests.
RequestHandler = Callable[[pa.Table], list[pa.Table]]
HandlerFactory = Callable[[pa.Table], RequestHandler]


@dataclass(frozen=True)
class _BlockPartitioner:
    """Partitions points into k-d tree cells, and splits oversized cells with subtrees built from ``samples``."""

    cells: KdTree
    tiles_per_cell: int
    tile_points: int
    samples: DataFrame | None = None

    @classmethod
    def plan(
        cls, points_df: DataFrame, k: int | None, tile_points: int
    ) -> tuple[Self, DataFrame]:
        """Return a partitioner and the points with their ``block``. Sampling affects only balance, never results."""
        n_points = points_df.count()
        n_cells = min(
            MAX_CELLS, 2 ** round(math.log2(max(math.sqrt(n_points) / 24, 1)))
        )
        sample = np.empty((0, 0))
        if n_cells > 1:
            sample_df = points_df.where(
                uniform("id", seed=0) < n_cells * _SAMPLE_PER_CELL / n_points
            )
            sample = to_matrix(
                sample_df.select("id", "vector").toArrow().sort_by("id")["vector"]
            )
        cell_tree = KdTree.build(
            sample, leaf_points=max(1, 3 * len(sample) // (2 * n_cells))
        )
        partitioner = cls(
            cell_tree, max(1, math.ceil(n_points / n_cells / tile_points)), tile_points
        )
        indexed_df = partitioner._in_cells(points_df, k)
        if partitioner.tiles_per_cell > 1:
            cell_samples_df = materialize(
                indexed_df.where(uniform("id", seed=1) < _SAMPLE_PER_CELL / tile_points)
            )
            partitioner = replace(partitioner, samples=cell_samples_df)
        return partitioner, partitioner.settle(indexed_df, k)

    def settle(self, rows: DataFrame, k: int | None = None) -> DataFrame:
        """Reassign each row's ``block`` from its cell to the subpartition that contains the row."""

        def assign_subpartitions(
            subtree: KdTree, tile: pa.Table
        ) -> tuple[pa.Table, np.ndarray]:
            deduplicated = drop_excess_duplicates(tile, k)
            return deduplicated, subtree.home(to_matrix(deduplicated["vector"]))

        return self._into_parts(rows, assign_subpartitions)

    def fan_out(self, requests: DataFrame, shrink: float) -> DataFrame:
        """Route each cell-level request to the cell's subpartitions within its distance bound."""
        return self._into_parts(
            requests,
            lambda subtree, tile: _expand_to_leaves(
                subtree, tile, tile["bound"].to_numpy(), shrink
            ),
        )

    def serve(
        self,
        requests: DataFrame,
        indexed_df: DataFrame,
        handler_factory: HandlerFactory,
        schema: str,
    ) -> DataFrame:
        """Process each block's requests against its points, replicating hot blocks to reduce skew."""
        hot_blocks = self._busy_blocks(requests)
        map_entries = ", ".join(
            f"{block}L, {count}" for block, count in hot_blocks.items()
        )
        n_replicas = (
            F.expr(f"coalesce(try_element_at(map({map_entries}), block), 1)")
            if hot_blocks
            else F.lit(1)
        )
        n_tiles = (
            self.cells.n_leaves * self.tiles_per_cell
            + sum(hot_blocks.values())
            - len(hot_blocks)
        )
        return _process_block_requests(
            requests, indexed_df, n_replicas, n_tiles, handler_factory, schema
        )

    def _in_cells(self, points_df: DataFrame, k: int | None) -> DataFrame:
        """Assign points to cells, dropping excess duplicates before any shuffle so they do not skew a block."""
        cell_tree = self.cells

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                deduplicated = drop_excess_duplicates(pa.table(batch), k)
                yield from deduplicated.append_column(
                    "block", [cell_tree.home(to_matrix(deduplicated["vector"]))]
                ).to_batches()

        payload_expr = "payload" if "payload" in points_df.columns else "NULL"
        return materialize(
            points_df.selectExpr(
                "id", "vector", f"double({payload_expr}) payload"
            ).mapInArrow(assign_cells, _STORED_SCHEMA)
        )

    def _into_parts(
        self,
        rows: DataFrame,
        assign: Callable[[KdTree, pa.Table], tuple[pa.Table, np.ndarray]],
    ) -> DataFrame:
        if self.samples is None:
            return rows
        leaf_points = min(_SAMPLE_PER_CELL, self.tile_points)

        def make_handler(sample: pa.Table) -> RequestHandler:
            subtree = KdTree.build(
                to_matrix(sample.sort_by("id")["vector"]), leaf_points
            )

            def handle_requests(tile: pa.Table) -> list[pa.Table]:
                assigned, subpartition_ids = assign(subtree, tile)
                block_ids = (
                    assigned["block"].to_numpy() << _PART_BITS | subpartition_ids
                )
                return [
                    assigned.drop_columns("block").append_column("block", [block_ids])
                ]

            return handle_requests

        cell_samples_df = self.samples.selectExpr(
            "id AS id", "vector AS vector", "block AS block"
        )
        n_tiles = self.cells.n_leaves * self.tiles_per_cell
        return materialize(
            _process_block_requests(
                rows,
                cell_samples_df,
                F.lit(self.tiles_per_cell),
                n_tiles,
                make_handler,
                rows.schema.toNullable(),
            )
        )

    def _busy_blocks(self, requests: DataFrame) -> dict[int, int]:
        """Return the replica count for each hot block, typically one with over twice the average request count."""
        min_requests = (
            min(self.tile_points, _MIN_TILE_REQUESTS)
            if self.samples is None
            else self.tile_points
        )
        request_counts = dict(
            requests.rollup("block")
            .count()
            .where(F.col("count") > min_requests)
            .collect()
        )
        avg_requests = request_counts.pop(None, 0) // (
            self.cells.n_leaves * self.tiles_per_cell
        )
        max_requests = min(2 * self.tile_points, max(min_requests, 2 * avg_requests))
        return {
            block: math.ceil(count / max_requests)
            for block, count in request_counts.items()
            if count > max_requests
        }


def _expand_to_leaves(
    tree: KdTree, queries: pa.Table, bounds: np.ndarray, shrink: float
) -> tuple[pa.Table, np.ndarray]:
    """Repeat each query once per leaf within its distance bound, and return the rows with their leaf IDs."""
    leaf_matches = list(
        tree.reach(to_matrix(queries["vector"]), (bounds + TIE_TOLERANCE) * shrink)
    )
    leaf_ids = np.concatenate(
        [np.full(len(indices), leaf_id) for leaf_id, indices in leaf_matches]
    )
    return (
        queries.take(np.concatenate([indices for _, indices in leaf_matches])),
        leaf_ids,
    )


def _route_queries(
    cell_tree: KdTree, queries: pa.Table, bounds: np.ndarray, shrink: float
) -> pa.Table:
    """Create a request for every cell within each query's distance bound."""
    requests, block_ids = _expand_to_leaves(
        cell_tree,
        queries.select(["id", "vector"]).append_column("bound", [bounds]),
        bounds,
        shrink,
    )
    return requests.append_column("block", [block_ids])


def _process_block_requests(
    requests: DataFrame,
    indexed_df: DataFrame,
    n_replicas: Column,
    n_tiles: int,
    handler_factory: HandlerFactory,
    schema: str | StructType,
) -> DataFrame:
    """Co-partition requests and points by block, and run a handler from ``handler_factory`` on each block's requests.

    Requests are hash-distributed across the block's ``n_replicas`` replicas, each of which receives all its points.
    Columns in ``schema`` that are missing from the handler's output are filled with nulls.
    """
    n_partitions = min(2 * n_tiles, get_shuffle_partitions(requests.sparkSession))
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    request_cols = requests.columns
    point_cols = indexed_df.columns
    batch_size = REQUEST_SLICE

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            _split_batches_by_run(batches),
            lambda run: (run["block"][0].as_py(), run["copy"][0].as_py()),
        ):
            point_batches, handler = [], None
            for is_request, group in groupby(
                runs, lambda run: run["is_request"][0].as_py()
            ):
                if not is_request:
                    point_batches = list(group)
                    continue
                for request_batch in _rebatch(group, batch_size):
                    handler = handler or handler_factory(
                        pa.Table.from_batches(
                            point_batches, request_batch.schema
                        ).select(point_cols)
                    )
                    for result in handler(request_batch.select(request_cols)):
                        yield from _conform_to_schema(result, arrow_schema)

    salted_requests_df = requests.withColumns(
        {
            "copy": F.pmod(F.xxhash64("id"), n_replicas).cast("int"),
            "is_request": F.lit(1),
        }
    )
    replicated_points_df = indexed_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    ).withColumn("is_request", F.lit(0))
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    tiles_df = replicated_points_df.unionByName(
        salted_requests_df, allowMissingColumns=True
    ).repartition(n_partitions, "block", "copy")
    return tiles_df.sortWithinPartitions(*_RUN_KEY_COLUMNS).mapInArrow(
        process_partition, spark_schema
    )


def _split_batches_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches at tile boundaries and between each tile's points and its requests."""
    for batch in filter(len, batches):
        key_changed = np.any(
            [np.diff(batch[name].to_numpy()) for name in _RUN_KEY_COLUMNS], axis=0
        )
        for start, stop in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield batch.slice(start, stop - start)


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) >= n_rows:
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer:
        yield buffer


def _conform_to_schema(rows: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, rows.to_batches(REQUEST_SLICE)):
        cols_by_name = dict(zip(batch.column_names, batch.columns))
        arrays = [
            (
                cols_by_name[field.name]
                if field.name in cols_by_name
                else pa.nulls(len(batch), field.type)
            )
            for field in schema
        ]
        yield pa.record_batch(arrays, schema.names)


def _make_match_handler_factory(k: int | None, shrink: float) -> HandlerFactory:
    """Create a factory for handlers that return only matches, with no follow-up requests."""

    def make_handler(block_points: pa.Table) -> RequestHandler:
        index = TileIndex(block_points, k, shrink)
        return lambda requests: [index.match(requests)[0]]

    return make_handler


def knn_join(
    queries_df: DataFrame,
    points_df: DataFrame,
    k: int,
    exclude_self: bool = False,
    radius: float = math.inf,
    slack: float = 0.0,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Join each query to its ``k`` nearest points within ``radius``.

    Each match has a ``rank``, ``neighbour_id``, ``distance`` and ``payload``. Distances equal to nine decimal places
    are ties, broken by the lower id.

    The result is exact unless ``slack`` is positive. In that case a region is searched only if it could contain a
    point ``1 + slack`` times closer than the current k-th neighbour. This prunes most of the search in high
    dimensions and overestimates the k-th distance by at most that factor.
    """
    if k < 1:
        raise ValueError("At least one neighbour is needed")
    search_k = k + exclude_self
    shrink = 1 / (1 + slack)
    partitioner, indexed_df = _BlockPartitioner.plan(points_df, search_k, tile_points)
    cell_tree = partitioner.cells
    has_subpartitions = partitioner.samples is not None

    def make_local_handler(block_points: pa.Table) -> RequestHandler:
        """Create a handler that searches a query's own block and emits requests to cells that may be closer."""
        index = TileIndex(block_points, search_k, shrink)

        def handle_requests(requests: pa.Table) -> list[pa.Table]:
            matches, bounds = index.match(requests)
            forwarded = _route_queries(cell_tree, requests, bounds, shrink)
            local_block = requests["block"][0].as_py()
            forwarded = forwarded.filter(
                has_subpartitions | (forwarded["block"].to_numpy() != local_block)
            )
            return [
                matches,
                forwarded.append_column(
                    "home", [np.full(forwarded.num_rows, local_block)]
                ),
            ]

        return handle_requests

    block_col = map_vectors("vector", cell_tree.home, "bigint").alias("block")
    requests_df = partitioner.settle(
        materialize(
            queries_df.select(
                "id", "vector", F.lit(float(radius)).alias("bound"), block_col
            )
        )
    )
    local_results_df = materialize(
        partitioner.serve(
            requests_df,
            indexed_df,
            make_local_handler,
            f"{_MATCH_SCHEMA}, {_ROUTE_SCHEMA}, home bigint",
        )
    )
    is_request = F.col("block").isNotNull()
    forwarded_df = partitioner.fan_out(
        local_results_df.where(is_request).select("home", *requests_df.columns), shrink
    )
    remote_matches_df = partitioner.serve(
        forwarded_df.where("block != home").drop("home"),
        indexed_df,
        _make_match_handler_factory(search_k, shrink),
        _MATCH_SCHEMA,
    )

    candidates_df = (
        local_results_df.where(~is_request)
        .select(remote_matches_df.columns)
        .union(remote_matches_df)
    )
    if exclude_self:
        candidates_df = candidates_df.where("id != neighbour_id")
    closest_first = [
        F.rint(F.col("distance") * 10.0**TIE_DECIMALS),
        F.col("neighbour_id"),
    ]
    return first_n_per_group(
        candidates_df.where(F.col("distance") <= radius),
        ["id"],
        closest_first,
        k,
        "rank",
    )


def radius_join(
    queries_df: DataFrame,
    points_df: DataFrame,
    radius: float,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Join each query to all points within ``radius``. Intended for downsampled points, such as one per grid cell."""
    partitioner, indexed_df = _BlockPartitioner.plan(points_df, None, tile_points)
    cell_tree = partitioner.cells

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _route_queries(
                cell_tree,
                pa.table(batch),
                np.full(len(batch), float(radius)),
                shrink=1.0,
            ).to_batches()

    requests_df = materialize(
        queries_df.select("id", "vector").mapInArrow(
            route_batches, f"id bigint, {_ROUTE_SCHEMA}"
        )
    )
    pairs_df = partitioner.serve(
        partitioner.fan_out(requests_df, shrink=1.0),
        indexed_df,
        _make_match_handler_factory(k=None, shrink=1.0),
        _MATCH_SCHEMA,
    )
    return pairs_df.where(F.col("distance") <= radius)
