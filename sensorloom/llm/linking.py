"""Cluster bucketed candidates into duplicate groups without materializing all the pairs in a group."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Batches, slice_batches_evenly
from sensorloom.operators.components import connected_components, union_components
from sensorloom.operators.partitioning import lookup_join
from sensorloom.storage import materialize

BLOCK_ROWS = 1024

# A matcher takes a batch of entries and returns a predicate mapping two row index arrays to a mask of matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.RecordBatch], PairPredicate]


def link_within_buckets(
    entries: DataFrame,
    matcher: MatcherFactory,
    block_rows: int = BLOCK_ROWS,
    weight: Column | None = None,
) -> DataFrame:
    """Return links (``a``, ``b``) that connect the same ``node`` values as all matching pairs in each ``bucket``.

    A bucket whose total weight exceeds ``block_rows`` is salted into blocks, so no task holds an entire skewed bucket.
    It is salted twice and each block is linked internally, which connects a large set of near-duplicates in linear
    time. Only members left outside the bucket's largest component are then compared with all the others. Each tile
    skips pairs it has already connected and returns at most one link per entry.
    """

    def find_links(df: DataFrame, tile_expr: str, side_expr: str = "0") -> DataFrame:
        tiled = df.selectExpr(
            f"{tile_expr} AS tile",
            f"tinyint({side_expr}) AS side",
            *entries.drop("bucket").columns,
        )
        ordered = tiled.repartition("tile").sortWithinPartitions("tile")
        return ordered.mapInArrow(partial(_link_tiles, matcher), "a bigint, b bigint")

    size_in_blocks = F.sum(F.lit(1) if weight is None else weight) / block_rows
    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.ceil(size_in_blocks).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    if skewed_buckets.isEmpty():
        return find_links(entries, "bucket")
    with_block_counts = lookup_join(entries, skewed_buckets, ["bucket"])
    replicated = with_block_counts.withColumn(
        "deal", F.expr("explode(if(n_blocks IS NULL, array(0), array(0, 1)))")
    )
    links = materialize(
        find_links(
            replicated,
            "xxhash64(bucket, deal, pmod(xxhash64(bucket, deal, node), n_blocks))",
        )
    )
    members = lookup_join(
        with_block_counts.filter("n_blocks IS NOT NULL"),
        connected_components(links),
        ["node"],
    )
    unresolved = _assign_unresolved_blocks(
        materialize(members.withColumn("component", F.coalesce("component", "node"))),
        size_in_blocks,
    )
    return links.union(
        find_links(
            unresolved,
            "xxhash64(bucket, sort_array(array(own, other)))",
            "sign(own - other)",
        )
    )


def with_component_representatives(
    members: DataFrame, links: DataFrame, order_col: str
) -> DataFrame:
    """Add ``leader``, the minimum ``order_col`` among members whose ``node`` is equal or connected by ``links``.

    ``members`` is read more than once, so it should be materialized.
    """
    labeled = lookup_join(members, connected_components(links), ["node"])
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    components = labeled.groupBy("component").agg(
        F.min(order_col).alias("leader"), F.count("*").alias("size")
    )
    representatives = materialize(components.filter("size > 1").drop("size"))
    return (
        lookup_join(labeled, representatives, ["component"])
        .withColumn("leader", F.coalesce("leader", order_col))
        .drop("component")
    )


def _assign_unresolved_blocks(members: DataFrame, size_in_blocks: Column) -> DataFrame:
    """Assign each member an ``own`` block and emit a row for each ``other`` block in its bucket to compare against.

    The bucket's largest ``component`` (``core``) is assigned the last blocks. These are already connected, so they
    need not be compared with each other.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        size_in_blocks.alias("load")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("load", "component")).alias("core"),
        F.ceil(F.max("load")).alias("n_core"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_loose"),
    )
    unresolved = lookup_join(
        members, materialize(bucket_stats.filter("n_loose > 0")), ["bucket"], "inner"
    )
    own_block = "if(component = core, n_loose + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_loose))"
    other_blocks = (
        "explode(sequence(0, if(component = core, n_loose, n_loose + n_core) - 1))"
    )
    return unresolved.withColumn("own", F.expr(own_block)).withColumn(
        "other", F.expr(other_blocks)
    )


def _link_tiles(matcher: MatcherFactory, batches: Batches) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_tile(batches):
        tile_ids, sides, nodes = (
            entries[name].to_numpy() for name in ("tile", "side", "node")
        )
        match_pairs = matcher(entries)
        row_idx = np.arange(len(entries))
        tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
        roots, active, offset = row_idx.copy(), row_idx, 1
        while len(active := active[active + offset < tile_ends[active]]):
            should_compare = (sides[active] == 0) | (
                sides[active] != sides[active + offset]
            )
            left_idx = active[
                should_compare & (roots[active] != roots[active + offset])
            ]
            left_idx = left_idx[match_pairs(left_idx, left_idx + offset)]
            roots = union_components(roots, left_idx, left_idx + offset)
            offset += 1
        yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(roots != row_idx)


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    buffer = None
    for batch in slice_batches_evenly(batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tile_ids = buffer["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
            yield buffer.slice(0, last_tile_start)
            buffer = buffer.slice(last_tile_start)
    if buffer is not None:
        yield buffer
