"""Connected components by iterative graph contraction.

Each task runs union-find on its partition's edges, and every node is then merged into its lowest-ranked local root.
Roots are ranked by a different hash in each iteration, which eliminates a constant fraction of the nodes regardless
of path length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.partitioning import balanced_join
from sensorloom.storage import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the ID of a member node) for edges ``a``-``b``, ignoring self-loops."""
    mappings = []
    while True:
        iteration = len(mappings)
        edges = materialize(_distinct_edges(edges))
        n_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        ranked = edges.coalesce(n_partitions).select(
            "a", "b", _hash_rank("a", iteration), _hash_rank("b", iteration)
        )
        local_roots = materialize(
            ranked.mapInArrow(_find_local_roots, "node bigint, leader bigint")
        )
        if n_partitions == 1:
            mappings.append(local_roots.toDF("node", "component"))
            break
        min_root = F.min_by("leader", _hash_rank("leader", iteration)).alias(
            "component"
        )
        merged = materialize(
            local_roots.groupBy("node").agg(
                min_root, F.expr("min(leader) < max(leader) AS is_contested")
            )
        )
        mappings.append(merged.select("node", "component"))
        if merged.filter("is_contested").isEmpty():
            break
        edges = _relabel(
            _relabel(local_roots.toDF("a", "b"), "b", mappings[-1]), "a", mappings[-1]
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel(mapping, "component", components))
    return components


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _hash_rank(node_col: str, iteration: int) -> Column:
    return F.xxhash64(F.lit(iteration), node_col).alias(f"rank_{node_col}")


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""
    batches = list(filter(len, batches))
    if not batches:
        return
    a, b, rank_a, rank_b = (
        values.to_numpy() for values in pa.Table.from_batches(batches).columns
    )
    _, first_idx, inverse_idx = np.unique(
        np.append(rank_a, rank_b), return_index=True, return_inverse=True
    )
    nodes, (src, dst) = np.append(a, b)[first_idx], np.split(inverse_idx, 2)
    yield pa.record_batch(
        {
            "node": nodes,
            "leader": nodes[union_components(np.arange(len(nodes)), src, dst)],
        }
    )


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to the union-find array ``root`` and return it. Each index maps to the lowest one in its component."""
    while (root[src] != root[dst]).any():
        # Link each edge's higher root to its lower root, then apply path compression.
        lower, higher = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    return root


def _relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``node_col`` with their component IDs. Unmatched nodes keep their own ID."""
    joined_df = balanced_join(df, components.toDF(node_col, "_component"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("_component", node_col)).select(
        df.columns
    )
