"""Task-local search for a neighbour join: matches queries against co-partitioned reference points."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sensorloom.operators.kd_tree import KdTree
from sensorloom.operators.matrices import squared_distances, to_matrix

TIE_DECIMALS = 9

# Added to the search radius so that points tied with the distance bound are also found.
TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS

_LEAF_POINTS = 320
_LEAF_QUERY_BATCH_SIZE = 1024


def drop_excess_duplicates(points: pa.Table, k: int | None) -> pa.Table:
    """Keep the ``k`` lowest-id points per distinct vector, since the rest can never be among the k nearest."""
    if k is None or points.num_rows <= k:
        return points
    vectors = to_matrix(points["vector"])
    order = np.lexsort((points["id"].to_numpy(), *vectors.T))
    is_excess = (vectors[order[k:]] == vectors[order[:-k]]).all(axis=1)
    return points.take(np.append(order[:k], order[k:][~is_excess]))


class TileIndex:
    """A k-d tree index over one block's reference points, built once and reused across queries."""

    def __init__(self, reference_points: pa.Table, k: int | None, shrink: float):
        self.stored = drop_excess_duplicates(reference_points, k).sort_by("id")
        self.k = k
        self.shrink = shrink
        self.points = to_matrix(self.stored["vector"])
        self.tree = KdTree.build(
            self.points, max(_LEAF_POINTS, 4 * (k or 0)), least=k or 1
        )
        self.members = _positions_by_group(
            self.tree.home(self.points), self.tree.n_leaves
        )

    def match(self, queries: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within its distance bound, or all of them if ``k`` is None.

        Also returns the query bounds, tightened to the k-th distance where ``k`` neighbours were found.
        """
        bounds = queries["bound"].to_numpy().copy()
        query_idx = point_idx = np.empty(0, dtype=np.int64)
        distances = np.empty(0)
        if queries.num_rows and self.stored.num_rows:
            query_idx, point_idx, distances = map(
                np.concatenate,
                zip(*self._candidates(to_matrix(queries["vector"]), bounds)),
            )
        if self.k is not None:
            order = np.lexsort((point_idx, distances.round(TIE_DECIMALS), query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth = order[rank == self.k - 1]
            top_k = order[rank < self.k]
            bounds[query_idx[kth]] = distances[kth]
            query_idx = query_idx[top_k]
            point_idx = point_idx[top_k]
            distances = distances[top_k]
        matches = {
            "id": queries["id"].take(query_idx),
            "neighbour_id": self.stored["id"].take(point_idx),
            "distance": distances,
            "payload": self.stored["payload"].take(point_idx),
        }
        return pa.table(matches), bounds

    def _candidates(
        self, queries: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate pairs as (query indices, point indices, distances).

        Each query searches its own leaf first to tighten its radius, then only the leaves within that radius.
        """
        query_leaves = self.tree.home(queries)
        radii = bounds + TIE_TOLERANCE

        def search_leaf(
            leaf: int, query_indices: np.ndarray
        ) -> Iterator[tuple[np.ndarray, ...]]:
            points = self.points[self.members[leaf]]
            for start in range(0, len(query_indices), _LEAF_QUERY_BATCH_SIZE):
                batch_indices = query_indices[start : start + _LEAF_QUERY_BATCH_SIZE]
                batch = queries[batch_indices]
                in_range, radii[batch_indices] = _find_candidate_pairs(
                    batch, points, radii[batch_indices], self.k
                )
                query_idx, point_idx = np.divmod(
                    np.flatnonzero(in_range), in_range.shape[1]
                )
                distances = np.sqrt(
                    ((batch[query_idx] - points[point_idx]) ** 2).sum(axis=1)
                )
                yield batch_indices[query_idx], self.members[leaf][point_idx], distances

        for leaf, leaf_queries in enumerate(
            _positions_by_group(query_leaves, self.tree.n_leaves)
        ):
            yield from search_leaf(leaf, leaf_queries)
        for leaf, nearby_queries in self.tree.reach(queries, radii * self.shrink):
            yield from search_leaf(
                leaf, nearby_queries[query_leaves[nearby_queries] != leaf]
            )


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the pairs within each query's radius, and the radii tightened to the k-th distance, if any."""
    sq_distances = squared_distances(queries, points)
    error = 1e-13 * (sq_distances[:, 0] + np.ptp(points, axis=0).sum() ** 2)
    in_range = sq_distances <= (radii**2 + error)[:, None]
    if k is not None and len(
        rows_with_k := np.flatnonzero(np.count_nonzero(in_range, axis=1) >= k)
    ):
        kth_distance = (
            np.sqrt(
                np.partition(sq_distances[rows_with_k], k - 1, axis=1)[:, k - 1]
                + error[rows_with_k]
            )
            + TIE_TOLERANCE
        )
        radii[rows_with_k] = np.minimum(radii[rows_with_k], kth_distance)
        in_range[rows_with_k] &= (
            sq_distances[rows_with_k] <= (kth_distance**2 + error[rows_with_k])[:, None]
        )
    return in_range, radii


def _positions_by_group(groups: np.ndarray, n_groups: int) -> list[np.ndarray]:
    return np.split(
        np.argsort(groups, kind="stable"),
        np.cumsum(np.bincount(groups, minlength=n_groups))[:-1],
    )
