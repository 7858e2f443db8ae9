"""A k-d tree. One built on a sample partitions space across Spark tasks, and each task builds one on its own points."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_LEAF = -1


def _choose_split(points: np.ndarray, least: int) -> tuple[int, float] | None:
    """Return the axis and near-median threshold of a split with at least ``least`` points per side, or None.

    Axes are tried in order of decreasing variance.
    """
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = points[:, axis]
        median = np.partition(values, len(values) // 2)[len(values) // 2]
        # Values equal to the median all go to the same child, so try assigning them to each side.
        thresholds = np.array([median, np.nextafter(median, -np.inf)])
        left_counts = np.count_nonzero(values <= thresholds[:, None], axis=1)
        min_child_sizes = np.minimum(left_counts, len(values) - left_counts)
        if min_child_sizes.max() >= least:
            return axis, thresholds[min_child_sizes.argmax()]
    return None


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Node i routes values <= ``cut[i]`` on ``axis[i]`` to its left child ``link[i]``, and the rest to its right child
    ``link[i] + 1``. For a leaf node, ``link`` holds the leaf ID.
    """

    axis: np.ndarray
    cut: np.ndarray
    link: np.ndarray
    n_leaves: int

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int, least: int = 1) -> Self:
        """Build a tree by splitting nodes larger than ``leaf_points``, keeping at least ``least`` points per child."""
        queue, nodes, n_leaves = deque([points]), [], 0
        while queue:
            node_points = queue.popleft()
            split = (
                _choose_split(node_points, least)
                if len(node_points) > leaf_points
                else None
            )
            if split is None:
                nodes.append((_LEAF, 0.0, n_leaves))
                n_leaves += 1
            else:
                axis, threshold = split
                nodes.append((axis, threshold, len(nodes) + 1 + len(queue)))
                left_mask = node_points[:, axis] <= threshold
                queue += [node_points[left_mask], node_points[~left_mask]]
        return cls(*map(np.array, zip(*nodes)), n_leaves)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(active := np.flatnonzero(self.axis[nodes] != _LEAF)):
            current = nodes[active]
            nodes[active] = self.link[current] + (
                points[active, self.axis[current]] > self.cut[current]
            )
        return self.link[nodes]

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of the points whose search radius intersects its bounding box.

        During traversal, a point's ``margin`` is its squared radius minus its squared distance to the node's box.
        """
        unbounded = np.full(points.shape[1], np.inf)
        stack = [
            (0, -unbounded, unbounded, np.arange(len(points)), radii**2 * (1 + 1e-12))
        ]
        while stack:
            node, low, high, indices, margin = stack.pop()
            axis = self.axis[node]
            if axis == _LEAF:
                yield self.link[node], indices
                continue
            values = points[indices, axis]
            margin = margin + (values - values.clip(low[axis], high[axis])) ** 2
            left_high, right_low = high.copy(), low.copy()
            left_high[axis] = right_low[axis] = self.cut[node]
            for side, (child_low, child_high) in enumerate(
                [(low, left_high), (right_low, high)]
            ):
                child_margin = (
                    margin
                    - (values - values.clip(child_low[axis], child_high[axis])) ** 2
                )
                in_range = child_margin >= 0
                if in_range.any():
                    stack.append(
                        (
                            self.link[node] + side,
                            child_low,
                            child_high,
                            indices[in_range],
                            child_margin[in_range],
                        )
                    )
