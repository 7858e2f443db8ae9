"""Mean shift clustering. Clusters are the modes of the data density, so their number need not be specified."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.models.clustering import Centres
from sensorloom.operators.kd_tree import KdTree
from sensorloom.operators.matrices import squared_distances, sum_over_batches
from sensorloom.operators.small_tables import collect_small
from sensorloom.preparation import FEATURES
from sensorloom.preparation.prepared import Examples

MAX_SEEDS = 200_000

_CELL_POINTS = 128


def mean_shift(
    examples: Examples, bandwidth: float = 1.0, max_iter: int = 300
) -> Centres:
    """Fit mean shift from seeds on a grid with ``bandwidth`` spacing. Each pass shifts all seeds to local means."""
    with examples.cached(FEATURES) as points:
        centres = _shift_seeds(
            points, _get_bin_seeds(points, bandwidth), bandwidth, max_iter
        )
        support = _window_sums(points, centres, bandwidth)[:, 0]
    if not support.any():
        raise ValueError(
            "No point lies within the bandwidth of any seed; raise the bandwidth"
        )
    return Centres(
        _deduplicate_modes(centres[support > 0], support[support > 0], bandwidth)
    )


def _get_bin_seeds(points: DataFrame, bandwidth: float) -> np.ndarray:
    """Round points to the grid and return the distinct positions. Their number grows with data range, not row count."""
    grid = points.select(
        F.transform(FEATURES, lambda value: F.rint(value / bandwidth) * bandwidth + 0.0)
    )
    return np.array(
        sorted(
            seed
            for (seed,) in collect_small(
                grid.distinct(), MAX_SEEDS, "seeds; raise the bandwidth"
            )
        )
    )


def _shift_seeds(
    points: DataFrame, seeds: np.ndarray, bandwidth: float, max_iter: int
) -> np.ndarray:
    positions = seeds.copy()
    active = np.arange(len(seeds))
    for _ in range(max_iter):
        sums = _window_sums(points, positions[active], bandwidth)
        counts, totals = sums[:, :1], sums[:, 1:]
        means = np.where(counts > 0, totals / np.maximum(counts, 1), positions[active])
        shifts = np.linalg.norm(means - positions[active], axis=1)
        positions[active] = means
        active = active[shifts >= 1e-3 * bandwidth]
        if not len(active):
            break
    return positions


def _window_sums(
    points: DataFrame, positions: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Return the number of points within the bandwidth of each position, followed by their coordinate sums.

    Each batch is partitioned into k-d tree cells, and each position searches only the cells its window overlaps.
    """

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(batch)), batch])
        tree = KdTree.build(batch, _CELL_POINTS)
        sums = np.zeros((len(positions), augmented.shape[1]))
        cell_ids = tree.home(batch)
        for cell, query_idx in tree.reach(
            positions, np.full(len(positions), float(bandwidth))
        ):
            members = augmented[cell_ids == cell]
            sums[query_idx] += (
                squared_distances(positions[query_idx], members[:, 1:]) <= bandwidth**2
            ) @ members
        return sums

    return sum_over_batches(points, FEATURES, aggregate_batch).reshape(
        len(positions), -1
    )


def _deduplicate_modes(
    centres: np.ndarray, support: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Return the centres by descending support, dropping any within the bandwidth of one already selected."""
    modes = np.empty((0, centres.shape[1]))
    for centre in centres[np.argsort(-support, kind="stable")]:
        if (np.linalg.norm(modes - centre, axis=1) > bandwidth).all():
            modes = np.vstack([modes, centre])
    return modes
