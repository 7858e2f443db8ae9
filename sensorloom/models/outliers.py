"""Anomaly detectors with a small fitted state. Each outputs a ``score`` and predicts -1 above a threshold, else 1."""

import math
from abc import abstractmethod
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.hashing import uniform
from sensorloom.models.base import PREDICTION, Model, flag_above
from sensorloom.operators.matrices import map_vectors, moments, to_list_array, to_matrix
from sensorloom.operators.ordering import first_n_per_group, key_at_rank
from sensorloom.operators.partitioning import spread
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, ROW_ID
from sensorloom.preparation.prepared import Examples
from sensorloom.storage import materialize


def upper_quantile(scores_df: DataFrame, n_rows: int, fraction: float) -> float:
    """Return the exact smallest score exceeded by at most ``fraction`` of the ``n_rows`` (``id``, ``score``) rows."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"The contamination must be at least 0 and below 1, not {fraction}"
        )
    rank = math.ceil(n_rows * (1 - Fraction(fraction).limit_denominator(1_000_000))) - 1
    return key_at_rank(scores_df, ["score"], "id", rank, n_rows)[0]


class ThresholdModel(Model):
    threshold: float

    is_costly: ClassVar[bool] = True

    @abstractmethod
    def score(self) -> Column:
        """Return the anomaly score column. Higher scores are more anomalous."""

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = (spread(df) if self.is_costly else df).withColumn(
            "score", self.score()
        )
        return scored_df.withColumn(
            PREDICTION, flag_above(F.col("score"), self.threshold)
        )

    def calibrated(self, examples: Examples, contamination: float) -> Self:
        """Return a copy of the model whose threshold flags the ``contamination`` fraction of the examples."""
        scores_df = materialize(
            self.predict(examples.rows).select(F.col(ROW_ID).alias("id"), "score")
        )
        return replace(
            self, threshold=upper_quantile(scores_df, examples.size, contamination)
        )


@persistent
@dataclass(frozen=True)
class EllipticBoundary(ThresholdModel):
    """Scores rows by squared Mahalanobis distance: the squared norm of the centred, whitened features."""

    mean: np.ndarray
    whitening: np.ndarray
    threshold: float = math.inf

    is_costly = False

    def score(self) -> Column:
        mean = self.mean
        whitening = np.ascontiguousarray(self.whitening)

        def score_batch(features: np.ndarray) -> np.ndarray:
            return (np.einsum("ij,kj->ik", features - mean, whitening) ** 2).sum(axis=1)

        return map_vectors(FEATURES, score_batch, "double")


def elliptic_boundary(
    examples: Examples, contamination: float = 0.05
) -> EllipticBoundary:
    """Fit an elliptic envelope using the pseudo-inverse of the training covariance in unscaled units.

    Zero-variance directions are ignored. Orthogonality depends on feature scaling, so each row is projected in
    unscaled units before it is whitened.
    """
    stats = moments(examples.rows, FEATURES)
    variances, axes = stats.principal_axes()
    whitening = axes / np.sqrt(variances)[:, None]
    if examples.units and len(axes) < examples.width:
        scales = np.array(examples.units)
        basis, _ = np.linalg.qr((axes * scales).T)
        whitening = (whitening / scales) @ basis @ basis.T * scales
    return EllipticBoundary(stats.mean, whitening).calibrated(examples, contamination)


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )


def _build_isolation_tree(
    features: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree as an array-backed complete binary tree, where node i has children 2i + 1 and 2i + 2.

    Thresholds stay infinite below an unsplit node, so a sample always branches left until it reaches the leaf that
    stores that node's path length.
    """
    n_internal = 2**max_depth - 1
    split_axes = np.zeros(n_internal)
    thresholds = np.full(n_internal, np.inf)
    path_lengths = np.zeros(n_internal + 1)
    stack = [(0, 0, features)]
    while stack:
        node, depth, samples = stack.pop()
        low = samples.min(axis=0, initial=np.inf)
        high = samples.max(axis=0, initial=-np.inf)
        candidate_axes = np.flatnonzero(low < high)
        if depth == max_depth or not len(candidate_axes):
            leftmost_leaf = (node + 1) * 2 ** (max_depth - depth) - 1
            path_lengths[leftmost_leaf - n_internal] = depth + _average_path_length(
                len(samples)
            )
            continue
        axis = candidate_axes[rng.integers(len(candidate_axes))]
        split_axes[node], thresholds[node] = axis, rng.uniform(low[axis], high[axis])
        left_mask = samples[:, axis] <= thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, samples[left_mask]),
            (2 * node + 2, depth + 1, samples[~left_mask]),
        ]
    return {"axes": split_axes, "cuts": thresholds, "paths": path_lengths}


@persistent
@dataclass(frozen=True)
class IsolationForest(ThresholdModel):
    """Scores rows between 0 and 1. Rows that are isolated by fewer random splits score higher."""

    axes: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray
    sample_rows: int
    threshold: float = 0.5

    def score(self) -> Column:
        trees = list(zip(self.axes, self.cuts, self.paths))
        avg_length = _average_path_length(self.sample_rows) or 1.0

        def score_batch(features: np.ndarray) -> np.ndarray:
            flat = features.ravel()
            row_offsets = np.arange(len(features)) * features.shape[1]
            total_length = np.zeros(len(features))
            for split_axes, thresholds, path_lengths in trees:
                node = np.zeros(len(features), dtype=np.int64)
                for _ in range(len(thresholds).bit_length()):
                    node = (
                        2 * node
                        + 1
                        + (
                            flat.take(row_offsets + split_axes.take(node))
                            > thresholds.take(node)
                        )
                    )
                total_length += path_lengths.take(node - len(thresholds))
            return 2 ** (-total_length / len(trees) / avg_length)

        return map_vectors(FEATURES, score_batch, "double")


def _sample_rows_per_tree(
    examples: Examples, n_trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows for each ``tree`` by hashing row ids.

    A pool slightly larger than all samples combined is drawn first, so only the pool is replicated for every tree.
    """
    pool_size = min(examples.size, (n_trees + 2) * sample_size + 64)
    pool_df = examples.rows.filter(
        uniform(ROW_ID, seed=seed + 1) < pool_size / examples.size
    )
    exploded_df = pool_df.select(
        ROW_ID, FEATURES, F.explode(F.sequence(F.lit(1), F.lit(n_trees))).alias("tree")
    )
    draw = uniform(ROW_ID, "tree", seed=seed + 2)
    oversample_size = sample_size + 8 * math.sqrt(sample_size) + 16
    return first_n_per_group(
        exploded_df.filter(draw < oversample_size / pool_size),
        ["tree"],
        [draw],
        sample_size,
        "place",
    )


def isolation_forest(
    examples: Examples,
    n_estimators: int = 100,
    max_samples: int | str = "auto",
    contamination: float | str = "auto",
    seed: int = 42,
) -> IsolationForest:
    """Fit an isolation forest, building trees in parallel, each on its own ``max_samples`` rows (256 by default)."""
    examples.require_rows()
    sample_size = min(examples.size, 256 if max_samples == "auto" else max_samples)
    max_depth = max(1, math.ceil(math.log2(sample_size)))

    def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, key[0].as_py()])
        tree = _build_isolation_tree(to_matrix(sample[FEATURES]), max_depth, rng)
        return pa.table(
            {
                "tree": [key[0]],
                **{
                    name: to_list_array(values[None, :])
                    for name, values in tree.items()
                },
            }
        )

    samples_df = _sample_rows_per_tree(examples, n_estimators, sample_size, seed)
    schema = "tree int, axes array<double>, cuts array<double>, paths array<double>"
    trees = (
        samples_df.groupBy("tree")
        .applyInArrow(fit_tree, schema)
        .toArrow()
        .sort_by("tree")
    )
    split_axes, thresholds, path_lengths = (
        to_matrix(trees[name]) for name in ("axes", "cuts", "paths")
    )
    forest = IsolationForest(
        split_axes.astype(np.int64), thresholds, path_lengths, sample_size
    )
    return (
        forest
        if contamination == "auto"
        else forest.calibrated(examples, contamination)
    )
