"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A concentration step (C-step) refits the centre and covariance to the fraction of points closest under the current fit,
which lowers the determinant. C-steps run from two initializations until the determinant converges. The better fit is
then reweighted, that is, refitted to all of its inliers.

Each step needs only the points' moments in narrow distance bins, and these are additive. Small groups are fitted in a
single task, while large groups are split into blocks whose moments Spark sums. Both paths use all points and give the
same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Batches
from sensorloom.operators.matrices import to_list_array, to_matrix
from sensorloom.operators.partitioning import lookup_join
from sensorloom.storage import materialize

SUPPORT_FRACTION = 0.6
BLOCK_ROWS = 65_536

_INLIER_FRACTION = 0.975
_TOLERANCE = 1e-3
# The second initialization uses Euclidean distance for this many steps, since a tight outlier cluster cannot distort it.
_EUCLIDEAN_STEPS = 3
_BINS_PER_DOUBLING = 16
_BINS = 1024
_SEARCHING, _REWEIGHTING, _FINISHED = range(3)
_FIT_SCHEMA = "group string, fit array<double>"


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-squared quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def estimate_robust_covariance(
    points: DataFrame, width: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Estimate the ``centre`` and flattened ``precision`` matrix of each group.

    ``points`` must have a string ``group``, a ``point`` vector and a hashable ``id``. Each covariance is regularized
    by adding the identity, so constant features are safe; scale the features so that differences below 1 are
    negligible. Groups with fewer than 2 * (``width`` + 1) points are omitted.
    """
    sizes = points.groupBy("group").count().filter(F.col("count") >= 2 * (width + 1))
    sizes = materialize(
        sizes.select("group", F.ceil(F.col("count") / block_rows).alias("n_blocks"))
    )
    salted = lookup_join(points, sizes, ["group"], "inner").groupBy(
        "group", "n_blocks", F.expr("pmod(hash(id), n_blocks)")
    )
    blocks = materialize(
        salted.agg(F.collect_list("point").alias("points")).select(
            "group", "n_blocks", "points"
        )
    )
    finished = blocks.filter("n_blocks = 1").mapInArrow(
        partial(_fit_whole_groups, width), _FIT_SCHEMA
    )
    fits = sizes.filter("n_blocks > 1").select(
        "group", F.lit(Fit.start(width).flat()).alias("fit")
    )
    while not fits.isEmpty():
        fits = materialize(_refit_large_groups(blocks, fits, width))
        is_finished = F.col("fit")[0] == _FINISHED
        finished = finished.union(fits.filter(is_finished))
        fits = fits.filter(~is_finished)
    return materialize(finished).select(
        "group",
        F.slice("fit", 3, width).alias("centre"),
        F.slice("fit", 3 + width, width**2).alias("precision"),
    )


def squared_mahalanobis_distance(width: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the columns from ``estimate_robust_covariance``."""
    deviations = [f"(point[{axis}] - centre[{axis}])" for axis in range(width)]
    rows = [
        " + ".join(
            f"precision[{i * width + j}] * {deviations[j]}" for j in range(width)
        )
        for i in range(width)
    ]
    return F.expr(
        " + ".join(f"{deviations[i]} * ({row})" for i, row in enumerate(rows))
    )


@dataclass(frozen=True)
class Fit:
    """MCD search state for one group: a centre and a precision matrix for each remaining candidate fit."""

    phase: int
    steps: int
    centres: np.ndarray
    precisions: np.ndarray

    @classmethod
    def start(cls, width: int) -> "Fit":
        return cls(_SEARCHING, 0, np.zeros((2, width)), np.stack([np.eye(width)] * 2))

    @classmethod
    def from_flat(cls, values: np.ndarray, width: int) -> "Fit":
        candidates = values[2:].reshape(-1, width + 1, width)
        return cls(int(values[0]), int(values[1]), candidates[:, 0], candidates[:, 1:])

    def flat(self) -> np.ndarray:
        return np.append(
            [self.phase, self.steps],
            np.concatenate([self.centres[:, None], self.precisions], axis=1),
        )

    def binned_moments(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted non-empty distance bins of all candidates and each bin's count, sums and cross-products."""
        bin_ids, moments = [], []
        for candidate, (centre, precision) in enumerate(
            zip(self.centres, self.precisions)
        ):
            deviations = points - centre
            scaled_distances = ((deviations @ precision) * deviations).sum(
                axis=1
            ) / chi_squared_quantile(_INLIER_FRACTION, len(centre))
            bins = (
                np.floor(
                    _BINS_PER_DOUBLING * np.log2(np.maximum(scaled_distances, 1e-30))
                )
                + _BINS // 2
            )
            nonempty_bins, bin_indices = np.unique(
                np.clip(bins, 0, _BINS - 1).astype(np.int64), return_inverse=True
            )
            terms = [np.ones(len(deviations)), *np.ascontiguousarray(deviations.T)]
            pairs = zip(*np.triu_indices(len(terms)))
            moments.append(
                np.column_stack(
                    [np.bincount(bin_indices, terms[i] * terms[j]) for i, j in pairs]
                )
            )
            bin_ids.append(candidate * _BINS + nonempty_bins)
        return np.concatenate(bin_ids), np.concatenate(moments)

    def advanced(self, bin_ids: np.ndarray, moments: np.ndarray) -> "Fit":
        """Return the next state, given the ``binned_moments`` of the whole group."""
        if self.phase == _REWEIGHTING:
            centre, precision = _refit(
                self.centres[0],
                moments[bin_ids < _BINS // 2].sum(axis=0),
                _INLIER_FRACTION,
            )
            return Fit(_FINISHED, self.steps + 1, centre[None], precision[None])
        fraction = SUPPORT_FRACTION if self.steps else 1.0
        refitted = [
            _refit(
                centre,
                _trim_moments(moments[bin_ids // _BINS == candidate], fraction),
                fraction,
            )
            for candidate, centre in enumerate(self.centres)
        ]
        centres, precisions = map(np.array, zip(*refitted))
        precision_log_dets = np.linalg.slogdet(precisions)[1]
        gain = (precision_log_dets - np.linalg.slogdet(self.precisions)[1]).max()
        if self.steps < _EUCLIDEAN_STEPS:
            precisions[1] = np.eye(centres.shape[1])
        elif self.steps > _EUCLIDEAN_STEPS and gain < _TOLERANCE:
            best = [precision_log_dets.argmax()]
            return Fit(_REWEIGHTING, self.steps + 1, centres[best], precisions[best])
        return Fit(_SEARCHING, self.steps + 1, centres, precisions)


def _trim_moments(moments: np.ndarray, fraction: float) -> np.ndarray:
    """Sum the moments of the closest ``fraction`` of points, weighting the boundary bin proportionally."""
    counts = moments[:, 0]
    return (
        np.clip((fraction * counts.sum() - counts.cumsum()) / counts + 1, 0, 1)
        @ moments
    )


def _refit(
    centre: np.ndarray, moments: np.ndarray, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the centre and precision from moments about ``centre``, correcting for trimming to ``fraction``."""
    width = len(centre)
    products = np.zeros((width + 1, width + 1))
    products[np.triu_indices(width + 1)] = moments / moments[0]
    products += np.triu(products, 1).T
    shift = products[0, 1:]
    covariance = products[1:, 1:] - np.outer(shift, shift)
    if fraction < 1:
        covariance *= fraction / _wilson_hilferty_distribution(width + 2).cdf(
            np.cbrt(chi_squared_quantile(fraction, width) / (width + 2))
        )
    return centre + shift, np.linalg.inv(covariance + np.eye(width))


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _fit_whole_groups(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    def fit_group(points: np.ndarray) -> np.ndarray:
        fit = Fit.start(width)
        while fit.phase != _FINISHED:
            fit = fit.advanced(*fit.binned_moments(points))
        return fit.flat()

    for batch in filter(len, batches):
        fits = [fit_group(to_matrix(points.values)) for points in batch["points"]]
        yield pa.record_batch({"group": batch["group"], "fit": fits})


def _refit_large_groups(blocks: DataFrame, fits: DataFrame, width: int) -> DataFrame:
    def compute_block_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, points, fit in zip(
                batch["group"], batch["points"], batch["fit"]
            ):
                bin_ids, moments = Fit.from_flat(
                    fit.values.to_numpy(), width
                ).binned_moments(to_matrix(points.values))
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group, len(bin_ids)),
                        "slot": bin_ids,
                        "sums": to_list_array(moments),
                    }
                )

    def update_fit(bins: pa.Table, state: pa.Table) -> pa.Table:
        bins = bins.sort_by("slot")
        fit = Fit.from_flat(to_matrix(state["fit"])[0], width)
        next_fit = fit.advanced(bins["slot"].to_numpy(), to_matrix(bins["sums"]))
        return pa.table({"group": state["name"], "fit": [next_fit.flat()]})

    unfinished = lookup_join(blocks, fits, ["group"], "inner")
    binned = unfinished.mapInArrow(
        compute_block_moments, "group string, slot bigint, sums array<double>"
    )
    sums = F.array(
        *[F.sum(F.col("sums")[term]) for term in range((width + 1) * (width + 2) // 2)]
    )
    totals = binned.groupBy("group", "slot").agg(sums.alias("sums"))
    return (
        totals.groupBy("group")
        .cogroup(fits.toDF("name", "fit").groupBy("name"))
        .applyInArrow(update_fit, _FIT_SCHEMA)
    )
