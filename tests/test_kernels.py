"""Test the correctness and peak memory usage of the batch aggregations used to train kernel models."""

import tracemalloc

import numpy as np

from sensorloom.models import kernels
from sensorloom.operators.matrices import pack_batches, sum_over_batches
from tests.support import assert_close


def test_loss_and_normal_equations_do_not_materialize_full_kernel_matrix():
    rng = np.random.default_rng(0)
    batch = rng.standard_t(2, size=(10_001, 6))
    expansion = kernels.KernelSum(batch[:128, :-1], 0.2, rng.normal(size=(129, 2)))
    tracemalloc.start()
    result = kernels._compute_loss_and_normal_equations(
        expansion, lambda labels: [(1.0, labels)], batch
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    design = expansion.design(batch[:, :-1])
    labels = batch[:, -1]
    for sums, weights in zip(result, expansion.weights.T, strict=True):
        residuals = design @ weights - labels
        abs_residuals = np.maximum(np.abs(residuals), 1e-4)
        rhs = (labels - abs_residuals) / (2 * abs_residuals) @ design
        gram = (design.T / (2 * abs_residuals)) @ design
        np.testing.assert_allclose(
            sums, [residuals.clip(0).sum(), *rhs, *gram.ravel()], rtol=1e-7, atol=1e-9
        )
    assert peak_bytes < design.nbytes / 2


def test_sum_over_packed_batches_matches_sum_over_rows(spark):
    vectors_df = (
        spark.range(25_000, numPartitions=3)
        .filter("id > 9000")
        .selectExpr("array(1D, double(id)) AS vector")
    )
    batches_df = pack_batches(vectors_df)
    assert batches_df.count() == 2
    assert_close(
        sum_over_batches(batches_df, "vector", lambda batch: batch.sum(axis=0)),
        [15_999, sum(range(9001, 25_000))],
    )
