"""Distributed linear algebra: tasks reduce Arrow batches with NumPy, and Spark sums the small partial results."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components with less than this fraction of the largest variance are treated as rounding noise.
SINGULARITY_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists of doubles to a matrix. Null entries become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def map_vectors(
    vector_col: str | Column, func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives each batch as a matrix and returns one value or list per row."""

    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors))
        return to_list_array(result) if result.ndim == 2 else pa.array(result)

    return F.arrow_udf(apply_to_batch, return_type)(vector_col)


def pack_batches(vectors_df: DataFrame) -> DataFrame:
    """Pack each batch of a single vector column into one binary value, for repeated ``sum_over_partitions`` calls.

    Spark passes a packed value to Python as one byte buffer, which avoids per-element conversion.
    """
    (col_name,) = vectors_df.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix_bytes = (
                to_matrix(batch.column(0)).astype(float, copy=False).tobytes()
            )
            yield pa.record_batch(
                {"packed": [{"n_rows": len(batch), "numbers": matrix_bytes}]}
            )

    return vectors_df.mapInArrow(
        pack, "packed struct<n_rows bigint, numbers binary>"
    ).toDF(col_name)


def _iter_matrices(values: pa.Array) -> Iterator[np.ndarray]:
    if pa.types.is_struct(values.type):
        for packed in values:
            yield np.frombuffer(packed["numbers"].as_buffer()).reshape(
                packed["n_rows"].as_py(), -1
            )
    elif len(values):
        yield to_matrix(values)


def sum_over_partitions(
    df: DataFrame,
    vector_col: str | Column,
    func: Callable[[Iterator[np.ndarray]], np.ndarray],
) -> np.ndarray:
    """Apply ``func`` to each partition's batches and return the flattened sum, or an empty array for empty input.

    Spark sums the partial results element-wise, so only the total is collected, regardless of the number of tasks.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            matrix for batch in batches for matrix in _iter_matrices(batch.column(0))
        )
        first = next(matrices, None)
        if first is not None:
            total = func(chain([first], matrices)).ravel()
            yield pa.record_batch(
                {"slot": np.arange(len(total)), "amount": total.astype(float)}
            )

    partials_df = (
        df.select(vector_col)
        .toDF("vector")
        .mapInArrow(reduce_partition, "slot long, amount double")
    )
    return (
        partials_df.groupBy("slot")
        .sum("amount")
        .toArrow()
        .sort_by("slot")
        .column(1)
        .to_numpy()
    )


def sum_over_batches(
    df: DataFrame, vector_col: str | Column, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each batch and return the flattened sum of the results."""
    return sum_over_partitions(
        df, vector_col, lambda matrices: sum(map(func, matrices))
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two small point sets with one matrix product.

    Rounding errors scale with the squared distances from ``others[0]``, so the result is suitable for selecting
    candidates but not for breaking ties.
    """
    points = points - others[0]
    others = others - others[0]
    left = np.column_stack(
        [points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
    )
    right = np.vstack(
        [-2.0 * others.T, np.ones(len(others)), np.einsum("ij,ij->i", others, others)]
    )
    sq_distances = left @ right
    return np.maximum(sq_distances, 0.0, out=sq_distances)


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a vector column: the sufficient statistics for linear models."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN in the rows and columns of constant features."""
        variance = np.diag(self.covariance)
        variance = np.where(variance > 0, variance, np.nan)
        return np.clip(
            self.covariance / np.sqrt(np.outer(variance, variance)), -1.0, 1.0
        )

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the variances and unit vectors (as rows) of the non-negligible principal components, largest first."""
        variances, axes = np.linalg.eigh(self.covariance)
        component_indices = np.flatnonzero(
            variances > SINGULARITY_TOLERANCE * variances.max()
        )[::-1]
        return variances[component_indices], axes.T[component_indices]


def moments(df: DataFrame, vector_col: str | Column) -> Moments:
    """Compute the moments of a vector column in a single pass.

    Vectors must have no missing values. They should be standardized because uncentred products are summed.
    """

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        # With a leading column of ones, the same product also yields the count and the column sums.
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return augmented.T @ augmented

    sums = sum_over_batches(df, vector_col, compute_gram_matrix)
    if not len(sums):
        raise ValueError("There are no rows to fit")
    raw_moments = sums.reshape(round(len(sums) ** 0.5), -1) / sums[0]
    mean = raw_moments[0, 1:]
    covariance = raw_moments[1:, 1:] - np.outer(mean, mean)
    is_constant = np.diag(covariance) <= 1e-13 * mean**2
    covariance[is_constant, :] = covariance[:, is_constant] = 0.0
    return Moments(round(sums[0]), mean, covariance)
