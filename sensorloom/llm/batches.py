"""Process Arrow batches in bounded slices, so that task memory does not grow with partition size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_SIZE = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size for text workloads, unless it is already configured. This does not affect results.

    A task holds several off-heap copies of each batch, so Spark's default 64 MB batches use a tenth of a small
    executor's memory.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries to about ``size`` bytes of a string column or elements of a list column."""
    for batch in filter(len, batches):
        offsets = _offsets(batch[column])
        starts = np.flatnonzero(
            np.diff((offsets[:-1] - offsets[0]) // size, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def slice_batches_evenly(
    batches: Batches, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches by row count so that slices hold ``size`` bytes on average."""
    for batch in filter(len, batches):
        n_rows = max(len(batch) * size // batch.nbytes, 1)
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of ``texts``, and the offsets delimiting each text."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at the given byte ``offsets`` into a binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array, for_null: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists``, with nulls replaced by ``for_null``, and the list offsets."""
    offsets, values = _offsets(lists), lists.flatten()
    return (
        values.fill_null(for_null) if values.null_count else values
    ).to_numpy(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the ``lengths`` of contiguous segments to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _offsets(values: pa.Array) -> np.ndarray:
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)
