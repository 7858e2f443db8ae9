"""Tests that tasks receive and process text in size-bounded Arrow batches."""

import pyarrow as pa

from sensorloom.llm.batches import BATCH_BYTES, slice_batches, use_small_batches
from tests.support import collect_sorted_rows


def test_slice_batches_preserves_rows_and_order():
    texts = ["skipped", "ab", None, "cd", "x" * 50, "", "e"]
    actual = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts}).slice(1)], size=4)
    ]
    assert actual == [["ab", None, "cd"], ["x" * 50], ["", "e"]]


def test_use_small_batches_limits_arrow_batch_size(spark):
    use_small_batches(spark)
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(collect_sorted_rows(sizes_df))[0] < 1.1 * BATCH_BYTES
