"""Byte-level BPE encoding by tree reduction, and decoding.

A long text is recursively split at its midpoint, regardless of word boundaries, and the leaves are encoded in
parallel tasks. The results are merged bottom-up: a window of tokens around each boundary is re-encoded, and doubled
until its outer halves match the existing tokens on both sides.

This produces exactly the same ids as encoding the whole text. A token sequence is a word's BPE encoding if every
adjacent pair re-encodes to itself, and every adjacent pair in the result was already adjacent on one side or in the
window, at a position that no split could affect.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import SLICE_SIZE, Batches, to_python_list, slice_batches
from sensorloom.llm.documents import with_row_ids, select_text_columns
from sensorloom.llm.tokenizing import ByteDecoder, Encoder, TokenizerFile
from sensorloom.operators.partitioning import spread
from sensorloom.session import estimate_task_count

LEAF_BYTES = 32_768

# Each shuffle groups subtrees of this many levels, whose nodes are then merged pairwise.
_LEVELS_PER_SHUFFLE = 4
_LEAVES_PER_TASK = 256
_NODE_SCHEMA = "row bigint, doc_id bigint, node bigint, ids array<int>"


def encode(docs: DataFrame, tokenizer: str, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Encode each row's full text with the byte-level ``tokenizer`` file, returning ``doc_id`` and token ``ids``.

    No special tokens are added, but any that appear literally in a text map to their ids. Null or empty text has no ids.
    Each input row yields one output row, even for duplicate rows and null or duplicate ids; other columns are ignored.
    Texts larger than ``leaf_bytes`` are split across tasks, and only those are shuffled.
    """
    file = TokenizerFile(docs.sparkSession, tokenizer)
    texts_df = select_text_columns(docs)
    n_bytes = F.octet_length("text")
    encoded_df = spread(texts_df.filter(n_bytes <= leaf_bytes)).mapInArrow(
        partial(_encode_texts, file), "doc_id bigint, ids array<int>"
    )
    height = F.ceil(F.log2(n_bytes / leaf_bytes)).cast("int")
    long_texts_df = with_row_ids(
        texts_df.filter(n_bytes > leaf_bytes).withColumn("height", height), "long-texts"
    )
    merge_rounds = F.ceil(F.col("height") / _LEVELS_PER_SHUFFLE)
    for n_rounds, n_leaves in (
        long_texts_df.groupBy(merge_rounds)
        .agg(F.expr("sum(shiftleft(1L, height))"))
        .collect()
    ):
        encoded_df = encoded_df.union(
            _encode_trees(
                long_texts_df.filter(merge_rounds == n_rounds), file, n_rounds, n_leaves
            )
        )
    return encoded_df


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's token ids, including special tokens, returning ``doc_id``, ``ids`` and ``text``.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    file = TokenizerFile(encoded_df.sparkSession, tokenizer)
    token_ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(CAST(ids AS array<int>), array()) AS ids"
    )
    return token_ids_df.mapInArrow(
        partial(_decode_lists, file), "doc_id bigint, ids array<int>, text string"
    )


def concat_token_ids(
    left: np.ndarray, right: np.ndarray, encoder: Encoder, decoder: ByteDecoder
) -> np.ndarray:
    """Merge the token ids of two texts into those of their concatenation, re-encoding around the boundary."""
    margin = encoder.reach + 1
    while True:
        start = max(len(left) - 2 * margin, 0)
        stop = min(2 * margin, len(right))
        while start > 0 and not decoder.starts_character(left[start]):
            start -= 1
        while stop < len(right) and not decoder.starts_character(right[stop]):
            stop += 1
        window_ids = np.concatenate([left[start:], right[:stop]])
        reencoded_ids = np.array(
            encoder.encode_whole(decoder.spell(window_ids)[0].tobytes().decode()),
            np.int32,
        )
        left_matches = start == 0 or np.array_equal(
            window_ids[:margin], reencoded_ids[:margin]
        )
        right_matches = stop == len(right) or np.array_equal(
            window_ids[-margin:], reencoded_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], reencoded_ids, right[stop:]])
        margin *= 2


def _encode_trees(
    long_texts_df: DataFrame, file: TokenizerFile, n_rounds: int, n_leaves: int
) -> DataFrame:
    leaves_df = long_texts_df.mapInArrow(
        _split_into_leaves, "row bigint, doc_id bigint, node bigint, text string"
    )
    n_partitions = estimate_task_count(
        long_texts_df.sparkSession, n_leaves, _LEAVES_PER_TASK
    )
    nodes_df = leaves_df.repartition(n_partitions, "row", "node").mapInArrow(
        partial(_encode_texts, file), _NODE_SCHEMA
    )
    for _ in range(n_rounds):
        subtrees = nodes_df.groupBy(
            "row", "doc_id", F.shiftright("node", _LEVELS_PER_SHUFFLE).alias("node")
        )
        parts_df = subtrees.agg(
            F.sort_array(F.collect_list(F.struct("node", "ids")))["ids"].alias("parts")
        )
        nodes_df = parts_df.mapInArrow(partial(_merge_subtrees, file), _NODE_SCHEMA)
    return nodes_df.select("doc_id", "ids")


def _split_into_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, nodes, texts = [], [], []
        for row_index, (text, height) in enumerate(
            zip(to_python_list(batch["text"]), batch["height"].to_pylist())
        ):
            for node in range(1 << height):
                row_indices.append(row_index)
                nodes.append(node)
                texts.append(
                    text[node * len(text) >> height : (node + 1) * len(text) >> height]
                )
        leaves = batch.select(["row", "doc_id"]).take(row_indices)
        yield leaves.append_column("node", pa.array(nodes)).append_column(
            "text", pa.array(texts)
        )


def _encode_texts(file: TokenizerFile, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "ids", file.load(Encoder).encode(batch["text"])
        )


def _merge_subtrees(file: TokenizerFile, batches: Batches) -> Iterator[pa.RecordBatch]:
    def merge_parts(parts: pa.Array) -> np.ndarray:
        if len(parts) == 1:
            return parts.flatten().to_numpy()
        mid = len(parts) // 2
        return concat_token_ids(
            merge_parts(parts[:mid]),
            merge_parts(parts[mid:]),
            file.load(Encoder),
            file.load(ByteDecoder),
        )

    for batch in batches:
        ids = pa.array(
            [merge_parts(parts.values) for parts in batch["parts"]],
            pa.list_(pa.int32()),
        )
        yield batch.drop_columns("parts").append_column("ids", ids)


def _decode_lists(file: TokenizerFile, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids", SLICE_SIZE // 4):
        yield batch.append_column("text", file.load(ByteDecoder).decode(batch["ids"]))
