"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the histogram of piece lengths, whose size is bounded by the sequence length
regardless of corpus size. Lengths are assigned in descending order to the packs with the most free space, and packs
with the same pattern of lengths are tracked together as a single count. Pieces are then joined to the plan by rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_bytes,
    flatten_lists,
    slice_batches,
)
from sensorloom.llm.documents import select_text_columns
from sensorloom.llm.tokenizing import Encoder, TokenizerFile
from sensorloom.operators.ordering import INDEX, with_index
from sensorloom.operators.partitioning import lookup_join, spread
from sensorloom.operators.small_tables import small_table
from sensorloom.storage import snapshot

SEQUENCE_TOKENS = 2048

_ID_TYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """A rank range of equal-length pieces, assigned to consecutive sequences in groups of ``per_sequence``."""

    first_rank: int
    n_pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into full-length pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers). Null or
    empty text yields one piece containing only ``end_id``. Every input row produces its own pieces, including
    duplicate rows and rows with null or duplicate ids. Other columns are ignored.
    """
    split_batches = partial(
        _tokenize_and_split_batches,
        TokenizerFile(docs.sparkSession, tokenizer),
        end_id,
        sequence_tokens,
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return spread(select_text_columns(docs)).mapInArrow(split_batches, schema)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based and leave no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_tokens``; any other length raises
    ``ValueError``. Ties in length are broken by ``doc_id`` and ``start``. Other columns are passed through, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input yields an empty result.
    """
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    stored = snapshot(
        pieces.select(F.struct(*columns(passthrough_columns)).alias("piece")), "pieces"
    )
    length = F.col("piece.length")
    histogram = dict(
        stored.groupBy(F.when(length.between(1, sequence_tokens), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_tokens}"
        )
    placements = plan_packs(histogram, sequence_tokens)

    # Bucket the ranks to turn the range join into an equi-join with about two candidate placements per piece.
    bucket_size = sum(histogram.values()) // max(len(placements), 1) + 1
    plan = small_table(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    buckets_expr = f"explode(sequence(first_rank DIV {bucket_size}, (first_rank + n_pieces - 1) DIV {bucket_size}))"
    ranked = with_index(
        stored, [length.desc(), F.col("piece.doc_id"), F.col("piece.start")]
    )
    ranked = ranked.withColumn("stretch", F.expr(f"{INDEX} DIV {bucket_size}"))
    joined = lookup_join(
        ranked, plan.withColumn("stretch", F.expr(buckets_expr)), ["stretch"], "inner"
    )
    packed = joined.withColumn("turn", F.col(INDEX) - F.col("first_rank")).filter(
        "turn >= 0 AND turn < n_pieces"
    )
    return packed.selectExpr(
        "piece.*",
        "first_sequence + turn DIV per_sequence AS sequence_id",
        "first_offset + turn % per_sequence * piece.length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, piece ``offsets`` and fully padded ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        sequence_tokens * _ID_TYPE.itemsize,
        F.lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def plan_packs(histogram: Mapping[int, int], sequence_tokens: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths. Pieces are ranked by descending length.

    Each pattern is stored as (used tokens, first sequence, sequence count). Every length adds at most two patterns,
    so the plan's size is bounded by ``sequence_tokens`` alone.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, rank, n_sequences = [], 0, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= sequence_tokens:
                used_tokens, first_sequence, available = heapq.heappop(patterns)
                per_sequence, count = 1, min(available, remaining)
                if count < available:
                    heapq.heappush(
                        patterns,
                        (used_tokens, first_sequence + count, available - count),
                    )
            else:
                # No existing pack has room, so open new packs and fill them with pieces of this length.
                per_sequence = min(sequence_tokens // length, remaining)
                used_tokens = 0
                first_sequence = n_sequences
                count = remaining // per_sequence
                n_sequences += count
            placements.append(
                Placement(
                    rank,
                    count * per_sequence,
                    first_sequence,
                    used_tokens,
                    per_sequence,
                )
            )
            heapq.heappush(
                patterns, (used_tokens + length * per_sequence, first_sequence, count)
            )
            rank += count * per_sequence
            remaining -= count * per_sequence
    return placements


def _tokenize_and_split_batches(
    file: TokenizerFile, end_id: int, sequence_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, offsets = flatten_lists(file.load(Encoder).encode(batch["text"]))
        ids = np.insert(ids.astype(_ID_TYPE), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // sequence_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        start = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        ) * sequence_tokens
        length = np.minimum(doc_tokens[doc_indices] - start, sequence_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": split_bytes(ids, lengths_to_offsets(length) * _ID_TYPE.itemsize),
            }
        )
