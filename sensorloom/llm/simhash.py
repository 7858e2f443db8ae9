"""Detect near-duplicate documents with SimHash, joining on the popcounts of fingerprint segments.

Each fingerprint is split into 32 two-bit segments, whose popcounts form a 32-dimensional point. Flipping one bit
changes one count by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints.

When the dimensions are partitioned into bands, points within Manhattan distance k differ in at most k bands. They
therefore share a cell in at least one of the grids that omit k bands. Candidate pairs within a cell are filtered by
the lower bound first, then verified with the exact Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.llm.batches import Batches, to_python_list, slice_batches
from sensorloom.llm.documents import document_key, unique_column_name, text_or_empty
from sensorloom.llm.linking import (
    BLOCK_ROWS,
    PairPredicate,
    link_within_buckets,
    with_component_representatives,
)
from sensorloom.operators.partitioning import lookup_join, spread
from sensorloom.storage import materialize, snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SEGMENTS = 32
_LOW_BITS = 0x5555_5555_5555_5555
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Shuffling one more entry costs about as much as comparing this many pairs in a task.
_PAIRS_PER_ENTRY = 50
_SHINGLES_PER_BATCH = 1 << 16


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all of its ids are null. Null or blank text has fingerprint 0, which is
    matched like any other. Every input row produces one output row, including duplicate rows and rows with duplicate
    ids. Other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, block_rows)
    return grouped.selectExpr(
        "key.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_by_simhash`` group, preserving all input columns.

    Ties between texts with the same id are broken by hash, and exact duplicates are reduced to one row.
    """
    key = unique_column_name(docs, "key")
    is_representative = unique_column_name(docs, "is_leader")
    grouped = _assign_groups(docs, shingle_words, max_distance, BLOCK_ROWS)
    key_counts = grouped.groupBy(
        F.col("key").alias(key), F.expr("key = leader").alias(is_representative)
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col(is_representative) | (F.col("count") > 1)).drop(
            "count"
        )
    )
    flagged = lookup_join(docs.withColumn(key, document_key()), duplicate_keys, [key])
    deduplicated = flagged.filter(F.col(is_representative).isNull())
    if not duplicate_keys.filter(is_representative).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(is_representative).dropDuplicates([key])
        )
    return deduplicated.select(columns(docs.columns))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer, setting the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than ``shingle_words`` words forms a
    single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``node`` fingerprints within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"The distance must be from 0 to {_SEGMENTS - 1} bits")
    points = materialize(nodes.select("node").distinct()).withColumn(
        "point", _segment_counts(F.col("node"))
    )
    masks = grid_masks(points.count(), max_distance)
    cells = F.array(
        *[F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask)) for mask in masks]
    )
    entries = points.withColumn("bucket", F.explode(cells))
    return link_within_buckets(
        entries, partial(_build_matcher, max_distance), block_rows
    )


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the dimensions that the grid uses.

    More bands mean more grids with fewer points per cell. The band count is chosen to minimize estimated cost and
    does not affect which links are found.
    """

    def estimate_cost(n_bands: int) -> float:
        candidates_per_point = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _SEGMENTS * (1 - max_distance / n_bands)
        )
        return math.comb(n_bands, max_distance) * (
            _PAIRS_PER_ENTRY + candidates_per_point / 2
        )

    n_bands = min(range(max_distance + 1, _SEGMENTS + 1), key=estimate_cost)
    bands = [
        sum(0b11 << 2 * segment for segment in range(band, _SEGMENTS, n_bands))
        for band in range(n_bands)
    ]
    masks = [
        sum(selected_bands)
        for selected_bands in combinations(bands, n_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    texts = spread(
        docs.select(
            document_key().alias("key"), text_or_empty().cast("binary").alias("text")
        )
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, node bigint"
    fingerprints = snapshot(
        texts.mapInArrow(partial(_compute_fingerprints, shingle_words), schema),
        "fingerprints",
    )
    return with_component_representatives(
        fingerprints, link_fingerprints(fingerprints, max_distance, block_rows), "key"
    )


def _compute_fingerprints(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in to_python_list(batch["text"])
        ]
        yield pa.record_batch(
            {"key": batch["key"], "node": pa.array(fingerprints, pa.int64())}
        )


def _segment_counts(bits: Column) -> Column:
    """Pack the 32 popcounts into one integer as 00, 01 or 11, so Hamming distance equals their Manhattan distance."""
    low = bits.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _build_matcher(max_distance: int, entries: pa.RecordBatch) -> PairPredicate:
    points, fingerprints = (
        entries[name].to_numpy().view(np.uint64) for name in ("point", "node")
    )

    def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        is_match[is_match] = (
            np.bitwise_count(
                fingerprints[left[is_match]] ^ fingerprints[right[is_match]]
            )
            <= max_distance
        )
        return is_match

    return are_near_duplicates
