"""Exact token counts, with large documents split into overlapping chunks.

Adjacent chunks are encoded independently, with offsets. Tokens near a chunk boundary may be wrong, so two chunks are
spliced only at a token that both produce at the same position, far enough from both boundaries to be unaffected.
From that token on, normalization, pre-tokenization and BPE merges match those of the full text. If any overlap has
no such token, the document is retried with a larger overlap.
"""

import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import Batches, slice_batches
from sensorloom.llm.documents import with_row_ids, select_text_columns
from sensorloom.llm.tokenizing import Encoder, TokenizerFile
from sensorloom.operators.partitioning import lookup_join, spread
from sensorloom.session import estimate_task_count
from sensorloom.storage import snapshot

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 192

_WIDENING_FACTOR = 8
_BYTES_PER_TASK = 2 << 20
_CHUNK_SCHEMA = "row bigint, chunk bigint, n_chunks bigint, start bigint, text string"
_SPLICE_POINT_SCHEMA = "row bigint, n_chunks bigint, seam bigint, position bigint, token bigint, tokens_before bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, using the BPE tokenizer at ``tokenizer_path``.

    Special tokens are not added, but one that appears literally in a text counts as one token. Null or empty texts
    count as 0. Each input row produces one output row, including duplicate rows and rows with null or duplicate ids.
    Other columns are ignored. The input is scanned once, and only texts longer than ``chunk_chars`` are shuffled.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    file = TokenizerFile(docs.sparkSession, tokenizer_path)
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, text string"
    rows = spread(select_text_columns(docs)).mapInArrow(
        partial(_count_single_chunks, file, chunk_chars), schema
    )
    rows = with_row_ids(rows, "token-counts")
    counts = rows.filter("n_tokens IS NOT NULL").select("doc_id", "n_bytes", "n_tokens")
    pending = rows.filter("n_tokens IS NULL").drop("n_tokens")
    while pending_bytes := pending.agg(F.sum("n_bytes")).first()[0]:
        chunks = pending.select("row", "text").mapInArrow(
            partial(_split_into_chunks, chunk_chars, overlap_chars), _CHUNK_SCHEMA
        )
        chunks = chunks.repartition(
            estimate_task_count(docs.sparkSession, pending_bytes, _BYTES_PER_TASK),
            "row",
            "chunk",
        )
        totals = snapshot(
            _merge_chunk_counts(
                chunks.mapInArrow(
                    partial(_find_splice_points, file, overlap_chars),
                    _SPLICE_POINT_SCHEMA,
                )
            ),
            "splices",
        )
        counts = counts.union(pending.join(totals, "row").select(counts.columns))
        pending = lookup_join(pending, totals.select("row"), ["row"], "left_anti")
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)
    return counts


def _merge_chunk_counts(splice_points: DataFrame) -> DataFrame:
    """Return ``n_tokens`` for documents in which every pair of adjacent chunks shares a splice point."""
    by_token = splice_points.repartition("row", "seam").groupBy(
        "row", "n_chunks", "seam", "position", "token"
    )
    matched = by_token.agg(
        F.count("*").alias("sides"), F.sum("tokens_before").alias("gain")
    ).filter("sides = 2")
    splices = matched.groupBy("row", "n_chunks", "seam").agg(
        F.min_by("gain", "position").alias("gain")
    )
    totals = splices.groupBy("row", "n_chunks").agg(
        F.count("*").alias("n_seams"), F.sum("gain").alias("n_tokens")
    )
    return totals.filter("n_seams = n_chunks").select("row", "n_tokens")


def _count_single_chunks(
    file: TokenizerFile, chunk_chars: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Count tokens in texts that fit in one chunk, and pass longer texts through with a null count."""
    for batch in slice_batches(batches):
        texts = batch["text"]
        row_indices = np.arange(len(batch))
        is_oversized = pc.utf8_length(texts).to_numpy() > chunk_chars
        n_tokens = (
            file.load(Encoder)
            .encode(texts.take(pa.array(row_indices, mask=is_oversized)))
            .value_lengths()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array(
                    n_tokens.to_numpy(), pa.int64(), mask=is_oversized
                ),
                "text": texts.take(pa.array(row_indices, mask=~is_oversized)),
            }
        )


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = []
        for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            boundaries = range(0, len(text), chunk_chars)
            for chunk_index, boundary in enumerate(boundaries):
                start = max(boundary - overlap_chars, 0)
                chunks.append(
                    (
                        row_id,
                        chunk_index,
                        len(boundaries),
                        start,
                        text[start : boundary + chunk_chars],
                    )
                )
        yield pa.record_batch(
            list(zip(*chunks)), names=["row", "chunk", "n_chunks", "start", "text"]
        )


def _find_splice_points(
    file: TokenizerFile, overlap_chars: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's candidate splice points, with the number of preceding tokens in that chunk.

    The count is negated in the leading overlap, so the two rows for a shared token sum to the splice's net token
    contribution. The end of the document is treated as a final boundary, for which the last chunk emits both rows.
    """
    for batch in slice_batches(batches):
        encoder, candidates = file.load(Encoder), []
        for row_id, chunk_index, n_chunks, start, text in zip(
            *batch.to_pydict().values()
        ):
            encoding = encoder.tokenizer.encode(text, add_special_tokens=False)
            ids, offsets = encoding.ids, encoding.offsets
            if chunk_index > 0:
                for index in _stable_tokens(
                    text, offsets, range(overlap_chars), encoder.reach
                ):
                    candidates.append(
                        (
                            row_id,
                            n_chunks,
                            chunk_index,
                            start + offsets[index][0],
                            ids[index],
                            -index,
                        )
                    )
            if chunk_index < n_chunks - 1:
                for index in _stable_tokens(
                    text, offsets, range(len(text))[-overlap_chars:], encoder.reach
                ):
                    candidates.append(
                        (
                            row_id,
                            n_chunks,
                            chunk_index + 1,
                            start + offsets[index][0],
                            ids[index],
                            index,
                        )
                    )
            else:
                candidates += [
                    (row_id, n_chunks, n_chunks, 0, 0, len(ids)),
                    (row_id, n_chunks, n_chunks, 0, 0, 0),
                ]
        if candidates:
            names = ["row", "n_chunks", "seam", "position", "token", "tokens_before"]
            yield pa.record_batch(list(zip(*candidates)), names=names)


def _stable_tokens(
    text: str, offsets: list[tuple[int, int]], overlap: range, margin: int
) -> Iterator[int]:
    """Yield indices of tokens that start on a character boundary with ``margin`` overlap characters on each side."""
    first = _skip_standalone_chars(text, overlap, margin)
    last = _skip_standalone_chars(text, reversed(overlap), margin)
    if first is None:
        return
    for index in range(max(bisect_left(offsets, (first, 0)), 1), len(offsets)):
        start, end = offsets[index]
        if end > last:
            return
        if offsets[index - 1][1] <= start and _is_standalone_char(text[start]):
            yield index


def _skip_standalone_chars(
    text: str, positions: Iterable[int], count: int
) -> int | None:
    """Skip ``count`` standalone characters and return the position of the next one, or None if there is none."""
    return next(
        islice(
            (position for position in positions if _is_standalone_char(text[position])),
            count,
            None,
        ),
        None,
    )


def _is_standalone_char(character: str) -> bool:
    """Return False for combining marks and Hangul Jamo U+1160 to U+11FF, which normalization may reorder or compose."""
    return (
        not unicodedata.category(character).startswith("M")
        and not "ᅠ" <= character <= "ᇿ"
    )
