"""Remove exact and near-duplicate lines using a partition-based edit distance join.

If two lines are within k edits, at least one of any k + 1 disjoint segments of one line appears unchanged in the
other, and some such segment has no more edits on either side than it has segments on that side. Each line is
therefore indexed by its k + 1 segments, and probes the indexes for equal or slightly shorter lengths with the few
substrings at positions such a segment could have shifted to. Lines of similar length share a segment width and hence
an index.

The join uses only hashes. Line text is fetched only for candidates, which are verified with an exact banded edit
distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_python_list,
    slice_batches,
)
from sensorloom.llm.documents import (
    document_key,
    with_row_ids,
    unique_column_name,
    text_or_empty,
)
from sensorloom.llm.edit_distance import is_within_edit_distance
from sensorloom.llm.linking import (
    BLOCK_ROWS,
    PairPredicate,
    link_within_buckets,
    with_component_representatives,
)
from sensorloom.operators.partitioning import lookup_join, selective_lookup_join, spread
from sensorloom.storage import materialize, snapshot

_WHITESPACE = " \t\v\f\r"
_DIGEST_BYTES = 12
_HISTOGRAM_BINS = 61
_CHARS_PER_WEIGHT = 4096


@dataclass(frozen=True)
class EditTolerance:
    """Near-duplicate threshold: one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``."""

    max_edits: int = 3
    chars_per_edit: int = 10

    def __post_init__(self):
        if self.max_edits < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "Edits cannot be negative, and each needs at least two characters"
            )

    def edits(self, length: int) -> int:
        return min(self.max_edits, length // self.chars_per_edit)

    def substrings(self, length: int) -> tuple[int, list[tuple[int, slice]]]:
        """Return the segment count for this line length and the (index id, slice) of each segment, then each probe."""
        segments = list(self._placed(length, length, can_move=False))
        indexed_lengths = range(max(length - self.max_edits, 0), length + 1)
        probes = [
            probe
            for n_chars in indexed_lengths
            for probe in self._placed(n_chars, length, can_move=True)
        ]
        return len(segments), [
            (index_id, slice(*span))
            for index_id, *span in dict.fromkeys(segments + probes)
        ]

    def _placed(
        self, indexed_length: int, length: int, can_move: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the possible positions of an ``indexed_length`` line's segments in a similar line of ``length``.

        Each is an (index id, start, stop) tuple. The first half of the segments is anchored to the start of the line
        and the rest to its end.
        """
        edits = self.edits(indexed_length)
        if not edits or length - indexed_length > edits:
            return
        width = indexed_length // (edits + 1)
        # Keeping three significant bits lets a range of lengths share one index.
        width -= width % (1 << max(width.bit_length() - 3, 0))
        for segment_idx in range(edits + 1):
            n_after = edits - segment_idx
            start = (
                segment_idx * width
                if segment_idx <= n_after
                else length - (n_after + 1) * width
            )
            max_shift = min(segment_idx, n_after) if can_move else 0
            for shifted_start in range(start - max_shift, start + max_shift + 1):
                yield edits << 32 | segment_idx, shifted_start, shifted_start + width


def dedup_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``n_removed`` and ``n_edited_removed``.

    Texts are split on line feeds and lines are compared after trimming whitespace. Blank lines are neither counted
    nor removed. Lines that match, directly or transitively, form a cluster, and only its first occurrence is kept,
    ordered by document id (nulls last) and then line number. ``n_edited_removed`` counts the removed lines that are
    not exact duplicates of the retained line.

    Every input row yields one output row, and a null text stays null. Rows with the same id and text are treated as
    one document and cleaned identically; ties between different texts with the same id are broken by hash. Other
    columns are passed through, except that existing columns named like the three counts are overwritten.
    """
    lines = _explode_lines(docs)
    schema = f"place {lines.schema['place'].dataType.simpleString()}, digest binary, n_segments int, keys array<bigint>"
    signatures = snapshot(
        lines.mapInArrow(partial(_compute_line_signatures, tolerance), schema),
        "line-signatures",
    )
    exact_duplicates = (
        signatures.groupBy("digest")
        .agg(F.min("place").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = exact_duplicates.select(
        "digest", "leader", F.lit(False).alias("is_edited")
    )
    duplicates = duplicates.union(
        _find_near_duplicate_lines(lines, signatures, tolerance, block_rows).withColumn(
            "is_edited", F.lit(True)
        )
    )
    duplicates = duplicates.groupBy("digest").agg(
        F.min("leader").alias("leader"), F.max("is_edited").alias("is_edited")
    )
    occurrences = selective_lookup_join(
        signatures.select("digest", "place"),
        materialize(duplicates),
        ["digest"],
        "inner",
    )
    return _remove_lines(docs, occurrences.filter("place != leader"))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = spread(
        docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    )
    lines = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", _trim_line(F.col("line"))).filter("line != ''")
    digest = f"substr(unhex(md5(line)), 1, {_DIGEST_BYTES}) AS digest"
    return lines.selectExpr("struct(key, number) AS place", digest, "line")


def _compute_line_signatures(
    tolerance: EditTolerance, batches: Batches
) -> Iterator[pa.RecordBatch]:
    get_substrings = cache(tolerance.substrings)
    for batch in slice_batches(batches, "line"):
        lines = to_python_list(batch["line"])
        n_segments, line_spans = zip(*map(get_substrings, map(len, lines)))
        hashes = b"".join(
            xxhash.xxh64_digest(line[span].encode(), index_id)
            for line, spans in zip(lines, line_spans)
            for index_id, span in spans
        )
        keys = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, line_spans))),
            np.frombuffer(hashes, np.int64),
        )
        signatures = batch.drop_columns("line").append_column(
            "n_segments", pa.array(n_segments, pa.int32())
        )
        yield signatures.append_column("keys", keys)


def _find_near_duplicate_lines(
    lines: DataFrame, signatures: DataFrame, tolerance: EditTolerance, block_rows: int
) -> DataFrame:
    """Return the ``digest`` of each line that differs from its cluster's representative.

    ``leader`` holds the position of that representative.
    """
    postings = signatures.select(
        "digest", "n_segments", F.posexplode("keys").alias("number", "bucket")
    )
    postings = postings.selectExpr(
        "bucket", "digest", "number < n_segments AS is_indexed"
    )
    is_shared = F.expr(
        "bool_or(is_indexed) AND min(xxhash64(digest)) < max(xxhash64(digest))"
    ).alias("is_shared")
    shared_buckets = materialize(
        postings.groupBy("bucket").agg(is_shared).filter("is_shared").select("bucket")
    )
    hits = selective_lookup_join(
        postings, shared_buckets, ["bucket"], "left_semi"
    ).groupBy("bucket", "digest")
    hits = materialize(hits.agg(F.bool_or("is_indexed").alias("is_indexed")))

    hit_lines = selective_lookup_join(
        lines, materialize(hits.select("digest").distinct()), ["digest"], "left_semi"
    )
    hit_lines = hit_lines.groupBy("digest").agg(
        F.any_value("line").alias("line"), F.min("place").alias("place")
    )
    candidates = with_row_ids(
        hit_lines.withColumn("n_chars", F.length("line")), "similar-lines"
    )
    candidates = candidates.withColumnRenamed("row", "node")
    entries = hits.join(candidates, "digest").select(
        "bucket", "node", "is_indexed", "n_chars", "line"
    )
    weight = 1 + F.col("n_chars") / _CHARS_PER_WEIGHT
    links = link_within_buckets(
        entries, partial(_build_matcher, tolerance), block_rows, weight
    )
    clusters = with_component_representatives(
        candidates.select("node", "digest", "place"), links, "place"
    )
    return clusters.filter("leader != place").select("digest", "leader")


def _build_matcher(tolerance: EditTolerance, entries: pa.RecordBatch) -> PairPredicate:
    lines = to_python_list(entries["line"])
    lengths = entries["n_chars"].to_numpy()
    is_indexed = entries["is_indexed"].to_numpy(zero_copy_only=False)
    allowed_edits = np.array([tolerance.edits(len(line)) for line in lines])
    code_points = [np.frombuffer(line.encode("utf-32-le"), np.int32) for line in lines]
    # One edit changes a character histogram by at most 2. Counts may overflow, which only shrinks the differences.
    histograms = [
        np.bincount(points % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS)
        for points in code_points
    ]
    histograms = np.array(histograms).astype(np.int8)

    def is_near_duplicate(i: int, j: int, max_edits: int) -> bool:
        left, right = code_points[i], code_points[j]
        n_prefix = _common_prefix_length(left, right)
        n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
        return is_within_edit_distance(
            lines[i][n_prefix : len(left) - n_suffix],
            lines[j][n_prefix : len(right) - n_suffix],
            max_edits,
        )

    def match_pairs(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        max_edits = np.minimum(allowed_edits[left_idx], allowed_edits[right_idx])
        mask = (is_indexed[left_idx] | is_indexed[right_idx]) & (
            np.abs(lengths[left_idx] - lengths[right_idx]) <= max_edits
        )
        mask[mask] = (
            np.abs(histograms[left_idx[mask]] - histograms[right_idx[mask]]).sum(axis=1)
            <= 2 * max_edits[mask]
        )
        mask[mask] = list(
            map(
                is_near_duplicate,
                left_idx[mask].tolist(),
                right_idx[mask].tolist(),
                max_edits[mask].tolist(),
            )
        )
        return mask

    return match_pairs


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = (left[: len(right)] != right[: len(left)]).nonzero()[0]
    return mismatches[0] if len(mismatches) else min(len(left), len(right))


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    key_col, removal_col, lines_col = (
        unique_column_name(docs, name) for name in ("key", "cut", "lines")
    )
    line_numbers = F.collect_set("place.number").alias("numbers")
    n_edited = F.size(
        F.collect_set(F.when(F.col("is_edited"), F.col("place.number")))
    ).alias("n_edited")
    removals = materialize(
        duplicates.groupBy(F.col("place.key").alias(key_col)).agg(
            F.struct(line_numbers, n_edited).alias(removal_col)
        )
    )
    joined = lookup_join(
        docs.withColumn(key_col, document_key()), removals, [key_col]
    ).withColumn(lines_col, F.split(text_or_empty(), "\n"))
    retained_idx = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), f"{removal_col}.numbers"
    )
    cleaned_text = F.array_join(
        F.transform(retained_idx, lambda i: F.col(lines_col)[i]), "\n"
    )
    return joined.withColumns(
        {
            "text": F.when(F.col(removal_col).isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.size(F.filter(lines_col, lambda line: _trim_line(line) != "")),
            "n_removed": F.coalesce(F.array_size(f"{removal_col}.numbers"), F.lit(0)),
            "n_edited_removed": F.coalesce(f"{removal_col}.n_edited", F.lit(0)),
        }
    ).drop(key_col, removal_col, lines_col)
