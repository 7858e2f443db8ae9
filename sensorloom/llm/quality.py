"""Reject documents whose statistics are robust multivariate outliers for their language and source.

Documents with fewer than 20 words, or with over 30% of their words in repeated 8-grams, fail the base rules. The rest
are represented by eight transformed statistics, and rejected if their Mahalanobis distance under the minimum
covariance determinant (MCD) estimate for their language and source is improbably large. The estimate is fitted to the
bulk of a source, so low-quality documents do not inflate the covariance.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.llm.batches import Batches, to_python_list, slice_batches
from sensorloom.llm.documents import document_key, unique_column_name, text_or_empty
from sensorloom.llm.robust_covariance import (
    chi_squared_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from sensorloom.operators.partitioning import lookup_join, spread
from sensorloom.storage import materialize, snapshot

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
OUTLIER_PROBABILITY = 1e-6
MIN_SOURCE_TEXTS = 50

# Each feature is divided by its resolution: a difference too small to indicate a change in quality.
RESOLUTIONS = {
    "log mean word length": 0.08,
    "log distinct words over log words": 0.03,
    "root share of symbols": 0.04,
    "root share of capitals": 0.05,
    "root share of digits": 0.1,
    "root share of repeated lines": 0.15,
    "root share of repeated words": 0.15,
    "root share of the commonest word": 0.04,
}

_SYMBOLS, _CAPITALS, _DIGITS = b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStatistics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    point: list[float]


COUNT_COLUMNS = TextStatistics._fields[:-1]


def evaluate_quality(
    docs: DataFrame, outlier_probability: float = OUTLIER_PROBABILITY
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` per row.

    ``docs`` must also have ``lang`` and ``source``, where null is treated as a regular value. ``outlier_probability``
    is the expected rejection rate for normally distributed features. Texts are deduplicated within each source before
    fitting, so duplicates cannot dominate the estimate. Sources with fewer than 50 texts are pooled by language; if
    the pool has fewer than 18 texts, they are kept with a null distance.

    Null or empty text has no words and fails. Every input row produces one output row, including duplicate rows and
    rows with null or duplicate ids. Other columns are ignored.
    """
    return _score_documents(docs, outlier_probability).select(
        "key.document.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame, outlier_probability: float = OUTLIER_PROBABILITY
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    key = unique_column_name(docs, "key")
    rejected = materialize(
        _score_documents(docs, outlier_probability)
        .filter("NOT kept")
        .select(F.col("key").alias(key))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(key, _join_key()), rejected, [key], "left_anti"
    ).select(columns(docs.columns))


def measure(text: bytes) -> TextStatistics:
    """Compute statistics for a UTF-8 text. Words are split on ASCII whitespace, and blank lines are ignored."""
    words = text.split()
    if not words:
        return TextStatistics(0, 0, 0, 0, 0, [0.0] * len(RESOLUTIONS))
    word_bytes = b"".join(words)
    n_continuations, n_symbols, n_capitals, n_digits = (
        len(word_bytes) - len(word_bytes.translate(None, byte_class))
        for byte_class in (_CONTINUATION_BYTES, _SYMBOLS, _CAPITALS, _DIGITS)
    )
    word_chars = max(len(word_bytes) - n_continuations, 1)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat_words = _count_repeated_words(words)
    word_counts = Counter(words)
    ratios = [count / word_chars for count in (n_symbols, n_capitals, n_digits)]
    ratios += [
        n_dup_lines / len(lines),
        n_repeat_words / len(words),
        max(word_counts.values()) / len(words),
    ]
    lexical_diversity = math.log1p(len(word_counts)) / math.log1p(len(words))
    features = [
        math.log(word_chars / len(words)),
        lexical_diversity,
        *map(math.sqrt, ratios),
    ]
    point = [
        value / resolution for value, resolution in zip(features, RESOLUTIONS.values())
    ]
    return TextStatistics(
        len(words), word_chars, n_symbols, n_dup_lines, n_repeat_words, point
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an 8-gram that occurs more than once.

    Equal n-grams get the same integer id, derived from the ids of their two halves, to avoid building n-gram strings.
    """
    ngram_ids = np.fromiter(
        map(dict(zip(words, range(len(words)))).get, words), np.int64, len(words)
    )
    for half_size in (1, 2, 4):
        pairs = ngram_ids[:-half_size] * len(words) + ngram_ids[half_size:]
        sorted_pairs = np.sort(pairs)
        if (sorted_pairs[:-1] != sorted_pairs[1:]).all():
            return 0
        ngram_ids = sorted_pairs.searchsorted(pairs)
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), 2 * half_size).sum())


def _join_key() -> Column:
    return F.struct(
        document_key().alias("document"),
        F.expr("struct(string(lang) lang, string(source) source) origin"),
    )


def _score_documents(docs: DataFrame, outlier_probability: float) -> DataFrame:
    texts = spread(
        docs.select(
            _join_key().alias("key"), text_or_empty().cast("binary").alias("text")
        )
    )
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {count_fields}, point array<double>"
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    text_stats = snapshot(
        texts.mapInArrow(_compute_text_statistics, schema), "text-statistics"
    )
    text_stats = text_stats.withColumns(
        {"origin": F.col("key.origin"), "base_failed": base_failed}
    )

    points = text_stats.filter("NOT base_failed").select(
        "origin", F.col("key.document.hash").alias("id"), "point"
    )
    points = materialize(points.distinct())
    group = F.expr(
        f"if(count < {MIN_SOURCE_TEXTS}, array(origin.lang), array(origin.lang, origin.source))"
    )
    groups = materialize(
        points.groupBy("origin")
        .count()
        .select("origin", F.to_json(group).alias("group"))
    )
    width = len(RESOLUTIONS)
    estimates = estimate_robust_covariance(
        lookup_join(points, groups, ["origin"]), width
    )

    scored = lookup_join(
        lookup_join(text_stats, groups, ["origin"]), estimates, ["group"]
    )
    scored = scored.withColumn(
        "distance",
        F.when(~F.col("base_failed"), F.sqrt(squared_mahalanobis_distance(width))),
    )
    is_outlier = F.col("distance") > math.sqrt(
        chi_squared_quantile(1 - outlier_probability, width)
    )
    return scored.withColumn("kept", ~F.coalesce(is_outlier, F.col("base_failed")))


def _compute_text_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        stat_columns = zip(*map(measure, to_python_list(batch["text"])))
        yield pa.record_batch(
            [batch["key"], *stat_columns], names=["key", *TextStatistics._fields]
        )
