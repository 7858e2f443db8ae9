"""Skew-aware joins and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from sensorloom.functions.columns import column, quoted
from sensorloom.functions.hashing import row_hash
from sensorloom.session import get_shuffle_partitions
from sensorloom.storage import Files, snapshot
from sensorloom.validation import require_one_of

BROADCAST_BYTES = 16 << 20
SPREAD_BYTES_PER_CORE = 32 << 20
MIN_HOT_KEY_ROWS = 2048
STREAM_SALTS = 16

_SAMPLE_FRACTION = 0.01
_BLOOM_FILTER_ROW_BYTES = 32
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, TimestampType, DateType)


def detect_hot_keys(rows: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more rows than an average shuffle partition, or None if there are none.

    The number of hot keys cannot exceed the number of partitions. They are estimated from a sample, which is safe
    because the estimate affects only the execution strategy, not the result.
    """
    return estimate_size_and_hot_keys(rows, by)[1]


def estimate_size_and_hot_keys(
    rows: DataFrame, by: Sequence[str], max_rows_per_task: float = math.inf
) -> tuple[int, Column | None]:
    """Estimate the row count and the ``detect_hot_keys`` predicate, capping a task's share at ``max_rows_per_task``."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(
        *[column(name).cast(rows.schema[name].dataType) for name in by]
    )
    counts_df = (
        rows.select(key_hash.alias("key"))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(counts_df.orderBy(F.desc("count"), "key").take(n_partitions + 1))
    n_sampled = top_counts.pop(None, 0)
    threshold = max(
        min(n_sampled / n_partitions, max_rows_per_task * _SAMPLE_FRACTION),
        MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION,
    )
    hot_hashes = [
        hash_value for hash_value, count in top_counts.items() if count > threshold
    ]
    return round(n_sampled / _SAMPLE_FRACTION), (
        key_hash.isin(hot_hashes) if hot_hashes else None
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``table`` to ``facts``, broadcasting it if it fits in ``broadcast_bytes``, else using ``balanced_join``.

    Measuring ``table`` takes an extra scan, so it should be stored or materialized.
    """
    if _measure_bytes(table) <= broadcast_bytes:
        return facts.join(F.broadcast(table), list(on), how)
    return balanced_join(facts, table, on, how)


def selective_lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Like ``lookup_join``, but for highly selective inner or semi joins. ``facts`` is computed only once.

    If ``table`` is too large to broadcast, a Bloom filter of its join keys is broadcast instead. Only the fact rows
    that pass the filter are shuffled for the exact join.
    """
    require_one_of(how, ("inner", "left_semi"), "kind of sparse join")
    if _measure_bytes(table) <= broadcast_bytes:
        return facts.join(F.broadcast(table), list(on), how)
    candidates_df = _apply_bloom_filter(
        facts, table, on, broadcast_bytes // _BLOOM_FILTER_ROW_BYTES
    )
    return balanced_join(snapshot(candidates_df, "likely-matches"), table, on, how)


def _apply_bloom_filter(
    facts: DataFrame, table: DataFrame, on: Sequence[str], n_words: int
) -> DataFrame:
    """Return all fact rows whose join key is in ``table``, plus some false positives.

    Each key sets three bits in one of ``n_words`` words.
    """
    key_hash = F.xxhash64(
        *[column(name).try_cast(facts.schema[name].dataType) for name in on]
    )
    word_index = F.shiftrightunsigned("_hash", 64 - max(n_words.bit_length() - 1, 1))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_df = (
        table.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = (
        facts.withColumn("_hash", key_hash)
        .withColumn("_word", word_index)
        .join(F.broadcast(bloom_df), "_word")
    )
    return probed_df.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_hash", "_word", "_bits"
    )


def _measure_bytes(rows: DataFrame) -> int:
    var_width_cols = [
        quoted(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    size_exprs = [
        f"{16 * len(rows.columns)}L",
        *[f"coalesce(octet_length(string({name})), 0)" for name in var_width_cols],
    ]
    return rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def balanced_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute their ``facts`` across all tasks.

    Only the ``table`` rows of hot keys are replicated. A stream cannot be sampled in advance, so streaming input
    uses ``STREAM_SALTS`` salts for every key.
    """
    if facts.isStreaming:
        return salted_join(facts, table, on, F.lit(STREAM_SALTS), how)
    is_hot = detect_hot_keys(facts, on)
    if is_hot is None:
        return facts.join(table, list(on), how)
    n_salts = F.when(is_hot, 4 * get_shuffle_partitions(facts.sparkSession)).otherwise(
        1
    )
    return salted_join(facts, table, on, n_salts, how)


def salted_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], n_salts: Column, how: str
) -> DataFrame:
    """Join by splitting each key's ``facts`` into ``n_salts`` buckets and replicating its ``table`` rows to each.

    The salt is a hash of the row's content and input partition ID, which also separates exact duplicates from
    different partitions. Unlike a random salt, it is deterministic across task retries.
    """
    salt_hash = F.xxhash64(row_hash(facts), F.spark_partition_id())
    salted_facts_df = facts.withColumn("_salt", F.pmod(salt_hash, n_salts).cast("int"))
    salted_table_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts_df.join(salted_table_df, [*on, "_salt"], how).drop("_salt")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files so costly per-row work uses all cores. Larger input is not shuffled."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    has_few_files = not rows.isStreaming and 0 < len(rows.inputFiles()) < n_cores
    if (
        has_few_files
        and Files(spark).input_bytes(rows) < n_cores * SPREAD_BYTES_PER_CORE
    ):
        return rows.repartition(n_cores)
    return rows
