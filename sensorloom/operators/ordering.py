"""Ranking and ordering operators that avoid sorting a whole table in a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.functions.hashing import uniform
from sensorloom.storage import materialize

INDEX = "_index"
PROBE_ROWS = 16_384

# monotonically_increasing_id stores the per-partition row number in the lower 33 bits and the partition ID above them.
_PARTITION_SHIFT = 33


def with_index(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add ``INDEX``, a consecutive zero-based row number ordered by ``order_by``.

    Rows are range-partitioned on the full sort key, so partitions stay balanced even when many rows share a
    timestamp. Range boundaries are sampled and would change on recomputation, so the sorted rows are
    checkpointed. Only one count per partition is collected.
    """
    sort_cols = columns(order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn(INDEX, F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({INDEX}, {_PARTITION_SHIFT}))"
    sizes = dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offsets = ", ".join(
        f"{start - (partition_id << _PARTITION_SHIFT)}L"
        for partition_id, start in enumerate(starts)
    )
    return indexed_df.withColumn(
        INDEX, F.expr(f"{INDEX} + array({offsets})[{partition_expr}]")
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add the per-group cumulative sum ``<col>_so_far`` and the group total ``<col>_total`` for each value column.

    Groups are range-partitioned. Each partition computes its own cumulative sum and adds the preceding ones' totals.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums_df = partitioned_df.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = range_sums_df.select(
        *by,
        "_range",
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )
    local_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(local_window)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df, [*by, "_range"])
        .withColumns(totals)
        .drop("_range")
    )


def first_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a one-based row number in ``rank_col``.

    Spark pushes down the rank filter and keeps only ``count`` rows per group in each task before the shuffle.
    """
    window = Window.partitionBy(*columns(by)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= count
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    count: str | None = None,
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the greatest ``order_by`` value (nulls sort lowest).

    If given, ``count`` names an output column of group sizes. Uses an aggregate rather than a window, so duplicate
    keys are reduced before the shuffle.
    """
    value_struct = F.struct(
        *columns(name for name in df.columns if name not in key_cols)
    )
    last_row = F.max_by(value_struct, F.struct(*columns(order_by))).alias("_winner")
    count_cols = [count] if count else []
    deduplicated_df = df.groupBy(*columns(key_cols)).agg(
        last_row, *[F.count("*").alias(name) for name in count_cols]
    )
    return deduplicated_df.select(*columns(key_cols), "_winner.*", *count_cols)


def key_at_rank(
    df: DataFrame,
    key_cols: Sequence[str | Column],
    id_col: str,
    rank: int,
    n_rows: int,
    probe_rows: int = PROBE_ROWS,
) -> tuple:
    """Return the exact sort key at zero-based ``rank`` among ``n_rows`` rows, without a full sort.

    Each iteration estimates lower and upper pivots from a sample, counts rows to find the range that contains the
    target, and narrows the search to that range, which is up to thirty times smaller. No rows are shuffled.
    ``key_cols`` must be numeric or string columns with no nulls or NaNs.
    """
    if not 0 <= rank < n_rows:
        raise ValueError(f"There is no place {rank} among {n_rows} rows")
    key_fields = [
        key_col.alias(f"part_{i}") for i, key_col in enumerate(columns(key_cols))
    ]
    candidates_df = df.select(F.struct(*key_fields), *columns([id_col])).toDF(
        "key", "id"
    )
    iteration = 0
    while n_rows > probe_rows:
        if iteration:
            candidates_df = materialize(candidates_df)
        iteration += 1
        # The bounds from n sampled keys enclose 4 / sqrt(n) of the rows, so a small range needs only a small sample.
        sample_size = min(probe_rows, (6 * n_rows / probe_rows) ** 2)
        low, high = _estimate_quantile_bounds(
            candidates_df, rank / n_rows, sample_size / n_rows, iteration
        )
        key = F.col("key")
        low_key = _key_literal(candidates_df, low)
        high_key = _key_literal(candidates_df, high)
        pivot_conditions = [
            key < low_key,
            key <= low_key,
            key < high_key,
            key <= high_key,
        ]
        n_lt_low, n_le_low, n_lt_high, n_le_high = candidates_df.agg(
            *map(F.count_if, pivot_conditions)
        ).first()
        if rank < n_lt_low:
            in_range, start, end = key < low_key, 0, n_lt_low
        elif rank < n_le_low:
            return low
        elif rank < n_lt_high:
            in_range = (key > low_key) & (key < high_key)
            start = n_le_low
            end = n_lt_high
        elif rank < n_le_high:
            return high
        else:
            in_range = key > high_key
            start = n_le_high
            end = n_rows
        candidates_df = candidates_df.filter(in_range)
        rank = rank - start
        n_rows = end - start
    return tuple(candidates_df.orderBy("key").offset(rank).first().key)


def _estimate_quantile_bounds(
    df: DataFrame, quantile: float, sample_fraction: float, seed: int
) -> tuple[tuple, tuple]:
    """Return the sampled keys four standard errors below and above the quantile."""
    sample = (
        df.filter(uniform("id", "key", seed=seed) < sample_fraction)
        .select("key.*")
        .toArrow()
    )
    sorted_keys = sorted(zip(*sample.to_pydict().values())) or [tuple(df.first().key)]
    centre = int(quantile * len(sorted_keys))
    margin = math.ceil(2 * math.sqrt(len(sorted_keys)))
    return (
        sorted_keys[max(centre - margin, 0)],
        sorted_keys[min(centre + margin, len(sorted_keys) - 1)],
    )


def _key_literal(df: DataFrame, values: tuple) -> Column:
    fields = df.schema["key"].dataType
    return F.struct(
        *[
            F.lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(values, fields)
        ]
    )
