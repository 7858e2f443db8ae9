"""Skew-aware window operations for groups of any size.

A standard window processes each group in one task, which is cheapest when there are no hot keys. Skewed groups and
tables without partition keys use a different plan with the same result: rows get a global index, ordered by group
and sort key, and are then processed in chunks of that index.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.operators.ordering import INDEX, with_index
from sensorloom.operators.partitioning import lookup_join, estimate_size_and_hot_keys
from sensorloom.operators.small_tables import with_totals
from sensorloom.storage import materialize

POSITION, LENGTH = "_position", "_length"
CHUNK_ROWS = 2048
TASK_ROWS = 250_000

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def apply_skew_aware_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    ordinary: Callable[[DataFrame, WindowSpec], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``ordinary`` to regular groups and ``hot`` to skewed groups, then union the results.

    ``ordinary`` receives the rows and their window spec; ``hot`` receives indexed rows.

    A task buffers its rows once per sort order, which takes many times their shuffle size. The partition count is
    therefore derived from the row count rather than left to Spark.
    """
    if not by:
        return hot(with_index(rows, order)).drop(INDEX)
    window = Window.partitionBy(*columns(by)).orderBy(*columns(order))
    n_rows, is_hot = estimate_size_and_hot_keys(rows, by, TASK_ROWS)
    regular_df = rows if is_hot is None else rows.filter(~is_hot)
    if n_rows > TASK_ROWS:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        regular_df = regular_df.repartition(
            max(math.ceil(n_rows / TASK_ROWS), parallelism), *columns(by)
        )
    if is_hot is None:
        return ordinary(regular_df, window)
    indexed_df = with_index(rows.filter(is_hot), [*by, *order])
    return ordinary(regular_df, window).unionByName(hot(indexed_df).drop(INDEX))


def estimate_shuffle_tasks(indexed_df: DataFrame) -> int:
    """Return the number of shuffle tasks needed to stay within ``TASK_ROWS`` rows per task."""
    return max(math.ceil(indexed_df.count() / TASK_ROWS), 1)


def with_trailing_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    lookback: int,
    window_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that depend on at most ``lookback`` preceding rows in the same group."""
    return apply_skew_aware_window(
        rows,
        by,
        order,
        ordinary=lambda regular_df, window: regular_df.withColumns(
            window_columns(window)
        ),
        hot=lambda indexed_df: with_chunked_trailing_window(
            indexed_df, by, lookback, window_columns
        ),
    )


def with_chunked_trailing_window(
    indexed_df: DataFrame,
    by: Sequence[str],
    lookback: int,
    window_columns: WindowColumns,
) -> DataFrame:
    """Compute ``with_trailing_window`` over indexed rows in overlapping chunks.

    The last ``lookback`` rows of each chunk are replicated into the next, so every row has the same preceding rows
    as in a window over its whole group.
    """
    chunk_size = max(CHUNK_ROWS, 8 * lookback)
    chunk_ids = F.expr(
        f"explode(sequence({INDEX} div {chunk_size}, ({INDEX} + {lookback}) div {chunk_size}))"
    )
    window = Window.partitionBy("_chunk", *columns(by)).orderBy(INDEX)
    windowed_df = indexed_df.withColumn("_chunk", chunk_ids).withColumns(
        window_columns(window)
    )
    return windowed_df.filter(f"_chunk = {INDEX} div {chunk_size}").drop("_chunk")


def with_group_positions(
    rows: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``POSITION`` in its group and the group's row count as ``LENGTH``."""
    return apply_skew_aware_window(
        rows,
        by,
        order,
        ordinary=lambda regular_df, window: regular_df.withColumns(
            group_position_columns(window)
        ),
        hot=lambda indexed_df: with_group_aggregates(indexed_df, by),
    )


def group_position_columns(window: WindowSpec) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        POSITION: F.row_number().over(window).cast("bigint") - 1,
        LENGTH: F.count("*").over(unbounded_window),
    }


def with_group_aggregates(
    indexed_df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the ``with_group_positions`` columns and any extra per-group ``aggregates`` to indexed rows.

    Aggregates are computed over ``source`` if given. It must hold the same rows as ``indexed_df``, but may have
    different columns.
    """
    all_aggregates = {
        "_first": F.min(INDEX),
        LENGTH: F.count("*"),
        **(aggregates or {}),
    }
    agg_exprs = [expr.alias(name) for name, expr in all_aggregates.items()]
    source = indexed_df if source is None else source
    if by:
        # Wrap the keys in a struct to make the join null-safe, matching window partitioning.
        group_key = F.struct(*columns(by))
        summary_df = materialize(
            source.groupBy(group_key.alias("_group")).agg(*agg_exprs)
        )
        enriched_df = lookup_join(
            indexed_df.withColumn("_group", group_key), summary_df, ["_group"]
        )
    else:
        enriched_df = with_totals(indexed_df, source.agg(*agg_exprs))
    return enriched_df.withColumn(POSITION, F.col(INDEX) - F.col("_first")).drop(
        "_group", "_first"
    )
