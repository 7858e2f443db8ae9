"""Pearson correlation. The root-cause matrix uses pairwise deletion; chart correlations fill missing values with 0."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, classify_data_type, numeric_columns
from sensorloom.functions.numeric import (
    finite,
    finite_or_zero,
    pearson,
    zero_if_negligible,
)
from sensorloom.functions.text import fill_unknown
from sensorloom.functions.times import as_timestamp, bucket_start, minute_text
from sensorloom.operators.matrices import to_matrix
from sensorloom.validation import require_non_empty

# Statistics per column pair: the count, the sums of centred values, and each column's minimum and maximum.
_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_LOWS = ("min_x", "min_y")
_HIGHS = ("max_x", "max_y")


def _compute_pairwise_stats(
    values: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``_SUMS``, ``_LOWS`` and ``_HIGHS`` as square matrices over pairwise-complete rows."""
    valid_mask = ~np.isnan(values)
    weights = valid_mask.astype(float)
    centred = np.where(valid_mask, values - means, 0.0)
    sums = centred.T @ weights
    sum_squares = (centred**2).T @ weights
    mins = np.array(
        [
            np.fmin.reduce(values[row_mask], axis=0, initial=np.inf)
            for row_mask in valid_mask.T
        ]
    )
    maxs = np.array(
        [
            np.fmax.reduce(values[row_mask], axis=0, initial=-np.inf)
            for row_mask in valid_mask.T
        ]
    )
    return (
        np.array(
            [
                weights.T @ weights,
                sums,
                sums.T,
                sum_squares,
                sum_squares.T,
                centred.T @ centred,
            ]
        ),
        np.array([mins.T, mins]),
        np.array([maxs.T, maxs]),
    )


def _aggregate_pairwise_stats(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return one row of statistics per ``pair`` index. Per-partition matrix products cover all pairs in one pass."""
    n_pairs = len(col_names) ** 2
    values = [finite(name) for name in col_names]
    means = np.array([mean or 0.0 for mean in df.agg(*map(F.avg, values)).first()])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mins, maxs = _compute_pairwise_stats(np.empty((0, len(means))), means)
        for batch in filter(len, batches):
            batch_sums, batch_mins, batch_maxs = _compute_pairwise_stats(
                to_matrix(batch.column(0)), means
            )
            sums = sums + batch_sums
            mins = np.minimum(mins, batch_mins)
            maxs = np.maximum(maxs, batch_maxs)
        statistics = np.concatenate([sums, mins, maxs]).reshape(-1, n_pairs)
        yield pa.record_batch(
            {
                "pair": np.arange(n_pairs),
                **dict(zip(_SUMS + _LOWS + _HIGHS, statistics)),
            }
        )

    schema = ", ".join(
        ["pair bigint", *[f"{name} double" for name in _SUMS + _LOWS + _HIGHS]]
    )
    partial_stats_df = df.select(F.array(*values).alias("values")).mapInArrow(
        reduce_partition, schema
    )
    all_pairs_df = df.sparkSession.range(n_pairs, numPartitions=1).toDF("pair")
    reducers = [(F.sum, _SUMS), (F.min, _LOWS), (F.max, _HIGHS)]
    agg_exprs = [
        reducer(name).alias(name)
        for reducer, stat_names in reducers
        for name in stat_names
    ]
    return (
        partial_stats_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("pair")
        .agg(*agg_exprs)
    )


def correlation_matrix(
    df: DataFrame, col_names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``col_x``, ``col_y``, ``n_pairs`` and ``r`` for each ordered pair of columns (default: all numeric).

    Each pair uses the rows where both values are finite; ``r`` is null if either column is constant in those rows.
    A first pass computes the means, so the second can centre its sums and stay numerically stable for large values
    such as epoch timestamps.
    """
    col_names = list(
        require_non_empty(col_names or numeric_columns(df), "list of numeric columns")
    )
    r = F.expr("try_divide(xy - x * y / n, sqrt((xx - x * x / n) * (yy - y * y / n)))")
    clamped_r = F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)
    return _aggregate_pairwise_stats(df, col_names).select(
        F.get(F.lit(col_names), F.expr(f"int(pair div {len(col_names)})")).alias(
            "col_x"
        ),
        F.get(F.lit(col_names), F.expr(f"int(pair % {len(col_names)})")).alias("col_y"),
        F.expr("coalesce(bigint(n), 0) AS n_pairs"),
        F.when(F.expr("min_x < max_x AND min_y < max_y"), clamped_r).alias("r"),
    )


def _build_correlation_aggregates(base: str, targets: Sequence[str]) -> list[Column]:
    correlations = [
        F.coalesce(pearson(finite_or_zero(base), finite_or_zero(name)), F.lit(0.0))
        for name in targets
    ]
    correlation_cols = [
        zero_if_negligible(r).alias(f"r_{name}")
        for r, name in zip(correlations, targets)
    ]
    return [F.count("*").alias("n_readings"), *correlation_cols]


def correlate(df: DataFrame, base: str, targets: Sequence[str]) -> DataFrame:
    """Return a single row with ``n_readings`` and each target's correlation with ``base`` as ``r_<target>``.

    Missing values are treated as 0, and a constant column has a correlation of 0.
    """
    return df.agg(*_build_correlation_aggregates(base, targets))


def _with_group_key(df: DataFrame, by: str) -> tuple[DataFrame, Column]:
    """Return ``df`` with a ``_group`` key, and a label expression that formats timestamps per group, not per row."""
    if classify_data_type(df.schema[by].dataType) == "time":
        return df.withColumn(
            "_group", bucket_start(as_timestamp(df, by), "minute")
        ), fill_unknown(minute_text("_group"))
    return df.withColumn(
        "_group", fill_unknown(F.nullif(column(by).cast("string"), F.lit("")))
    ), F.col("_group")


def correlate_by(
    df: DataFrame, base: str, targets: Sequence[str], by: str
) -> DataFrame:
    """Compute ``correlate`` per ``group_name``. Timestamps group by minute; null and empty keys become 'Unknown'."""
    keyed_df, group_label = _with_group_key(df, by)
    correlations_df = keyed_df.groupBy("_group").agg(
        *_build_correlation_aggregates(base, targets)
    )
    return correlations_df.select(group_label.alias("group_name"), "*").drop("_group")


def heatmap(df: DataFrame, base: str, targets: Sequence[str], by: str) -> DataFrame:
    """Compute per-group and overall correlations in one scan.

    Returns the ``correlate_by`` rows with ``scope`` set to the ``by`` column name, plus a 'Global' row with scope 'all'.
    """
    if df.isEmpty():
        # A rollup of an empty DataFrame produces no grand total row.
        return correlate(df, base, targets).selectExpr(
            "'all' AS scope", "'Global' AS group_name", "*"
        )
    keyed_df, group_label = _with_group_key(df, by)
    rollup_df = keyed_df.rollup("_group").agg(
        (F.grouping_id() == 1).alias("_overall"),
        *_build_correlation_aggregates(base, targets),
    )
    scope = F.when(F.col("_overall"), "all").otherwise(by).alias("scope")
    group_name = (
        F.when(F.col("_overall"), "Global").otherwise(group_label).alias("group_name")
    )
    return rollup_df.select(scope, group_name, "*").drop("_group", "_overall")
