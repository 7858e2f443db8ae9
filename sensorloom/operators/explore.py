"""Operators for interactive analysis: text and date filters, time-grain averages, category totals and trend lines."""

import datetime as dt
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, columns
from sensorloom.functions.numeric import (
    finite,
    finite_or_zero,
    measured,
    round_half_up,
    has_multiple_values,
    zero_if_negligible,
)
from sensorloom.functions.text import to_display_string, contains_text
from sensorloom.functions.times import as_timestamp, bucket_start, instant

TextFilter = tuple[str | None, str | None]
Day = str | dt.date | None


def matches_filters(filters: Iterable[TextFilter]) -> Column:
    """Build a predicate requiring a substring match for every (column, text) filter. Blank filters are ignored."""
    conditions = [contains_text(name, text) for name, text in filters if name and text]
    return reduce(operator.and_, conditions, F.lit(True))


def within_dates(time: Column, start: Day = None, end: Day = None) -> Column:
    """Build a predicate for an inclusive UTC date range. Plain comparisons allow predicate pushdown."""
    condition = time.isNotNull()
    if start is not None:
        condition &= time >= instant(start)
    if end is not None:
        condition &= time <= instant(end) + dt.timedelta(days=1, microseconds=-1)
    return condition


class GrainAverage:
    """Average measures per time bucket, excluding zeros as sensor dropouts.

    Buckets hold partial aggregates (sums and counts) until ``finish`` is called. This lets hours roll up into days,
    or a new micro-batch merge into a stored table, while weighting every reading equally.
    """

    def __init__(self, measures: Sequence[str]):
        self.measures = list(dict.fromkeys(measures))
        self.amounts = [
            "n_readings",
            *[f"{stat}_{name}" for name in self.measures for stat in ("sum", "count")],
        ]

    def start(
        self, rows: DataFrame, time: str, grain: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute sums and counts per group and ``bucket_start``, dropping rows without a timestamp."""
        timestamp = as_timestamp(rows, time)
        return self.add_up(
            rows.filter(timestamp.isNotNull()),
            [*by, bucket_start(timestamp, grain).alias("bucket_start")],
        )

    def add_up(self, rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        """Aggregate readings into sums and counts, grouped by ``keys``."""
        values = [measured(name) for name in self.measures]
        agg_exprs = [
            F.count("*"),
            *[agg_func(value) for value in values for agg_func in (F.sum, F.count)],
        ]
        return rows.groupBy(*columns(keys)).agg(
            *[expr.alias(name) for expr, name in zip(agg_exprs, self.amounts)]
        )

    def merge(self, buckets_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
        """Merge partial sums and counts, grouped by ``keys``."""
        return buckets_df.groupBy(*columns(keys)).agg(
            *[F.sum(column(name)).alias(name) for name in self.amounts]
        )

    def with_means(self, buckets_df: DataFrame) -> DataFrame:
        """Add each measure's mean, rounded half up to 3 decimals, or null if it has no values."""
        means = {
            name: F.try_divide(column(f"sum_{name}"), column(f"count_{name}"))
            for name in self.measures
        }
        return buckets_df.withColumns(
            {name: round_half_up(mean) for name, mean in means.items()}
        )

    def finish(self, buckets_df: DataFrame) -> DataFrame:
        """Replace each measure's sum and count with its mean."""
        return self.with_means(buckets_df).drop(*self.amounts[1:])


def average_by_grain(
    rows: DataFrame,
    time: str,
    measures: Sequence[str],
    grain: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``bucket_start``, ``n_readings`` and each measure's mean per group and non-empty time bucket."""
    aggregator = GrainAverage(measures)
    return aggregator.finish(aggregator.start(rows, time, grain, by))


def average_by_grains(
    rows: DataFrame,
    time: str,
    measures: Sequence[str],
    grains: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``average_by_grain`` for several grains in one scan and one shuffle, adding a ``grain`` column."""
    aggregator = GrainAverage(measures)
    timestamp = as_timestamp(rows, time)
    bucket_starts = F.posexplode(
        F.array(*[bucket_start(timestamp, grain) for grain in grains])
    ).alias("grain", "bucket_start")
    exploded_df = rows.filter(timestamp.isNotNull()).select(
        *columns([*by, *aggregator.measures]), bucket_starts
    )
    buckets_df = aggregator.finish(
        aggregator.add_up(exploded_df, ["grain", *by, "bucket_start"])
    )
    return buckets_df.withColumn("grain", F.get(F.lit(list(grains)), "grain"))


def explore(
    rows: DataFrame,
    time: str,
    measures: Sequence[str],
    filters: Iterable[TextFilter] = (),
    start: Day = None,
    end: Day = None,
    grain: str = "raw",
) -> DataFrame:
    """Filter by text and date range, then average by ``grain``; 'raw' returns the matching rows unaggregated."""
    filtered_df = rows.filter(matches_filters(filters))
    if start is not None or end is not None:
        filtered_df = filtered_df.filter(
            within_dates(as_timestamp(rows, time), start, end)
        )
    return (
        filtered_df
        if grain == "raw"
        else average_by_grain(filtered_df, time, measures, grain)
    )


def category_totals(
    rows: DataFrame, category_col: str, value_col: str | None = None
) -> DataFrame:
    """Compute pie chart data per ``category`` label: ``n_readings`` and the ``total`` of ``value_col``, if given."""
    total = (
        F.sum(finite_or_zero(column(value_col).try_cast("double")))
        if value_col
        else F.lit(None).cast("double")
    )
    grouped = rows.groupBy(to_display_string(category_col).alias("category"))
    return grouped.agg(F.count("*").alias("n_readings"), total.alias("total"))


def anomaly_timeline(
    rows: DataFrame,
    is_anomaly: Column,
    time: str,
    value_col: str,
    grain: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count and mean ``value_col`` of normal and anomalous rows per group and time bucket."""
    timestamp = as_timestamp(rows, time)
    conditions = {"normal": ~is_anomaly, "anomalous": is_anomaly}
    counts = [
        F.count_if(condition).alias(f"n_{label}")
        for label, condition in conditions.items()
    ]
    means = [
        F.avg(F.when(condition, finite(value_col))).alias(f"mean_{label}")
        for label, condition in conditions.items()
    ]
    grouped = rows.filter(timestamp.isNotNull()).groupBy(
        *columns(by), bucket_start(timestamp, grain).alias("bucket_start")
    )
    return grouped.agg(*counts, *means)


def trend_lines(rows: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group and return its coefficients and endpoints.

    Missing values are treated as 0. The fit is null if ``x`` is constant.
    """
    xs, ys = finite_or_zero(x), finite_or_zero(y)
    fitted_df = rows.groupBy(*columns(by)).agg(
        F.count("*").alias("n_points"),
        F.when(
            has_multiple_values(xs), F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
        ).alias("_slope"),
        F.avg(xs).alias("_mean_x"),
        F.avg(ys).alias("_mean_y"),
        F.min(xs).alias("x_min"),
        F.max(xs).alias("x_max"),
    )

    def predict(x_value: Column) -> Column:
        return zero_if_negligible(
            F.col("_mean_y") + F.col("_slope") * (x_value - F.col("_mean_x"))
        )

    return fitted_df.select(
        *columns(by),
        "n_points",
        zero_if_negligible(F.col("_slope")).alias("slope"),
        predict(F.lit(0.0)).alias("intercept"),
        "x_min",
        "x_max",
        predict(F.col("x_min")).alias("y_at_min"),
        predict(F.col("x_max")).alias("y_at_max"),
    )
