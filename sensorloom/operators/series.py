"""Row-based time-series operators: lags, moving averages, sampling intervals and shifted forecast targets."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from sensorloom.functions.columns import column, columns, require_columns
from sensorloom.functions.horizons import Horizon, parse_horizons
from sensorloom.functions.numeric import finite
from sensorloom.functions.times import as_timestamp
from sensorloom.operators import windows
from sensorloom.operators.ordering import INDEX
from sensorloom.operators.windows import LENGTH, POSITION, WindowColumns

_HOUR_MS = 3_600_000


@dataclass(frozen=True)
class Series:
    """A time-series definition: time column, partition keys (empty for a single series) and tie-breaker columns.

    ``epoch_unit`` is the unit of a numeric time column: seconds ('s') or milliseconds ('ms'). By default it is
    inferred from the magnitude of the values.
    """

    time: str
    by: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    epoch_unit: str | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.by, self.time, *self.tie_break]

    def clock(self, df: DataFrame) -> Column:
        """Return a numeric time sort key, null for rows without a valid time. Epoch values are not converted."""
        data_type = df.schema[self.time].dataType
        if isinstance(data_type, NumericType):
            return (
                column(self.time)
                if isinstance(data_type, IntegralType)
                else finite(self.time)
            )
        return F.unix_micros(as_timestamp(df, self.time))

    def order(self, df: DataFrame) -> list[Column]:
        """Return the sort keys for rows within a series."""
        require_columns(df, self.columns, "series columns")
        return [self.clock(df), *columns(self.tie_break)]

    def timed(self, df: DataFrame) -> DataFrame:
        """Drop rows without a valid time, since they cannot be ordered within a series."""
        require_columns(df, [self.time], "time column")
        return df.filter(self.clock(df).isNotNull())


def _with_trailing_window(
    df: DataFrame, series: Series, lookback: int, window_columns: WindowColumns
) -> DataFrame:
    return windows.with_trailing_window(
        series.timed(df), series.by, series.order(df), lookback, window_columns
    )


def _gap_column(df: DataFrame, series: Series, name: str) -> WindowColumns:
    """Return a builder for a window column holding the milliseconds since the previous row."""
    micros = F.unix_micros(as_timestamp(df, series.time, series.epoch_unit))
    return lambda window: {name: (micros - F.lag(micros).over(window)) / 1000}


def with_lags(
    df: DataFrame, series: Series, value_col: str, lags: Sequence[int]
) -> DataFrame:
    """Add ``lag_<n>`` for each lag, plus the ``change`` and ``gap_ms`` (rounded down) since the previous row."""
    if min(lags, default=1) < 1:
        raise ValueError("Lags must be at least 1")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **{
                f"lag_{lag}": F.lag(column(value_col), lag).over(window) for lag in lags
            },
            "change": column(value_col) - F.lag(column(value_col)).over(window),
            **_gap_column(df, series, "gap_ms")(window),
        }

    return _with_trailing_window(
        df, series, max(lags, default=1), build_columns
    ).withColumn("gap_ms", F.floor("gap_ms"))


def with_moving_average(
    df: DataFrame, series: Series, value_col: str, window_size: int
) -> DataFrame:
    """Add the mean (``ma<window_size>``) and count (``n_values``) of the finite values in each row's trailing frame."""
    if window_size < 1:
        raise ValueError("A moving average needs at least one point")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "n_values": F.count(finite(value_col)).over(frame).cast("int"),
            f"ma{window_size}": F.avg(finite(value_col)).over(frame),
        }

    return _with_trailing_window(df, series, window_size - 1, build_columns)


def compute_time_gaps(df: DataFrame, series: Series) -> DataFrame:
    """Return each timestamped row's series keys and ``gap_ms`` since the previous row (null for the first)."""
    times_df = df.select(*columns(series.columns))
    return _with_trailing_window(
        times_df, series, 1, _gap_column(times_df, series, "gap_ms")
    ).select(*columns(series.by), "gap_ms")


def summarize_sampling_intervals(df: DataFrame, series: Series) -> DataFrame:
    """Return the count, exact median and maximum of the gaps between consecutive rows in each series.

    The median's aggregation state is one count per distinct gap. Distinct gaps sum to at most the series' time span,
    so there are at most sqrt(2 * span) of them regardless of row count: 250,000 for a year at millisecond precision.
    """
    grouped_gaps = compute_time_gaps(df, series).groupBy(*columns(series.by))
    return grouped_gaps.agg(
        F.count("gap_ms").alias("n_gaps"),
        F.median("gap_ms").alias("median_gap_ms"),
        F.max("gap_ms").alias("max_gap_ms"),
    )


def with_forecast_targets(
    df: DataFrame, series: Series, value_col: str, horizons: str | Iterable[str]
) -> DataFrame:
    """Add ``target_<horizon>``, the value of ``value_col`` that is ``shift_<horizon>`` rows ahead.

    The shift is the horizon divided by the series' median gap, rounded down and at least 1. A series without a
    positive median is treated as hourly. ``row_index`` is the zero-based position within the series, and the first
    ``n_complete`` rows have all targets. The remaining rows are flagged ``is_latest`` and serve as forecast inputs.
    """
    parsed_horizons = parse_horizons(horizons)
    if not parsed_horizons:
        raise ValueError("At least one horizon is needed")
    valid_df = series.timed(df)
    gap_column = _gap_column(valid_df, series, "_gap_ms")

    def transform_regular_groups(
        regular_df: DataFrame, window: WindowSpec
    ) -> DataFrame:
        positioned_df = regular_df.withColumns(
            {**gap_column(window), **windows.group_position_columns(window)}
        )
        median_gap = F.median("_gap_ms").over(Window.partitionBy(*columns(series.by)))
        shifts_df = _with_shifts(
            positioned_df.withColumn("_step_ms", median_gap).drop("_gap_ms"),
            parsed_horizons,
        )
        return _targets_by_window(shifts_df, series.by, value_col, parsed_horizons)

    def transform_skewed_groups(indexed_df: DataFrame) -> DataFrame:
        gaps_df = windows.with_chunked_trailing_window(
            indexed_df, series.by, 1, gap_column
        )
        positioned_df = windows.with_group_aggregates(
            indexed_df, series.by, {"_step_ms": F.median("_gap_ms")}, source=gaps_df
        )
        return _targets_by_join(
            _with_shifts(positioned_df, parsed_horizons),
            value_col,
            parsed_horizons,
            windows.estimate_shuffle_tasks(indexed_df),
        )

    targets_df = windows.apply_skew_aware_window(
        valid_df,
        series.by,
        series.order(valid_df),
        transform_regular_groups,
        transform_skewed_groups,
    )
    max_shift = F.greatest(
        F.lit(1), *[f"shift_{horizon.name}" for horizon in parsed_horizons]
    )
    n_complete = F.greatest(F.col(LENGTH) - max_shift, F.lit(0))
    flagged_df = targets_df.withColumns(
        {"n_complete": n_complete, "is_latest": F.col(POSITION) >= n_complete}
    )
    return flagged_df.withColumnRenamed(POSITION, "row_index").drop(LENGTH)


def _with_shifts(df: DataFrame, horizons: Sequence[Horizon]) -> DataFrame:
    interval_sql = f"if(_step_ms > 0, _step_ms, {_HOUR_MS})"
    shifts = {
        f"shift_{horizon.name}": F.expr(
            f"greatest(floor({horizon.hours * _HOUR_MS} / {interval_sql}), 1)"
        )
        for horizon in horizons
    }
    return df.withColumns(shifts).drop("_step_ms")


def _targets_by_window(
    df: DataFrame, by: Sequence[str], value_col: str, horizons: Sequence[Horizon]
) -> DataFrame:
    """Add the target columns using windows partitioned by series and by position modulo the shift.

    ``lead`` only accepts a constant offset, but the row k positions ahead is the next one with the same position
    modulo k. The input is already partitioned by series, so these windows need no extra shuffle.
    """
    targets = {}
    for horizon in horizons:
        strided_window = Window.partitionBy(
            *columns(by), F.pmod(POSITION, f"shift_{horizon.name}")
        ).orderBy(POSITION)
        targets[f"target_{horizon.name}"] = F.lead(column(value_col)).over(
            strided_window
        )
    return df.withColumns(targets)


def _targets_by_join(
    indexed_df: DataFrame,
    value_col: str,
    horizons: Sequence[Horizon],
    n_partitions: int,
) -> DataFrame:
    """Add the target columns with a self-join on the shifted index. Indexes are unique, so the shuffle has no skew."""
    shifts = F.posexplode(
        F.array(*[f"shift_{horizon.name}" for horizon in horizons])
    ).alias("horizon", "shift")
    exploded_df = indexed_df.select(
        INDEX, POSITION, column(value_col).alias("value"), shifts
    ).filter(f"{POSITION} >= shift")
    agg_exprs = [
        F.expr(
            f"max(value) FILTER (WHERE horizon = {horizon_index}) AS target_{horizon.name}"
        )
        for horizon_index, horizon in enumerate(horizons)
    ]
    shifted_df = exploded_df.select(
        (F.col(INDEX) - F.col("shift")).alias(INDEX), "horizon", "value"
    )
    targets_df = (
        shifted_df.repartition(n_partitions, INDEX).groupBy(INDEX).agg(*agg_exprs)
    )
    base_df = indexed_df.drop(
        *[f"target_{horizon.name}" for horizon in horizons]
    ).repartition(n_partitions, INDEX)
    return base_df.join(targets_df, INDEX, "left")
