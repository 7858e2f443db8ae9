"""Per-series forecasting from timestamps only, using a piecewise linear trend plus daily and weekly seasonality."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR, bucket_start
from sensorloom.models.base import PREDICTION, Model
from sensorloom.operators.partitioning import lookup_join
from sensorloom.persistence import persistent
from sensorloom.preparation import LABEL, SERIES, TIME
from sensorloom.preparation.prepared import Examples
from sensorloom.session import estimate_task_count
from sensorloom.storage import materialize

DAY_HOURS, WEEK_HOURS = 24, 168

_TASK_ROWS = 50_000
_FIT_SCHEMA = "end double, level double, slope double, knots array<double>, bends array<double>, waves array<double>"


def bucket_means(examples: Examples, grain: str) -> GroupedData:
    """Return the mean label (``value``) per ``SERIES`` and time ``bucket``, grouped by series.

    Each group is the input to a per-series fit. Its size is bounded by the time span (8,760 rows for a year of hourly
    buckets), regardless of the number of readings.
    """
    df = examples.rows
    if TIME not in df.columns:
        raise ValueError(
            "No usable time column: time-series models need rows prepared with a time"
        )
    bucket = F.unix_micros(bucket_start(TIME, grain)).alias("bucket")
    means = (
        df.filter(F.col(TIME).isNotNull())
        .groupBy(SERIES, bucket)
        .agg(F.avg(LABEL).alias("value"))
    )
    return group_by_series(means, examples.size)


def group_by_series(df: DataFrame, n_rows: int) -> GroupedData:
    """Group by series with an explicit partition count, so Spark does not coalesce small but CPU-heavy partitions."""
    return df.repartition(
        estimate_task_count(df.sparkSession, n_rows, _TASK_ROWS), SERIES
    ).groupBy(SERIES)


@persistent
@dataclass(frozen=True)
class TrendAndSeason(Model):
    """Outputs the prediction with its ``trend`` and ``season`` components. All are null for an unfitted series."""

    fits: DataFrame
    cycles_per_week: list[int]

    def predict(self, df: DataFrame) -> DataFrame:
        fits = self.fits.select(
            SERIES, F.struct(*self.fits.drop(SERIES).columns).alias("_fit")
        )
        fit, micros = F.col("_fit"), F.unix_micros(TIME)
        components = {
            "trend": self._trend(fit, micros / HOUR),
            "season": self._season(fit, micros),
        }
        components_df = (
            lookup_join(df, fits, [SERIES]).withColumns(components).drop("_fit")
        )
        return components_df.withColumn(PREDICTION, F.col("trend") + F.col("season"))

    @staticmethod
    def _trend(fit: Column, hours: Column) -> Column:
        base_trend = fit["level"] + fit["slope"] * (hours - fit["end"])
        hinges = F.zip_with(
            fit["knots"],
            fit["bends"],
            lambda knot, delta: delta * F.greatest(hours - knot, F.lit(0.0)),
        )
        return F.aggregate(hinges, base_trend, lambda acc, x: acc + x)

    def _season(self, fit: Column, micros: Column) -> Column:
        week_micros = WEEK_HOURS * HOUR
        phase = F.pmod(micros, F.lit(week_micros)) * (2 * math.pi / week_micros)
        fourier_terms = [
            trig_fn(phase * cycles)
            for trig_fn in (F.sin, F.cos)
            for cycles in self.cycles_per_week
        ]
        return sum(
            (term * fit["waves"][i] for i, term in enumerate(fourier_terms)), F.lit(0.0)
        )


def _fourier_terms(hours: np.ndarray, cycles_per_week: np.ndarray) -> np.ndarray:
    """Return sine terms followed by cosine terms, zeroed where the series spans fewer than two seasonal periods."""
    angles = np.outer(hours % WEEK_HOURS * (2 * math.pi / WEEK_HOURS), cycles_per_week)
    spans_two_periods = np.ptp(hours) >= 2 * np.where(
        cycles_per_week % 7, WEEK_HOURS, DAY_HOURS
    )
    return np.hstack(
        [np.sin(angles) * spans_two_periods, np.cos(angles) * spans_two_periods]
    )


def _fit_series(
    hours: np.ndarray,
    values: np.ndarray,
    cycles_per_week: np.ndarray,
    n_changepoints: int,
    trend_penalty: float,
) -> dict[str, float | np.ndarray]:
    """Fit one series and return a ``_FIT_SCHEMA`` row: base trend, slope changes at the knots, Fourier coefficients."""
    span = max(np.ptp(hours), 1.0)
    knots = hours[0] + span * np.linspace(0, 0.8, n_changepoints + 1)[1:]
    trend_terms = (
        np.column_stack([hours - hours[-1], np.maximum(hours[:, None] - knots, 0)])
        / span
    )
    fourier_terms = _fourier_terms(hours, cycles_per_week)
    design = np.column_stack([np.ones(len(hours)), trend_terms, fourier_terms])
    penalties = np.repeat(
        [0.0, trend_penalty * len(hours) + 1e-9, 0.5],
        [1, trend_terms.shape[1], fourier_terms.shape[1]],
    )
    (level,), (slope,), deltas, fourier_coefs = np.split(
        _fit_robust_ridge(design, values, penalties), [1, 2, 2 + n_changepoints]
    )
    trend = {
        "end": hours[-1],
        "level": level,
        "slope": slope / span,
        "knots": knots,
        "bends": deltas / span,
    }
    return {**trend, "waves": fourier_coefs}


def _fit_robust_ridge(
    design: np.ndarray, values: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a ridge regression with iteratively reweighted least squares to downweight outliers."""
    weights = np.ones(len(values))
    for _ in range(4):
        coefs = np.linalg.solve(
            (design.T * weights) @ design + np.diag(penalties),
            (design.T * weights) @ values,
        )
        abs_residuals = np.abs(values - design @ coefs) + 1e-12
        weights = np.minimum(1.0, 2 * np.median(abs_residuals) / abs_residuals)
    return coefs


def trend_season(
    examples: Examples,
    n_changepoints: int = 8,
    trend_stiffness: float = 0.05,
    daily_harmonics: int = 6,
    weekly_harmonics: int = 3,
    grain: str = "hour",
) -> TrendAndSeason:
    """Fit trend and seasonality for each series.

    Changepoints are limited to the first 80% of a series, and each seasonality requires two full periods of data.
    ``trend_stiffness`` regularizes the slopes so that short-lived changes are not extrapolated.
    """
    daily_cycles = (
        [7 * harmonic for harmonic in range(1, daily_harmonics + 1)]
        if grain in ("minute", "hour")
        else []
    )
    cycles = np.array(
        [*daily_cycles, *range(1, min(weekly_harmonics, 6) + 1)], dtype=int
    )

    def fit_group(key: tuple, series: pa.Table) -> pa.Table:
        series = series.sort_by("bucket")
        hours = series["bucket"].to_numpy() / HOUR
        values = series["value"].to_numpy()
        fitted_params = _fit_series(
            hours, values, cycles, n_changepoints, trend_stiffness
        )
        return pa.Table.from_pylist([{SERIES: key[0], **fitted_params}])

    fits = bucket_means(examples, grain).applyInArrow(
        fit_group, f"{SERIES} string, {_FIT_SCHEMA}"
    )
    return TrendAndSeason(materialize(fits), cycles.tolist())
