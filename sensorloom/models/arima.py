"""Seasonal ARIMA without a constant term, fitted per series in parallel across the cluster.

Coefficients minimize the conditional sum of squares rather than maximize the exact likelihood; the two agree for
long series. Non-empty time buckets are treated as consecutive steps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import bucket_start
from sensorloom.models.base import PREDICTION, Model
from sensorloom.models.seasonal import bucket_means, group_by_series
from sensorloom.operators.partitioning import lookup_join
from sensorloom.persistence import persistent
from sensorloom.preparation import SERIES, TIME
from sensorloom.preparation.prepared import Examples
from sensorloom.storage import materialize

# Bounding the partial autocorrelations keeps every fit stationary and invertible.
_PACF_BOUND = 0.999
_MAX_STEPS = 50


def _stable_polynomial(partials: Sequence[float], period: int) -> np.ndarray:
    """Build a lag polynomial from partial autocorrelations, with terms at multiples of ``period``."""
    coeffs = []
    for pacf in partials:
        coeffs = [
            *(
                coeff - pacf * reversed_coeff
                for coeff, reversed_coeff in zip(coeffs, coeffs[::-1])
            ),
            -pacf,
        ]
    polynomial = np.zeros(len(coeffs) * period + 1)
    polynomial[::period] = [1.0, *coeffs]
    return polynomial


def _build_residual_solver(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that solves ma(B) residuals = ar(B) values with zero initial conditions.

    Dividing Fourier transforms avoids running the recursion as a Python loop over the series. Exponential damping
    suppresses the wraparound of circular convolution.
    """
    fft_size = 1 << (2 * len(values) + 1).bit_length()
    damping = 1e-10 ** (np.arange(len(values)) / fft_size)

    def damped_fft(terms: np.ndarray) -> np.ndarray:
        truncated = terms[: len(values)]
        return np.fft.rfft(truncated * damping[: len(truncated)], fft_size)

    def compute_residuals(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
        return (
            np.fft.irfft(values_fft * damped_fft(ar) / damped_fft(ma), fft_size)[
                : len(values)
            ]
            / damping
        )

    values_fft = damped_fft(values)
    return compute_residuals if len(values) else lambda ar, ma: values


def _estimate_polynomials(
    values: np.ndarray, orders: Sequence[int], period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the AR and MA polynomials of a differenced series. ``orders`` is (p, P, q, Q)."""
    compute_residuals = _build_residual_solver(values)
    factor_ranges = list(pairwise(accumulate(orders, initial=0)))

    def build_polynomials(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        per_factor = [partials[start:end].tolist() for start, end in factor_ranges]
        ar, seasonal_ar, ma, seasonal_ma = map(
            _stable_polynomial, per_factor, [1, period, 1, period]
        )
        return np.convolve(ar, seasonal_ar), np.convolve(ma, seasonal_ma)

    if not 0 < sum(orders) < len(values) or not values.any():
        return build_polynomials(np.zeros(sum(orders)))
    initial = np.repeat([0.1, 0.1, 0.5, 0.5], orders)
    return build_polynomials(
        _least_squares(
            lambda partials: compute_residuals(*build_polynomials(partials)), initial
        )
    )


def _least_squares(
    residual_fn: Callable[[np.ndarray], np.ndarray], x0: np.ndarray
) -> np.ndarray:
    """Minimize the squared residuals with bounded Levenberg-Marquardt, increasing damping after each rejected step."""
    x, residuals, jacobian, damping = x0, residual_fn(x0), None, 1e-3
    for _ in range(_MAX_STEPS):
        if jacobian is None:
            jacobian = np.array(
                [
                    (residual_fn(x + 1e-5 * unit) - residuals) / 1e-5
                    for unit in np.eye(len(x))
                ]
            )
        hessian = jacobian @ jacobian.T + damping * (residuals @ residuals) * np.eye(
            len(x)
        )
        trial = np.clip(
            x - np.linalg.solve(hessian, jacobian @ residuals),
            -_PACF_BOUND,
            _PACF_BOUND,
        )
        if np.abs(trial - x).max() < 1e-4:
            break
        trial_residuals = residual_fn(trial)
        if trial_residuals @ trial_residuals < residuals @ residuals:
            x, residuals, jacobian, damping = (
                trial,
                trial_residuals,
                None,
                max(damping / 4, 1e-9),
            )
        else:
            damping = max(damping * 10, 0.1)
    return x


def _last(values: np.ndarray, count: int, fill_value: float) -> np.ndarray:
    """Return the last ``count`` values, newest first, padded with ``fill_value`` if needed."""
    return np.append(values[::-1], np.full(count, fill_value))[:count]


def _forecast(fit: pa.Table, wanted: pa.Table) -> pa.Table:
    """Forecast one series recursively, one step per bucket in ``wanted``, assuming future residuals are zero."""
    wanted = wanted.sort_by("_bucket")
    forecasts = np.empty(wanted.num_rows)
    if wanted.num_rows:
        integrated_ar, history, ma, residuals = (
            np.array(fit[name][0].as_py())
            for name in ("carry", "history", "ma", "shocks")
        )
        for step in range(len(forecasts)):
            forecasts[step] = integrated_ar @ history + ma @ residuals
            history = np.append(forecasts[step], history)[:-1]
            residuals = np.append(0.0, residuals)[:-1]
    forecast_columns = {
        "step_ahead": np.arange(1, len(forecasts) + 1, dtype=np.int32),
        PREDICTION: forecasts,
    }
    return pa.table(
        {SERIES: wanted[SERIES], "_bucket": wanted["_bucket"], **forecast_columns}
    )


@persistent
@dataclass(frozen=True)
class Arima(Model):
    """Per-series ARIMA model. Input buckets after the training period are numbered ``step_ahead`` 1, 2 and so on.

    Also adds each series' ``ar`` and ``ma`` coefficients by lag. Earlier rows and unseen series get a null forecast.
    """

    fits: DataFrame
    grain: str
    n_fitted_rows: int

    works_on_streams = False

    def predict(self, rows: DataFrame) -> DataFrame:
        bucketed = rows.drop(PREDICTION, "step_ahead", "ar", "ma")
        bucketed = bucketed.withColumn(
            "_bucket", F.unix_micros(bucket_start(TIME, self.grain))
        )
        params = self.fits.select(SERIES, "end", "ar", "ma")
        future = (
            bucketed.select(SERIES, "_bucket")
            .distinct()
            .join(params, SERIES)
            .filter(F.col("_bucket") > F.col("end"))
        )
        horizon = future.select(F.col(SERIES).alias(SERIES), "_bucket")
        schema = f"{SERIES} string, _bucket bigint, step_ahead int, {PREDICTION} double"
        cogrouped = group_by_series(self.fits, self.n_fitted_rows).cogroup(
            group_by_series(horizon, self.n_fitted_rows)
        )
        forecasts = cogrouped.applyInArrow(_forecast, schema)
        forecasts_with_coeffs = materialize(forecasts.join(params.drop("end"), SERIES))
        return lookup_join(bucketed, forecasts_with_coeffs, [SERIES, "_bucket"]).drop(
            "_bucket"
        )


def arima(
    examples: Examples,
    order: Sequence[int] = (1, 1, 1),
    seasonal_order: Sequence[int] | None = None,
    grain: str = "hour",
) -> Arima:
    """Fit one ARIMA model per series. ``order`` is (p, d, q) and ``seasonal_order`` is (P, D, Q, period)."""
    (p, d, q), (seasonal_p, seasonal_d, seasonal_q, period) = order, seasonal_order or (
        0,
        0,
        0,
        1,
    )
    period = max(period, 1)
    diff_factors = [
        _stable_polynomial([1.0], lag) for lag in [1] * d + [period] * seasonal_d
    ]
    diff_polynomial = reduce(np.convolve, diff_factors, np.ones(1))

    def fit(key: tuple, series: pa.Table) -> pa.Table:
        series = series.sort_by("bucket")
        values = series["value"].to_numpy()
        differenced = np.convolve(values, diff_polynomial)[
            len(diff_polynomial) - 1 : len(values)
        ]
        ar, ma = _estimate_polynomials(
            differenced, (p, seasonal_p, q, seasonal_q), period
        )
        integrated_ar = -np.convolve(ar, diff_polynomial)[1:]
        state = {
            "ar": [0.0 - ar[1:]],
            "ma": [0.0 + ma[1:]],
            "carry": [integrated_ar],
            "history": [_last(values, len(integrated_ar), values[0])],
            "shocks": [
                _last(_build_residual_solver(differenced)(ar, ma), len(ma) - 1, 0.0)
            ],
        }
        return pa.table({SERIES: [key[0]], "end": [series["bucket"][-1]], **state})

    state_schema = ", ".join(
        f"{name} array<double>" for name in ("ar", "ma", "carry", "history", "shocks")
    )
    fits = bucket_means(examples, grain).applyInArrow(
        fit, f"{SERIES} string, end bigint, {state_schema}"
    )
    return Arima(materialize(fits), grain, examples.size)
