"""Arithmetic on measurements that may be null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.columns import column

ZERO_TOLERANCE = 1e-9

# Floating-point error can put a mean just above or below an exact decimal tie, depending on summation order.
_ROUNDING_EPSILON = 1e-7


def sql_double(value: float) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def is_finite(value: str | Column) -> Column:
    """Return false for NaN and infinities, null for null. Spark orders NaN highest, so one comparison is enough."""
    return F.abs(column(value).cast("double")) <= sys.float_info.max


def finite(value: str | Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = column(value).cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def finite_or_zero(value: str | Column) -> Column:
    """Cast to double, replacing null, NaN and infinities with 0."""
    return finite(value).otherwise(0.0)


def measured(value: str | Column) -> Column:
    """Cast to double, returning null unless the value is finite and nonzero. Sensors record dropouts as 0."""
    number = column(value).try_cast("double")
    return F.when((F.abs(number) <= sys.float_info.max) & (number != 0), number)


def round_half_up(value: Column, decimals: int = 3) -> Column:
    """Round with ties towards positive infinity, independently of summation order."""
    factor = 10.0**decimals
    has_enough_precision = F.abs(value) < 2**52 / factor
    return F.when(
        has_enough_precision, F.rint(value * factor + _ROUNDING_EPSILON) / factor + 0.0
    ).otherwise(value)


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def has_multiple_values(value: Column) -> Column:
    """Aggregate: check whether the group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y) & r.isNotNull(),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )
