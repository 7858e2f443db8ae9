"""Feature standardization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import quoted, require_columns
from sensorloom.functions.numeric import sql_double
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES

_PRECISION_BITS = 38


def _fill_missing_sql(name: str) -> str:
    """Build SQL that fills missing values with 0. A SQL string is parsed in one call, keeping wide tables fast to plan."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, 0D)"


def _reduce_precision(value: float, stddev: float) -> float:
    """Round off the low-order bits, which depend on summation order and would let row order change a seeded model."""
    step = math.ldexp(1.0, math.frexp(stddev)[1] - _PRECISION_BITS)
    return value - math.remainder(value, step) if math.isfinite(value) else value


@persistent
@dataclass(frozen=True)
class Scaler:
    """Imputes null and non-finite values with 0, then standardizes by the mean and population standard deviation.

    Features are matched by name, so column order and extra columns do not matter.
    """

    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> Self:
        require_columns(df, names, "features")
        return cls.from_statistics(names, df.agg(cls.statistics(names)).first()[0])

    @staticmethod
    def statistics(names: Sequence[str], condition: str = "true") -> Column:
        """Build the aggregate used by ``fit``, over rows matching a SQL condition. Several can be computed in one pass."""
        values = [f"if({condition}, {_fill_missing_sql(name)}, NULL)" for name in names]
        stats_exprs = [
            f"array(avg({value}), stddev_pop({value}), min({value}), max({value}))"
            for value in values
        ]
        return F.expr(f"array({', '.join(stats_exprs)}) AS statistics")

    @classmethod
    def from_statistics(
        cls, names: Sequence[str], statistics: Sequence[Sequence[float | None]]
    ) -> Self:
        """Build a scaler. Constant features are detected by min == max, as rounding error can make their stddev nonzero."""
        means, stddevs = [], []
        for mean, stddev, min_value, max_value in statistics:
            has_variance = min_value != max_value and stddev > 0
            means.append(
                _reduce_precision(mean, stddev) if has_variance else min_value or 0.0
            )
            stddevs.append(_reduce_precision(stddev, stddev) if has_variance else 1.0)
        return cls(list(names), means, stddevs)

    @classmethod
    def identity(cls, names: Sequence[str]) -> Self:
        """Return a scaler that fills missing values but applies no scaling."""
        return cls(list(names), [0.0] * len(names), [1.0] * len(names))

    def scaled(self, df: DataFrame) -> list[Column]:
        """Return one standardized ``z_<name>`` column per feature."""
        return [
            F.expr(sql).alias(f"z_{name}")
            for name, sql in zip(self.names, self._scaled_sql(df))
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            FEATURES,
            F.expr(f"CAST(array({', '.join(self._scaled_sql(df))}) AS array<double>)"),
        )

    def _scaled_sql(self, df: DataFrame) -> list[str]:
        require_columns(df, self.names, "fitted features")
        return [
            f"({_fill_missing_sql(name)} - {sql_double(mean)}) / {sql_double(stddev)}"
            for name, mean, stddev in zip(self.names, self.means, self.deviations)
        ]
