"""Target encoders that convert a target column for training and decode predictions to labels or original units."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column
from sensorloom.operators.small_tables import collect_small
from sensorloom.persistence import persistent
from sensorloom.preparation.scaler import Scaler

MAX_CLASSES = 10_000


@persistent
@dataclass(frozen=True)
class ClassTarget:
    """Classification target whose labels are indexed from 0 in ascending order.

    Strings sort by code point, and matching is case- and whitespace-sensitive.
    """

    name: str
    labels: Sequence[str]
    data_type: str
    horizon: str | None = None

    @classmethod
    def fit(cls, df: DataFrame, name: str, horizon: str | None = None) -> Self:
        labels_df = df.select(column(name).alias("label")).dropna().distinct()
        labels = collect_small(
            labels_df.selectExpr("label", "string(label)"),
            MAX_CLASSES,
            f"classes in {name}",
        )
        return cls(
            name,
            [text for _, text in sorted(labels)],
            df.schema[name].dataType.simpleString(),
            horizon,
        )

    def _listed(self) -> Column:
        return F.lit(list(self.labels)).cast(f"array<{self.data_type}>")

    def encode(self) -> Column:
        return (F.array_position(self._listed(), column(self.name)) - 1).cast("double")

    def decode(self, prediction: Column) -> Column:
        return F.get(self._listed(), prediction.cast("int"))


@persistent
@dataclass(frozen=True)
class NumberTarget:
    """Regression target that is standardized for training and converted back to its original units for prediction."""

    name: str
    mean: float = 0.0
    deviation: float = 1.0
    horizon: str | None = None

    @classmethod
    def scaled_by(cls, scaler: Scaler, horizon: str | None = None) -> Self:
        """Create a target from a scaler fitted on the target column alone."""
        return cls(scaler.names[0], scaler.means[0], scaler.deviations[0], horizon)

    def encode(self) -> Column:
        return (column(self.name).cast("double") - self.mean) / self.deviation

    def decode(self, prediction: Column) -> Column:
        return prediction * self.deviation + self.mean


Target = ClassTarget | NumberTarget
