"""Examples of extending the library with a custom model and a custom preparation step."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.numeric import finite, measured
from sensorloom.functions.times import DAY
from sensorloom.models.base import PREDICTION, Model
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.cleaning import drop_incomplete
from sensorloom.preparation.prepared import (
    Examples,
    FittedPreparation,
    Prepared,
    with_row_id,
)
from sensorloom.preparation.splits import is_train, split_at_random
from sensorloom.preparation.targets import NumberTarget


@persistent
@dataclass(frozen=True)
class Majority(Model):
    """Baseline classifier that always predicts the same label."""

    label: float

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, F.lit(self.label))


def majority(examples: Examples) -> Majority:
    """Fit a baseline that predicts the most frequent training label, breaking ties by the lowest label."""
    return Majority(
        examples.rows.groupBy(LABEL)
        .count()
        .orderBy(F.desc("count"), LABEL)
        .first()[LABEL]
    )


@persistent
@dataclass(frozen=True)
class RobustEncoder:
    """Feature encoder that is robust to missing values and outliers.

    Imputes missing values and sensor dropouts with the median, clips and scales each measure, and adds a cyclical
    (sine/cosine) encoding of the time of day.
    """

    measures: Sequence[str]
    limits: Sequence[Sequence[float]]
    time: str

    @property
    def names(self) -> list[str]:
        return [*self.measures, "day_sine", "day_cosine"]

    def transform(self, df: DataFrame) -> DataFrame:
        features = []
        for name, (low, median, high) in zip(self.measures, self.limits):
            imputed = F.coalesce(measured(name), F.lit(median))
            features.append(
                (F.least(F.greatest(imputed, F.lit(low)), F.lit(high)) - median)
                / (high - low or 1.0)
            )
        angle = F.pmod(F.unix_micros(self.time), F.lit(DAY)) * (2 * math.pi / DAY)
        features += [
            F.coalesce(finite(trig_fn(angle)), F.lit(0.0)) for trig_fn in (F.sin, F.cos)
        ]
        return df.withColumn(FEATURES, F.array(*features))


@dataclass(frozen=True)
class RobustPreparation:
    """Preparation step that estimates each measure's median and 0.5% and 99.5% quantiles on the training set."""

    target: str
    features: Sequence[str]
    key: str
    time: str

    def fit(self, df: DataFrame) -> Prepared:
        split_df = split_at_random(
            with_row_id(drop_incomplete(df, [self.target]), self.key), 0.2, seed=42
        )
        quantile_exprs = [
            F.percentile_approx(measured(name), [0.005, 0.5, 0.995])
            for name in self.features
        ]
        quantiles = [
            values or [0.0, 0.0, 0.0]
            for values in split_df.filter(is_train()).agg(*quantile_exprs).first()
        ]
        encoder = RobustEncoder(self.features, quantiles, self.time)
        fitted = FittedPreparation(
            encoder, [NumberTarget(self.target)], self.target, self.key
        )
        return Prepared.counted(fitted.encode(split_df), fitted)
