"""Base class and shared helpers for models."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.small_tables import collect_small
from sensorloom.preparation import FEATURES, LABEL, ROW_ID
from sensorloom.preparation.targets import MAX_CLASSES

log = logging.getLogger(__name__)

PREDICTION = "prediction"
ANOMALY, NORMAL = -1, 1


class Model(ABC):
    """A fitted model. Subclasses are ``@persistent`` dataclasses, so that they can be saved with a run.

    ``predicts_raw_labels`` means predictions need no decoding. ``works_on_streams`` means each row is scored
    independently.
    """

    predicts_raw_labels: ClassVar[bool] = False
    works_on_streams: ClassVar[bool] = True

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``PREDICTION``, on the scale of the training label, and any explanatory columns."""

    def importances(self) -> Sequence[float] | None:
        """Return relative feature importances, or None if the model does not provide them."""
        return None


def warn_if_not_converged(model_name: str, n_iterations: int, max_iter: int) -> None:
    if n_iterations >= max_iter:
        log.warning(
            "The %s fit reached its limit of %d iterations before its tolerance",
            model_name,
            max_iter,
        )


def flag_above(score: Column, threshold: float) -> Column:
    return F.when(score > threshold, ANOMALY).otherwise(NORMAL)


def as_points(rows: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Project prepared rows to the schema expected by the nearest-neighbour and clustering operators."""
    return rows.select(
        F.col(ROW_ID).alias("id"), F.col(FEATURES).alias("vector"), *extra_columns
    )


def class_label(label: Column, n_classes: int) -> Column:
    """Build ``LABEL`` with the class count in its metadata, so Spark ML does not scan the data to infer it."""
    return label.cast("double").alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    )


def get_distinct_labels(labelled: DataFrame) -> list[float]:
    """Return the distinct labels in ascending order."""
    return sorted(
        label
        for (label,) in collect_small(
            labelled.select(LABEL).distinct(), MAX_CLASSES, "classes"
        )
    )
