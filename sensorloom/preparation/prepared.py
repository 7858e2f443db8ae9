"""Preparation outputs: the prepared dataset, its fitted state, and the training examples."""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sensorloom.functions.columns import column, columns
from sensorloom.functions.hashing import row_hash
from sensorloom.functions.times import as_timestamp
from sensorloom.operators.json_fields import JsonField, with_json_fields
from sensorloom.operators.matrices import pack_batches
from sensorloom.persistence import persistent
from sensorloom.preparation import LABEL, ROW_ID, SERIES, TIME
from sensorloom.preparation.scaler import Scaler
from sensorloom.preparation.splits import is_test, is_train
from sensorloom.preparation.targets import ClassTarget, Target

_MIN_PARTITION_ROWS = 8192
_MAX_PARTITION_ROWS = 2_000_000

# Callback invoked during training with an epoch's metrics and the epoch number.
MetricsReporter = Callable[[Mapping[str, float], int], None]


def num_training_partitions(n_rows: int) -> int:
    """Derive the partition count from the row count, never the cluster, because seeded fits depend on partitioning."""
    preferred_partitions = min(n_rows / _MIN_PARTITION_ROWS, math.sqrt(n_rows) / 64)
    return math.ceil(max(preferred_partitions, n_rows / _MAX_PARTITION_ROWS, 1))


class Encoder(Protocol):
    """Fitted transformer from raw columns to the ``FEATURES`` vector. Must be a ``@persistent`` dataclass."""

    names: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame: ...


def with_row_id(
    df: DataFrame, key: str | None, exclude: Collection[str | None] = ()
) -> DataFrame:
    """Add ``ROW_ID``: the key if it is an integer, otherwise its hash, or a row hash if there is no key column."""
    if key not in df.columns:
        return df.withColumn(ROW_ID, row_hash(df, exclude))
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return df.withColumn(
        ROW_ID, column(key).cast("bigint") if is_integral else F.xxhash64(column(key))
    )


@persistent
@dataclass(frozen=True)
class FittedPreparation:
    """Fitted preparation state. It is saved with the model to apply the same transformations to new data."""

    encoder: Encoder
    targets: Sequence[Target] = ()
    target: str | None = None
    key: str | None = None
    time: str | None = None
    series_by: Sequence[str] = ()
    json_fields: Sequence[JsonField] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the working columns to raw rows."""
        with_id_df = with_row_id(df, self.key, exclude=[self.target])
        return self.encode(with_json_fields(with_id_df, self.json_fields))

    def encode(self, flat_df: DataFrame) -> DataFrame:
        """Add the features, time and series columns. The input must already have row ids and flattened JSON."""
        encoded_df = self.encoder.transform(flat_df)
        if not {self.time, *self.series_by} <= set(flat_df.columns):
            return encoded_df
        series_key = (
            F.to_json(F.struct(*columns(self.series_by)))
            if self.series_by
            else F.lit("{}")
        )
        return encoded_df.withColumns(
            {TIME: as_timestamp(flat_df, self.time), SERIES: series_key}
        )


@dataclass(frozen=True)
class Examples:
    """Model training input: ``size`` rows with ``width`` features and, if there is a target, a ``LABEL`` column.

    Class labels are indices in ``[0, n_classes)``; ``n_classes`` is 0 for other targets. ``units`` holds each
    feature's scale factor (one scaled unit in raw units), if known.
    """

    rows: DataFrame
    size: int
    width: int
    n_classes: int = 0
    units: Sequence[float] | None = None
    report: MetricsReporter | None = None

    def require_rows(self) -> None:
        if not self.size:
            raise ValueError("There are no rows to fit")

    @contextmanager
    def cached(self, *cols: str | Column, packed: bool = False) -> Iterator[DataFrame]:
        """Cache the selected columns for repeated passes, evenly partitioned and in an order that depends only on row ids.

        Seeded algorithms therefore produce the same model on any cluster and input file layout, even when a
        lost partition is recomputed. A single vector column can be cached ``packed``; see ``pack_batches``.
        """
        self.require_rows()
        n_partitions = num_training_partitions(self.size)
        partitioned_df = self.rows.repartition(
            n_partitions, ROW_ID
        ).sortWithinPartitions(F.xxhash64(ROW_ID), ROW_ID)
        selected_df = partitioned_df.select(*cols)
        cached_df = (pack_batches(selected_df) if packed else selected_df).persist()
        try:
            yield cached_df
        finally:
            cached_df.unpersist()


@persistent
@dataclass(frozen=True)
class Unencoded:
    """Rows with id and split columns, plus the fitted state needed to derive the other working columns."""

    rows: DataFrame
    fitted: FittedPreparation
    n_train: int
    n_test: int


@persistent
@dataclass(frozen=True)
class Prepared:
    """Rows with their original and working columns, plus the train and test row counts."""

    rows: DataFrame
    fitted: FittedPreparation
    n_train: int
    n_test: int

    _unencoded = None

    @classmethod
    def encoding(cls, unencoded: Unencoded) -> Self:
        """Build a dataset whose features, time and series columns are all derived using the fitted state."""
        prepared = cls(
            unencoded.fitted.encode(unencoded.rows),
            unencoded.fitted,
            unencoded.n_train,
            unencoded.n_test,
        )
        object.__setattr__(prepared, "_unencoded", unencoded)
        return prepared

    def compact(self) -> Self | Unencoded:
        """Return the form to store, unencoded if possible: derived columns are faster to recompute than to write and read."""
        return self._unencoded or self

    @classmethod
    def counted(cls, df: DataFrame, fitted: FittedPreparation) -> Self:
        """Build a dataset and count its train and test rows, for preparations that have not already done so."""
        return cls(
            df, fitted, *df.agg(F.count_if(is_train()), F.count_if(is_test())).first()
        )

    def training_rows(self) -> DataFrame:
        return self.rows.filter(is_train())

    def test_rows(self) -> DataFrame:
        return self.rows.filter(is_test())

    def held_out_rows(self) -> DataFrame:
        """Return the test rows and, with forecast horizons, the latest rows, whose targets are not yet known."""
        return self.rows.filter(~is_train())

    def examples(
        self, target: Target | None = None, reporter: MetricsReporter | None = None
    ) -> Examples:
        train_df = (
            self.training_rows()
            if target is None
            else self.training_rows().withColumn(LABEL, target.encode())
        )
        n_classes = len(target.labels) if isinstance(target, ClassTarget) else 0
        encoder = self.fitted.encoder
        feature_scales = encoder.deviations if isinstance(encoder, Scaler) else None
        return Examples(
            train_df,
            self.n_train,
            len(encoder.names),
            n_classes,
            feature_scales,
            reporter,
        )


class Preparer(Protocol):
    """Interface for preparing a table, implemented by the built-in ``Preparation`` or a custom class."""

    def fit(self, df: DataFrame) -> Prepared: ...
