"""The built-in preparation pipeline for tabular data."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import (
    columns,
    find_time_column,
    implied_task,
    numeric_columns,
    quoted,
    require_columns,
)
from sensorloom.functions.horizons import parse_horizons
from sensorloom.operators.json_fields import (
    JsonField,
    declare_fields,
    detect_json_fields,
    with_json_fields,
)
from sensorloom.operators.partitioning import spread
from sensorloom.operators.series import Series, with_forecast_targets
from sensorloom.preparation import ROW_ID, SPLIT, splits
from sensorloom.preparation.cleaning import drop_incomplete, fill_text
from sensorloom.preparation.prepared import (
    FittedPreparation,
    Prepared,
    Unencoded,
    with_row_id,
)
from sensorloom.preparation.scaler import Scaler
from sensorloom.preparation.targets import ClassTarget, NumberTarget, Target
from sensorloom.storage import materialize

log = logging.getLogger(__name__)

# SQL predicates selecting the rows to fit a scaler on. A scaler fitted on no rows leaves values unscaled.
_SCALER_FIT_FILTERS = {
    "all": "true",
    "train": f"{SPLIT} = '{splits.TRAIN}'",
    None: "false",
}


@dataclass(frozen=True)
class Preparation:
    """Drop unlabelled rows, flatten JSON, build forecast targets, split, then scale features and encode targets.

    - ``target``: the column to predict. If unset or missing, the data is prepared for unsupervised learning.
    - ``task``: 'classification' or 'regression'; inferred from the target's type by default.
    - ``features``: by default every numeric column except the key, time, series keys and (without horizons) target.
    - ``key``: a unique key column. It determines the random split and breaks timestamp ties.
    - ``split``: 'random', or 'ordered' by ``time`` within each series of ``series_by``.
    - ``horizons``: forecast horizons. They force an ordered split, and rows lacking a target are marked 'latest'.
    - ``test_share`` and ``seed``: the fraction of rows to hold out, and the seed for a random split.
    - ``scale_on``: fit the feature scaler on 'all' rows or the 'train' rows; ``None`` leaves features unscaled.
    - ``scale_target_on``: the same for a numeric target.
    - ``complete_rows_only``: drop rows with a missing value in any column, instead of imputing 0.
    - ``fill_text``: fill null strings with 'Unknown'.
    - ``json_fields``: leaf fields to extract from JSON columns, e.g. ``{"attrs": {"signal.rssi": "number"}}``.
    - ``detect_json``: also infer JSON columns and their leaf fields from the data.
    """

    target: str | None = None
    task: str | None = None
    features: Sequence[str] | None = None
    key: str | None = None
    split: str = "random"
    time: str | None = None
    series_by: Sequence[str] = ()
    horizons: str | Sequence[str] = ()
    test_share: float = 0.2
    seed: int = 42
    scale_on: str | None = "all"
    scale_target_on: str | None = "train"
    complete_rows_only: bool = False
    fill_text: bool = False
    json_fields: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    detect_json: bool = False

    def __post_init__(self):
        choices = {
            "task": (None, "classification", "regression"),
            "split": ("random", "ordered"),
            "scale_on": tuple(_SCALER_FIT_FILTERS),
            "scale_target_on": tuple(_SCALER_FIT_FILTERS),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )

    def fit(self, df: DataFrame) -> Prepared:
        target = self._target_in(df)
        time_col = self._time_in(df)
        if self.key and self.key not in df.columns:
            raise ValueError(f"There is no key column {self.key!r}")
        if self.complete_rows_only:
            df = drop_incomplete(df)
        elif target:
            df = drop_incomplete(df, [target])
        flat_df, leaf_fields = self._flatten(
            with_row_id(df, self.key, exclude=[target])
        )

        non_feature_cols = [
            ROW_ID,
            self.key,
            time_col,
            *self.series_by,
            None if self.horizons else target,
        ]
        features = (
            numeric_columns(flat_df, non_feature_cols)
            if self.features is None
            else list(self.features)
        )
        require_columns(flat_df, features, "features")
        split_df = self._split(
            fill_text(flat_df, non_feature_cols) if self.fill_text else flat_df,
            target,
            time_col,
        )

        n_train, n_test, scaler, targets = self._measure(split_df, features, target)
        if self.horizons and not n_train + n_test:
            raise ValueError(
                f"No row has a target for all of the horizons {self.horizons}: the series are too short"
            )
        used_fields = [leaf for leaf in leaf_fields if leaf.name in features]
        fitted = FittedPreparation(
            scaler, targets, target, self.key, time_col, self.series_by, used_fields
        )
        return Prepared.encoding(Unencoded(split_df, fitted, n_train, n_test))

    @property
    def _in_order(self) -> bool:
        return bool(self.horizons) or self.split == "ordered"

    def _target_in(self, df: DataFrame) -> str | None:
        if self.target in df.columns:
            return self.target
        if self.horizons:
            raise ValueError("Forecast horizons need a target column")
        if self.target:
            log.warning(
                "There is no target column %r; preparing without a target", self.target
            )
        return None

    def _time_in(self, df: DataFrame) -> str | None:
        if not self.time:
            return find_time_column(df) if self._in_order else None
        if self.time.strip() not in df.columns:
            raise ValueError(f"No usable time column: there is no {self.time!r}")
        return self.time.strip()

    def _flatten(self, df: DataFrame) -> tuple[DataFrame, list[JsonField]]:
        """Replace JSON columns with their leaf fields. The result is materialized to avoid reparsing in later passes."""
        leaf_fields = [
            leaf
            for source, types in self.json_fields.items()
            for leaf in declare_fields(source, types)
        ]
        if self.detect_json:
            leaf_fields = detect_json_fields(df, leaf_fields)
        if not leaf_fields:
            return df, []
        return (
            materialize(
                with_json_fields(spread(df), leaf_fields).drop(
                    *{leaf.source for leaf in leaf_fields}
                )
            ),
            leaf_fields,
        )

    def _split(
        self, df: DataFrame, target: str | None, time_col: str | None
    ) -> DataFrame:
        """Add ``SPLIT`` and any forecast targets. Splits that require a shuffle are materialized for later passes."""
        if not self._in_order:
            return splits.split_at_random(df, self.test_share, self.seed)
        series = Series(time_col, self.series_by, [self.key or ROW_ID])
        if not self.horizons:
            split_df = splits.split_chronologically(df, series, self.test_share)
            return materialize(split_df) if self.series_by else split_df
        with_targets_df = with_forecast_targets(df, series, target, self.horizons)
        split_expr = splits.split_by_position(
            F.col("row_index"), F.col("n_complete"), self.test_share
        )
        output_cols = dict.fromkeys([*df.columns, *self._learned_columns(target)])
        return materialize(
            with_targets_df.select(*columns(output_cols), split_expr.alias(SPLIT))
        )

    def _learned_columns(self, target: str | None) -> dict[str, str | None]:
        """Map each target column to its forecast horizon, if any."""
        if self.horizons:
            return {
                f"target_{horizon.name}": horizon.name
                for horizon in parse_horizons(self.horizons)
            }
        return {target: None} if target else {}

    def _measure(
        self, split_df: DataFrame, features: list[str], target: str | None
    ) -> tuple[int, int, Scaler, list[Target]]:
        """Count the train and test rows and fit all scalers in one pass. Class labels need an additional pass."""
        target_horizons = self._learned_columns(target)
        is_classification = (
            target
            and (self.task or implied_task(split_df.schema[target].dataType))
            == "classification"
        )
        numeric_targets = {} if is_classification else target_horizons
        target_filter = _SCALER_FIT_FILTERS[self.scale_target_on]
        n_train, n_test, feature_stats, *target_stats = split_df.agg(
            F.count_if(splits.is_train()),
            F.count_if(splits.is_test()),
            Scaler.statistics(features, _SCALER_FIT_FILTERS[self.scale_on]),
            *[
                Scaler.statistics(
                    [name], f"{target_filter} AND {quoted(name)} IS NOT NULL"
                )
                for name in numeric_targets
            ],
        ).first()

        if is_classification:
            targets = [
                ClassTarget.fit(split_df, name, horizon)
                for name, horizon in target_horizons.items()
            ]
        else:
            scalers = [
                Scaler.from_statistics([name], stats)
                for name, stats in zip(numeric_targets, target_stats)
            ]
            targets = [
                NumberTarget.scaled_by(scaler, horizon)
                for scaler, horizon in zip(scalers, numeric_targets.values())
            ]
        return n_train, n_test, Scaler.from_statistics(features, feature_stats), targets
