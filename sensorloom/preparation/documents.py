"""Preparation of semi-structured JSON documents, with numeric features inferred from the data."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import json_values
from sensorloom.functions.columns import column
from sensorloom.functions.numeric import finite
from sensorloom.operators.json_fields import find_numeric_paths
from sensorloom.operators.partitioning import spread
from sensorloom.persistence import persistent
from sensorloom.preparation.prepared import Prepared
from sensorloom.preparation.recipes import Preparation
from sensorloom.preparation.scaler import Scaler
from sensorloom.storage import materialize

log = logging.getLogger(__name__)

# JSON paths that flatten to the same dotted name, such as the key 'PM2.5' and the key '5' nested under 'PM2'.
Paths = Sequence[Sequence[str]]


def _extract_number(paths: Paths) -> Column:
    return F.coalesce(
        *[
            finite(
                json_values.number(json_values.get_json_path(F.col("_document"), *path))
            )
            for path in paths
        ]
    )


@persistent
@dataclass(frozen=True)
class DocumentEncoder:
    """Extracts features by name from the JSON in column ``text``. Missing or non-numeric values are imputed with 0."""

    text: str
    names: Sequence[str]
    paths: Sequence[Paths]
    scaler: Scaler

    def transform(self, df: DataFrame) -> DataFrame:
        feature_exprs = dict(zip(self.scaler.names, map(_extract_number, self.paths)))
        parsed_df = json_values.with_parsed_json(df, self.text, "_document")
        return self.scaler.transform(parsed_df.withColumns(feature_exprs)).drop(
            "_document", *feature_exprs
        )


@dataclass(frozen=True)
class DocumentPreparation:
    """Prepares documents with a numeric top-level ``target`` key, using all other numeric fields as features.

    Fields at any depth are included, except those inside arrays or under the top-level keys in ``leave_out``.
    Keys are case-sensitive. Malformed documents are skipped, and their count is logged as a warning.
    """

    text: str
    target: str
    leave_out: Sequence[str] = ()
    key: str | None = None
    test_share: float = 0.2

    def fit(self, df: DataFrame) -> Prepared:
        parsed_df = json_values.with_parsed_json(spread(df), self.text, "_document")
        parsed_df = materialize(
            parsed_df.withColumn(self.target, _extract_number([[self.target]]))
        )
        if n_malformed := parsed_df.filter(
            ~json_values.is_object(F.col("_document"))
        ).count():
            log.warning("Skipped %d malformed documents in training", n_malformed)
        labelled_df = parsed_df.filter(column(self.target).isNotNull())
        features = self._features(labelled_df)

        # Name feature columns by index, because names that differ only in case are ambiguous to Spark.
        feature_exprs = {
            f"_feature_{index}": _extract_number(paths)
            for index, paths in enumerate(features.values())
        }
        flat_preparation = Preparation(
            self.target,
            features=list(feature_exprs),
            key=self.key,
            test_share=self.test_share,
        )
        prepared = flat_preparation.fit(
            labelled_df.withColumns(feature_exprs).drop("_document")
        )
        encoder = DocumentEncoder(
            self.text, list(features), list(features.values()), prepared.fitted.encoder
        )
        return replace(
            prepared,
            rows=prepared.rows.drop(*feature_exprs),
            fitted=replace(prepared.fitted, encoder=encoder),
        )

    def _features(self, labelled_df: DataFrame) -> dict[str, Paths]:
        """Return the fields that hold a finite number in at least one document, sorted by name."""
        paths_by_name = defaultdict(list)
        for path in find_numeric_paths(
            labelled_df, "_document", ignore=[self.target, *self.leave_out]
        ):
            paths_by_name[".".join(path)].append(path)
        _, *counts = labelled_df.agg(
            F.count("*"),
            *[F.count(_extract_number(paths)) for paths in paths_by_name.values()],
        ).first()
        return dict(
            sorted(
                feature
                for feature, count in zip(paths_by_name.items(), counts)
                if count
            )
        )
