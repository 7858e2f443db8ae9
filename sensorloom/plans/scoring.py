"""Scoring of tables, JSON documents and JSON requests with a saved model."""

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sensorloom.functions import json_values
from sensorloom.functions.columns import column
from sensorloom.models.predictor import Predictor
from sensorloom.operators.forecasts import add_epoch_days
from sensorloom.sources.documents import DocumentStore, to_json_line
from sensorloom.sources.requests import parse_requests, build_scoring_rows
from sensorloom.sources.store import Store
from sensorloom.storage import materialize
from sensorloom.tracking import RunHistory
from sensorloom.validation import require_non_empty

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorer:
    """A saved model and the id of the run that trained it."""

    run_id: str
    predictor: Predictor

    @classmethod
    def load(
        cls,
        history: RunHistory,
        experiment: str | None = None,
        run_id: str | None = None,
    ) -> Self:
        """Load the model of the given run, defaulting to the experiment's latest run."""
        run_id = run_id or history.newest_run_id(
            require_non_empty(experiment, "experiment or run id")
        )
        return cls(run_id, history.load_predictor(run_id))

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions, the model's ``run_id`` and the current time as ``prediction_time``."""
        now = (
            F.current_timestamp() if df.isStreaming else F.lit(dt.datetime.now(dt.UTC))
        )
        return self.predictor.score(df).withColumns(
            {"run_id": F.lit(self.run_id), "prediction_time": now}
        )


def score_table(scorer: Scorer, df: DataFrame, store: Store, table: str) -> None:
    """Append the rows and their predictions to a prediction table."""
    store.append(scorer.score(df), require_non_empty(table, "prediction table's name"))


def score_documents(
    scorer: Scorer,
    df: DataFrame,
    key_col: str,
    json_col: str,
    store: DocumentStore,
    collection: str,
) -> int:
    """Append each JSON object in ``json_col`` to a collection, adding its key, prediction and run id as fields.

    Returns the number of malformed documents skipped.
    """
    observation = Observation()
    is_object = json_values.is_object(F.col("_scored"))
    parsed_df = json_values.with_parsed_json(df, json_col, "_scored").observe(
        observation, F.count_if(~is_object).alias("malformed")
    )
    extra_fields = {
        name: column(name) for name in (key_col, *scorer.predictor.outputs, "run_id")
    }
    store.raw.append(
        scorer.score(parsed_df.filter(is_object)).select(
            to_json_line(F.col("_scored"), extra_fields)
        ),
        collection,
    )
    if n_malformed := observation.get.get("malformed", 0):
        log.warning("Skipped %d malformed documents in scoring", n_malformed)
    return n_malformed


@dataclass(frozen=True)
class RequestLayout:
    """The ``key`` and JSON ``body`` columns of scoring requests, and the schema of their records.

    ``fields`` maps each record field to its type, ``columns`` maps fields to the model's feature names, and ``time``
    is the epoch-seconds field that is shifted forward when a request asks for future days.
    """

    key: str
    body: str
    fields: Mapping[str, str]
    columns: Mapping[str, str] | None = None
    time: str | None = None


def score_requests(
    scorer: Scorer,
    requests: DataFrame,
    layout: RequestLayout,
    store: Store,
    table: str,
    rejected_table: str,
) -> None:
    """Append predictions for valid requests to ``table``, and invalid requests with a reason to ``rejected_table``."""
    parsed_df = materialize(parse_requests(requests, layout.body))
    rejected_df = parsed_df.filter(F.col("problem").isNotNull()).drop("records", "days")
    store.append(
        rejected_df,
        require_non_empty(rejected_table, "name of the table for rejected requests"),
    )
    scoring_df = build_scoring_rows(parsed_df, [layout.key], layout.fields)
    if layout.time:
        scoring_df = scoring_df.withColumn(
            layout.time, add_epoch_days(column(layout.time), F.col("day_ahead"))
        )
    score_table(
        scorer, scoring_df.withColumnsRenamed(dict(layout.columns or {})), store, table
    )
