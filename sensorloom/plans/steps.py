"""Job steps. Each takes the current job state and its own settings, and returns the outputs to add to the job."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns, numeric_columns
from sensorloom.functions.times import TimestampLike, as_timestamp, instant
from sensorloom.models import predictor as models
from sensorloom.models.base import PREDICTION
from sensorloom.models.evaluation import Silhouette, evaluate
from sensorloom.models.predictor import Predictor
from sensorloom.models.rules import RuleClassifier
from sensorloom.operators.display import move_columns_to_front
from sensorloom.operators.drift import ks_distances
from sensorloom.operators.forecasts import (
    expand_horizons,
    generate_future_periods,
    with_horizon_columns,
)
from sensorloom.operators.freshness import warn_if_stale
from sensorloom.operators.matrices import moments
from sensorloom.operators.series import Series
from sensorloom.plans.scoring import Scorer
from sensorloom.preparation import FEATURES, ROW_ID, SPLIT, TIME, WORKING_COLUMNS
from sensorloom.preparation.prepared import Prepared
from sensorloom.preparation.presets import preparation
from sensorloom.preparation.splits import is_test
from sensorloom.sources.connect import open_store, read_source
from sensorloom.sources.exports import format_matrix_csv
from sensorloom.sources.store import Store
from sensorloom.storage import materialize
from sensorloom.tracking import Run, RunHistory
from sensorloom.validation import require_one_of, require_non_empty

log = logging.getLogger(__name__)

Outputs = dict[str, Any]

PREDICTING_STEPS = ("predict", "forecast", "score", "label")

_STEP_BY_OUTPUT = {
    "rows": "extract",
    "prepared": "prepare",
    "predictor": "train",
    "held_out": "train",
    "drift": "check_drift",
}


@dataclass
class Job:
    """State of a job run: its run history, the current ``step`` index, and the outputs so far, keyed by name."""

    spark: SparkSession
    history: RunHistory
    run: Run
    outputs: Outputs = field(default_factory=dict)
    run_time: TimestampLike | None = None
    step: int = 0

    def __getitem__(self, name: str) -> Any:
        if name not in self.outputs:
            raise ValueError(
                f"The job has no {name} yet; an earlier {_STEP_BY_OUTPUT.get(name, 'other')} step must supply it"
            )
        return self.outputs[name]


def extract(job: Job, arrival: str | None = None, **source: Any) -> Outputs:
    """Read a table or query result into the ``rows`` output. See ``read_source`` for the settings.

    If an ``arrival`` column is given, a scheduled run reads only the rows that arrived before its run time.
    """
    df = read_source(job.spark, **source)
    if arrival and job.run_time:
        df = df.filter(as_timestamp(df, arrival) < instant(job.run_time))
    source_params = {
        "source_type": source["store"]["type"],
        "source_table": source.get("table"),
        "query": source.get("query"),
    }
    job.history.log_params(job.run, source_params)
    return {"rows": df}


def check_drift(
    job: Job, time: str, cutoff: TimestampLike, measures: Sequence[str] | None = None
) -> Outputs:
    """Compute each measure's Kolmogorov-Smirnov distance between the rows before ``cutoff`` and those from it on.

    Outputs ``drift``. Detected drift is logged but does not fail the job.
    """
    measures = measures or numeric_columns(job["rows"], [time])
    drift_df = materialize(ks_distances(job["rows"], time, measures, cutoff))
    results = drift_df.take(len(measures))
    drifted = sorted(result.measure for result in results if result.drifted)
    if drifted:
        log.warning("Drift since %s in: %s", cutoff, ", ".join(drifted))
    else:
        log.info("No drift since %s", cutoff)
    distances = {f"drift_ks_{result.measure}": result.ks for result in results}
    job.history.log_metrics(
        job.run,
        {**distances, **{f"drifted_{name}": name in drifted for name in measures}},
    )
    return {"drift": drift_df}


def prepare(
    job: Job,
    correlations: bool = True,
    now: TimestampLike | None = None,
    **settings: Any,
) -> Outputs:
    """Fit a ``preset`` or custom preparation and output ``prepared``. See ``Preparation`` for the settings.

    Saves the correlation matrix of the training features as a run artifact, for root-cause analysis.
    """
    prepared = preparation(**settings).fit(job["rows"])
    fitted = prepared.fitted
    job.history.log_params(
        job.run, {"target": fitted.target, "features": list(fitted.encoder.names)}
    )
    if any(target.horizon for target in fitted.targets):
        lag_hours = warn_if_stale(prepared.rows, fitted.time, now or job.run_time)
        job.history.log_metrics(job.run, {"data_lag_hours": lag_hours})
    if correlations and fitted.encoder.names:
        matrix = moments(prepared.training_rows(), FEATURES).correlation()
        job.history.write_text(
            job.run,
            "correlation_matrix.csv",
            format_matrix_csv(fitted.encoder.names, matrix),
        )
    return {"prepared": prepared}


def train(
    job: Job,
    model: str = "random_forest",
    task: str | None = None,
    params: Mapping | None = None,
    silhouette: Mapping | None = None,
) -> Outputs:
    """Train and evaluate a model. Outputs ``predictor`` (saved with the run) and ``held_out`` (scored holdout rows).

    Neural networks log their loss after each epoch. See ``Silhouette`` for how the silhouette score is computed.
    """
    prepared: Prepared = job["prepared"]
    silhouette_config = Silhouette(**(silhouette or {}))
    reporter = partial(job.history.log_metrics, job.run)
    predictor = job.history.train_once(
        job.run, lambda: models.train(prepared, model, params, task, reporter)
    )
    held_out_df = predictor.predict(prepared.held_out_rows())
    metrics = {"n_train": prepared.n_train, "n_test": prepared.n_test}
    if prepared.n_test:
        held_out_df = materialize(held_out_df)
        metrics |= evaluate(predictor, held_out_df.filter(is_test()), silhouette_config)
    if "silhouette_score" in metrics:
        job.history.log_params(
            job.run,
            {
                f"silhouette_{name}": value
                for name, value in asdict(silhouette_config).items()
            },
        )
    log.info("Run %s: %s", job.run.run_id, metrics)
    job.history.log_params(
        job.run,
        {"task": predictor.task, "model": predictor.model_name, **(params or {})},
    )
    job.history.log_metrics(job.run, metrics)
    if importances := predictor.importances():
        log.info("Most important features: %s", list(importances.items())[:5])
        job.history.write_text(
            job.run, "feature_importance.json", json.dumps(importances, indent=2)
        )
    return {"predictor": predictor, "held_out": held_out_df}


def predict(job: Job, scope: str = "held_out", future_rows: bool = True) -> Outputs:
    """Output ``rows`` with their original columns, prediction, run id and model type, for scope 'held_out' or 'all'.

    With ``future_rows``, each forecast horizon becomes a row; otherwise it gets prediction and future time columns.
    """
    require_one_of(scope, ("held_out", "all"), "scope of prediction")
    predictor: Predictor = job["predictor"]
    scored_df = (
        job["held_out"]
        if scope == "held_out"
        else predictor.predict(job["prepared"].rows)
    )
    leading_cols = predictor.outputs
    if predictor.horizons:
        scored_df = _apply_forecast_horizons(
            predictor, scored_df.withColumn("split", F.col(SPLIT)), future_rows
        )
        leading_cols = [PREDICTION] if future_rows else leading_cols
    return {
        "rows": _with_run_metadata(
            job,
            move_columns_to_front(scored_df.drop(*WORKING_COLUMNS), leading_cols),
            predictor.model_name,
        )
    }


def forecast(job: Job, periods: int, grain: str = "hour") -> Outputs:
    """Forecast the ``periods`` after each series' last row with a time-series model. Outputs ``rows``."""
    predictor: Predictor = job["predictor"]
    if predictor.task != "time_series":
        raise ValueError(
            f"Only time-series models forecast from time alone, and {predictor.model_name} is none"
        )
    fitted = predictor.preparation
    future_df = generate_future_periods(
        job["prepared"].rows,
        Series(fitted.time, fitted.series_by, [ROW_ID]),
        periods,
        grain,
    )
    keys = columns(fitted.series_by)
    # Some models count steps from the end of the training data, so they also need the intervening holdout timestamps.
    held_out_df = job["prepared"].held_out_rows().select(*keys, TIME, F.lit(0))
    scored_df = predictor.score(
        future_df.select(*keys, *columns([fitted.time]), "period_ahead").union(
            held_out_df
        )
    )
    return {
        "rows": _with_run_metadata(
            job, scored_df.filter("period_ahead > 0"), predictor.model_name
        )
    }


def score(
    job: Job,
    experiment: str | None = None,
    run_id: str | None = None,
    drop_target: bool = False,
    trial_rows: int | None = None,
) -> Outputs:
    """Score every row with an earlier run's model, by default the experiment's latest. Outputs ``rows``.

    ``trial_rows`` limits the row count for a trial run. ``drop_target`` drops the target column unless it is a feature.
    """
    df = job["rows"]
    scorer = Scorer.load(job.history, experiment or job.run.experiment, run_id)
    fitted = scorer.predictor.preparation
    if drop_target and fitted.target not in (None, *fitted.encoder.names):
        df = df.drop(fitted.target)
    if trial_rows is not None:
        df = materialize(df.limit(trial_rows))
    return {"rows": move_columns_to_front(scorer.score(df), scorer.predictor.outputs)}


def label(
    job: Job, rules: Mapping | Sequence | None = None, default_label: int | str = 0
) -> Outputs:
    """Label every row using threshold rules. Outputs ``rows`` and needs no prepare or train step."""
    labelled_df = RuleClassifier(
        require_non_empty(rules, "set of rules"), default_label
    ).predict(job["rows"])
    job.history.log_params(job.run, {"rules": rules})
    return {
        "rows": _with_run_metadata(
            job, move_columns_to_front(labelled_df, [PREDICTION]), "rules"
        )
    }


def save(
    job: Job,
    store: Mapping[str, Any] | None = None,
    table: str | None = None,
    mode: str = "append",
) -> Outputs:
    """Write the job's latest ``rows`` output, extracted or predicted, to a table in 'append' or 'replace' mode."""
    output_store = resolve_output_store(job.spark, store, table, mode)
    observation = Observation()
    df = job["rows"].observe(observation, F.count("*").alias("rows"))
    if mode == "replace":
        output_store.replace(df, table)
    elif not output_store.remembers_writers:
        output_store.append(df, table)
    elif not output_store.append_once(df, table, f"{job.run.run_id}-{job.step}"):
        log.info("An earlier start of this run had written its rows for %s", table)
        return {}
    n_saved = observation.get.get("rows", 0)
    log.info("Saved %d rows to %s", n_saved, table)
    job.history.log_metrics(job.run, {"n_saved": n_saved})
    return {}


def resolve_output_store(
    spark: SparkSession, store: Mapping[str, Any] | None, table: str | None, mode: str
) -> Store:
    """Validate a save step's settings and open its store."""
    require_one_of(mode, ("append", "replace"), "mode of saving")
    require_non_empty(table, "output table's name")
    return open_store(spark, store)


def _with_run_metadata(job: Job, df: DataFrame, model_type: str) -> DataFrame:
    return df.withColumns(
        {"run_id": F.lit(job.run.run_id), "model_type": F.lit(model_type)}
    )


def _apply_forecast_horizons(
    predictor: Predictor, scored_df: DataFrame, as_rows: bool
) -> DataFrame:
    fitted = predictor.preparation
    horizons = ",".join(predictor.horizons)
    predictions = F.array(*predictor.outputs)
    scored_df = scored_df.drop(*[target.name for target in predictor.targets])
    if as_rows:
        return expand_horizons(
            scored_df, fitted.time, fitted.target, F.lit(horizons), predictions
        ).drop(*predictor.outputs)
    return with_horizon_columns(
        scored_df, fitted.time, F.lit(horizons), predictions, horizons
    ).drop("named")


STEPS = {
    step.__name__: step
    for step in (
        extract,
        check_drift,
        prepare,
        train,
        predict,
        forecast,
        score,
        label,
        save,
    )
}
