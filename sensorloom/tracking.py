"""Experiment tracking: run status, parameters, metrics and artifacts.

History is stored as append-only JSON Lines tables, so jobs can write concurrently and Spark can query it.
"""

import datetime as dt
import json
import math
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom import persistence
from sensorloom.functions.columns import column
from sensorloom.models.predictor import Predictor
from sensorloom.operators.history import compare_runs, final_metrics
from sensorloom.operators.ordering import last_per_key
from sensorloom.operators.small_tables import small_table
from sensorloom.storage import Files
from sensorloom.validation import require_non_empty

RUNNING = "running"
PAUSED = "paused"
COMPLETED = "completed"
FAILED = "failed"

_SCHEMAS = {
    "runs": """run_id string, experiment string, start_time timestamp, task_type string, model_name string,
        run_status string, end_time timestamp, recorded_at timestamp,
        steps array<struct<step_order int, step_type string, outcome string, error_text string>>""",
    "metrics": "run_id string, metric_name string, metric_value double, logged_ms bigint, metric_step bigint",
    "params": "run_id string, param_name string, param_value string",
}


def _utc_now_iso() -> str:
    return dt.datetime.now(dt.UTC).isoformat(timespec="microseconds")


@persistence.persistent
@dataclass
class Run:
    """One execution of a job. ``model_name`` is set once the run has saved a model."""

    experiment: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: str = field(default_factory=_utc_now_iso)
    task_type: str | None = None
    model_name: str | None = None


class RunHistory:
    """Stores runs, parameters, metrics and artifacts under ``path`` and exposes the history as DataFrames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = require_non_empty(path, "run history's folder").rstrip("/")
        self._files = Files(spark)

    def record(
        self, run: Run, status: str, steps: Sequence[Mapping[str, Any]] = ()
    ) -> None:
        """Append a status record for the run. The latest record determines its current status."""
        now = _utc_now_iso()
        state = {
            "run_status": status,
            "end_time": now if status in (COMPLETED, FAILED) else None,
            "recorded_at": now,
        }
        self._append("runs", [{**asdict(run), **state, "steps": steps}])

    def log_params(self, run: Run, params: Mapping[str, Any]) -> None:
        """Log run parameters, serializing non-string values as JSON."""
        records = []
        for name, value in params.items():
            serialized = (
                value if isinstance(value, str) else json.dumps(value, default=str)
            )
            records.append(
                {"run_id": run.run_id, "param_name": name, "param_value": serialized}
            )
        self._append("params", records)

    def log_metrics(
        self, run: Run, metrics: Mapping[str, float | None], step: int = 0
    ) -> None:
        """Log run metrics, skipping None, NaN and infinite values."""
        common_fields = {
            "run_id": run.run_id,
            "logged_ms": time.time_ns() // 1_000_000,
            "metric_step": step,
        }
        records = [
            {**common_fields, "metric_name": name, "metric_value": float(value)}
            for name, value in metrics.items()
            if value is not None and math.isfinite(value)
        ]
        self._append("metrics", records)

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run artifact."""
        return f"{self.path}/artifacts/{run_id}/{name}"

    def write_text(self, run: Run, name: str, text: str) -> None:
        """Write a text artifact unless it exists, so a step retried after a crash keeps its original file."""
        if not self._files.exists(self.artifact(run.run_id, name)):
            self._files.create(self.artifact(run.run_id, name), text)

    def train_once(self, run: Run, train_fn: Callable[[], Predictor]) -> Predictor:
        """Train and save the run's model, or load it if a previous attempt already saved it."""
        model_path = self.artifact(run.run_id, "model")
        if persistence.is_saved(self.spark, model_path):
            predictor = persistence.load(self.spark, model_path)
        else:
            predictor = train_fn()
            persistence.save(self.spark, predictor, model_path)
        run.task_type, run.model_name = predictor.task, predictor.model_name
        return predictor

    def load_predictor(self, run_id: str) -> Predictor:
        """Load a saved model by run ID or 'runs:/<id>/model' URI."""
        model_path = self.artifact(
            run_id.removeprefix("runs:/").removesuffix("/model"), "model"
        )
        if not persistence.is_saved(self.spark, model_path):
            raise ValueError(f"Run {run_id} has no saved model")
        return persistence.load(self.spark, model_path)

    def has_model(self, experiment: str) -> bool:
        return not self._trained_runs(experiment).isEmpty()

    def newest_run_id(self, experiment: str) -> str:
        """Return the ID of the experiment's most recently started run that has a saved model."""
        latest_run = (
            self._trained_runs(experiment)
            .orderBy(F.desc("start_time"), "run_id")
            .select("run_id")
            .first()
        )
        if latest_run is None:
            raise ValueError(
                f"Experiment {experiment!r} does not exist or has no run with a model"
            )
        return latest_run.run_id

    def runs(self) -> DataFrame:
        """Return the latest status record for each run."""
        return last_per_key(self._read("runs"), ["run_id"], ["recorded_at"]).drop(
            "recorded_at"
        )

    def metrics(self) -> DataFrame:
        return self._read("metrics")

    def params(self) -> DataFrame:
        return self._read("params")

    def compare(self, experiment: str, metric_names: Sequence[str]) -> DataFrame:
        """Return the experiment's runs with their ``recency`` and one column per requested metric."""
        runs_df = self.runs().filter(F.col("experiment") == experiment)
        return compare_runs(runs_df, self.metrics(), metric_names, "experiment")

    def epochs(self, metrics: Sequence[str], params: Sequence[str] = ()) -> DataFrame:
        """Return learning curves: one row per ``run_id`` and ``epoch``, with the requested metrics and parameters."""
        by_epoch = (
            self.metrics()
            .filter("metric_step > 0")
            .groupBy("run_id", F.expr("int(metric_step) AS epoch"))
        )
        curves_df = by_epoch.pivot("metric_name", list(metrics)).agg(
            F.max_by("metric_value", "logged_ms")
        )
        if not params:
            return curves_df
        params_df = (
            self.params()
            .groupBy("run_id")
            .pivot("param_name", list(params))
            .agg(F.max("param_value"))
        )
        return curves_df.join(params_df, "run_id", "left")

    def summary(
        self,
        run_id: str,
        metrics: Mapping[str, str],
        params: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return a single-row run summary with the requested metrics and parameters cast to the given types."""
        run_filter, params = F.col("run_id") == run_id, params or {}
        metrics_df = final_metrics(self.metrics().filter(run_filter), list(metrics))
        run_df = self.runs().filter(run_filter).join(metrics_df, "run_id", "left")
        if params:
            aggs = [
                F.max(F.when(F.col("param_name") == name, F.col("param_value"))).alias(
                    name
                )
                for name in params
            ]
            run_df = run_df.join(
                self.params().filter(run_filter).groupBy("run_id").agg(*aggs),
                "run_id",
                "left",
            )
        cast_cols = [
            column(name).try_cast(data_type).alias(name)
            for name, data_type in {**params, **metrics}.items()
        ]
        return run_df.select(
            "run_id", "run_status", "task_type", "model_name", *cast_cols
        )

    def _trained_runs(self, experiment: str) -> DataFrame:
        return self._read("runs").filter(
            (F.col("experiment") == experiment) & F.col("model_name").isNotNull()
        )

    def _append(self, table: str, records: Iterable[Mapping[str, Any]]) -> None:
        lines = "".join(json.dumps(record) + "\n" for record in records)
        if lines:
            self._files.create(f"{self.path}/{table}/{uuid.uuid4().hex}.json", lines)

    def _read(self, table: str) -> DataFrame:
        if not self._files.exists(f"{self.path}/{table}"):
            return small_table(self.spark, [], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).json(f"{self.path}/{table}")
