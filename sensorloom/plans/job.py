"""Runs a job's configured steps, records run history and resumes interrupted jobs from checkpoints."""

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from sensorloom.functions.times import TimestampLike
from sensorloom.operators.display import PREDICTION_PREVIEW_ROWS, PREVIEW_ROWS, preview
from sensorloom.plans.settings import Settings
from sensorloom.plans.state import JobState
from sensorloom.plans.steps import (
    PREDICTING_STEPS,
    STEPS,
    Job,
    Outputs,
    resolve_output_store,
)
from sensorloom.preparation.prepared import Prepared
from sensorloom.tracking import COMPLETED, FAILED, PAUSED, RUNNING, Run, RunHistory
from sensorloom.validation import require_one_of, require_non_empty

log = logging.getLogger(__name__)


def run_job(
    spark: SparkSession,
    settings: Settings,
    inputs: Outputs | None = None,
    start_at: int | None = None,
    stop_after: int | None = None,
    run_time: TimestampLike | None = None,
    after_step: Callable[[str], None] | None = None,
) -> Job:
    """Run the ``steps`` (numbered from 1) as one run of the ``experiment`` and record it in the ``history`` folder.

    ``inputs`` supplies the outputs of omitted steps; for example, ``{"rows": df}`` replaces an extract step.
    ``after_step`` is called with each step's type as soon as that step has run.

    If a ``state`` folder is configured, every step's output is checkpointed there. An interrupted run then resumes
    after its last checkpoint, and a completed job restarts as a new run. If a checkpointed step's settings have
    changed or ``start_at`` selects it, that step and all later ones are rerun as a new run.

    Schedulers pass ``run_time``. Repeated invocations with the same ``run_time`` share a single run.
    """
    progress = [
        {"step_order": step_number, "step_type": step_type}
        for step_number, step_type in enumerate(_step_types(settings), 1)
    ]
    run = Run(require_non_empty(settings.get("experiment"), "experiment's name"))
    job = Job(
        spark,
        RunHistory(spark, settings.get("history")),
        run,
        dict(inputs or {}),
        run_time,
    )
    _validate_outputs(spark, settings)
    first_step = require_one_of(start_at or 1, range(1, len(progress) + 1), "step")
    state = None
    if settings.get("state") or first_step > 1:
        state = JobState(spark, settings, run_time)
        first_step = _resume(job, state, start_at)
    for entry in progress[: first_step - 1]:
        entry["outcome"] = "ok"

    job.history.record(job.run, RUNNING, progress)
    for entry in progress[first_step - 1 : stop_after]:
        try:
            _run_step(job, settings, entry["step_order"], state, after_step)
        except Exception as error:
            entry.update(outcome="failed", error_text=str(error))
            job.history.record(job.run, FAILED, progress)
            raise
        entry["outcome"] = "ok"
    is_complete = "outcome" in progress[-1]
    job.history.record(job.run, COMPLETED if is_complete else PAUSED, progress)
    if state and is_complete:
        state.finish()
    return job


def load_step(
    spark: SparkSession,
    settings: Settings,
    step_number: int,
    run_time: TimestampLike | None = None,
) -> dict[str, Any]:
    """Load a step's checkpointed outputs, keyed by name."""
    return JobState(spark, settings, run_time).load(step_number)


def preview_step(
    spark: SparkSession,
    settings: Settings,
    step_number: int,
    order: Sequence[str | Column] | None = None,
    max_rows: int | None = None,
    run_time: TimestampLike | None = None,
) -> DataFrame:
    """Preview a step's checkpointed DataFrame. Defaults to 20,000 rows for prediction steps and 5,000 otherwise."""
    outputs = load_step(spark, settings, step_number, run_time).values()
    tables = [
        output.rows if isinstance(output, Prepared) else output for output in outputs
    ]
    df = require_non_empty(
        [table for table in tables if isinstance(table, DataFrame)],
        f"table of step {step_number}",
    )[0]
    default_max_rows = (
        PREDICTION_PREVIEW_ROWS
        if _step_types(settings)[step_number - 1] in PREDICTING_STEPS
        else PREVIEW_ROWS
    )
    return preview(df, order or df.columns[:1], max_rows or default_max_rows)


def _step_types(settings: Settings) -> list[str]:
    step_types = [
        require_one_of(step.get("type"), STEPS, "step type")
        for step in require_non_empty(settings.get("steps"), "list of steps")
    ]
    if step_types.count("train") > 1:
        raise ValueError("A run has one model, so a job can have only one train step")
    return step_types


def _validate_outputs(spark: SparkSession, settings: Settings) -> None:
    """Validate the destination of each save step so that a misconfigured job fails before any step runs."""
    for step in settings["steps"]:
        if step["type"] == "save":
            mode = step.get("mode", "append")
            store = resolve_output_store(
                spark, step.get("store"), step.get("table"), mode
            )
            if (
                settings.get("state")
                and mode == "append"
                and not store.remembers_writers
            ):
                raise ValueError(
                    f"A resumed run could append twice to a {step['store']['type']} store; use another"
                )


def _resume(job: Job, state: JobState, start_at: int | None) -> int:
    """Set the job's run, restore its checkpointed outputs and return the number of the first step to run."""
    first_step = state.begin(start_at)
    job.run = state.attempt.run
    for step_number in range(1, first_step):
        job.outputs |= (saved_outputs := state.load(step_number))
        if "predictor" in saved_outputs:
            job.history.train_once(job.run, lambda: job["predictor"])
    return first_step


def _run_step(
    job: Job,
    settings: Settings,
    step_number: int,
    state: JobState | None,
    after_step: Callable[[str], None] | None,
) -> None:
    step_kwargs = dict(settings["steps"][step_number - 1])
    step_type, job.step = step_kwargs.pop("type"), step_number
    log.info("Run %s, step %d: %s", job.run.run_id, step_number, step_type)
    outputs = STEPS[step_type](job, **step_kwargs)
    if after_step:
        after_step(step_type)
    if state:
        # Reload from the checkpoint so that uninterrupted and resumed runs see identical data.
        state.save(step_number, outputs)
        outputs = state.load(step_number)
    job.outputs |= outputs
