"""Training from a settings file, retraining after a drift check, and comparing models on a shared split."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.operators.history import final_metrics
from sensorloom.plans.job import run_job
from sensorloom.plans.settings import Settings, section
from sensorloom.plans.steps import Job
from sensorloom.preparation.prepared import Prepared
from sensorloom.session import run_concurrently
from sensorloom.tracking import RunHistory


def train_from_settings(
    spark: SparkSession, settings: Settings, check_drift: bool = False
) -> Job:
    """Run and record a training job configured by the ``source``, ``prepare`` and ``train`` sections.

    With an ``output`` section, the held-out predictions are saved too. ``check_drift`` first runs the drift check
    configured in the ``drift`` section and logs the result.
    """
    steps = [{"type": "extract", **section(settings, "source")}]
    if check_drift:
        steps.append({"type": "check_drift", **section(settings, "drift")})
    steps += [
        {"type": "prepare", **(settings.get("prepare") or {})},
        {"type": "train", **section(settings, "train")},
    ]
    if settings.get("output"):
        steps += [{"type": "predict"}, {"type": "save", **settings["output"]}]
    return run_job(spark, {**settings, "steps": steps})


def train_and_save_model(
    history: RunHistory, experiment: str, rows: DataFrame, model: str, **prepare: Any
) -> Job:
    """Train on all rows, without a holdout set, and save the model as a new run."""
    steps = [
        {"type": "prepare", "test_share": 0, "correlations": False, **prepare},
        {"type": "train", "model": model},
    ]
    return run_job(
        history.spark,
        {"experiment": experiment, "history": history.path, "steps": steps},
        {"rows": rows},
    )


def train_on_shared_split(
    history: RunHistory,
    experiment: str,
    prepared: Prepared,
    train_configs: Sequence[Settings],
) -> list[str]:
    """Record one run per train step config, all on the same split, and return the run ids."""

    def run_training(train_config: Settings) -> str:
        settings = {
            "experiment": experiment,
            "history": history.path,
            "steps": [{"type": "train", **train_config}],
        }
        return run_job(history.spark, settings, {"prepared": prepared}).run.run_id

    return run_concurrently(history.spark, run_training, train_configs)


def compare_classifiers(
    history: RunHistory,
    experiment: str,
    prepared: Prepared,
    candidates: Mapping[str, Mapping[str, Any]],
) -> DataFrame:
    """Train each candidate (parameters keyed by model name) in a separate run, and rank the runs by logged accuracy."""
    train_configs = [
        {"task": "classification", "model": model, "params": params}
        for model, params in candidates.items()
    ]
    is_candidate = F.col("run_id").isin(
        train_on_shared_split(history, experiment, prepared, train_configs)
    )
    count_cols = ["n_train", "n_test", "n_correct"]
    metrics_df = final_metrics(
        history.metrics().filter(is_candidate), [*count_cols, "test_accuracy"]
    )
    results_df = history.runs().filter(is_candidate).join(metrics_df, "run_id")
    return results_df.select(
        "model_name",
        *[F.col(name).cast("bigint") for name in count_cols],
        F.col("test_accuracy").alias("accuracy"),
        F.rank()
        .over(Window.partitionBy("experiment").orderBy(F.desc("n_correct")))
        .alias("place"),
    )
