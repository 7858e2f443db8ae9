"""Combines fitted preprocessing and models to map raw rows to predictions in the original units or labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.models.base import PREDICTION, Model
from sensorloom.models.registry import UNSUPERVISED_TASKS, ModelChoice, resolve_model
from sensorloom.persistence import persistent
from sensorloom.preparation.prepared import FittedPreparation, Prepared, MetricsReporter
from sensorloom.preparation.targets import ClassTarget, Target
from sensorloom.session import run_concurrently


@persistent
@dataclass(frozen=True)
class Predictor:
    """Holds one model per target; ``targets`` is ``[None]`` for a model trained without a target."""

    preparation: FittedPreparation
    task: str
    model_name: str
    models: Sequence[Model]
    targets: Sequence[Target | None]

    @property
    def horizons(self) -> list[str]:
        return [target.horizon for target in self.targets if target and target.horizon]

    @property
    def outputs(self) -> list[str]:
        """The prediction column names: 'prediction', or 'prediction_<horizon>' for each horizon."""
        return [f"{PREDICTION}_{horizon}" for horizon in self.horizons] or [PREDICTION]

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``outputs`` columns and, for a single model, any of its detail columns not already in the input."""
        input_cols = [name for name in prepared_df.columns if name not in self.outputs]
        df = prepared_df.withColumn("_input", F.struct(*columns(input_cols)))
        for model, target, output_col in zip(self.models, self.targets, self.outputs):
            raw = F.col(PREDICTION)
            decoded = (
                target.decode(raw) if target and not model.predicts_raw_labels else raw
            )
            df = model.predict(df).withColumn(output_col, decoded)
        known_cols = {"_input", PREDICTION, *input_cols, *self.outputs}
        detail_cols = (
            [name for name in df.columns if name not in known_cols]
            if len(self.models) == 1
            else []
        )
        return df.select("_input.*", *self.outputs, *detail_cols)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``outputs`` columns to raw rows. Features are matched by name and nothing is refitted."""
        input_cols = [name for name in df.columns if name not in self.outputs]
        return self.predict(self.preparation.transform(df)).select(
            *columns([*input_cols, *self.outputs])
        )

    def importances(self) -> dict[str, float]:
        """Return mean feature importances across models, highest first, or an empty dict if any model lacks them."""
        per_model = [model.importances() for model in self.models]
        if None in per_model:
            return {}
        means = {
            name: sum(values) / len(values)
            for name, *values in zip(self.preparation.encoder.names, *per_model)
        }
        return dict(sorted(means.items(), key=lambda item: (-item[1], item[0])))


def train(
    dataset: Prepared,
    model: str,
    params: Mapping[str, Any] | None = None,
    task: str | None = None,
    report: MetricsReporter | None = None,
) -> Predictor:
    """Fit the named model on the training rows. If ``task`` is omitted, it is inferred from the dataset's target.

    Models trained in epochs call ``report`` at the end of each epoch.
    """
    choice = resolve_model(task or _infer_task(dataset), model, params)
    targets = _resolve_targets(choice, dataset)
    examples = [
        dataset.examples(target, _reporter_for_target(target, report))
        for target in targets
    ]
    models = run_concurrently(dataset.rows.sparkSession, choice.fit, examples)
    return Predictor(dataset.fitted, choice.task, choice.name, models, targets)


def _reporter_for_target(
    target: Target | None, report: MetricsReporter | None
) -> MetricsReporter | None:
    """Wrap ``report`` to suffix metric names with the target's horizon, if it has one."""
    if not (report and target and target.horizon):
        return report
    return lambda metrics, epoch: report(
        {f"{name}_{target.horizon}": value for name, value in metrics.items()}, epoch
    )


def _infer_task(dataset: Prepared) -> str:
    if not dataset.fitted.targets:
        return "unsupervised"
    return (
        "classification"
        if isinstance(dataset.fitted.targets[0], ClassTarget)
        else "regression"
    )


def _resolve_targets(choice: ModelChoice, dataset: Prepared) -> list[Target | None]:
    """Return the targets to train the model on. A numeric target can be treated as classes, but not vice versa."""
    targets = list(dataset.fitted.targets)
    inferred_task = _infer_task(dataset)
    if choice.task in UNSUPERVISED_TASKS or (choice.name == "rules" and not targets):
        return [None]
    if not targets:
        raise ValueError(
            f"The task {choice.task} needs a target column, and the prepared rows have none"
        )
    if inferred_task == "classification" and choice.task != inferred_task:
        raise ValueError(
            f"The task {choice.task} needs a numeric target, but {dataset.fitted.target} holds classes"
        )
    if inferred_task == "regression" and choice.task == "classification":
        return [
            ClassTarget.fit(dataset.rows, target.name, target.horizon)
            for target in targets
        ]
    return targets
