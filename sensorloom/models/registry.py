"""Registry of model trainers, keyed by the task and model names used in job settings."""

import inspect
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from sensorloom.models import (
    arima,
    bayes,
    clustering,
    dbscan,
    kernels,
    linear,
    linear_classifiers,
    mean_shift,
    mixture,
    neighbours,
    neural,
    outliers,
    reduction,
    rules,
    seasonal,
    trees,
)
from sensorloom.models.base import Model
from sensorloom.preparation.prepared import Examples
from sensorloom.validation import require_one_of

log = logging.getLogger(__name__)

Trainer = Callable[..., Model]

UNSUPERVISED_TASKS = ("clustering", "dimensionality_reduction", "anomaly_detection")

_MODELS: dict[str, dict[str, Trainer]] = {
    "classification": {
        "logistic": linear_classifiers.logistic,
        "linear_svc": linear_classifiers.linear_svc,
        "kernel_svc": kernels.kernel_svc,
        "decision_tree": trees.decision_tree,
        "random_forest": trees.random_forest,
        "randomized_trees": trees.randomized_trees,
        "boosted_trees": trees.boosted_trees,
        "naive_bayes": bayes.naive_bayes,
        "knn": neighbours.knn_classifier,
        "dense_network": neural.dense_network,
        "rules": rules.rule_classifier,
    },
    "regression": {
        "linear": linear.least_squares,
        "ridge": linear.ridge,
        "lasso": linear.lasso,
        "elastic_net": linear.elastic_net,
        "robust_linear": linear.robust_linear,
        "kernel_svr": kernels.kernel_svr,
        "decision_tree": trees.decision_tree,
        "random_forest": trees.random_forest,
        "boosted_trees": trees.boosted_trees,
        "knn": neighbours.knn_regressor,
        "dense_network": neural.dense_network,
    },
    "deep_learning": {
        "dense_network": neural.dense_network,
        "lstm": neural.lstm_network,
        "cnn": neural.convolutional_network,
    },
    "time_series": {
        "trend_season": seasonal.trend_season,
        "arima": arima.arima,
    },
    "clustering": {
        "kmeans": clustering.kmeans,
        "hierarchical": clustering.hierarchical,
        "summary_clusters": clustering.summary_clusters,
        "gaussian_mixture": mixture.gaussian_mixture,
        "mean_shift": mean_shift.mean_shift,
        "dbscan": dbscan.dbscan,
    },
    "dimensionality_reduction": {
        "pca": reduction.pca,
        "lda": reduction.lda,
    },
    "anomaly_detection": {
        "isolation_forest": outliers.isolation_forest,
        "elliptic": outliers.elliptic_boundary,
        "one_class_svm": kernels.one_class_svm,
        "local_outlier_factor": neighbours.local_outlier_factor,
    },
}

# Class names of the same algorithms in single-node libraries, accepted for compatibility with existing settings.
MODEL_ALIASES = {
    "logistic": ["LogisticRegression"],
    "decision_tree": ["DecisionTreeClassifier", "DecisionTreeRegressor"],
    "random_forest": ["RandomForestClassifier", "RandomForestRegressor"],
    "boosted_trees": ["GradientBoostingClassifier", "GradientBoostingRegressor"],
    "knn": ["KNeighborsClassifier", "KNeighborsRegressor"],
    "dense_network": ["MLPClassifier", "MLPRegressor", "DNN (MLP)"],
    "rules": ["SimpleRuleClassifier"],
    "linear": ["LinearRegression"],
    "arima": ["SARIMA"],
}

# Algorithms that fall back to a different one with the same purpose. Selecting one logs a warning.
MODEL_SUBSTITUTES = {
    "kernel_svc": ["SVC"],
    "kernel_svr": ["SVR"],
    "one_class_svm": ["OneClassSVM"],
    "randomized_trees": ["ExtraTreesClassifier"],
    "boosted_trees": [
        "XGBClassifier",
        "XGBRegressor",
        "LGBMClassifier",
        "LGBMRegressor",
        "CatBoostClassifier",
        "CatBoostRegressor",
    ],
    "trend_season": ["Prophet"],
    "hierarchical": ["AgglomerativeClustering"],
    "summary_clusters": ["Birch"],
    "dbscan": ["OPTICS"],
}

# Aliases for common parameter names, applied only when the model has no parameter with the given name.
PARAMETER_ALIASES = {
    "random_state": "seed",
    "hidden_layer_sizes": "layers",
    "learning_rate_init": "learning_rate",
    "iterations": "n_estimators",
    "max_eps": "eps",
    "contamination": "nu",
}


@dataclass(frozen=True)
class ModelChoice:
    """A registered model's task, canonical name and supported parameters."""

    task: str
    name: str
    params: Mapping[str, Any]

    def fit(self, examples: Examples) -> Model:
        return _MODELS[self.task][self.name](examples, **self.params)


def register_model(task: str, name: str, trainer: Trainer) -> None:
    """Register a custom model. ``trainer`` takes the training ``Examples`` and keyword parameters."""
    _MODELS[require_one_of(_normalize_task_name(task), _MODELS, "task")][name] = trainer


def available_models() -> dict[str, list[str]]:
    """Return the registered model names for each task."""
    return {task: list(models) for task, models in _MODELS.items()}


def resolve_model(
    task: str, name: str, params: Mapping[str, Any] | None = None
) -> ModelChoice:
    """Look up a model, raising on an unknown task or name. Unsupported parameters are ignored with a warning.

    The task 'unsupervised' searches all of ``UNSUPERVISED_TASKS``.
    """
    requested_task = require_one_of(
        _normalize_task_name(task), [*_MODELS, "unsupervised"], "task"
    )
    tasks = UNSUPERVISED_TASKS if requested_task == "unsupervised" else [requested_task]
    task_by_model = {
        model_name: task_name
        for task_name in tasks
        for model_name in _MODELS[task_name]
    }
    model_name = _resolve_model_name(name, list(task_by_model))
    if model_name is None:
        raise ValueError(
            f"Unknown model {name!r} for task {task!r}; choose from {', '.join(task_by_model)}"
        )
    trainer = _MODELS[task_by_model[model_name]][model_name]
    return ModelChoice(
        task_by_model[model_name],
        model_name,
        _resolve_params(model_name, trainer, params or {}),
    )


def _normalize_task_name(task: str) -> str:
    return str(task).strip().lower().replace(" ", "_")


def _resolve_model_name(name: str, candidates: list[str]) -> str | None:
    """Resolve a name, alias or substitute to one of ``candidates``, ignoring case and punctuation."""

    def matches_any(aliases: list[str]) -> bool:
        requested, *known = (
            "".join(filter(str.isalnum, text.lower())) for text in [str(name), *aliases]
        )
        return requested in known

    if name in candidates:
        return name
    for model_name in candidates:
        if matches_any(MODEL_SUBSTITUTES.get(model_name, [])):
            log.warning(
                "%s is served by %s, a different method with the same purpose",
                name,
                model_name,
            )
            return model_name
        if matches_any([model_name, *MODEL_ALIASES.get(model_name, [])]):
            return model_name
    return None


def _resolve_params(
    name: str, trainer: Trainer, params: Mapping[str, Any]
) -> dict[str, Any]:
    _, *trainer_params = inspect.signature(trainer).parameters.values()
    if any(parameter.kind is parameter.VAR_KEYWORD for parameter in trainer_params):
        return dict(params)
    supported_names = {parameter.name for parameter in trainer_params}
    resolved_names = {
        key: key if key in supported_names else PARAMETER_ALIASES.get(key)
        for key in params
    }
    ignored = [key for key in params if resolved_names[key] not in supported_names]
    if ignored:
        log.warning(
            "Model %s has no parameters %s; they are ignored", name, ", ".join(ignored)
        )
    return {
        resolved_names[key]: value
        for key, value in params.items()
        if key not in ignored
    }
