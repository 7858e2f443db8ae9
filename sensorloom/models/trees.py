"""Decision trees, random forests and gradient boosting, trained with Spark ML.

Splits are chosen from ``max_bins`` quantiles of each feature. A ``max_depth`` of None uses Spark's maximum depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark import ml
from pyspark.ml import classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import argmax
from sensorloom.models.base import PREDICTION, Model, class_label
from sensorloom.persistence import persistent
from sensorloom.preparation import FEATURES, LABEL
from sensorloom.preparation.prepared import Examples
from sensorloom.session import run_concurrently

MAX_TREE_DEPTH = 30

_VECTOR = "_vector"
_RAW = "_raw"
_CHANCES = "_chances"
_COLUMNS = {
    "featuresCol": _VECTOR,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
    "rawPredictionCol": _RAW,
    "probabilityCol": _CHANCES,
}


@persistent
@dataclass(frozen=True)
class TreeModel(Model):
    """A Spark ML tree model. Binary classifiers add the positive-class ``probability``; single trees add ``leaf``."""

    fitted: ml.Model

    @classmethod
    def fit(cls, estimator: ml.Estimator, train_df: DataFrame) -> Self:
        col_params = {
            estimator.getParam(name): value
            for name, value in _COLUMNS.items()
            if estimator.hasParam(name)
        }
        # Copy the model to drop its training summary, which references the session and can break task serialization.
        return cls(estimator.fit(train_df, col_params).copy())

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.fitted.transform(
            df.drop(PREDICTION, "leaf").withColumn(_VECTOR, array_to_vector(FEATURES))
        )
        if _CHANCES in scored.columns and self.fitted.numClasses == 2:
            scored = scored.withColumn("probability", vector_to_array(_CHANCES)[1])
        return scored.drop(_VECTOR, _RAW, _CHANCES)

    def importances(self) -> list[float]:
        return self.fitted.featureImportances.toArray().tolist()


@persistent
@dataclass(frozen=True)
class OneAgainstRest(Model):
    """One-vs-rest classifier that predicts the class whose binary model gives the highest probability."""

    per_class: Sequence[TreeModel]

    def predict(self, df: DataFrame) -> DataFrame:
        probability_cols = [
            f"_class_{class_index}" for class_index in range(len(self.per_class))
        ]
        for name, model in zip(probability_cols, self.per_class):
            df = model.predict(df).withColumnRenamed("probability", name)
        return df.withColumn(PREDICTION, argmax(F.array(*probability_cols))).drop(
            *probability_cols
        )

    def importances(self) -> list[float]:
        per_feature = zip(*(model.importances() for model in self.per_class))
        return [sum(scores) / len(scores) for scores in per_feature]


def _fit(estimator: ml.Estimator, examples: Examples) -> TreeModel:
    label = (
        class_label(F.col(LABEL), examples.n_classes) if examples.n_classes else LABEL
    )
    with examples.cached(array_to_vector(FEATURES).alias(_VECTOR), label) as train_df:
        return TreeModel.fit(estimator, train_df)


def _build_tree_params(
    max_depth: int | None, min_samples_leaf: int, max_bins: int, seed: int
) -> dict[str, int]:
    depth = (
        max_depth if max_depth and 0 < max_depth < MAX_TREE_DEPTH else MAX_TREE_DEPTH
    )
    return {
        "maxDepth": depth,
        "minInstancesPerNode": min_samples_leaf,
        "maxBins": max_bins,
        "seed": seed,
    }


def decision_tree(
    examples: Examples,
    max_depth: int | None = 10,
    min_samples_leaf: int = 1,
    criterion: str = "gini",
    max_bins: int = 128,
    seed: int = 42,
) -> TreeModel:
    """Fit a decision tree. ``criterion`` ('gini' or 'entropy') applies to classification; regression uses variance."""
    params = {
        "leafCol": "leaf",
        **_build_tree_params(max_depth, min_samples_leaf, max_bins, seed),
    }
    if examples.n_classes:
        return _fit(
            classification.DecisionTreeClassifier(impurity=criterion, **params),
            examples,
        )
    return _fit(regression.DecisionTreeRegressor(**params), examples)


def random_forest(
    examples: Examples,
    n_estimators: int = 100,
    max_depth: int | None = 10,
    min_samples_leaf: int = 1,
    max_features: str | float | None = None,
    bootstrap: bool = True,
    max_bins: int = 64,
    seed: int = 42,
) -> TreeModel:
    """Fit a random forest. ``max_features`` per split defaults to 'sqrt' for classification, 'all' for regression."""
    forest_cls = (
        classification.RandomForestClassifier
        if examples.n_classes
        else regression.RandomForestRegressor
    )
    strategy = str(max_features or ("sqrt" if examples.n_classes else "all"))
    tree_params = _build_tree_params(max_depth, min_samples_leaf, max_bins, seed)
    return _fit(
        forest_cls(
            numTrees=n_estimators,
            featureSubsetStrategy=strategy,
            bootstrap=bootstrap,
            **tree_params,
        ),
        examples,
    )


def randomized_trees(
    examples: Examples,
    n_estimators: int = 100,
    max_depth: int | None = 10,
    min_samples_leaf: int = 1,
    max_features: str | float = "sqrt",
    max_bins: int = 32,
    seed: int = 42,
) -> TreeModel:
    """Fit a forest without bootstrapping, choosing each split from a random feature subset with coarse bins."""
    return random_forest(
        examples,
        n_estimators,
        max_depth,
        min_samples_leaf,
        max_features,
        bootstrap=False,
        max_bins=max_bins,
        seed=seed,
    )


def boosted_trees(
    examples: Examples,
    n_estimators: int = 100,
    learning_rate: float = 0.1,
    max_depth: int | None = 3,
    min_samples_leaf: int = 1,
    subsample: float = 1.0,
    max_bins: int = 64,
    seed: int = 42,
) -> TreeModel | OneAgainstRest:
    """Fit gradient-boosted trees. Spark's GBT classifier is binary only, so multiclass problems use one-vs-rest."""
    gbt_cls = (
        classification.GBTClassifier if examples.n_classes else regression.GBTRegressor
    )
    tree_params = _build_tree_params(max_depth, min_samples_leaf, max_bins, seed)
    params = {
        "maxIter": n_estimators,
        "stepSize": learning_rate,
        "subsamplingRate": subsample,
        **tree_params,
    }
    if examples.n_classes <= 2:
        return _fit(gbt_cls(**params), examples)

    with examples.cached(array_to_vector(FEATURES).alias(_VECTOR), LABEL) as train_df:

        def fit_class(class_index: int) -> TreeModel:
            return TreeModel.fit(
                gbt_cls(**params),
                train_df.select(_VECTOR, class_label(F.col(LABEL) == class_index, 2)),
            )

        return OneAgainstRest(
            run_concurrently(
                train_df.sparkSession, fit_class, range(examples.n_classes)
            )
        )
