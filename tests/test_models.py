"""Test that every registered model learns a synthetic pattern and predicts identically after saving and loading."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sensorloom import persistence
from sensorloom.models.evaluation import evaluate
from sensorloom.models.neural import Network
from sensorloom.models.predictor import train
from sensorloom.models.reduction import extract_text_topics
from sensorloom.models.registry import (
    MODEL_SUBSTITUTES,
    MODEL_ALIASES,
    available_models,
    resolve_model,
)
from sensorloom.preparation.recipes import Preparation
from sensorloom.preparation.splits import is_test
from tests.support import (
    INF,
    NAN,
    assert_close,
    assert_rows,
    at,
    to_sorted_pandas,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

FEATURES = ["PM2.5", "Temperature[C]", "flat"]
FAST_TRAINING_PARAMS = {
    "n_estimators": 5,
    "max_iter": 15,
    "epochs": 5,
    "batch_size": 8,
    "learning_rate": 0.02,
    "alpha": 0.01,
}


@pytest.fixture(scope="module")
def blobs():
    """Return three labelled blobs with a linear target, two rows with null or non-finite features, and an outlier."""
    rng = np.random.default_rng(1)
    blob_ids = np.arange(450) % 3
    points = rng.normal(0, 0.4, (450, 2)) + np.array([[0, 0], [6, 0], [0, 6]])[blob_ids]
    rows = [
        (i, x, y, 7, "abc"[b], 3 * x - 2 * y + 10)
        for i, ((x, y), b) in enumerate(zip(points.tolist(), blob_ids))
    ]
    rows += [
        (450, None, NAN, 7, "a", 10.0),
        (451, INF, 0.0, 7, "a", 10.0),
        (452, 6.0, 6.0, 7, None, None),
    ]
    return table(
        "id long, `PM2.5` double, `Temperature[C]` double, flat int, label string, y double",
        rows,
    )


def fit_and_reload(rows, tmp_path, target, task, name, params, **settings):
    """Train, save and reload a model, assert that its predictions are unchanged, and return them."""
    prepared = Preparation(
        target, **{"features": FEATURES, "key": "id", **settings}
    ).fit(rows)
    predictor = train(prepared, name, params, task)
    persistence.save(rows.sparkSession, predictor, str(tmp_path))
    scored = persistence.load(rows.sparkSession, str(tmp_path)).score(rows).toArrow()
    assert_rows(predictor.score(rows), scored)
    return scored.sort_by("id").to_pandas()


@pytest.fixture(scope="module")
def predictions(blobs, tmp_path_factory):
    """Yield a function returning a reloaded model's predictions on the blobs. Models train concurrently for speed."""
    rules = {"PM2.5": {">": 3, "label": "b"}, "Temperature[C]": {">": 3, "label": "c"}}
    task_configs = {
        "classification": (
            "label",
            {**FAST_TRAINING_PARAMS, "rules": rules, "default_label": "a"},
        ),
        "regression": ("y", FAST_TRAINING_PARAMS),
        "deep_learning": ("y", FAST_TRAINING_PARAMS),
        "clustering": (None, {"n_clusters": 3, "n_components": 3}),
        "anomaly_detection": (None, {"contamination": 0.02}),
    }
    pool = ThreadPoolExecutor(4)
    futures = {
        (task, name): pool.submit(
            fit_and_reload,
            blobs,
            tmp_path_factory.mktemp(name),
            target,
            task,
            name,
            params,
        )
        for task, (target, params) in task_configs.items()
        for name in available_models()[task]
    }
    yield lambda task, name: futures[task, name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", available_models()["classification"])
def test_classifiers_separate_three_classes(predictions, name):
    result = predictions("classification", name)
    assert (result.prediction == result.label).mean() > 0.98


@pytest.mark.parametrize(
    ("task", "name"),
    [
        (task, name)
        for task in ("regression", "deep_learning")
        for name in available_models()[task]
    ],
)
def test_regressors_predict_in_original_units(predictions, task, name):
    result = predictions(task, name)
    assert ((result.prediction - result.y) ** 2).mean() < 0.02 * result.y.var()


@pytest.mark.parametrize("name", available_models()["clustering"])
def test_clustering_models_recover_blobs(predictions, name):
    result = predictions("clustering", name)[:-1]
    assert (
        result.prediction.nunique() == len(result.groupby(["label", "prediction"])) == 3
    )


@pytest.mark.parametrize("name", available_models()["anomaly_detection"])
def test_anomaly_detectors_flag_outlier_with_few_false_positives(predictions, name):
    result = predictions("anomaly_detection", name)
    assert result.prediction.iloc[-1] == -1 and set(result.prediction) == {-1, 1}
    assert (result.prediction == -1).mean() < 0.05


def test_pca_and_lda_reduce_dimensionality(blobs, tmp_path):
    projected = np.stack(
        fit_and_reload(
            blobs, tmp_path / "pca", None, None, "pca", {}, test_share=0
        ).prediction
    )
    assert_close(
        [
            *projected.mean(axis=0),
            np.corrcoef(projected.T)[0, 1],
            projected.var(axis=0).sum(),
        ],
        [0, 0, 0, 2],
    )
    counts_df = table(
        "id long, a int, b int, c int",
        [(i, 9 * (i % 2), 9 * (i % 2), 9 - 9 * (i % 2)) for i in range(60)],
    )
    settings = {"features": ["a", "b", "c"], "scale_on": None}
    result = fit_and_reload(
        counts_df, tmp_path / "lda", None, None, "lda", {"n_components": 2}, **settings
    )
    topics = np.stack(result.prediction)
    assert topics[0].argmax() != topics[1].argmax() and topics.max(axis=1).min() > 0.8
    with pytest.raises(ValueError, match="need counts"):
        train(Preparation().fit(counts_df), "lda")


@pytest.mark.parametrize("name", ["random_forest", "dense_network"])
def test_model_does_not_depend_on_test_labels_or_row_order(blobs, name):
    preparation = Preparation("y", features=FEATURES, key="id")
    corrupted_df = preparation.fit(blobs).rows.withColumn(
        "y", F.when(is_test(), -99.0).otherwise(F.col("y"))
    )
    expected, result = (
        train(preparation.fit(df), name, FAST_TRAINING_PARAMS).score(blobs)
        for df in (blobs, corrupted_df.repartition(7))
    )
    assert_close(
        to_sorted_pandas(expected).prediction, to_sorted_pandas(result).prediction, 1e-5
    )


def test_least_squares_splits_weight_across_duplicate_features_and_ignores_constants():
    df = table(
        "a double, b double, flat double, y double",
        [(x, x, 0.1, 4 * x + 1) for x in (-1.0, 1.0) * 3],
    )
    model = train(
        Preparation("y", test_share=0, scale_target_on=None).fit(df), "linear"
    ).models[0]
    assert_close([*model.weights, model.intercept], [2, 2, 0, 1])


def test_random_forest_predicts_in_session_with_observed_metrics(blobs):
    blobs.observe(Observation(), F.count("*")).count()
    prepared = Preparation("label", features=FEATURES).fit(blobs)
    assert (
        len(
            to_sorted_pandas(
                train(prepared, "random_forest", {"n_estimators": 2}).score(blobs)
            )
        )
        == 453
    )


@pytest.mark.parametrize(
    "name", ["kmeans", "hierarchical", "summary_clusters", "gaussian_mixture"]
)
@pytest.mark.parametrize("values", [[1.0], [1.0, 9.0]])
def test_one_cluster_per_distinct_point_when_fewer_than_n_clusters(name, values):
    df = table("x double", [(value,) for value in values] * 40)
    predictor = train(
        Preparation(test_share=0).fit(df), name, {"n_clusters": 3, "n_components": 3}
    )
    result = to_sorted_pandas(predictor.score(df).distinct())
    assert len(result) == result.prediction.nunique() == len(values)


def make_ring_dataset(n_points: int = 900):
    """Return points in a disc, labelled by whether they lie in its outer ring (not linearly separable)."""
    rng = np.random.default_rng(5)
    radius = 2 * np.sqrt(rng.uniform(size=n_points))
    angle = rng.uniform(0, 2 * np.pi, n_points)
    rows = zip(
        range(n_points),
        radius * np.cos(angle),
        radius * np.sin(angle),
        radius,
        (radius > 1.4).tolist(),
    )
    return table("id long, x double, y double, radius double, is_outer boolean", rows)


def test_kernel_models_learn_nonlinear_boundaries_and_functions():
    def predict_test_split(target: str, model_name: str):
        prepared = Preparation(target, features=["x", "y"], key="id").fit(
            make_ring_dataset()
        )
        return to_sorted_pandas(
            train(prepared, model_name).predict(prepared.test_rows())
        )

    svc_result = predict_test_split("is_outer", "kernel_svc")
    svr_result = predict_test_split("radius", "kernel_svr")
    assert (svc_result.prediction == svc_result.is_outer).mean() > 0.95
    assert (svr_result.prediction - svr_result.radius).abs().mean() < 0.05


def test_one_class_svm_flags_ring_centre_as_anomalous():
    prepared = Preparation(features=["x", "y"], key="id", test_share=0).fit(
        make_ring_dataset().where("is_outer")
    )
    result = to_sorted_pandas(
        train(prepared, "OneClassSVM", {"nu": 0.1, "gamma": 2.0}).score(
            make_ring_dataset()
        )
    )
    assert (result.prediction[result.is_outer] == -1).mean() == pytest.approx(
        0.1, abs=0.005
    )
    assert set(result.prediction[result.radius < 0.8]) == {-1}


def test_diagnostic_columns_do_not_overwrite_input_columns(blobs):
    df = blobs.withColumn("distance", F.lit("to the road"))
    scored_df = train(
        Preparation(features=FEATURES).fit(df), "kmeans", {"n_clusters": 3}
    ).score(df)
    assert_rows(scored_df.select("distance").distinct(), [("to the road",)])


@pytest.mark.parametrize(
    "layers",
    [
        [(4, 5, "tanh"), (5, 3, "sigmoid"), (3, 1, "linear")],
        [(4, 9, "lstm"), (3, 1, "linear")],
        [(2, 3, "relu"), (9, 4, "relu"), (4, 1, "linear")],
    ],
)
def test_network_gradients_match_finite_differences(layers):
    rng = np.random.default_rng(2)
    network = Network(
        layers,
        rng.normal(size=sum((fan_in + 1) * fan_out for fan_in, fan_out, _ in layers)),
    )
    points = rng.normal(size=(6, 4))
    labels = rng.normal(size=6)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            (network.forward(network.matrices(weights), points)[0][:, 0] - labels) ** 2
        ).mean() / 2

    steps = 1e-6 * np.eye(len(network.weights))
    expected = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-6
        for step in steps
    ]
    assert_close(
        network.gradient(network.matrices(network.weights), points, labels)[0],
        expected,
        1e-6,
    )


def forecast(tmp_path, values_by_station: dict, name: str, params: dict):
    rows = [
        (station, at(hour), float(y))
        for station, values in values_by_station.items()
        for hour, y in enumerate(values)
    ]
    preparation = Preparation(
        "y", features=[], split="ordered", series_by=["station"], scale_target_on=None
    )
    prepared = preparation.fit(table("station int, ds timestamp, y double", rows))
    persistence.save(
        prepared.rows.sparkSession,
        train(prepared, name, params, "time_series"),
        str(tmp_path),
    )
    predictor = persistence.load(prepared.rows.sparkSession, str(tmp_path))
    return to_sorted_pandas(
        predictor.predict(prepared.rows.where(is_test())), "station", "ds"
    )


def test_trend_and_seasonality_are_recovered_per_series(tmp_path):
    hours = np.arange(1000)
    seasonality = 5 * np.sin(2 * np.pi * hours / 24) + 2 * np.cos(
        2 * np.pi * hours / 168
    )
    series_with_outlier = 20 + 0.01 * hours + seasonality + 500 * (hours == 700)
    result = forecast(
        tmp_path,
        {1: series_with_outlier, 2: -seasonality, 3: [4, 4]},
        "trend_season",
        {"trend_stiffness": 1e-7},
    )
    assert (result.prediction - result.y).abs().max() < 0.1


def test_arima_recovers_known_coefficients(tmp_path):
    innovations = np.random.default_rng(3).normal(size=5000)
    diffs = [0.0]
    for current, previous in zip(innovations[1:], innovations):
        diffs.append(0.7 * diffs[-1] + current + 0.4 * previous)
    result = (
        forecast(tmp_path, {1: np.cumsum(diffs), 2: [3] * 20, 3: [1, 2]}, "arima", {})
        .groupby("station")
        .first()
    )
    assert_close([*result.ar[1], *result.ma[1]], [0.7, 0.4], 0.03)
    assert_close(result.prediction[[2, 3]], [3, 1])


def test_seasonal_arima_forecasts_seasonal_pattern(tmp_path):
    values = (
        np.tile([1.0, 5.0, 2.0, 8.0], 50)
        + np.arange(200)
        + np.random.default_rng(4).normal(0, 0.05, 200)
    )
    result = forecast(
        tmp_path,
        {1: values},
        "SARIMA",
        {"order": (1, 1, 1), "seasonal_order": (1, 1, 1, 4)},
    )
    assert (
        result.step_ahead.tolist() == list(range(1, 41))
        and (result.prediction - result.y).abs().max() < 0.5
    )


def test_resolves_model_and_parameter_aliases(caplog):
    model_names = {name for names in available_models().values() for name in names}
    assert set(MODEL_ALIASES) | set(MODEL_SUBSTITUTES) <= model_names
    resolved = resolve_model(
        "Classification", "RandomForestClassifier", {"random_state": 1, "n_jobs": -1}
    )
    assert (resolved.name, resolved.params) == (
        "random_forest",
        {"seed": 1},
    ) and "n_jobs" in caplog.text
    assert resolve_model("unsupervised", "KMeans").task == "clustering"
    assert (
        resolve_model("anomaly detection", "IsolationForest").name == "isolation_forest"
    )
    assert "different method" not in caplog.text
    substitution_cases = [
        ("clustering", "OPTICS"),
        ("regression", "SVR"),
        ("anomaly_detection", "OneClassSVM"),
    ]
    assert [resolve_model(*args).name for args in substitution_cases] == [
        "dbscan",
        "kernel_svr",
        "one_class_svm",
    ]
    assert caplog.text.count("different method") == 3


@pytest.mark.parametrize(
    ("target", "task", "name", "message"),
    [
        ("y", "ranking", "linear", "Unknown task"),
        ("y", "regression", "logistic", "Unknown model"),
        (None, "classification", "logistic", "needs a target"),
        ("label", "regression", "linear", "needs a numeric target"),
    ],
)
def test_invalid_task_model_or_target_is_rejected(blobs, target, task, name, message):
    with pytest.raises(ValueError, match=message):
        train(Preparation(target, features=FEATURES).fit(blobs), name, task=task)


@pytest.mark.parametrize(
    ("target", "name"), [(None, "hierarchical"), ("y", "random_forest")]
)
def test_multi_partition_fit_does_not_depend_on_default_parallelism(
    spark, monkeypatch, target, name
):
    df = spark.range(20_000).selectExpr(
        "id", "sin(id) AS a", "cos(id * id) AS b", "sin(id) * cos(id * id) AS y"
    )
    prepared = Preparation(target, features=["a", "b"], key="id", test_share=0).fit(df)
    results = []
    for parallelism in (1, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        predictor = train(
            prepared,
            name,
            {"n_estimators": 3, "max_depth": 3, "n_twigs": 6, "n_clusters": 4},
        )
        results.append(predictor.score(df.where("id < 2000")).toArrow())
    assert_rows(*results)


@pytest.mark.parametrize(("loss", "optimizer"), [("huber", "rmsprop"), ("mse", "sgd")])
def test_weight_averaging_across_partitions_reduces_error_and_reports_epoch_metrics(
    spark, loss, optimizer
):
    df = spark.range(20_000).selectExpr(
        "id", "sin(id) AS a", "cos(id * id) AS b", "abs(sin(id)) + cos(id * id) AS y"
    )
    prepared = Preparation("y", key="id", test_share=0).fit(df)
    epoch_metrics = {}
    params = {
        "epochs": 2,
        "layers": [16],
        "loss": loss,
        "optimizer": optimizer,
        "learning_rate": 0.02,
    }
    train(
        prepared,
        "dense_network",
        params,
        report=lambda metrics, epoch: epoch_metrics.update({epoch: metrics}),
    )
    assert {
        epoch: metrics["epoch_rows"] for epoch, metrics in epoch_metrics.items()
    } == {1: 20_000, 2: 20_000}
    assert epoch_metrics[2]["train_mae"] < min(epoch_metrics[1]["train_mae"], 0.3)


def test_fit_warns_when_iteration_limit_is_reached(blobs, caplog):
    prepared = Preparation(features=FEATURES, key="id").fit(blobs)
    predictor = train(prepared, "kmeans", {"n_clusters": 9, "max_iter": 1})
    assert "limit of 1 iterations" in caplog.text
    assert "Python" not in get_executed_plan(predictor.score(blobs))


def test_singular_covariance_is_pseudo_inverted_in_original_units(spark):
    train_df = spark.range(200).selectExpr(
        "sin(id) AS a", "4 * sin(id) AS b", "30 * cos(id) + sin(id) AS c", "5 AS d"
    )
    test_df = spark.range(20).selectExpr(
        "id", "id / 7 AS a", "cos(id) AS b", "double(id) AS c", "id AS d"
    )
    predictor = train(Preparation(test_share=0).fit(train_df), "elliptic")
    train_matrix = to_sorted_pandas(train_df).to_numpy()
    centred = to_sorted_pandas(test_df).to_numpy()[:, 1:] - train_matrix.mean(axis=0)
    expected = (
        centred @ np.linalg.pinv(np.cov(train_matrix.T, bias=True), 1e-12) * centred
    ).sum(axis=1)
    assert_close(
        to_sorted_pandas(
            predictor.predict(predictor.preparation.transform(test_df))
        ).score,
        expected,
    )


def test_evaluation_supports_more_than_1000_clusters(spark):
    prepared = Preparation(key="id").fit(
        spark.range(2200).selectExpr("id", "id DIV 2 * 10 + id % 2 AS x")
    )
    clustered_df = prepared.rows.withColumn("prediction", F.expr("id DIV 2"))
    metrics = evaluate(train(prepared, "kmeans", {"n_clusters": 2}), clustered_df)
    assert (metrics["n_clusters"], metrics["davies_bouldin_score"]) == (
        1100,
        pytest.approx(0.1),
    )
    assert metrics["silhouette_score"] == pytest.approx(1 - 1 / 9.5, abs=1e-3)


def test_extracts_topics_from_document_with_only_rare_words():
    # The vocabulary is synthetic test data.
    words = [
        "".join(chr(97 + int(digit)) for digit in str(number)) for number in range(6030)
    ]
    documents_df = table(
        "id int, text string",
        [(0, " ".join(words[:6000] * 2)), (1, " ".join(words[6000:]))],
    )
    assert all(
        max(weights) > 0.51
        for (weights,) in collect_sorted_rows(
            extract_text_topics(documents_df, "id", "text", 2), "topic_weights"
        )
    )


@pytest.mark.parametrize("setting", ["loss", "optimizer"])
def test_unknown_loss_or_optimizer_is_rejected(blobs, setting):
    with pytest.raises(ValueError, match=f"Unknown {setting}"):
        train(
            Preparation("y", features=FEATURES).fit(blobs),
            "dense_network",
            {setting: "luck"},
        )
