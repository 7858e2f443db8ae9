"""Test holdout performance and invariants of built-in models that have no exact expected output."""

import numpy as np
import pandas as pd
import regex

from sensorloom.queries import (
    classifiers,
    clusters,
    forecasting,
    jobs,
    neighbours,
    regressors,
)
from sensorloom.queries.tables import CHANNELS, MEASURES, POLLUTANTS
from tests import brute_force
from tests.brute_force import air, read_detector_readings, within_cluster_ss_ratio
from tests.queries import on_stored_tables
from tests.support import (
    assert_close,
    pairwise_distances,
    fill_non_finite,
    to_sorted_pandas,
    read_pandas,
    standardize,
)


def accuracy(pdf: pd.DataFrame, label_col: str, prediction_col: str) -> float:
    assert 0.14 <= pdf.is_test.mean() <= 0.26
    return (pdf[label_col] == pdf[prediction_col])[pdf.is_test].mean()


def relative_absolute_error(pdf: pd.DataFrame) -> float:
    test_pdf = pdf[pdf.is_test]
    train_mean = pdf.aqi[~pdf.is_test].mean()
    return (test_pdf.prediction - test_pdf.aqi).abs().mean() / (
        train_mean - test_pdf.aqi
    ).abs().mean()


MIN_ALARM_ACCURACY = {
    jobs.fire_alarm_job: 0.92,
    classifiers.randomized_trees_classifier: 0.9,
    classifiers.boosted_trees_classifier: 0.9,
    classifiers.max_margin_classifier: 0.87,
    classifiers.kernel_classifier: 0.9,
}


@on_stored_tables(*MIN_ALARM_ACCURACY)
def test_fire_alarm_classifiers_meet_min_accuracy(result, stored, query):
    pdf = to_sorted_pandas(result)
    assert (
        pdf.serial_number.tolist()
        == read_detector_readings(stored)
        .query("fire_alarm in (0, 1)")
        .serial_number.tolist()
    )
    assert accuracy(pdf, "fire_alarm", "prediction") >= MIN_ALARM_ACCURACY[query]
    for score_col, threshold in [("probability", 0.5), ("margin", 0)]:
        if score_col in pdf:
            assert (pdf.prediction == (pdf[score_col] > threshold)).all()


@on_stored_tables(
    jobs.air_level_job,
    classifiers.decision_tree_classifier,
    classifiers.neural_classifier,
)
def test_aqi_level_classifiers_meet_min_accuracy(result, stored):
    pdf = to_sorted_pandas(result)
    assert (
        pdf.reading_id.tolist()
        == air(stored).dropna(subset="aqi_level").reading_id.tolist()
    )
    assert accuracy(pdf, "aqi_level", "predicted_level") >= 0.8
    if "leaf" in pdf:
        assert pdf.leaf.nunique() <= 32
        for _, leaf in pdf[~pdf.is_test].groupby("leaf"):
            assert (
                leaf.aqi_level == leaf.predicted_level
            ).sum() == leaf.aqi_level.value_counts().max()


@on_stored_tables(jobs.train_from_config)
def test_train_from_config(result, stored):
    run = to_sorted_pandas(result).iloc[0]
    assert (run.run_status, run.task_type, run.n_estimators, run.max_depth) == (
        "completed",
        "classification",
        100,
        5,
    )
    assert run.n_rows == len(
        read_detector_readings(stored).query("fire_alarm in (0, 1)")
    )
    assert run.accuracy == run.n_correct / run.n_test >= 0.92


@on_stored_tables(jobs.model_comparison_job)
def test_models_are_ranked_on_same_split(result, stored):
    rows = brute_force.with_time_split(
        read_detector_readings(stored).query("fire_alarm in (0, 1)"), "utc"
    )
    pdf = to_sorted_pandas(result).set_index("model_name")
    assert set(zip(pdf.n_train, pdf.n_test)) == {
        ((~rows.is_test).sum(), rows.is_test.sum())
    }
    majority_class = rows.fire_alarm[~rows.is_test].mode()[0]
    assert (
        pdf.n_correct["majority"]
        == (rows.fire_alarm[rows.is_test] == majority_class).sum()
    )
    assert pdf.accuracy.drop("majority").min() >= 0.85
    assert (pdf.place == pdf.n_correct.rank(method="min", ascending=False)).all()


@on_stored_tables(classifiers.feature_importance)
def test_pressure_has_low_feature_importance(result):
    pdf = to_sorted_pandas(result, "place").set_index("feature")
    assert (
        sorted(pdf.index) == sorted(CHANNELS) and pdf.importance.is_monotonic_decreasing
    )
    assert_close(pdf.importance.sum(), 1)
    assert pdf.importance["pressure_hpa"] < 0.05 and not pdf.in_top_five["pressure_hpa"]


@on_stored_tables(
    regressors.neural_regressor,
    regressors.lstm_regressor,
    regressors.convolutional_regressor,
    regressors.kernel_regressor,
)
def test_neural_and_kernel_regressors_predict_aqi(result):
    assert relative_absolute_error(to_sorted_pandas(result)) <= 0.4


@on_stored_tables(regressors.robust_linear_regressor)
def test_robust_regression_beats_least_squares(result, stored):
    pdf = to_sorted_pandas(result)
    readings = air(stored)
    features = fill_non_finite(readings[np.isfinite(readings.aqi)], MEASURES)
    is_train = ~pdf.is_test
    weights, intercept = brute_force.least_squares(
        features[is_train], pdf.aqi[is_train]
    )
    ols_mae = (features @ weights + intercept - pdf.aqi)[is_train].abs().mean()
    assert (pdf.prediction - pdf.aqi)[is_train].abs().mean() < ols_mae
    assert relative_absolute_error(pdf) <= 0.35


@on_stored_tables(regressors.tree_and_forest_regressors)
def test_tree_and_forest_regressors_predict_aqi(result):
    test_pdf = to_sorted_pandas(result).query("is_test")
    for prediction_col in ("tree_prediction", "forest_prediction"):
        assert (
            (test_pdf[prediction_col] - test_pdf.aqi) ** 2
        ).mean() / test_pdf.aqi.var(ddof=0) <= 0.15


@on_stored_tables(jobs.custom_preprocessor_job)
def test_custom_preprocessor_job_scores_new_readings(result, stored):
    pdf = to_sorted_pandas(result)
    assert (
        len(pdf) == (~(air(stored).dateissuedutc < "2025-03-16")).sum()
        and np.isfinite(pdf.prediction).all()
    )
    assert (pdf.prediction - pdf.aqi).abs().mean() / (
        pdf.aqi - pdf.aqi.mean()
    ).abs().mean() <= 0.35


@on_stored_tables(jobs.forecast_job)
def test_forecast_job(result, stored):
    rows = brute_force.with_targets(air(stored), "pm2_5", [1, 24])
    pdf = to_sorted_pandas(result).set_index("reading_id")
    scored = rows[rows.split != "train"]
    observed = pdf[pdf.forecast_horizon.isna()]
    assert len(pdf) == 3 * len(scored) and observed.prediction.isna().all()
    assert observed[["split", "pm2_5"]].equals(scored[["split", "pm2_5"]])
    for hours in (1, 24):
        forecasts = pdf[pdf.forecast_horizon == f"{hours}h"]
        target = rows[f"target_{hours}"]
        assert (
            forecasts.dateissuedutc - scored.dateissuedutc == pd.Timedelta(hours=hours)
        ).all()
        assert forecasts.pm2_5.isna().all() and forecasts.is_forecast.all()
        y_test = target[rows.split == "test"]
        train_mean = target[rows.split == "train"].mean()
        assert (forecasts.prediction - y_test).abs().mean() / (
            train_mean - y_test
        ).abs().mean() < 0.7


@on_stored_tables(forecasting.boosted_forecast_4h)
def test_boosted_forecast(result, stored):
    rows = brute_force.with_targets(air(stored), "pm10", [4])
    pdf = to_sorted_pandas(result).set_index("reading_id")
    assert_close(pdf.target_4h, rows.target_4[rows.split != "train"])
    y_test = rows.target_4[rows.split == "test"]
    train_mean = rows.target_4[rows.split == "train"].mean()
    assert (pdf.prediction - y_test).abs().mean() / (
        train_mean - y_test
    ).abs().mean() < 0.75


def training_hours(data_dir: str) -> dict[int, pd.Series]:
    return {
        station: hourly[: len(hourly) * 4 // 5]
        for station, hourly in brute_force.hourly_pm2_5(data_dir).items()
    }


@on_stored_tables(forecasting.trend_season_forecast)
def test_trend_season_forecast_beats_mean_baseline(result, stored):
    pdf = to_sorted_pandas(result, "station_id", "hour_start")
    means = pdf.station_id.map(
        {station: hourly.mean() for station, hourly in training_hours(stored).items()}
    )
    series = brute_force.hourly_pm2_5(stored).values()
    assert_close(
        pdf.actual, pd.concat(hourly[len(hourly) * 4 // 5 :] for hourly in series)
    )
    assert_close(pdf.prediction, pdf.trend + pdf.season)
    assert (pdf.prediction - pdf.actual).abs().mean() / (
        means - pdf.actual
    ).abs().mean() < 0.9


@on_stored_tables(forecasting.next_day_forecast)
def test_next_day_forecast_extends_each_series_with_daily_seasonality(result, stored):
    pdf = to_sorted_pandas(result, "station_id", "period_ahead")
    series = brute_force.hourly_pm2_5(stored)
    offsets = pd.to_timedelta(range(1, 25), "h")
    expected_keys = [
        (station, ts)
        for station, hourly in series.items()
        for ts in hourly.index[-1] + offsets
    ]
    assert list(zip(pdf.station_id, pdf.hour_start)) == expected_keys
    hourly_medians = [
        series[station][series[station].index.hour == ts.hour].median()
        for station, ts in expected_keys
    ]
    assert (
        np.isfinite(pdf.prediction).all()
        and pdf.prediction.corr(pd.Series(hourly_medians)) > 0.9
    )


@on_stored_tables(forecasting.arima_forecast)
def test_arima_differences_decay_by_ar_coefficient(result, stored):
    pdf = to_sorted_pandas(result, "station_id", "step_ahead")
    last_value = pdf.station_id.map(
        {station: hourly.iloc[-1] for station, hourly in training_hours(stored).items()}
    )
    diff = pdf.prediction - pdf.prediction.shift().where(pdf.step_ahead > 1, last_value)
    assert_close(diff[pdf.step_ahead > 1], (pdf.ar * diff.shift())[pdf.step_ahead > 1])
    assert pdf[["ar", "ma"]].abs().to_numpy().max() < 1
    assert (pdf.prediction - pdf.actual).abs().mean() / (
        last_value - pdf.actual
    ).abs().mean() < 1.5


@on_stored_tables(forecasting.seasonal_arima_forecast)
def test_seasonal_arima_beats_naive_baseline(result, stored):
    series = {
        station: hourly.asfreq("h").ffill()
        for station, hourly in brute_force.hourly_pm2_5(stored).items()
    }
    pdf = to_sorted_pandas(result, "station_id", "step_ahead")
    last_value = pdf.station_id.map(
        {station: hourly.iloc[-25] for station, hourly in series.items()}
    )
    assert_close(pdf.actual, pd.concat(hourly[-24:] for hourly in series.values()))
    assert (pdf.prediction - pdf.actual).abs().mean() / (
        last_value - pdf.actual
    ).abs().mean() < 1


@on_stored_tables(jobs.pollution_cluster_job)
def test_kmeans_job(result, stored):
    pdf = to_sorted_pandas(result)
    points = standardize(air(stored), MEASURES)
    centroids = np.array(
        [points[pdf.cluster == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    assert (
        pairwise_distances(points, centroids).argmin(axis=1) == pdf.cluster
    ).mean() >= 0.95
    assert (pdf.distance**2).sum() / (points**2).sum() <= 0.75


@on_stored_tables(jobs.sensor_anomaly_job)
def test_isolation_forest_job(result, stored):
    pdf = to_sorted_pandas(result)
    points = standardize(air(stored), MEASURES)
    is_outlier = pdf.prediction == -1
    squared_norms = (points**2).sum(axis=1)
    assert 0.04 <= is_outlier[~pdf.is_test].mean() <= 0.06
    assert 0 < pdf.score[~is_outlier].max() < pdf.score[is_outlier].min() <= 1
    assert squared_norms[is_outlier].mean() / squared_norms[~is_outlier].mean() >= 3


@on_stored_tables(neighbours.one_class_outliers)
def test_one_class_outliers_are_rare_and_far_from_mean(result, stored):
    rows = brute_force.with_time_split(air(stored), "dateissuedutc")
    squared_norms = (standardize(rows, MEASURES)[rows.is_test] ** 2).sum(axis=1)
    pdf = to_sorted_pandas(result)
    is_outlier = pdf.prediction == -1
    assert (
        is_outlier == (pdf.score > pdf.threshold)
    ).all() and 0.01 < is_outlier.mean() < 0.2
    assert squared_norms[is_outlier].mean() / squared_norms[~is_outlier].mean() >= 3


@on_stored_tables(clusters.cluster_plot_points)
def test_cluster_plot_separates_clusters(result, stored):
    pdf = to_sorted_pandas(result)
    assert len(pdf) == len(brute_force.station_days(stored)) and set(pdf.cluster) == {
        0,
        1,
        2,
    }
    assert within_cluster_ss_ratio(pdf[["pc1", "pc2"]].to_numpy(), pdf.cluster) < 0.5


@on_stored_tables(clusters.hierarchical_clusters)
def test_hierarchical_clusters_are_nested_and_compact(result, stored):
    pdf = to_sorted_pandas(result)
    assert [sorted(set(pdf[f"cluster_{k}"])) for k in (2, 3, 4)] == [
        [0, 1],
        [0, 1, 2],
        [0, 1, 2, 3],
    ]
    assert (
        len(pdf.groupby(["cluster_2", "cluster_3"])) == 3
        and len(pdf.groupby(["cluster_3", "cluster_4"])) == 4
    )
    assert (
        within_cluster_ss_ratio(standardize(air(stored), MEASURES), pdf.cluster_4)
        <= 0.7
    )


@on_stored_tables(clusters.summary_clusters)
def test_subclusters_are_compact_and_each_map_to_one_cluster(result, stored):
    pdf = to_sorted_pandas(result)
    points = standardize(air(stored), MEASURES)
    groups = pdf.groupby("subcluster")
    assert (
        pd.DataFrame(points).groupby(pdf.subcluster).var(ddof=0).sum(axis=1).max()
        <= 0.25
    )
    assert (
        groups.cluster.transform("size") == pdf.subcluster_size
    ).all() and groups.cluster.nunique().max() == 1
    assert len(groups) / len(pdf) <= 0.7
    assert pdf.cluster.nunique() == 3
    assert within_cluster_ss_ratio(points, pdf.cluster) <= 0.8


@on_stored_tables(clusters.gaussian_mixture_clusters)
def test_mixture_beats_single_gaussian(result, stored):
    pdf = to_sorted_pandas(result)
    covariance = np.cov(
        standardize(brute_force.station_days(stored), POLLUTANTS).T, bias=True
    )
    memberships = np.stack(pdf.memberships)
    assert_close(memberships.sum(axis=1), 1)
    assert (memberships.argmax(axis=1) == pdf.cluster).all()
    assert (
        pdf.log_density.mean() + np.linalg.slogdet(2 * np.pi * np.e * covariance)[1] / 2
        >= 0.5
    )


@on_stored_tables(clusters.topic_model)
def test_topics_correlate_with_document_language(result, stored):
    documents = (
        read_pandas(stored, "documents")
        .dropna(subset="text")
        .set_index("doc_id")
        .sort_index()
    )
    word_counts = documents.text.map(lambda text: len(regex.findall(r"\p{L}+", text)))
    pdf = to_sorted_pandas(result).set_index("doc_id").join(documents.lang)
    assert pdf.n_words.equals(word_counts[word_counts > 0])
    assert_close(np.stack(pdf.topic_weights).sum(axis=1), 1)
    assert (
        pd.crosstab(pdf.top_topic, pdf.lang).max(axis=1).sum()
        / pdf.lang.value_counts().max()
        > 1
    )
