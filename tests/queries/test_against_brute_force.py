"""Compare built-in queries with NumPy references where their exact or bounded results cannot be expressed in SQL."""

import json
from collections import Counter
from contextlib import suppress

import numpy as np
import pandas as pd

from sensorloom.queries import (
    classifiers,
    clusters,
    jobs,
    monitoring,
    neighbours,
    preparing,
    regressors,
    reruns,
    series,
    serving,
    streams,
)
from sensorloom.queries.tables import CHANNEL_FIELDS, CHANNELS, MEASURES, POLLUTANTS
from tests import brute_force
from tests.brute_force import (
    air,
    read_detector_readings,
    least_squares,
    with_time_split,
)
from tests.queries import on_edge_case_tables
from tests.support import (
    assert_close,
    assert_rows,
    pairwise_distances,
    fill_non_finite,
    to_sorted_pandas,
    read_pandas,
    standardize,
)

NEW_DATA_FROM = pd.Timestamp("2025-03-16", tz="UTC")


def readings_with_aqi(folder: str) -> pd.DataFrame:
    readings = air(folder)
    return with_time_split(readings[np.isfinite(readings.aqi)], "dateissuedutc")


def readings_with_aqi_level(folder: str) -> pd.DataFrame:
    return air(folder).dropna(subset="aqi_level").reset_index(drop=True)


def alarm_score(folder: str) -> tuple[np.ndarray, float]:
    labelled = read_detector_readings(folder).query("fire_alarm in (0, 1)")
    return least_squares(fill_non_finite(labelled, CHANNELS), labelled.fire_alarm)


@on_edge_case_tables(preparing.prepare_default)
def test_default_preprocessing(result, folder):
    actual = to_sorted_pandas(result)
    readings = readings_with_aqi_level(folder)
    districts = readings.station_id.map(
        read_pandas(folder, "stations").set_index("station_id").district
    )
    assert_close(
        actual[[f"z_{name}" for name in MEASURES]], standardize(readings, MEASURES)
    )
    assert (
        actual.label_index.tolist()
        == np.unique(readings.aqi_level, return_inverse=True)[1].tolist()
    )
    assert actual.district.tolist() == districts.fillna("Unknown").tolist()
    assert 0.14 <= actual.is_test.mean() <= 0.26


@on_edge_case_tables(preparing.prepare_minimal)
def test_minimal_preprocessing(result, folder):
    actual = to_sorted_pandas(result)
    readings = read_detector_readings(folder)
    complete_rows = readings[np.isfinite(readings.to_numpy(float)).all(axis=1)]
    features = fill_non_finite(complete_rows, CHANNELS)
    train_features = features[~actual.is_test]
    assert actual.serial_number.tolist() == complete_rows.serial_number.tolist()
    assert_close(
        np.stack(actual.features),
        (features - train_features.mean(axis=0)) / train_features.std(axis=0),
    )
    assert 0.14 <= actual.is_test.mean() <= 0.26


@on_edge_case_tables(series.sampling_step_approx)
def test_approximate_sampling_interval(result, folder):
    readings = air(folder).dropna(subset="dateissuedutc").sort_values("dateissuedutc")
    site_types = readings.station_id.map(
        read_pandas(folder, "stations").set_index("station_id").site_type
    )
    gaps_ms = (
        readings.groupby("station_id").dateissuedutc.diff()
        / pd.Timedelta(milliseconds=1)
    ).dropna()
    gaps_by_type = dict(list(gaps_ms.groupby(site_types.fillna("Unknown"))))
    actual = to_sorted_pandas(result)
    assert actual.site_type.tolist() == list(gaps_by_type)
    for site_type, count, median in actual.itertuples(index=False):
        assert (
            count == len(gaps_by_type[site_type])
            and (gaps_by_type[site_type] == median).any()
        )
        assert (
            max(
                (gaps_by_type[site_type] < median).mean(),
                (gaps_by_type[site_type] > median).mean(),
            )
            <= 0.51
        )


@on_edge_case_tables(monitoring.drift_by_station_approx)
def test_approximate_drift(result, folder):
    long_df = (
        air(folder)
        .dropna(subset="dateissuedutc")
        .melt(["station_id", "dateissuedutc"], MEASURES)
    )
    expected = []
    for key, group in long_df[np.isfinite(long_df.value)].groupby(
        ["station_id", "variable"]
    ):
        old = group.value[group.dateissuedutc < NEW_DATA_FROM]
        new = group.value[group.dateissuedutc >= NEW_DATA_FROM]
        if len(old) and len(new):
            expected.append(
                [*key, len(old), len(new), brute_force.ks_distance(old, new)]
            )
    actual = to_sorted_pandas(result, "station_id", "measure")
    assert actual.iloc[:, :4].to_numpy().tolist() == [row[:4] for row in expected]
    assert np.abs(actual.ks - [row[4] for row in expected]).max() <= 0.012


@on_edge_case_tables(serving.rule_alert_job)
def test_rule_alert_job(result, folder):
    actual = to_sorted_pandas(result)
    readings = air(folder)
    assert (
        actual.prediction.tolist()
        == ((readings.pm10 > 100) | (readings.co2 > 1000)).tolist()
    )
    assert_close(actual[["pm10", "co2"]], readings[["pm10", "co2"]])
    assert set(actual.model_type) == {"rules"} and actual.run_id.nunique() == 1


@on_edge_case_tables(jobs.aqi_regression_job)
def test_regression_job(result, folder):
    df = readings_with_aqi(folder)
    weights, intercept = least_squares(
        fill_non_finite(df[~df.is_test], MEASURES), df.aqi[~df.is_test]
    )
    actual = to_sorted_pandas(result)
    assert actual.reading_id.tolist() == df.reading_id[df.is_test].tolist()
    assert_close(
        actual.prediction_aqi,
        fill_non_finite(df[df.is_test], MEASURES) @ weights + intercept,
    )


@on_edge_case_tables(jobs.retrain_with_drift_check)
def test_retraining(result, folder):
    df = readings_with_aqi(folder)
    weights, intercept = least_squares(
        fill_non_finite(df[~df.is_test], MEASURES), df.aqi[~df.is_test]
    )
    mse = (
        (
            fill_non_finite(df[df.is_test], MEASURES) @ weights
            + intercept
            - df.aqi[df.is_test]
        )
        ** 2
    ).mean()
    expected = []
    for name, weight in zip(MEASURES, weights):
        values = df[name][np.isfinite(df[name])]
        is_old = df.dateissuedutc < NEW_DATA_FROM
        ks = brute_force.ks_distance(values[is_old], values[~is_old])
        expected.append(
            (name, ks, ks > 0.1, weight, mse, 1 - mse / df.aqi[df.is_test].var(ddof=0))
        )
    assert_rows(result, expected)


@on_edge_case_tables(jobs.resume_from_saved_step)
def test_resumed_job(result, folder):
    readings = read_detector_readings(folder)
    feature_cols = ["nc0_5", "nc1_0", "nc2_5"]
    df = with_time_split(readings[np.isfinite(readings.pm2_5)], "utc")
    weights, intercept = least_squares(
        fill_non_finite(df[~df.is_test], feature_cols), df.pm2_5[~df.is_test]
    )
    actual = to_sorted_pandas(result)
    assert_close(
        actual.prediction,
        fill_non_finite(df[df.is_test], feature_cols) @ weights + intercept,
    )


@on_edge_case_tables(serving.score_with_saved_model)
def test_scoring_with_latest_saved_model(result, folder):
    weights, intercept = alarm_score(folder)
    actual = to_sorted_pandas(result)
    assert_close(
        actual.prediction,
        fill_non_finite(read_detector_readings(folder), CHANNELS) @ weights + intercept,
    )
    assert actual.prediction_time.nunique() == 1


def answers(request_json: str | None) -> list[tuple[int, int, dict]]:
    """Return (record index, days ahead, record) for each requested prediction, or [] if the request is invalid."""
    try:
        body = json.loads(request_json)
        records = body["data"]
        days = body.get("days_to_predict")
    except (TypeError, ValueError, KeyError):
        return []
    has_valid_records = type(records) is list and {
        type(record) for record in records
    } == {dict}
    if not has_valid_records or type(days) not in (int, type(None)):
        return []
    if days and days > 0:
        return [(len(records) - 1, day, records[-1]) for day in range(1, days + 1)]
    return [(index, 0, record) for index, record in enumerate(records)]


@on_edge_case_tables(serving.score_prediction_requests)
def test_scoring_requests(result, folder):
    weights, intercept = alarm_score(folder)
    expected = []
    for request in read_pandas(folder, "prediction_requests").itertuples():
        for index, day, record in answers(request.request_json):
            values = [
                record[name] if type(record.get(name)) in (int, float) else 0
                for name in CHANNEL_FIELDS.values()
            ]
            utc = (
                record["UTC"] + 86400 * day if type(record.get("UTC")) is int else None
            )
            expected.append(
                (request.request_id, index, day, utc, values @ weights + intercept)
            )
    assert_rows(result, expected)


@on_edge_case_tables(streams.stream_model_scoring)
def test_streaming_model_scoring(result, folder):
    readings = air(folder)
    train_df = readings[
        np.isfinite(readings.aqi) & (readings.dateissuedutc < NEW_DATA_FROM)
    ]
    weights, intercept = least_squares(
        fill_non_finite(train_df, MEASURES), train_df.aqi
    )
    actual = to_sorted_pandas(result)
    assert_close(
        actual.prediction, fill_non_finite(readings, MEASURES) @ weights + intercept
    )
    assert actual.prediction_time.notna().all()


@on_edge_case_tables(streams.stream_anomaly_alerts)
def test_streaming_anomaly_alerts(result, folder):
    readings = read_detector_readings(folder)
    complete_rows = readings[
        np.isfinite(readings[CHANNELS].to_numpy(float)).all(axis=1)
    ]
    features = fill_non_finite(complete_rows, CHANNELS)
    scores, threshold = brute_force.mahalanobis(
        features[complete_rows.fire_alarm == 0], features
    )
    actual = to_sorted_pandas(result)
    assert (
        actual.serial_number.tolist()
        == complete_rows.serial_number[scores > threshold + 1e-6].tolist()
    )
    assert_close(actual.score, scores[scores > threshold + 1e-6])


@on_edge_case_tables(neighbours.elliptic_outliers)
def test_elliptic_outliers(result, folder):
    df = with_time_split(air(folder), "dateissuedutc")
    features = fill_non_finite(df, MEASURES)
    scores, threshold = brute_force.mahalanobis(
        features[~df.is_test], features[df.is_test]
    )
    actual = to_sorted_pandas(result)
    assert_close(actual.score, scores)
    assert_close(actual.threshold, threshold)
    assert actual.prediction.tolist() == np.where(scores > threshold, -1, 1).tolist()


@on_edge_case_tables(neighbours.anomaly_timeline)
def test_anomaly_timeline(result, folder):
    readings = air(folder)
    scores, threshold = brute_force.mahalanobis(
        fill_non_finite(readings, MEASURES), fill_non_finite(readings, MEASURES)
    )
    pm2_5 = readings.pm2_5.where(np.isfinite(readings.pm2_5))
    is_anomaly = scores > threshold
    class_masks = pd.DataFrame({"normal": ~is_anomaly, "strange": is_anomaly})
    group_keys = [readings.station_id, readings.dateissuedutc.dt.floor("D")]
    actual = to_sorted_pandas(result, "station_id", "bucket_start")
    assert_close(
        actual[["n_normal", "n_anomalous"]], class_masks.groupby(group_keys).sum()
    )
    assert_close(
        actual[["mean_normal", "mean_anomalous"]],
        class_masks.apply(pm2_5.where).groupby(group_keys).mean(),
    )


@on_edge_case_tables(regressors.penalized_regression)
def test_penalized_regression_satisfies_optimality_conditions(result, folder):
    df = readings_with_aqi(folder)
    features = standardize(df, MEASURES)
    is_train = ~df.is_test
    actual = to_sorted_pandas(result).set_index(["model_name", "term"])
    for name, l1, l2 in [
        ("ridge", 0, 1 / is_train.sum()),
        ("lasso", 1, 0),
        ("elastic_net", 0.5, 0.5),
    ]:
        weights = actual.coefficient[name][MEASURES].to_numpy()
        residuals = df.aqi - features @ weights - actual.coefficient[name]["intercept"]
        neg_gradient = (
            features[is_train].T @ residuals[is_train] / is_train.sum() - l2 * weights
        )
        assert_close(residuals[is_train].mean(), 0)
        assert_close(neg_gradient[weights != 0], l1 * np.sign(weights[weights != 0]))
        assert (np.abs(neg_gradient[weights == 0]) <= l1).all()
        assert_close(
            actual.test_rmse[name], np.sqrt((residuals[df.is_test] ** 2).mean())
        )


@on_edge_case_tables(classifiers.logistic_classifier)
def test_logistic_probabilities(result, folder):
    df = with_time_split(
        read_detector_readings(folder).query("fire_alarm in (0, 1)"), "utc"
    )
    features = standardize(df, CHANNELS)
    labels = df.fire_alarm[~df.is_test].to_numpy()
    *weights, intercept = brute_force.logistic_weights(features[~df.is_test], labels)
    actual = to_sorted_pandas(result)
    assert (
        np.abs(
            actual.probability
            - 1 / (1 + np.exp(-features[df.is_test] @ weights - intercept))
        ).max()
        < 0.003
    )
    assert (actual.prediction == (actual.probability > 0.5)).all()


@on_edge_case_tables(classifiers.naive_bayes_classifier)
def test_naive_bayes(result, folder):
    df = with_time_split(readings_with_aqi_level(folder), "dateissuedutc")
    features = standardize(df, MEASURES)
    train_features = features[~df.is_test]
    labels = df.aqi_level[~df.is_test]
    log_joints = {}
    for label in sorted(set(labels)):
        class_features = train_features[labels == label]
        variance = class_features.var(axis=0) + 1e-9 * train_features.var(axis=0).max()
        terms = (
            np.log(2 * np.pi * variance)
            + (features[df.is_test] - class_features.mean(axis=0)) ** 2 / variance
        )
        log_joints[label] = (
            np.log(len(class_features) / len(train_features)) - terms.sum(axis=1) / 2
        )
    actual = to_sorted_pandas(result)
    assert (
        actual.predicted_level.tolist()
        == pd.DataFrame(log_joints).idxmax(axis=1).tolist()
    )
    assert_close(actual.log_joint, pd.DataFrame(log_joints).max(axis=1))


@on_edge_case_tables(neighbours.nearest_neighbours)
def test_nearest_neighbours(result, folder):
    df = with_time_split(air(folder), "dateissuedutc")
    features = standardize(df, MEASURES)
    indices, distances = brute_force.neighbours(
        features[df.is_test], features[~df.is_test], 5
    )
    actual = to_sorted_pandas(result, "reading_id", "neighbour_rank")
    assert_close(actual.distance, distances.ravel())
    assert (
        actual.neighbour_id.tolist()
        == df.reading_id[~df.is_test].to_numpy()[indices.ravel()].tolist()
    )


@on_edge_case_tables(neighbours.nearest_neighbours_approx)
def test_approximate_neighbours(result, folder):
    df = read_detector_readings(folder)
    features = standardize(df, CHANNELS)
    _, distances = brute_force.neighbours(features, features, 5, exclude_self=True)
    actual = to_sorted_pandas(result, "serial_number", "neighbour_rank")
    query_points, neighbour_points = (
        features[np.searchsorted(df.serial_number, actual[id_col])]
        for id_col in actual.columns[[0, 2]]
    )
    assert_close(
        actual.distance, np.linalg.norm(query_points - neighbour_points, axis=1)
    )
    assert (actual.serial_number != actual.neighbour_serial).all()
    assert (actual.distance <= distances[:, -1].repeat(5) + 1e-9).mean() >= 0.93


@on_edge_case_tables(classifiers.knn_classifier)
def test_knn_classifier(result, folder):
    df = with_time_split(readings_with_aqi_level(folder), "dateissuedutc")
    features = standardize(df, MEASURES)
    indices, _ = brute_force.neighbours(features[df.is_test], features[~df.is_test], 5)
    labels = df.aqi_level[~df.is_test].to_numpy()[indices]
    actual = to_sorted_pandas(result)
    assert list(zip(actual.predicted_level, actual.votes)) == [
        Counter(sorted(votes)).most_common(1)[0] for votes in labels
    ]


@on_edge_case_tables(regressors.knn_regressor)
def test_knn_regressor(result, folder):
    readings = read_detector_readings(folder)
    df = with_time_split(readings[np.isfinite(readings.pm2_5)], "utc")
    features = standardize(df, ["temperature_c", "humidity_pct", "nc0_5", "nc1_0"])
    indices, _ = brute_force.neighbours(features[df.is_test], features[~df.is_test], 5)
    actual = to_sorted_pandas(result)
    assert_close(
        actual.prediction, df.pm2_5[~df.is_test].to_numpy()[indices].mean(axis=1)
    )


@on_edge_case_tables(neighbours.local_outlier_factor)
def test_local_outlier_factor(result, folder):
    daily_df = brute_force.station_days(folder)
    points = standardize(daily_df, POLLUTANTS)
    is_train = daily_df.day < pd.Timestamp("2025-03-25", tz="UTC")
    train_indices, train_distances = brute_force.neighbours(
        points[is_train], points[is_train], 20, exclude_self=True
    )
    test_indices, test_distances = brute_force.neighbours(
        points[~is_train], points[is_train], 20
    )

    def reachability_density(indices: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return 1 / (
            np.maximum(distances, train_distances[indices, -1]).mean(axis=1) + 1e-10
        )

    lof = reachability_density(train_indices, train_distances)[test_indices].mean(
        axis=1
    ) / reachability_density(test_indices, test_distances)
    actual = to_sorted_pandas(result, "station_id", "reading_day")
    assert_close(actual.lof, lof)
    assert actual.prediction.tolist() == np.where(lof > 1.5, -1, 1).tolist()


@on_edge_case_tables(clusters.dbscan_clusters)
def test_dbscan(result, folder):
    roles, cluster_ids = brute_force.dbscan(
        standardize(brute_force.station_days(folder), POLLUTANTS), 0.5, 5
    )
    actual = to_sorted_pandas(result, "station_id", "reading_day")
    assert (actual.point_role.tolist(), actual.cluster.tolist()) == (roles, cluster_ids)


@on_edge_case_tables(clusters.mean_shift_clusters)
def test_mean_shift(result, folder):
    points = standardize(brute_force.station_days(folder), POLLUTANTS)
    modes = brute_force.mean_shift_modes(points)
    actual = to_sorted_pandas(result, "station_id", "reading_day")
    assert (
        actual.cluster.tolist()
        == pairwise_distances(points, modes).argmin(axis=1).tolist()
    )
    assert_close(np.stack(actual.centre), modes[actual.cluster])


@on_edge_case_tables(clusters.pca_projection)
def test_principal_components(result, folder):
    features = standardize(read_detector_readings(folder), CHANNELS)
    _, singular_values, components = np.linalg.svd(features, full_matrices=False)
    actual = to_sorted_pandas(result)
    for i, component in enumerate(components[:2]):
        assert_close(
            actual[f"pc{i + 1}"],
            features @ component * np.sign(component[np.abs(component).argmax()]),
        )
        assert_close(
            actual[f"explained_{i + 1}"],
            singular_values[i] ** 2 / (singular_values**2).sum(),
        )


@on_edge_case_tables(clusters.cluster_quality_scores)
def test_cluster_quality_scores(result, folder):
    df = readings_with_aqi_level(folder)
    features = standardize(df, MEASURES)
    groups = [features[df.aqi_level == label] for label in set(df.aqi_level)]
    centroids = np.array([group.mean(axis=0) for group in groups])
    dispersions = np.array(
        [np.linalg.norm(group - group.mean(axis=0), axis=1).mean() for group in groups]
    )
    ratios = (dispersions[:, None] + dispersions) / (
        pairwise_distances(centroids, centroids) + np.diag(np.full(len(groups), np.inf))
    )
    n = len(df)
    k = len(groups)
    wcss_ratio = brute_force.within_cluster_ss_ratio(features, df.aqi_level)
    expected = (
        n,
        k,
        ratios.max(axis=1).mean(),
        (1 - wcss_ratio) / (k - 1) / (wcss_ratio / (n - k)),
    )
    assert_rows(result, [expected])


@on_edge_case_tables(clusters.station_silhouette)
def test_station_silhouettes(result, folder):
    readings = air(folder)
    stations = read_pandas(folder, "stations").dropna(subset="site_type")
    points = brute_force.pollution_means(readings, [readings.station_id]).merge(
        stations, on="station_id"
    )
    expected = brute_force.silhouettes(
        standardize(points, POLLUTANTS), points.site_type
    )
    actual = to_sorted_pandas(result)
    assert_close(actual.silhouette, expected)
    assert_close(actual.overall, expected.mean())


@on_edge_case_tables(clusters.silhouette_estimate)
def test_estimated_silhouette(result, folder):
    df = readings_with_aqi_level(folder)
    actual = to_sorted_pandas(result).iloc[0]
    assert (actual.n_points, actual.n_clusters) == (len(df), df.aqi_level.nunique())
    assert (
        abs(
            actual.silhouette
            - brute_force.silhouettes(standardize(df, MEASURES), df.aqi_level).mean()
        )
        < 0.015
    )


@on_edge_case_tables(reruns.redo_changed_step)
def test_each_attempt_matches_training_from_scratch(result, folder):
    readings = air(folder)
    df = with_time_split(readings[np.isfinite(readings.aqi)], "dateissuedutc")
    actual = to_sorted_pandas(result, "reading_id")
    for attempt, alpha, feature_cols in [
        (1, 1, MEASURES),
        (2, 1000, MEASURES),
        (3, 1000, ["pm10", "co2"]),
    ]:
        features = standardize(df, feature_cols)
        labels = df.aqi[~df.is_test]
        features -= features[~df.is_test].mean(axis=0)
        train_features = features[~df.is_test]
        weights = np.linalg.solve(
            train_features.T @ train_features + alpha * np.eye(len(feature_cols)),
            train_features.T @ labels,
        )
        assert_close(
            actual.prediction[actual.attempt == attempt],
            features[df.is_test] @ weights + labels.mean(),
        )


@on_edge_case_tables(reruns.scheduled_retraining_job)
def test_scheduled_runs_train_on_data_received_before_run_time(result, folder):
    readings = air(folder)
    actual = to_sorted_pandas(result, "reading_id")
    for run_number, run_time in enumerate(reruns.RUN_TIMES, 1):
        df = brute_force.with_targets(
            readings[readings.received_at < pd.Timestamp(run_time)], "pm10", [1]
        )
        train_df = df[df.split == "train"]
        holdout_df = df[df.split != "train"]
        run_mask = actual.run_number == run_number
        weights, intercept = least_squares(
            fill_non_finite(train_df, MEASURES), train_df.target_1
        )
        assert list(zip(actual.reading_id[run_mask], actual.split[run_mask])) == list(
            holdout_df.split.items()
        )
        assert_close(
            actual.prediction[run_mask],
            fill_non_finite(holdout_df, MEASURES) @ weights + intercept,
        )


@on_edge_case_tables(reruns.prediction_preview_job)
def test_prediction_preview(result, folder):
    readings = air(folder)
    actual = to_sorted_pandas(result)
    labelled = readings[np.isfinite(readings.aqi)]
    weights, intercept = least_squares(
        fill_non_finite(labelled, MEASURES), labelled.aqi
    )
    assert_close(
        actual.prediction, fill_non_finite(readings, MEASURES) @ weights + intercept
    )
    row_numbers = readings.dateissuedutc.rank(
        method="first", ascending=False, na_option="bottom"
    )
    assert_close(actual.preview_line, row_numbers.where(row_numbers <= 20_000))
    assert_close(
        actual.preview_pm10,
        readings.pm10.fillna(0).where(
            ~np.isinf(readings.pm10) & (row_numbers <= 20_000)
        ),
    )
    assert set(actual.total_rows) == {len(readings)}


@on_edge_case_tables(jobs.document_model_job)
def test_document_model(result, folder):
    def flatten_numeric_fields(fields: dict, prefix: str = ""):
        for key, value in fields.items():
            if isinstance(value, dict):
                yield from flatten_numeric_fields(value, f"{prefix}{key}.")
            elif type(value) in (int, float) and np.isfinite(float(value)):
                yield prefix + key, float(value)

    docs_df = (
        read_pandas(folder, "sensor_documents")
        .query("collection_name == 'air'")
        .set_index("doc_key")
    )
    parsed = {}
    for key, text in docs_df.doc_json.sort_index().items():
        with suppress(ValueError):
            if isinstance(fields := json.loads(text, parse_constant=int), dict):
                parsed[key] = dict(flatten_numeric_fields(fields))
    df = pd.DataFrame(list(parsed.values()), list(parsed))
    is_new = docs_df.stored_at[df.index] >= NEW_DATA_FROM
    train_df = df[~is_new & df.PM10.notna()].dropna(axis=1, how="all")
    actual = to_sorted_pandas(result)
    feature_cols = sorted(set(train_df.columns) - {"_id", "TimeInstant", "PM10"})
    weights, intercept = least_squares(
        fill_non_finite(train_df, feature_cols), train_df.PM10
    )
    assert (
        actual.doc_key.tolist() == df.index[is_new].tolist()
        and actual.features[0].tolist() == feature_cols
    )
    assert_close(actual.pm10, df.PM10[is_new])
    assert_close(
        actual.prediction,
        fill_non_finite(df[is_new], feature_cols) @ weights + intercept,
    )


@on_edge_case_tables(jobs.network_training_history)
def test_every_epoch_of_every_network_is_logged(result, folder):
    readings = air(folder)
    actual = to_sorted_pandas(result, "loss", "optimizer", "epoch")
    df = with_time_split(readings[np.isfinite(readings.aqi)], "dateissuedutc")
    assert actual.epoch.tolist() == list(range(1, 11)) * 3 and set(actual.n_train) == {
        (~df.is_test).sum()
    }
    losses, maes = (
        actual[name].to_numpy().reshape(3, 10) for name in ("train_loss", "train_mae")
    )
    assert (losses[0] == maes[0]).all() and (losses[1:] >= maes[1:] ** 2).all()
    assert (
        (losses[:, -1] < losses[:, 0]).all()
        and (maes[:, -1] < 0.3).all()
        and len(set(maes[:, -1])) == 3
    )
