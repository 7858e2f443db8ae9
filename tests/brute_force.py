"""Single-machine reference implementations of the library's algorithms, written directly from their definitions."""

import numpy as np
import pandas as pd

from sensorloom.queries.tables import POLLUTANTS
from tests.support import pairwise_distances, read_pandas


def air(data_dir: str) -> pd.DataFrame:
    return read_pandas(data_dir, "air_readings").sort_values(
        "reading_id", ignore_index=True
    )


def read_detector_readings(data_dir: str) -> pd.DataFrame:
    readings = read_pandas(data_dir, "smoke_readings")
    return readings.drop_duplicates("serial_number").sort_values(
        "serial_number", ignore_index=True
    )


def with_time_split(df: pd.DataFrame, time_col: str) -> pd.DataFrame:
    """Drop rows with null timestamps and flag the latest 20% as ``is_test``. ``df`` must be sorted by its key."""
    valid_df = df[df[time_col].notna()].reset_index(drop=True)
    return valid_df.assign(
        is_test=valid_df[time_col].rank(method="first") > len(valid_df) * 4 // 5
    )


def pollution_means(readings: pd.DataFrame, group_keys: list) -> pd.DataFrame:
    values = readings[POLLUTANTS]
    return (
        values.where(np.isfinite(values) & (values != 0))
        .groupby(group_keys)
        .mean()
        .dropna()
        .reset_index()
    )


def station_days(data_dir: str) -> pd.DataFrame:
    readings = air(data_dir)
    return pollution_means(
        readings,
        [readings.station_id, readings.dateissuedutc.dt.floor("D").rename("day")],
    )


def hourly_pm2_5(data_dir: str) -> dict[int, pd.Series]:
    readings = air(data_dir)
    valid_df = readings[np.isfinite(readings.pm2_5) & (readings.pm2_5 != 0)]
    hourly_means = valid_df.groupby(
        ["station_id", valid_df.dateissuedutc.dt.floor("h")]
    ).pm2_5.mean()
    return {
        station: series.droplevel(0)
        for station, series in hourly_means.groupby(level=0)
        if len(series) >= 100
    }


def with_targets(
    readings: pd.DataFrame, value_col: str, horizons: list[int]
) -> pd.DataFrame:
    """Add per-station ``target_<hours>`` and ``split`` to finite, timestamped readings, indexed by reading ID."""
    valid_df = readings[
        readings.dateissuedutc.notna() & np.isfinite(readings[value_col])
    ]
    station_dfs = []
    for _, station_df in valid_df.sort_values(["dateissuedutc", "reading_id"]).groupby(
        "station_id"
    ):
        interval = station_df.dateissuedutc.diff().dt.total_seconds().dropna().median()
        shifts = {
            hours: max(int(hours * 3600 / interval), 1) if interval > 0 else hours
            for hours in horizons
        }
        n_complete = max(len(station_df) - max(shifts.values()), 0)
        row_index = np.arange(len(station_df))
        split = np.select(
            [row_index >= n_complete, row_index >= n_complete * 4 // 5],
            ["latest", "test"],
            "train",
        )
        targets = {
            f"target_{hours}": station_df[value_col].shift(-shift)
            for hours, shift in shifts.items()
        }
        station_dfs.append(station_df.assign(split=split, **targets))
    return pd.concat(station_dfs).set_index("reading_id").sort_index()


def least_squares(features: np.ndarray, labels) -> tuple[np.ndarray, float]:
    labels = np.asarray(labels, float)
    weights = np.linalg.lstsq(features - features.mean(axis=0), labels - labels.mean())[
        0
    ]
    return weights, labels.mean() - features.mean(axis=0) @ weights


def logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize summed log loss plus half the squared L2 norm with Newton's method. The intercept is returned last."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    for _ in range(40):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def mahalanobis(
    train_points: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the squared Mahalanobis distances of ``points`` and the 95th percentile of the training scores."""
    scale = np.where(train_points.std(axis=0) > 0, train_points.std(axis=0), 1.0)
    scaled_train, scaled_points = (
        (rows - train_points.mean(axis=0)) / scale for rows in (train_points, points)
    )
    precision = np.linalg.pinv(np.cov(scaled_train.T, bias=True))
    train_scores, scores = (
        ((rows @ precision) * rows).sum(axis=1)
        for rows in (scaled_train, scaled_points)
    )
    return scores, np.sort(train_scores)[-(-95 * len(train_points) // 100) - 1]


def neighbours(
    queries: np.ndarray, points: np.ndarray, k: int, exclude_self: bool = False
):
    """Return indices and distances of the k nearest neighbours, breaking ties (to nine decimals) by lowest index."""
    knn_indices, knn_distances = [], []
    for i, query in enumerate(queries):
        dists = np.sqrt(((points - query) ** 2).sum(axis=1))
        if exclude_self:
            dists[i] = np.inf
        candidates = np.flatnonzero(
            dists
            <= np.partition(dists, min(k, len(dists)) - 1)[min(k, len(dists)) - 1]
            + 1e-8
        )
        knn_indices.append(
            candidates[np.argsort(dists[candidates].round(9), kind="stable")][:k]
        )
        knn_distances.append(dists[knn_indices[-1]])
    return np.array(knn_indices), np.array(knn_distances)


def silhouettes(points: np.ndarray, labels) -> np.ndarray:
    one_hot = np.asarray(labels)[:, None] == np.unique(labels)
    chunks = np.array_split(points, len(points) // 500 + 1)
    totals = np.vstack(
        [pairwise_distances(chunk, points) @ one_hot for chunk in chunks]
    )
    sizes = one_hot.sum(axis=0)
    intra_dist = totals[one_hot] / np.maximum(one_hot @ sizes - 1, 1)
    inter_dist = np.where(one_hot, np.inf, totals / sizes).min(axis=1)
    denom = np.maximum(intra_dist, inter_dist)
    return np.where(
        (one_hot @ sizes > 1) & (denom > 0),
        (inter_dist - intra_dist) / np.where(denom > 0, denom, 1),
        0.0,
    )


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[list[str], list[int]]:
    adjacency = np.vstack(
        [
            pairwise_distances(chunk, points) <= radius
            for chunk in np.array_split(points, len(points) // 500 + 1)
        ]
    )
    is_core = adjacency.sum(axis=1) >= min_points
    clusters = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        cluster_id = clusters.max() + 1
        frontier = np.array([start] if clusters[start] < 0 else [], int)
        while len(frontier):
            clusters[frontier] = cluster_id
            frontier = np.flatnonzero(
                adjacency[frontier[is_core[frontier]]].any(axis=0) & (clusters < 0)
            )
    return (
        np.select([is_core, clusters >= 0], ["core", "border"], "noise").tolist(),
        clusters.tolist(),
    )


def mean_shift_modes(points: np.ndarray) -> np.ndarray:
    def get_neighbours(centroid: np.ndarray) -> np.ndarray:
        return points[np.linalg.norm(points - centroid, axis=1) <= 1]

    candidates = []
    for centroid in np.unique(points.round(), axis=0):
        for _ in range(300):
            centroid, previous = get_neighbours(centroid).mean(axis=0), centroid
            if np.linalg.norm(centroid - previous) < 0.001:
                break
        candidates.append(centroid)
    modes = []
    for candidate in sorted(
        candidates, key=lambda centroid: -len(get_neighbours(centroid))
    ):
        if all(np.linalg.norm(candidate - mode) > 1 for mode in modes):
            modes.append(candidate)
    return np.array(modes)


def ks_distance(baseline, current) -> float:
    baseline, current = np.sort(baseline), np.sort(current)
    values = np.concatenate([baseline, current])
    baseline_cdf, current_cdf = (
        np.searchsorted(data, values, "right") / len(data)
        for data in (baseline, current)
    )
    return np.abs(baseline_cdf - current_cdf).max()


def within_cluster_ss_ratio(points: np.ndarray, labels) -> float:
    """Return the ratio of the within-cluster sum of squares to the total sum of squares."""
    df = pd.DataFrame(points)
    within_ss = (
        ((df - df.groupby(np.asarray(labels)).transform("mean")) ** 2).to_numpy().sum()
    )
    return within_ss / ((points - points.mean(axis=0)) ** 2).sum()
