"""Test neighbour joins, connected components, DBSCAN and silhouettes against brute force on edge-case data."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.models.dbscan import run_dbscan
from sensorloom.operators import neighbours
from sensorloom.operators.cluster_quality import (
    SeparationScores,
    estimate_silhouette,
    compute_separation_scores,
    compute_silhouettes,
)
from sensorloom.operators.components import connected_components
from sensorloom.operators.neighbours import knn_join, radius_join
from tests import brute_force
from tests.support import (
    assert_close,
    pairwise_distances,
    to_sorted_pandas,
    collect_sorted_rows,
    table,
)


def make_points_df(vectors, labels=None):
    labels = [""] * len(vectors) if labels is None else labels
    rows = [
        (point_id, list(vector), str(label))
        for point_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return table("id long, vector array<double>, cluster string", rows)


def make_edge_case_vectors(n_points: int, n_dims: int, seed: int) -> np.ndarray:
    """Return a shuffled, equal mix of duplicates, grid points with tied distances and heavy-tailed samples."""
    rng = np.random.default_rng(seed)
    shape = (n_points // 3, n_dims)
    parts = [
        np.full(shape, 0.2),
        rng.integers(-4, 5, shape) / 10,
        rng.standard_cauchy(shape),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize(
    ("width", "k", "tile_points"),
    [(1, 3, 10**6), (3, 5, 10**6), (8, 20, 10**6), (3, 5, 300)],
)
def test_knn_join_matches_brute_force(width, k, tile_points):
    references = make_edge_case_vectors(9000, width, 1)
    queries = make_edge_case_vectors(900, width, 2)
    expected_ids, expected_distances = brute_force.neighbours(queries, references, k)
    result = to_sorted_pandas(
        knn_join(
            make_points_df(queries),
            make_points_df(references),
            k,
            tile_points=tile_points,
        ),
        "id",
        "rank",
    )
    assert result.neighbour_id.tolist() == expected_ids.ravel().tolist()
    assert_close(result.distance, expected_distances.ravel(), 1e-12)


def test_knn_join_routes_queries_only_to_nearby_blocks_of_oversized_cell(monkeypatch):
    original_serve = neighbours._BlockPartitioner.serve
    request_counts = []

    def spy_serve(partitioner, requests, stored, *args):
        request_counts.append(requests.count())
        assert stored.groupBy("block").count().agg(F.max("count")).first()[0] < 250
        return original_serve(partitioner, requests, stored, *args)

    monkeypatch.setattr(neighbours, "MAX_CELLS", 2)
    monkeypatch.setattr(neighbours._BlockPartitioner, "serve", spy_serve)
    vectors = np.random.default_rng(0).uniform(size=(6000, 2))
    result = to_sorted_pandas(
        knn_join(
            make_points_df(vectors[:500]), make_points_df(vectors), 3, tile_points=100
        ),
        "id",
        "rank",
    )
    assert (
        result.neighbour_id.tolist()
        == brute_force.neighbours(vectors[:500], vectors, 3)[0].ravel().tolist()
    )
    assert sum(request_counts) < 2 * 500


def test_block_processes_requests_in_bounded_batches(monkeypatch):
    original_serve = neighbours._BlockPartitioner.serve

    def serve_with_size_check(partitioner, requests, stored, answer, schema):
        def make_checked_handler(points):
            handler = answer(points)

            def handle_batch(batch):
                if len(batch) > 50:
                    raise MemoryError(f"{len(batch)} requests at once")
                return handler(batch)

            return handle_batch

        return original_serve(
            partitioner, requests, stored, make_checked_handler, schema
        )

    monkeypatch.setattr(neighbours, "REQUEST_SLICE", 50)
    monkeypatch.setattr(neighbours._BlockPartitioner, "serve", serve_with_size_check)
    vectors = make_edge_case_vectors(3000, 4, 5)
    result = to_sorted_pandas(
        knn_join(
            make_points_df(vectors), make_points_df(vectors), 3, exclude_self=True
        ),
        "id",
        "rank",
    )
    expected_ids, _ = brute_force.neighbours(vectors, vectors, 3, exclude_self=True)
    assert result.neighbour_id.tolist() == expected_ids.ravel().tolist()


def test_knn_join_excludes_self_but_keeps_duplicates():
    vectors = make_edge_case_vectors(4500, 2, 3)
    result = to_sorted_pandas(
        knn_join(
            make_points_df(vectors), make_points_df(vectors), 2, exclude_self=True
        ),
        "id",
        "rank",
    )
    expected_ids, _ = brute_force.neighbours(vectors, vectors, 2, exclude_self=True)
    assert result.neighbour_id.tolist() == expected_ids.ravel().tolist()


def test_knn_join_slack_bounds_approximation_error():
    vectors = np.random.default_rng(4).normal(size=(4000, 10))
    result = to_sorted_pandas(
        knn_join(
            make_points_df(vectors),
            make_points_df(vectors),
            5,
            exclude_self=True,
            slack=0.5,
        ),
        "id",
        "rank",
    )
    kth_distances = brute_force.neighbours(vectors, vectors, 5, exclude_self=True)[1][
        :, -1
    ].repeat(5)
    assert (result.distance <= 1.5 * kth_distances).all() and (
        result.distance <= kth_distances + 1e-9
    ).mean() > 0.95


def test_knn_join_handles_small_and_empty_inputs():
    small_df = make_points_df([[0.0], [3.0]])
    empty_df = make_points_df([])
    assert collect_sorted_rows(
        knn_join(small_df, small_df, 5, radius=2), "id", "neighbour_id"
    ) == [(0, 0), (1, 1)]
    counts = [
        knn_join(queries, references, 5).count()
        for queries, references in [
            (small_df, small_df),
            (small_df, empty_df),
            (empty_df, small_df),
        ]
    ]
    assert counts == [4, 0, 0]


def test_radius_join_returns_all_pairs_within_radius():
    vectors = np.random.default_rng(5).integers(0, 400, (3000, 2)) / 4
    expected = [
        tuple(pair)
        for pair in np.argwhere(pairwise_distances(vectors, vectors) <= 1.25).tolist()
    ]
    pairs_df = radius_join(
        make_points_df(vectors), make_points_df(vectors), 1.25, tile_points=700
    )
    assert collect_sorted_rows(pairs_df, "id", "neighbour_id") == expected


@pytest.mark.parametrize("is_divided", [False, True])
def test_connected_components_handles_long_chains_and_star_graphs(request, is_divided):
    if is_divided:
        request.getfixturevalue("many_partitions")
    chain = np.random.default_rng(6).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 500)],
        (-1, -2),
        (-2, -1),
        (700, 700),
    ]
    result = to_sorted_pandas(
        connected_components(
            table("a long, b long", edges), edges_per_task=20 if is_divided else 1000
        )
    )
    assert sorted(result.groupby("component").node.agg(list)) == [
        [-2, -1],
        list(range(300)),
        list(range(400, 501)),
    ]


@pytest.mark.parametrize(
    ("vectors", "radius", "min_points"),
    [
        (make_edge_case_vectors(1500, 3, 7), 0.5, 5),
        (np.random.default_rng(8).uniform(0, 30, (2500, 2)), 0.7, 4),
        (np.random.default_rng(9).normal(size=(600, 6)), 1.3, 3),
        (np.arange(5.0)[:, None] * 3, 1.0, 2),
    ],
    ids=["copies and ties", "barely connected", "six dimensions", "only noise"],
)
def test_dbscan_matches_brute_force(vectors, radius, min_points):
    result = to_sorted_pandas(
        run_dbscan(
            make_points_df(vectors).drop("cluster"),
            vectors.shape[1],
            radius,
            min_points,
        )
    )
    assert (result.point_role.tolist(), result.cluster.tolist()) == brute_force.dbscan(
        vectors, radius, min_points
    )


def test_dbscan_merges_cells_connected_only_by_interior_points():
    left_cell = np.array([[0.01, 0.69], [0.69, 0.01], [0.6, 0.6]])
    right_cell = np.array([[2.1, 0.72], [1.42, 1.4], [1.45, 0.8]])
    assert pairwise_distances(left_cell, right_cell).min(axis=0).round(1).tolist() == [
        1.5,
        1.1,
        0.9,
    ]
    result = run_dbscan(
        make_points_df(np.vstack([left_cell, right_cell])).drop("cluster"), 2, 1.0, 3
    )
    assert collect_sorted_rows(result.select("point_role", "cluster").distinct()) == [
        ("core", 0)
    ]


def test_silhouettes_do_not_depend_on_tiling():
    vectors = make_edge_case_vectors(600, 3, 10)
    labels = ["alone", *np.random.default_rng(11).choice(["a", "b", "B"], 599)]
    result = to_sorted_pandas(
        compute_silhouettes(make_points_df(vectors, labels), tile_points=130)
    )
    assert_close(result.silhouette, brute_force.silhouettes(vectors, labels))


def test_separation_scores_do_not_depend_on_tiling():
    points_df = make_points_df(
        np.random.default_rng(13).normal(size=(900, 2)), np.arange(900) % 300
    )
    assert astuple(
        compute_separation_scores(points_df, 2, tile_points=70)
    ) == pytest.approx(astuple(compute_separation_scores(points_df, 2)))


def test_silhouette_estimate_handles_small_clusters_and_is_deterministic():
    rng = np.random.default_rng(12)
    labels = rng.choice(3, 6000, p=[0.7, 0.299, 0.001])
    vectors = rng.normal(size=(6000, 2)) + np.array([[0, 0], [6, 0], [2, 0]])[labels]
    points_df = make_points_df(vectors, labels)
    estimate = estimate_silhouette(points_df, compared=1500, scored=1500)
    assert abs(estimate - brute_force.silhouettes(vectors, labels).mean()) < 0.02
    assert estimate == pytest.approx(
        estimate_silhouette(points_df.repartition(3), compared=1500, scored=1500)
    )


def test_cluster_metrics_handle_single_cluster_and_identical_points():
    single_cluster_df = make_points_df([[1.0], [2.0]])
    duplicates_df = make_points_df([[0.1], [0.1], [0.1], [0.1]], "aabb")
    assert (
        compute_separation_scores(single_cluster_df, 1) == SeparationScores(2, 1)
        and estimate_silhouette(single_cluster_df) is None
    )
    assert (
        collect_sorted_rows(compute_silhouettes(single_cluster_df), "silhouette")
        == [(None,)] * 2
    )
    assert compute_separation_scores(duplicates_df, 1) == SeparationScores(
        4, 2, 0.0, 1.0
    )
    assert (
        collect_sorted_rows(compute_silhouettes(duplicates_df), "silhouette")
        == [(0,)] * 4
    )
