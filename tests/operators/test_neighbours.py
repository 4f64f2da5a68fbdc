import numpy as np
import pytest

from claimsieve.operators.arrays import as_points
from claimsieve.operators.clusters import (
    MAX_SCANNED_CENTRES,
    cluster_profiles,
    nearest_cluster,
)
from claimsieve.operators.neighbours import nearest_neighbours, neighbour_distances
from tests.support import assert_rows, frame, make_points_df

PROFILES_SCHEMA = "cluster_id int, centre1 double, centre2 double, radius double"

parametrize_search_methods = pytest.mark.parametrize(
    "max_scanned", [MAX_SCANNED_CENTRES, -1], ids=["scan", "join"]
)


def make_mixed_density_points(seed):
    """Return two Gaussian clusters (std 1 and 1e-6), grid points with tied distances, duplicates and outliers."""
    rng = np.random.default_rng(seed)
    point_groups = [
        rng.normal(size=(300, 3)),
        rng.normal(1, 1e-6, (150, 3)),
        rng.integers(4, size=(150, 3)),
    ]
    return rng.permutation(
        np.vstack([*point_groups, np.full((90, 3), 0.5), rng.normal(0, 300, (5, 3))])
    )


@pytest.mark.parametrize("tile_rows", [2, 100, 10_000])
def test_knn_join_matches_brute_force_for_any_tile_size(spark, either_size, tile_rows):
    queries = make_mixed_density_points(6)[:200]
    targets = make_mixed_density_points(7)
    distances = np.linalg.norm(queries[:, None] - targets, axis=2)
    nearest_indices = distances.argsort(axis=1, kind="stable")[:, :3].tolist()
    join_inputs = [
        as_points(points_df, "id", feature_cols)
        for points_df, feature_cols in (
            make_points_df(spark, matrix) for matrix in (queries, targets)
        )
    ]
    result_df = nearest_neighbours(*join_inputs, k=3, tile_rows=tile_rows).selectExpr(
        "id", "inline(nearest)"
    )
    expected = [
        (i, j, float(distances[i, j]))
        for i, row in enumerate(nearest_indices)
        for j in row
    ]
    assert_rows(result_df, expected, ["id", "target", "distance"], tolerance=1e-12)


def test_neighbour_distances_include_duplicates_at_distance_zero(spark):
    matrix = make_mixed_density_points(8)
    knn_distances = np.sort(np.linalg.norm(matrix[:, None] - matrix, axis=2))[:, 1:5]
    points_df, feature_cols = make_points_df(spark, matrix)
    expected = zip(
        range(len(matrix)),
        knn_distances[:, -1].tolist(),
        knn_distances.mean(axis=1).tolist(),
    )
    assert_rows(
        neighbour_distances(points_df, "id", feature_cols), expected, tolerance=1e-12
    )


def test_neighbour_distances_are_null_with_too_few_points(spark):
    points_df, feature_cols = make_points_df(spark, [[0], [1], [2], [3]])
    assert_rows(
        neighbour_distances(points_df, "id", feature_cols),
        [(i, None, None) for i in range(4)],
    )


@parametrize_search_methods
def test_relative_distance_is_normalized_by_cluster_radius(spark, max_scanned):
    points_df, feature_cols = make_points_df(
        spark, [[1, 0], [-1, 0], [0, 1], [0, -1], [0, 0], [6, 0]]
    )
    profiles_df = cluster_profiles(
        points_df.selectExpr("*", "if(id < 5, 0, -1) AS cluster_id"), feature_cols
    )
    assert_rows(profiles_df, [(0, 5, 0.0, 0.0, 0.894427)])
    assigned_df = nearest_cluster(
        points_df.where("id = 5"), profiles_df, "id", feature_cols, max_scanned
    )
    assert_rows(assigned_df, [(5, 6.0, 0.0, 0, 6.0, 2.236068)])


@parametrize_search_methods
def test_ties_resolve_to_lowest_cluster_id_and_zero_radius_returns_null(
    spark, max_scanned
):
    points_df, feature_cols = make_points_df(spark, [[0, 0], [-3, 0]])
    profiles_df = frame(
        spark, [(1, -2.0, 0.0, 0.0), (0, 2.0, 0.0, 1.0)], PROFILES_SCHEMA
    )
    assigned_df = nearest_cluster(
        points_df, profiles_df, "id", feature_cols, max_scanned
    )
    assert_rows(
        assigned_df,
        [(0, 0, 2 / 3), (1, 1, None)],
        ["id", "nearest_id", "relative_distance"],
    )


@parametrize_search_methods
def test_nearest_cluster_is_null_without_clusters(spark, max_scanned):
    points_df, feature_cols = make_points_df(spark, [[0, 0]])
    assigned_df = nearest_cluster(
        points_df, frame(spark, [], PROFILES_SCHEMA), "id", feature_cols, max_scanned
    )
    assert_rows(assigned_df, [(0, 0.0, 0.0, None, None, None)])
