import numpy as np
import pytest

from claimsieve.operators.dbscan import dbscan
from claimsieve.session import MAX_TASK_ROWS
from tests.support import assert_rows, configured, make_points_df


def brute_force_dbscan(matrix, eps, min_samples):
    is_neighbour = np.linalg.norm(matrix[:, None] - matrix, axis=2) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(matrix), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            labels[seed], queue = labels.max() + 1, [seed]
            for point in queue:
                new_members = np.flatnonzero(is_neighbour[point] & (labels < 0))
                labels[new_members] = labels[seed]
                queue.extend(new_members[is_core[new_members]])
    point_kinds = np.where(is_core, "core", np.where(labels < 0, "noise", "border"))
    return list(zip(range(len(matrix)), labels.tolist(), point_kinds.tolist()))


def check(spark, matrix, eps=0.5, min_samples=5):
    points_df, feature_cols = make_points_df(spark, matrix)
    expected = brute_force_dbscan(np.asarray(matrix, float), eps, min_samples)
    assert_rows(
        dbscan(points_df, "id", feature_cols, eps, min_samples),
        expected,
        ["id", "cluster_id", "point_kind"],
    )
    return [label for _, label, _ in expected]


def make_blobs(dimensions, seed):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-3, 3, size=(6, dimensions))
    cluster_points = centres.repeat(60, axis=0) + rng.normal(
        scale=0.25, size=(360, dimensions)
    )
    noise_points = rng.uniform(-5, 5, size=(80, dimensions))
    return rng.permutation(
        np.vstack([cluster_points, noise_points, noise_points[:1].repeat(6, axis=0)])
    )


def test_classifies_core_border_and_noise_points_in_1d(spark):
    assert check(spark, [[0], [0.1], [0.2], [0.3], [0.4], [0.85], [5]]) == [0] * 6 + [
        -1
    ]


def test_eps_boundary_is_inclusive(spark):
    assert check(spark, [[0, 0]] * 4 + [[0.5, 0]]) == [0] * 5


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    right = [[0.45], [0.6], [0.7], [0.8], [0.9]]
    left = [[-0.45], [-0.6], [-0.7], [-0.8], [-0.9]]
    assert check(spark, [[0], *right, *left]) == [0] * 6 + [1] * 5


@pytest.mark.parametrize(
    "dimensions, eps, min_samples",
    [(2, 0.15, 5), (3, 0.25, 3), (3, 0.3, 1), (4, 0.5, 8)],
)
def test_matches_brute_force(spark, dimensions, eps, min_samples):
    assert (
        max(check(spark, make_blobs(dimensions, seed=dimensions), eps, min_samples)) > 1
    )


def test_matches_brute_force_without_broadcasts(spark, nothing_is_small):
    assert max(check(spark, make_blobs(3, seed=9))) > 1


@pytest.mark.parametrize("task_rows", [100_000, 50], ids=["compared", "halved"])
@pytest.mark.parametrize("gap, n_clusters", [(0.499, 1), (0.501, 2)])
def test_dense_bands_merge_only_when_a_pair_is_within_eps(
    spark, gap, n_clusters, task_rows
):
    direction = np.array([1, 1]) / 2**0.5
    normal = np.array([1, -1]) / 2**0.5
    band = np.linspace(0, 1, 151)[:, None] * direction
    matrix = np.vstack([band, band + 0.52 * normal, band[75] + gap * normal])
    with configured(spark, {MAX_TASK_ROWS: task_rows}):
        assert max(check(spark, matrix)) + 1 == n_clusters


def test_avoids_pairwise_comparison_of_many_duplicate_points(spark):
    points_df = spark.range(300_000).selectExpr(
        "id", "if(id < 3, id * 10 + 0.4, 0) AS x", "0D AS y"
    )
    counts_df = (
        dbscan(points_df, "id", ["x", "y"]).groupBy("cluster_id", "point_kind").count()
    )
    assert_rows(counts_df, [(0, "core", 299_998), (-1, "noise", 2)])


def test_labels_isolated_points_as_noise(spark):
    assert check(spark, [[0, 0], [3, 3]]) == [-1, -1]


def test_rejects_invalid_eps(spark):
    with pytest.raises(ValueError, match="eps"):
        dbscan(spark.range(1), "id", ["id"], eps=0)
