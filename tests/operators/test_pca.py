import numpy as np
import pytest

from claimsieve.features.mix import revenue_mix
from claimsieve.operators.pca import MAX_DENSE_WIDTH, pca_project, standardize
from claimsieve.patterns.clustering import pattern_map
from claimsieve.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_claims_df,
    configured,
    frame,
    claim_line,
    collect_rows,
)

parametrize_pca_methods = pytest.mark.parametrize(
    "dense_width", [MAX_DENSE_WIDTH, 0], ids=["direct", "iterated"]
)


def run_pca(spark, matrix, dense_width=MAX_DENSE_WIDTH):
    entries = [(i, f"f{j:03d}", float(x)) for (i, j), x in np.ndenumerate(matrix) if x]
    features_df = frame(spark, entries, "id bigint, name string, x double")
    return pca_project(features_df, "id", "name", "x", max_dense_width=dense_width)


def project_with_svd(matrix):
    centered = matrix - matrix.mean(axis=0)
    components = np.linalg.svd(centered, full_matrices=False)[2][:3]
    signs = np.sign(components[range(3), np.abs(components).argmax(axis=1)])
    return [
        (i, *row) for i, row in enumerate((centered @ components.T * signs).tolist())
    ]


def make_sparse_matrix(n_rows, n_columns):
    rng = np.random.default_rng(5)
    matrix = rng.random((n_rows, n_columns)) * (rng.random((n_rows, n_columns)) < 0.6)
    matrix[:, 0] += 1
    return matrix * 0.7 ** np.arange(n_columns)


@parametrize_pca_methods
def test_projection_matches_numpy_svd(spark, dense_width):
    matrix = make_sparse_matrix(80, 20)
    assert_rows(
        run_pca(spark, matrix, dense_width), project_with_svd(matrix), tolerance=1e-8
    )


def test_iterative_pca_converges_with_close_eigenvalues(spark, monkeypatch):
    monkeypatch.setattr("claimsieve.operators.pca._MAX_ITERATIONS", 35)
    matrix = np.random.default_rng(12).random((400, 30))
    assert_rows(
        run_pca(spark, matrix, dense_width=0), project_with_svd(matrix), tolerance=1e-7
    )


def test_tree_merge_of_partition_factors_matches_svd(spark):
    matrix = make_sparse_matrix(200, 6)
    with configured(
        spark, {"spark.sql.shuffle.partitions": 40, "spark.sql.adaptive.enabled": False}
    ):
        assert_rows(run_pca(spark, matrix), project_with_svd(matrix), tolerance=1e-10)


@parametrize_pca_methods
@pytest.mark.parametrize("n_columns", [8, 25])
def test_smaller_components_stay_accurate_with_extreme_outlier(
    spark, dense_width, n_columns
):
    matrix = make_sparse_matrix(60, n_columns)
    matrix[0, :2] = 1e7, 1 - 1e7
    assert_rows(run_pca(spark, matrix, dense_width), project_with_svd(matrix))


def test_pattern_map_is_stable_across_dense_width_threshold(spark, data_dir):
    claims_df = read_table(spark, data_dir, "claims")
    n_codes = revenue_mix(claims_df).select("procedure_code").distinct().count()

    def build_pattern_map(n_padded_codes):
        lines = [
            claim_line(-1, code="A1", paid="100000.00"),
            claim_line(-1, code="B1", paid="-99999.99"),
        ]
        lines += [
            claim_line(-1, code=f"junk{i}", paid=0)
            for i in range(n_padded_codes - n_codes)
        ]
        return pattern_map(claims_df.union(make_claims_df(spark, lines))).select(
            "provider_id",
            "cluster_id",
            "nearest_id",
            "pc1",
            "pc2",
            "pc3",
            "relative_distance",
        )

    assert_rows(
        build_pattern_map(MAX_DENSE_WIDTH + 1),
        collect_rows(build_pattern_map(MAX_DENSE_WIDTH)),
        tolerance=1e-5,
    )


@parametrize_pca_methods
def test_missing_components_are_zero_and_first_feature_breaks_sign_ties(
    spark, dense_width
):
    matrix = np.array([[0.9, 0.1], [0.5, 0.5], [0.1, 0.9]])
    spacing = 0.4 * 2**0.5
    expected = [(0, spacing, 0.0, 0.0), (1, 0.0, 0.0, 0.0), (2, -spacing, 0.0, 0.0)]
    projected_df = run_pca(spark, matrix, dense_width)
    assert_rows(projected_df, expected)
    assert projected_df.where("pc2 <> 0 OR pc3 <> 0").isEmpty()


@pytest.mark.parametrize("n_rows", [0, 1, 7])
def test_identical_rows_project_to_zero(spark, n_rows):
    projected_df = run_pca(spark, np.tile([0.1, 0.2, 0.7], (n_rows, 1)))
    assert_rows(projected_df, [(i, 0.0, 0.0, 0.0) for i in range(n_rows)], tolerance=0)


def test_standardize_uses_population_stddev(spark):
    points_df = frame(spark, [(1.0, 0.1), (3.0, 0.1)], "a double, b double")
    assert_rows(
        standardize(points_df, {"a": "za", "b": "zb"}).frame,
        [(1.0, 0.1, -1.0, 0.0), (3.0, 0.1, 1.0, 0.0)],
    )
