import math
from unittest import mock

import numpy as np
import pytest

from claimsieve.llm import nn_descent
from claimsieve.llm.embedding_dedup import deduplicate_vectors
from claimsieve.llm.nn_descent import NNDescentSettings, build_neighbour_graph
from claimsieve.operators.staging import stage
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_rows, configured, frame, collect_rows

RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def embeddings(spark, rows):
    return frame(spark, rows, "vec_id bigint, embedding array<double>")


def sample_cluster(rng, centre, count, noise_std):
    return centre + rng.normal(0, noise_std, (count, len(centre)))


def brute_force_dedup(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], i == component_ids[i])
        for i in component_ids
    ]


def test_pairs_chains_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(44, 32))
    axes = np.eye(32) * 6
    # Two dense clusters 23 degrees apart must be linked, even though each cluster fills its own neighbour lists.
    nearby_centre = axes[0] * math.cos(0.4) + axes[1] * math.sin(0.4)
    matrix = np.vstack(
        [
            rng.normal(size=(800, 32)),
            *(sample_cluster(rng, centre, 2, 0.1) for centre in centres[4:]),
            sample_cluster(rng, centres[0], 15, 0.1),
            sample_cluster(rng, centres[1], 300, 0.05),
            sample_cluster(rng, centres[2], 200, 0.22),
            sample_cluster(rng, axes[0], 150, 0.01),
            sample_cluster(rng, nearby_centre, 150, 0.01),
            [
                axes[2] * math.cos(step / 4) + axes[3] * math.sin(step / 4)
                for step in range(20)
            ],
        ]
    )
    rng.shuffle(matrix)
    result_df = deduplicate_vectors(embeddings(spark, list(enumerate(matrix.tolist()))))
    assert_rows(result_df, brute_force_dedup(matrix), RESULT_COLUMNS)


def test_single_edges_connect_two_large_clusters_and_an_outlier(spark):
    offsets = np.random.default_rng(3).normal(size=(6001, 62))
    # Vectors in adjacent clusters are linked only if their offsets from the centres share a direction.
    offsets[3000], offsets[6000] = offsets[0], offsets[1]
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    angles = np.repeat([0, 1, -1], [3000, 3000, 1]) * math.acos(0.899)
    matrix = np.column_stack([7 * np.cos(angles), 7 * np.sin(angles), offsets])
    result_df = deduplicate_vectors(embeddings(spark, list(enumerate(matrix.tolist()))))
    n_links = {0: 3000, 1: 3000, 3000: 3000, 6000: 1}
    assert_rows(
        result_df,
        [(i, n_links.get(i, 2999), 0, i == 0) for i in range(6001)],
        RESULT_COLUMNS,
    )


def test_deduplicates_ring_of_near_duplicates_with_mixed_dimensions(spark, either_size):
    half_ring = [[float(x), 8.0 - abs(x)] for x in range(-8, 8)]
    ring = np.array([*half_ring, *half_ring[:3], *-np.array(half_ring)])
    rows = [*enumerate(ring.tolist()), (100, [1.0, 2.0, 3.0])]
    result_df = deduplicate_vectors(
        embeddings(spark, rows), NNDescentSettings(neighbours=2, max_neighbours=2)
    )
    assert_rows(
        result_df, [*brute_force_dedup(ring), (100, 0, 100, True)], RESULT_COLUMNS
    )


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(1000, 64))
    matrix = np.vstack([sample_cluster(rng, centre, 2, 0.33) for centre in centres])
    result_df = deduplicate_vectors(embeddings(spark, list(enumerate(matrix.tolist()))))
    link_counts = dict(collect_rows(result_df, "vec_id", "n_links"))
    expected = brute_force_dedup(matrix)
    assert all(link_counts[vec_id] <= n_links for vec_id, n_links, _, _ in expected)
    recall = sum(link_counts.values()) / sum(n_links for _, n_links, _, _ in expected)
    assert recall >= 0.97
    assert result_df.first().recall == pytest.approx(recall, abs=0.01)


def test_dense_cluster_does_not_mask_missed_pairs(spark):
    rng = np.random.default_rng(4)
    planes = np.linalg.qr(rng.normal(size=(300, 64, 2))).Q
    pairs = [planes[:, :, 0], planes @ [0.901, math.sqrt(1 - 0.901**2)]]
    matrix = np.vstack([*pairs, sample_cluster(rng, np.eye(64)[0], 1400, 0.01)])
    embeddings_df = embeddings(spark, list(enumerate(matrix.tolist())))

    def drop_some_candidates(neighbours_df, candidates_df, settings):
        candidates_df = candidates_df.where(
            "cosine NOT BETWEEN 0.9 AND 0.902 OR (node + other) % 15 > 0"
        )
        return original_keep_best(neighbours_df, candidates_df, settings)

    original_keep_best = nn_descent._keep_best
    with mock.patch.object(nn_descent, "_keep_best", drop_some_candidates):
        with pytest.raises(RuntimeError, match="Not settled"):
            deduplicate_vectors(
                embeddings_df, NNDescentSettings(max_neighbours=6, max_passes=6)
            )


def test_audit_sample_scales_with_table_size(spark):
    rng = np.random.default_rng(5)
    matrix = np.vstack(
        [sample_cluster(rng, centre, 2, 0.01) for centre in rng.normal(size=(750, 64))]
    )
    nodes_df = frame(
        spark, list(enumerate(matrix.tolist(), 1)), "node bigint, vector array<double>"
    )
    graph = build_neighbour_graph(stage(nodes_df), NNDescentSettings(audit_size=1))
    assert graph.truth.rows == pytest.approx(30, abs=15)
    assert set(collect_rows(graph.truth.frame, "n_true")) == {(1,)}


def test_audit_expands_to_all_nodes_when_sample_has_only_saturated_nodes(spark):
    matrix = sample_cluster(np.random.default_rng(5), np.eye(8)[0], 1500, 0.01)
    nodes_df = frame(
        spark, list(enumerate(matrix.tolist(), 1)), "node bigint, vector array<double>"
    )
    graph = build_neighbour_graph(
        stage(nodes_df), NNDescentSettings(max_neighbours=6, audit_size=100)
    )
    assert collect_rows(graph.truth.frame, "n_true") == [(1499,)] * 1500
    assert graph.recall == 1


@pytest.mark.parametrize("audit_size", [4, 16])
def test_recall_is_measured_when_there_are_no_links(spark, audit_size):
    embeddings_df = embeddings(spark, list(enumerate(np.eye(16).tolist())))
    assert (
        deduplicate_vectors(embeddings_df, NNDescentSettings(audit_size=audit_size))
        .first()
        .recall
        == 1
    )


def test_local_join_pairs_neighbours_of_active_nodes_without_projections(spark):
    # Nodes 1 and 4 each have two neighbours that are not linked to each other. Only node 1 is active.
    neighbour_lists = {1: [2, 3], 2: [], 3: [], 4: [5, 6], 5: [], 6: []}
    rows = [
        (
            node,
            [1.0, node / 100],
            6,
            -2.0,
            [{"other": neighbour} for neighbour in neighbours],
            node == 1,
        )
        for node, neighbours in neighbour_lists.items()
    ]
    schema = """node bigint, vector array<double>, capacity int, bar double,
        neighbours array<struct<other: bigint>>, active boolean"""
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        state = stage(frame(spark, rows, schema))
        candidates_df = nn_descent._run_local_joins(
            state, range(0), NNDescentSettings(), only_active=True
        )
    assert (2, 3) in collect_rows(candidates_df, "node", "other")
    assert candidates_df.where("node > 3 OR other > 3").isEmpty()


def test_only_saturated_neighbour_lists_grow_up_to_max_neighbours(spark):
    rng = np.random.default_rng(2)
    axes = np.eye(8)
    matrix = np.vstack(
        [
            sample_cluster(rng, axes[0], 10, 0.01),
            sample_cluster(rng, axes[1], 400, 0.01),
        ]
    )
    nodes_df = frame(
        spark, list(enumerate(matrix.tolist(), 1)), "node bigint, vector array<double>"
    )
    graph = build_neighbour_graph(
        stage(nodes_df), NNDescentSettings(neighbours=4, max_neighbours=16)
    )
    degrees = dict(collect_rows(graph.links.groupBy("node").count()))
    assert degrees == {node: 9 if node <= 10 else 16 for node in range(1, 411)}
    assert graph.saturated.count() == 400
    with pytest.raises(RuntimeError, match="Not settled"):
        build_neighbour_graph(stage(nodes_df), NNDescentSettings(max_passes=1))


def test_handles_edge_case_vectors_and_ids(spark, either_size):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    distinct_rows = [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0]), (None, [1.0, -1.0])]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors), *duplicate_rows, *distinct_rows]
    )
    result_df = deduplicate_vectors(with_conflicting_columns(embeddings_df))
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 30, 31, None]]
    assert_rows(
        result_df,
        expected + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows],
        RESULT_COLUMNS,
    )


def test_handles_empty_table(spark):
    assert deduplicate_vectors(embeddings(spark, [])).count() == 0
