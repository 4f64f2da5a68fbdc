from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from claimsieve.operators import graph
from claimsieve.operators.graph import connected_components, nearest_sources
from tests.support import assert_rows, frame

EDGES_SCHEMA = "src bigint, dst bigint"


def compute_hop_distances(edges, start):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def test_connected_components_with_chain_hub_and_random_edges(spark, either_size):
    rng = np.random.default_rng(3)
    chain = (rng.permutation(80) + 2**40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((-5, spoke) for spoke in range(500, 540)),
        (900, 900),
        (1, 2),
        (1, 2),
    ]
    edges += map(tuple, rng.integers(60, size=(30, 2)).tolist())
    expected = [
        (node, min(compute_hop_distances(edges, node)))
        for node in {endpoint for edge in edges for endpoint in edge}
    ]
    assert_rows(connected_components(frame(spark, edges, EDGES_SCHEMA)).frame, expected)


def test_nearest_source_minimizes_hops_and_breaks_ties_by_id(spark, either_size):
    rng = np.random.default_rng(4)
    edges = [tuple(edge) for edge in rng.integers(40, size=(60, 2)).tolist()]
    edges += [(100, 101), (101, 102), (102, 103), (103, 104), (200, 201)]
    sources = [3, 17, 104, 100, 999]
    nearest_by_node = {}
    for source in sources:
        for node, hops in compute_hop_distances(edges, source).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    result_df = nearest_sources(
        frame(spark, edges, EDGES_SCHEMA), frame(spark, zip(sources), "node bigint")
    )
    assert_rows(
        result_df, [(node, *nearest) for node, nearest in nearest_by_node.items()]
    )


def test_nearest_sources_has_no_hop_limit(spark):
    chain_df = spark.range(3000).selectExpr("id AS src", "id + 1 AS dst")
    result_df = nearest_sources(chain_df, frame(spark, [(0,)], "node bigint"))
    assert_rows(result_df, [(node, node, 0) for node in range(3001)])


@pytest.mark.parametrize("length", [60_000, 160_000])
def test_chain_spanning_multiple_tasks_converges_in_few_iterations(spark, length):
    chain_df = spark.range(length).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 1) AS dst"
    )
    with mock.patch.object(
        graph, "_search_slices", wraps=graph._search_slices
    ) as search_spy:
        result_df = nearest_sources(chain_df, spark.sql("SELECT xxhash64(0L) AS node"))
    correct_df = result_df.where(
        "node = xxhash64(bigint(hops)) AND source = xxhash64(0L)"
    )
    assert correct_df.count() == result_df.count() == length + 1
    assert search_spy.call_count <= 24


@pytest.mark.parametrize("sources", [[], [(4,)]])
def test_handles_graph_without_edges(spark, sources):
    edges_df = frame(spark, [], EDGES_SCHEMA)
    assert connected_components(edges_df).rows == 0
    assert_rows(
        nearest_sources(edges_df, frame(spark, sources, "node bigint")),
        [(4, 0, 4)] * len(sources),
    )
