"""Connected components and shortest paths in undirected graphs with ``src`` and ``dst`` ids."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.arrays import Batches
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import LoopState, Staged, materialize, stage
from claimsieve.session import max_task_rows

_REACHED_SCHEMA = "node bigint, hops int, source bigint"
_UNREACHED_COST = np.iinfo(np.int64).max


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(edges: DataFrame | Staged) -> Staged:
    """Label every ``node`` that has an edge with the smallest node id in its ``component``.

    While the graph is large, each node merges into the neighbour with the lowest hash. That shrinks
    it by a constant factor per iteration, regardless of diameter (Lacki, Mirrokni and Wlodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). A single task then runs
    union-find on the remaining graph.
    """
    graph = stage(edges).select("bigint(src) AS src", "bigint(dst) AS dst")
    labels = _label_through_contraction(
        graph, _union_find, "node bigint, component bigint"
    )
    if graph.fits_task:
        return stage(labels)
    labels = materialize(labels)
    min_ids = labels.groupBy("component").agg(
        F.expr("min(node) AS smallest"), F.expr("count(*) AS n_nodes")
    )
    labels = lookup_join(labels, min_ids, "component", frequency="n_nodes")
    return stage(labels.selectExpr("node", "smallest AS component"))


def nearest_sources(edges: DataFrame | Staged, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source id. ``sources`` holds distinct ids in ``node``; each is its own
    source at 0 hops. The arcs are split once into partitions that fit in a task. Each iteration
    runs a full search in every partition with updated nodes, so the number of iterations depends on
    how often shortest paths cross partitions rather than on their length.
    """
    graph = stage(edges).select("bigint(src) AS src", "bigint(dst) AS dst")
    n_partitions = math.ceil(2 * graph.rows / max_task_rows(sources.sparkSession))
    best = stage(
        sources.selectExpr("node", "0 AS hops", "node AS source", "true AS is_news")
    )
    if n_partitions <= 1:
        arcs = symmetrize_edges(graph.frame).withColumn("slice", F.lit(0))
        return _search_slices(arcs, best).drop("is_news")

    arcs = _partition_arcs(graph, n_partitions)
    loop = LoopState()
    while not (frontier := best.where("is_news").select("node AS src")).frame.isEmpty():
        active = (
            lookup_join(arcs, frontier, "src", "left_semi").select("slice").distinct()
        )
        best = loop.advance(
            _search_slices(lookup_join(arcs, active, "slice", "left_semi"), best)
        )
    return best.frame.drop("is_news")


def _label_through_contraction(
    graph: Staged, label_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Contract the graph to fit one task, apply ``label_fn`` and propagate the labels back."""
    hub_maps, loop = [], LoopState()
    while not graph.fits_task:
        hub_map = stage(_lowest_hash_neighbours(graph.frame, seed=len(hub_maps)))
        graph = loop.advance(_contract(graph.frame, hub_map))
        hub_maps.append(hub_map.frame)
    labels = graph.frame.coalesce(1).mapInArrow(label_fn, schema)
    for hub_map in reversed(hub_maps):
        labels = lookup_join(
            hub_map, labels.withColumnRenamed("node", "hub"), "hub", "left"
        )
        labels = labels.withColumn("component", F.coalesce("component", "hub")).drop(
            "hub"
        )
    return labels


def _partition_arcs(graph: Staged, n_partitions: int) -> DataFrame:
    """Range-partition the arcs by depth in the contracted graph to co-locate path segments."""
    schema = "node bigint, component bigint, depth bigint"
    depths = _label_through_contraction(graph, _compute_depths, schema)
    arcs = lookup_join(
        symmetrize_edges(graph.frame), depths.withColumnRenamed("node", "src"), "src"
    )
    partitioned = arcs.repartitionByRange(
        n_partitions, "component", "depth", "src", "dst"
    )
    return materialize(
        partitioned.select("src", "dst", F.spark_partition_id().alias("slice"))
    )


def _search_slices(arcs: DataFrame, best: Staged) -> DataFrame:
    """Search each partition and return the best labels, flagging improved ones with ``is_news``."""
    labelled = lookup_join(
        arcs, best.select("node AS src", "hops", "source"), "src", "left"
    )
    updates = labelled.groupBy("slice").applyInArrow(_search_partition, _REACHED_SCHEMA)
    return (
        best.frame.withColumn("is_news", F.lit(False))
        .union(updates.withColumn("is_news", F.lit(True)))
        .groupBy("node")
        .agg(F.expr("min(struct(hops, source, is_news)) AS label"))
        .select("node", "label.*")
    )


def _lowest_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = symmetrize_edges(edges).selectExpr(
        "src AS node", "explode(array(src, dst)) AS hub"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(hub, xxhash64({seed}, hub)) AS hub")
    )


def _contract(edges: DataFrame, hub_map: Staged) -> DataFrame:
    for end in ("src", "dst"):
        edges = lookup_join(
            edges, hub_map.select(f"node AS {end}", f"hub AS {end}_hub"), end
        )
    return (
        edges.where("src_hub <> dst_hub")
        .selectExpr(
            "least(src_hub, dst_hub) AS src", "greatest(src_hub, dst_hub) AS dst"
        )
        .distinct()
    )


def _index_nodes(edges: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct node ids, and each edge's endpoints as indices into them."""
    pairs = [np.column_stack([batch["src"], batch["dst"]]) for batch in edges]
    nodes, ends = np.unique(
        np.vstack([np.zeros((0, 2), np.int64), *pairs]), return_inverse=True
    )
    return nodes, ends.reshape(-1, 2)


def _find_roots(n_nodes: int, ends: np.ndarray) -> np.ndarray:
    root = np.arange(n_nodes)
    while np.ptp(edge_roots := root[ends], axis=1).any():
        np.minimum.at(root, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    return root


def _union_find(batches: Batches) -> Batches:
    nodes, ends = _index_nodes(list(batches))
    yield pa.record_batch(
        {"node": nodes, "component": nodes[_find_roots(len(nodes), ends)]}
    )


def _compute_depths(batches: Batches) -> Batches:
    nodes, ends = _index_nodes(list(batches))
    root = _find_roots(len(nodes), ends)
    costs = np.where(root == np.arange(len(nodes)), 0, _UNREACHED_COST)
    depth = _breadth_first(np.vstack([ends, ends[:, ::-1]]), costs, hop=1)
    yield pa.record_batch({"node": nodes, "component": nodes[root], "depth": depth})


def _search_partition(arcs: pa.Table) -> pa.Table:
    """Return the nodes whose cost improves in this partition. A cost encodes hops, then source."""
    nodes, ends = _index_nodes(arcs.to_batches())
    known = arcs.drop_null()
    sources, source_idx = np.unique(known["source"], return_inverse=True)
    hop = len(sources) + 1
    costs = np.full(len(nodes), _UNREACHED_COST)
    costs[nodes.searchsorted(known["src"])] = (
        known["hops"].to_numpy() * np.int64(hop) + source_idx
    )
    updated = _breadth_first(ends, costs, hop)
    hops, source_idx = np.divmod(updated[updated < costs], hop)
    return pa.table(
        {
            "node": nodes[updated < costs],
            "hops": hops.astype(np.int32),
            "source": sources[source_idx],
        }
    )


def _breadth_first(arcs: np.ndarray, costs: np.ndarray, hop: int) -> np.ndarray:
    """Return each node's lowest cost by multi-source BFS from ``costs``, adding ``hop`` per arc."""
    tails, heads = arcs[np.argsort(arcs[:, 0])].T
    offsets = tails.searchsorted(np.arange(len(costs) + 1))
    costs = costs.copy()
    seeds = np.argsort(costs)[: np.count_nonzero(costs < _UNREACHED_COST)]
    seed_levels = costs[seeds] // hop
    frontier = seeds[:0]
    level = 0
    while len(frontier) or len(seeds):
        level = level + 1 if len(frontier) else seed_levels[0]
        n_ready = seed_levels.searchsorted(level, "right")
        frontier = np.union1d(frontier, seeds[:n_ready])
        seeds = seeds[n_ready:]
        seed_levels = seed_levels[n_ready:]
        degrees = offsets[frontier + 1] - offsets[frontier]
        shifts = (offsets[frontier + 1] - degrees.cumsum()).repeat(degrees)
        neighbours = heads[shifts + np.arange(len(shifts))]
        candidate_costs = costs[frontier].repeat(degrees) + hop
        frontier = neighbours[candidate_costs < costs[neighbours]]
        np.minimum.at(costs, neighbours, candidate_costs)
    return costs
