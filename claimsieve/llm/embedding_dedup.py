"""Cluster near-duplicate embeddings using the edges of a nearest-neighbour graph."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.nn_descent import (
    NNDescentSettings,
    NeighbourGraph,
    build_neighbour_graph,
)
from claimsieve.llm.vector_blocks import (
    ANGLE_TOLERANCE,
    measure_angles,
    reach_tile,
    weigh_tile,
)
from claimsieve.llm.vector_tiles import compare_in_tiles
from claimsieve.operators.graph import symmetrize_edges, connected_components
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import Staged, materialize, stage, stage_as_table

_VALID_VECTOR_SQL = """exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def deduplicate_vectors(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity meets the threshold.

    Returns, for every row, ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest reachable id), ``kept`` (whether that id is its own) and the search's audited
    ``recall``. There are no false positives, but a few links may be missed. Identical vectors are
    searched as one node. When a cluster of near-duplicates exceeds the maximum neighbour list size,
    its links are computed exactly instead of being listed, including those to other saturated
    clusters and to individual vectors. The reported recall is the lower of the recalls for
    saturated and unsaturated nodes.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and
    vectors of different dimensions never link. Duplicate rows link to each other and get the same
    result. A null id is the component id only if the component has no other id. Extra columns are
    ignored, and empty input gives an empty result.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    key = F.expr(
        f"if({_VALID_VECTOR_SQL}, array(xxhash64(vector), xxhash64(1, vector)), NULL)"
    )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS vector",
    ).withColumn("key", key)
    distinct_vectors = stage(
        rows.where("key IS NOT NULL")
        .groupBy("key", "vector")
        .agg(F.expr("min(vec_id) AS first_id"), F.expr("count(*) AS weight"))
    )
    nodes = stage_as_table(
        rank_rows(distinct_vectors, ["key"], name="node").repartition("node")
    )
    graph = build_neighbour_graph(nodes, settings)

    edges = materialize(symmetrize_edges(graph.links.toDF("src", "dst")).distinct())
    labels = connected_components(edges.where("src > dst").union(graph.ties.distinct()))
    saturated = stage(graph.saturated.withColumn("saturated", F.lit(True)))
    labelled = materialize(
        lookup_join(
            lookup_join(nodes.frame, labels, "node", "left"), saturated, "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
        .fillna({"saturated": False})
    )
    unsaturated_edges = lookup_join(
        edges.toDF("node", "dst"), saturated, "node", "left_anti"
    )
    weights = labelled.where("NOT saturated").selectExpr(
        "node AS dst", "weight AS linked"
    )
    partial_counts = lookup_join(unsaturated_edges, nodes.derive(weights), "dst").drop(
        "dst"
    )
    if saturated.rows:
        cluster_counts, component_edges = _link_saturated_clusters(
            labelled, settings.threshold
        )
        partial_counts = partial_counts.union(cluster_counts)
        merged = connected_components(component_edges).select(
            "node AS component", "component AS merged"
        )
        labelled = lookup_join(labelled.drop("vector"), merged, "component", "left")
        labelled = labelled.withColumn("component", F.coalesce("merged", "component"))

    components = labelled.groupBy("component").agg(
        F.expr("min(first_id) AS component_id"), F.expr("count(*) AS n_nodes")
    )
    link_counts = materialize(
        partial_counts.groupBy("node").agg(F.expr("sum(linked) AS linked"))
    )
    recall = _measure_final_recall(graph, link_counts, saturated, settings)
    matches = (
        lookup_join(
            labelled.drop("vector"), components, "component", frequency="n_nodes"
        )
        .join(link_counts, "node", "left")
        .selectExpr(
            "key", "weight", "component_id", "nvl(linked, 0) + weight - 1 AS n_links"
        )
        .where("n_links > 0")
    )
    # Give invalid rows distinct, non-matching join keys to avoid skew on the null key.
    keyed = rows.selectExpr("vec_id", "coalesce(key, array(vec_id)) AS key")
    return lookup_join(keyed, matches, "key", "left", "weight").select(
        "vec_id",
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component_id, vec_id) AS component_id"),
        F.expr("coalesce(component_id, vec_id) <=> vec_id AS kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _measure_final_recall(
    graph: NeighbourGraph,
    link_counts: DataFrame,
    saturated: Staged,
    settings: NNDescentSettings,
) -> float:
    """Return the lower of the saturated and unsaturated nodes' recall against ground truth."""
    audited = lookup_join(
        graph.truth.frame.join(link_counts, "node", "left"), saturated, "node", "left"
    )
    group_recalls = audited.groupBy("saturated").agg(
        F.expr("avg(nvl(linked, 0) / n_true) AS share")
    )
    recall = min((row.share for row in group_recalls.collect()), default=1.0)
    if recall < settings.min_recall:
        raise RuntimeError(f"The counted links have a recall of only {recall:.3f}")
    return recall


def _link_saturated_clusters(
    nodes: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Compute all links with a saturated endpoint. Return partial sums of the ``linked`` weight
    per ``node``, and the edges between components.

    A *cluster* (the ``crowd`` column) is the saturated nodes of a component. Its *core*, the nodes
    within half the threshold angle of its centroid, is a clique, so the core's total weight
    accounts for all pairs inside it. Only pairs with a node outside the core are compared, in tiles
    that return partial sums.
    """
    saturated = nodes.where("saturated").select("component", "node", "vector", "weight")
    centroids = stage(
        saturated.selectExpr("component", "posexplode(vector)")
        .groupBy("component", "pos")
        .agg(F.expr("avg(col) AS mean"), F.expr("count(*) AS n"))
        .groupBy("component")
        .agg(
            F.expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"),
            F.expr("max(n) AS n_saturated"),
        )
    )
    members = lookup_join(saturated, centroids, "component", frequency="n_saturated")
    angle_schema = members.drop("centre").withColumn("angle", F.lit(0.0)).schema
    members = materialize(members.mapInArrow(measure_angles, angle_schema))
    members = members.withColumn(
        "in_core", F.col("angle") < math.acos(threshold) / 2 - ANGLE_TOLERANCE
    )

    core = members.where("in_core").drop("vector")
    core_weights = core.groupBy("component").agg(F.expr("sum(weight) AS core_weight"))
    weighted_core = lookup_join(
        core, core_weights, "component", frequency="core_weight"
    )

    radii = members.groupBy("component").agg(F.expr("max(angle) AS radius"))
    candidates = _find_cluster_candidates(
        nodes, centroids.frame.join(radii, "component"), threshold
    )

    # Compare core queries with non-core nodes only, and all other queries with every node.
    common_cols = (
        "component AS crowd",
        "component",
        "node",
        "vector",
        "weight",
        "true AS saturated",
    )
    queries = members.selectExpr(
        *common_cols, "in_core AS from_core", "true AS is_query"
    )
    from_core_expr = "explode(if(in_core, array(false), array(false, true)))"
    rows = queries.union(members.selectExpr(*common_cols, from_core_expr, "false"))
    rows = rows.union(
        candidates.selectExpr("*", "explode(array(false, true))", "false")
    )
    tile_fn = partial(weigh_tile, threshold=threshold)
    schema = "node bigint, linked bigint, src bigint, dst bigint"
    compared = materialize(
        compare_in_tiles(rows, ["crowd", "from_core"], tile_fn, schema)
    )
    return (
        compared.select("node", "linked").union(
            weighted_core.selectExpr("node", "core_weight - weight")
        ),
        compared.where("src <> dst").select("src", "dst").distinct(),
    )


def _find_cluster_candidates(
    nodes: DataFrame, clusters: DataFrame, threshold: float
) -> DataFrame:
    """Pair each cluster with the outside nodes not pruned by its ``centre`` and ``radius``."""
    targets = nodes.selectExpr(
        "component",
        "node",
        "CAST(vector AS array<double>) AS vector",
        "weight",
        "saturated",
    )
    rows = (
        clusters.selectExpr(
            "component AS node", "centre AS vector", "radius", "true AS is_query"
        )
        .unionByName(
            targets.withColumn("is_query", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("dimension", F.size("vector"))
    )
    schema = """crowd bigint, component bigint, node bigint, vector array<double>, weight bigint,
        saturated boolean"""
    tile_fn = partial(reach_tile, threshold=threshold)
    return materialize(compare_in_tiles(rows, ["dimension"], tile_fn, schema))
