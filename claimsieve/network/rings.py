"""Connected components (rings) and distances to known offenders in the provider network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.network.links import build_provider_network
from claimsieve.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
)
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import stage
from claimsieve.scoring.tuning import fraud_labels


def provider_rings(claims: DataFrame) -> DataFrame:
    """Return each linked provider's ``ring_id``, ``ring_size`` and ``n_links``.

    A ring is a connected component, identified by its smallest provider id.
    """
    network = build_provider_network(claims)
    nodes = network.twins.where("provider_id = node").select("node", "n_twins")
    external_degrees = (
        lookup_join(
            symmetrize_edges(network.edges.frame),
            nodes.select("node AS dst", "n_twins"),
            "dst",
        )
        .groupBy(F.col("src").alias("node"))
        .agg(F.expr("sum(n_twins) AS n_beyond"))
        .join(connected_components(network.edges).frame, "node")
    )
    linked = stage(
        nodes.frame.join(external_degrees, "node", "left")
        .withColumn("ring_id", F.coalesce("component", "node"))
        .withColumn("n_links", F.expr("n_twins - 1 + coalesce(n_beyond, 0)"))
        .where("n_links > 0")
    )
    sizes = linked.derive(
        linked.frame.groupBy("ring_id").agg(F.expr("sum(n_twins) AS ring_size"))
    )
    node_map = network.twins.frame.drop("n_twins")
    providers = lookup_join(node_map, linked, "node", frequency="n_twins")
    return lookup_join(providers, sizes, "ring_id", frequency="ring_size").select(
        "provider_id", "ring_id", "ring_size", "n_links"
    )


def offender_distance(claims: DataFrame, investigations: DataFrame) -> DataFrame:
    """Return known offenders and connected providers, with ``hops`` to the ``nearest_offender``."""
    offenders = stage(
        fraud_labels(investigations).where("known_fraud").select("provider_id")
    )
    network = build_provider_network(claims, apart=offenders)
    reachable = nearest_sources(network.edges, offenders.frame.toDF("node")).where(
        "hops > 0"
    )
    suspects = lookup_join(network.twins.frame, reachable, "node")
    return offenders.frame.selectExpr(
        "provider_id", "0 AS hops", "provider_id AS nearest_offender"
    ).union(suspects.select("provider_id", "hops", "source"))
