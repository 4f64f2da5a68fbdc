"""Peer segments by k-means on the revenue mix. Unlike density clusters, they leave nobody out."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsieve.features.mix import revenue_mix
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import materialize, stage
from claimsieve.session import run_concurrently
from claimsieve.sources.store import publish

N_SEGMENTS = 3

_N_RESTARTS = 6


def build_peer_segments(
    claims: DataFrame, output: str, k: int = N_SEGMENTS
) -> DataFrame:
    """Each provider's ``segment_id`` and the ``distance`` from its mix to its segment's mean mix.

    Segments are numbered from 0 by their smallest provider. Their means are published under
    ``output`` as ``segment_means``, with a row per segment and code.
    """
    mix = materialize(revenue_mix(claims).drop("revenue"))
    labels = stage(_run_kmeans(mix, k))
    segments = labels.frame.groupBy("label").agg(
        F.expr("struct(min(provider_id), label, count(*) AS n_providers) AS segment")
    )
    numbered = segments.selectExpr(
        "posexplode(sort_array(collect_list(segment))) AS (segment_id, segment)"
    )
    members = lookup_join(
        lookup_join(mix, labels, "provider_id"),
        numbered.select("segment_id", "segment.label", "segment.n_providers"),
        "label",
    )
    means = members.groupBy("segment_id", "procedure_code").agg(
        F.expr("sum(share) / first(n_providers) AS mean_share")
    )
    return _compute_centroid_distances(
        members, publish(means, f"{output}/segment_means")
    )


def _run_kmeans(mix: DataFrame, k: int) -> DataFrame:
    """The best of several k-means runs, since a single one often ends in a poor split."""
    vectors = materialize(_build_sparse_vectors(mix))
    if vectors.isEmpty():
        return vectors.selectExpr("provider_id", "0 AS label")
    runs = [
        KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-6, solver="row", predictionCol="label"
        )
        for seed in range(_N_RESTARTS)
    ]
    models = run_concurrently(
        mix.sparkSession, [partial(run.fit, vectors) for run in runs]
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(vectors).select("provider_id", "label")


def _build_sparse_vectors(mix: DataFrame) -> DataFrame:
    codes = stage(mix.groupBy("procedure_code").agg(F.expr("count(*) AS n_providers")))
    slots = codes.derive(rank_rows(codes, ["procedure_code"]))
    # SQL has no constructor for sparse vectors, but reads them from JSON without leaving the JVM.
    layout = f"struct(0 AS type, {codes.rows} AS size, cells.slot AS indices, cells.share AS `values`)"
    vector = F.from_json(
        F.expr(f"to_json(struct({layout} AS v))"), StructType().add("v", VectorUDT())
    )
    return (
        lookup_join(mix, slots, "procedure_code", frequency="n_providers")
        .groupBy("provider_id")
        .agg(
            F.expr("sort_array(collect_list(struct(rank - 1 AS slot, share))) AS cells")
        )
        .select("provider_id", vector["v"].alias("features"))
    )


def _compute_centroid_distances(members: DataFrame, means: DataFrame) -> DataFrame:
    """Codes that a provider lacks differ from the mean by the mean itself, so they need no rows."""
    whole = means.groupBy("segment_id").agg(
        F.expr("count(*) AS all_codes"),
        F.expr("sum(mean_share * mean_share) AS all_squares"),
    )
    billed = (
        lookup_join(members, means, ["segment_id", "procedure_code"])
        .groupBy("provider_id", "segment_id")
        .agg(
            F.expr("count(*) AS codes"),
            F.expr("sum(mean_share * mean_share) AS squares"),
            F.expr("sum(pow(share - mean_share, 2)) AS gaps"),
        )
    )
    lacking = "if(codes = all_codes, 0, greatest(all_squares - squares, 0))"
    return lookup_join(billed, whole, "segment_id").selectExpr(
        "provider_id", "segment_id", f"sqrt(gaps + {lacking}) AS distance"
    )
