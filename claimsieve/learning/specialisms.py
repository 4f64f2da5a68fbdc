"""Predict specialisms from the revenue mix, to impute or validate the declared values.

The model is a nearest-centroid classifier on the L2-normalized mix. Each centroid is a plain sum,
so a provider's own contribution can be subtracted from it. This gives exact leave-one-out
predictions from a single fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.features.mix import revenue_mix
from claimsieve.features.providers import main_specialisms
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import Staged, materialize, stage

# Weight of cosine similarity relative to the class prior (a von Mises-Fisher concentration).
_CONCENTRATION = 20
# Subtracting a provider from its centroid leaves floating-point error, which must not break ties.
_DIGITS = 8


def predict_specialisms(claims: DataFrame) -> DataFrame:
    """Return ``declared``, ``predicted`` and ``disagrees`` for each provider with a revenue mix."""
    l2_norm = F.sqrt(
        F.expr("sum(share * share)").over(Window.partitionBy("provider_id"))
    )
    unit_vectors = materialize(
        revenue_mix(claims)
        .select(
            "provider_id", "procedure_code", (F.col("share") / l2_norm).alias("part")
        )
        .join(
            main_specialisms(claims).toDF("provider_id", "declared"),
            "provider_id",
            "left",
        )
    )
    centroids = stage(
        unit_vectors.where("declared IS NOT NULL")
        .groupBy(F.col("declared").alias("specialism"), "procedure_code")
        .agg(F.expr("sum(part) AS summed"), F.expr("sum(part * part) AS mass"))
    )
    # The vectors have unit norm, so their squared components sum to the provider count.
    class_stats = centroids.derive(
        centroids.frame.groupBy("specialism").agg(
            F.expr("sum(summed * summed) AS squares"),
            F.expr("round(sum(mass)) AS n_providers"),
        )
    )
    predictions = _select_best_matches(
        _compute_centroid_dot_products(unit_vectors, centroids, class_stats),
        class_stats,
    )
    return predictions.withColumn("disagrees", F.expr("declared <> predicted"))


def agreement(predictions: DataFrame) -> DataFrame:
    """Return the provider count and prediction agreement rate for each declared specialism."""
    return (
        predictions.where("declared IS NOT NULL")
        .groupBy("declared")
        .agg(
            F.expr("count(*) AS n_providers"),
            F.expr("avg(int(NOT disagrees)) AS agreement"),
        )
    )


def _compute_centroid_dot_products(
    unit_vectors: DataFrame, centroids: Staged, class_stats: Staged
) -> DataFrame:
    """Compute each provider's dot ``product`` with the centroid of every candidate specialism.

    Specialisms that share no code with the provider have product 0 and differ only in class size.
    If n specialisms do share a code, the largest of the rest is among the n + 2 most common.
    """
    overlap_products = materialize(
        lookup_join(unit_vectors, centroids, "procedure_code", "left")
        .groupBy("provider_id", "declared", "specialism")
        .agg(F.expr("sum(part * summed) AS product"))
    )
    ranked_classes = class_stats.derive(
        rank_rows(class_stats, [F.desc("n_providers"), "specialism"])
    )
    candidate_ranks = overlap_products.groupBy("provider_id", "declared").agg(
        F.expr("explode(sequence(1, count(*) + 2)) AS rank")
    )
    fallback_candidates = lookup_join(
        candidate_ranks, ranked_classes, "rank"
    ).withColumn("product", F.lit(0.0))
    return (
        overlap_products.union(fallback_candidates.select(overlap_products.columns))
        .groupBy("provider_id", "declared", "specialism")
        .agg(F.expr("sum(product) AS product"))
    )


def _select_best_matches(dot_products: DataFrame, class_stats: Staged) -> DataFrame:
    """Select each provider's most likely specialism, excluding it from its ``own`` centroid."""
    squared_norm_sql = "(squares - own * (2 * product - 1))"
    cosine_sql = f"if({squared_norm_sql} > 1e-{_DIGITS}, (product - own) / sqrt({squared_norm_sql}), 0)"
    score_sql = (
        f"round({_CONCENTRATION} * {cosine_sql} + ln(n_providers - own), {_DIGITS})"
    )
    argmax_sql = "min(nvl2(evidence, struct(-evidence, specialism), NULL)).specialism AS predicted"
    return (
        lookup_join(dot_products, class_stats, "specialism", "left", "n_providers")
        .withColumn("own", F.expr("int(specialism <=> declared)"))
        .withColumn("evidence", F.expr(score_sql))
        .groupBy("provider_id", "declared")
        .agg(F.expr(argmax_sql))
    )
