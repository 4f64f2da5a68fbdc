"""Cluster validation metrics for learned peer groups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.providers import main_specialisms
from claimsieve.features.rollups import Claims
from claimsieve.operators.arrays import axis_names
from claimsieve.operators.dbscan import NOISE
from claimsieve.operators.separation import adjusted_rand_index, silhouettes
from claimsieve.operators.staging import materialize
from claimsieve.patterns.clustering import COMPONENTS, pattern_clusters
from claimsieve.session import run_concurrently


def validate_peer_groups(claims: Claims) -> DataFrame:
    """Return one row of validation metrics per ``learned`` cluster and per main ``specialism``.

    Only providers that have both are included. ``silhouette`` (-1 to 1) measures how well a group
    is separated from the rest of its ``peer_grouping`` in standardized PCA space. ``best_match`` is
    the group in the other grouping that shares the most providers with it (``n_matched``), with
    ties broken by the lowest ID. ``agreement`` is the adjusted Rand index between the groupings.
    """
    clustered = pattern_clusters(claims).where(f"cluster_id <> {NOISE}")
    column_mapping = {"cluster_id": "learned", "prov_specialism": "specialism"}
    with_specialism = clustered.join(main_specialisms(claims), "provider_id")
    providers = materialize(with_specialism.withColumnsRenamed(column_mapping))
    contingency = materialize(providers.groupBy(*column_mapping.values()).count())

    def evaluate_grouping(grouping: str, other: str) -> DataFrame:
        best_match = F.expr(
            f"min(struct(-count, {other} AS best_match, count AS n_matched)) AS best"
        )
        scores = silhouettes(
            providers, "provider_id", grouping, axis_names(COMPONENTS, "z")
        )
        return scores.join(
            contingency.groupBy(grouping).agg(best_match), grouping
        ).selectExpr(
            f"'{grouping}' AS peer_grouping",
            f"{grouping} AS peer_group",
            "n_points AS n_providers",
            "silhouette",
            "best.best_match",
            "best.n_matched",
        )

    learned_metrics, specialism_metrics, agreement = run_concurrently(
        providers.sparkSession,
        [
            partial(evaluate_grouping, "learned", "specialism"),
            partial(evaluate_grouping, "specialism", "learned"),
            partial(adjusted_rand_index, contingency, *column_mapping.values()),
        ],
    )
    return learned_metrics.union(specialism_metrics).withColumn(
        "agreement", F.lit(agreement)
    )
