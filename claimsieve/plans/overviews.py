"""Jobs that publish summary reports on the claims or on a single detector for analysts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.detectors.outliers import peer_costs
from claimsieve.features.providers import main_specialisms
from claimsieve.operators.arrays import axis_names
from claimsieve.operators.dbscan import NOISE
from claimsieve.operators.outliers import RULES, compare_with_peers
from claimsieve.options import require_choice
from claimsieve.patterns.clustering import COMPONENTS, pattern_map
from claimsieve.reports import activity, distributions
from claimsieve.session import run_concurrently
from claimsieve.sources.store import publish, publish_all

log = logging.getLogger(__name__)

_SCORE_MEASURES = [
    "count(monetary) AS n_flagged",
    "min(score) AS min_score",
    "max(score) AS max_score",
    "avg(score) AS mean_score",
]


def summarize_claims(claims: DataFrame, output: str) -> DataFrame:
    """Publish the standard provider, procedure and payment reports; return the ``size`` report."""

    def publish_visits() -> DataFrame:
        visits = activity.visit_totals(claims)
        histogram = distributions.practice_size_histogram(visits)
        reports = {
            "size": activity.claims_size_from_visits(visits),
            "members_per_provider": histogram,
        }
        return publish_all(output, **reports)["size"]

    def publish_payments() -> None:
        daily = publish(activity.daily_payments(claims), f"{output}/daily_payments")
        weekly = activity.weekly_payments(
            daily.withColumnRenamed("total_paid", "paid_amt")
        )
        publish(weekly, f"{output}/weekly_payments")

    def publish_procedures() -> None:
        publish(activity.procedure_counts(claims), f"{output}/procedure_counts")

    return run_concurrently(
        claims.sparkSession, [publish_visits, publish_payments, publish_procedures]
    )[0]


def report_costs(
    claims: DataFrame, output: str, grouping: str = "specialism", rule: str = "p90"
) -> DataFrame:
    """Summarize each peer group's cost per member and the outliers above its upper limit.

    Publishes ``provider_costs``, and ``overall`` with the flagged provider count and score range.
    """
    require_choice("rule", rule, RULES)
    compared = compare_with_peers(
        peer_costs(claims, [grouping]), "cost_per_member", ["peer_group"], [rule]
    )
    costs = compared.selectExpr(
        "peer_group",
        "provider_id",
        "n_members",
        "cost_per_member",
        "median_value AS median_cost",
        "upper_limit",
        "spread_score AS score",
        "excess * n_members AS monetary",
    )
    costs = publish(costs, f"{output}/provider_costs")
    overall = publish(costs.selectExpr(*_SCORE_MEASURES), f"{output}/overall").first()
    log.info("%d providers flagged; scores run from %s to %s, mean %s", *overall)
    agg_exprs = [
        "count(*) AS n_providers",
        "min(cost_per_member) AS min_cost",
        "first(median_cost) AS median_cost",
        "first(upper_limit) AS upper_limit",
        "max(cost_per_member) AS max_cost",
        *_SCORE_MEASURES,
        "coalesce(sum(monetary), 0) AS monetary",
    ]
    return costs.groupBy("peer_group").agg(*map(F.expr, agg_exprs))


def report_patterns(claims: DataFrame, output: str) -> DataFrame:
    """Return each provider's PCA coordinates, cluster, declared specialism and outlier score.

    Publishes the result as ``provider_map``, and the cluster and outlier counts as ``overall``.
    """
    providers = pattern_map(claims).join(
        main_specialisms(claims), "provider_id", "left"
    )
    report = providers.selectExpr(
        "provider_id",
        "prov_specialism",
        *axis_names(COMPONENTS),
        "cluster_id",
        f"cluster_id = {NOISE} AS is_outlier",
        f"if(cluster_id = {NOISE}, relative_distance, NULL) AS score",
    )
    provider_map = publish(report, f"{output}/provider_map")
    counts = provider_map.selectExpr(
        "coalesce(max(cluster_id) + 1, 0) AS n_clusters",
        "count_if(is_outlier) AS n_outliers",
    )
    overall = publish(counts, f"{output}/overall").first()
    log.info("Billing patterns form %d clusters and leave %d outliers", *overall)
    return provider_map
