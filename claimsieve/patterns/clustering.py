"""PCA and DBSCAN clustering of provider revenue mixes, and the resulting learned peer groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.mix import revenue_mix
from claimsieve.features.rollups import Claims, Rollups
from claimsieve.operators.arrays import axis_names
from claimsieve.operators.clusters import cluster_profiles, nearest_cluster
from claimsieve.operators.dbscan import NOISE, dbscan
from claimsieve.operators.pca import pca_project, standardize
from claimsieve.operators.staging import Staged, materialize
from claimsieve.options import require_choices
from claimsieve.session import run_concurrently

# Defaults: three standardized components, radius 0.5 and at least five providers per core point.
COMPONENTS = 3
EPS = 0.5
MIN_SAMPLES = 5

# Feature spaces available to the radius sweep, and its default (space, eps) trials.
SPACES = {"scaled": ("z1", "z2", "z3"), "plain": ("pc1", "pc2")}
STANDARD_SWEEP = (("scaled", 0.125), ("scaled", 0.25), ("scaled", 0.5), ("plain", 2.0))


def principal_coordinates(claims: Claims, k: int = COMPONENTS) -> DataFrame:
    """Project each provider's revenue mix onto the top ``k`` principal components (``pc1``, ...)."""
    return pca_project(revenue_mix(claims), "provider_id", "procedure_code", "share", k)


def pattern_points(claims: Claims, k: int = COMPONENTS) -> Staged:
    """Return ``principal_coordinates`` with standardized columns added (``z1``, ...)."""

    def compute_points() -> Staged:
        points = principal_coordinates(claims, k)
        return standardize(points, dict(zip(axis_names(k), axis_names(k, "z"))))

    return Rollups.of(claims).once(("points", k), compute_points)


def pattern_clusters(
    claims: Claims,
    k: int = COMPONENTS,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Run DBSCAN on standardized ``pattern_points``, adding ``cluster_id`` and ``point_kind``."""

    def compute_clusters() -> DataFrame:
        points = pattern_points(claims, k)
        return materialize(
            dbscan(points, "provider_id", axis_names(k, "z"), eps, min_samples)
        )

    return Rollups.of(claims).once(("clusters", k, eps, min_samples), compute_clusters)


def pattern_map(
    claims: Claims,
    k: int = COMPONENTS,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return ``pattern_clusters`` with each provider's nearest cluster in unscaled PCA space."""
    clusters = pattern_clusters(claims, k, eps, min_samples)
    axes = axis_names(k)
    return nearest_cluster(
        clusters, cluster_profiles(clusters, axes), "provider_id", axes
    )


def noise_map(
    claims: Claims,
    k: int = COMPONENTS,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return the noise rows of ``pattern_map``, filtering before the nearest-cluster search."""
    clusters = pattern_clusters(claims, k, eps, min_samples)
    axes = axis_names(k)
    noise = clusters.where(f"cluster_id = {NOISE}")
    return nearest_cluster(noise, cluster_profiles(clusters, axes), "provider_id", axes)


def learned_peers(claims: Claims) -> DataFrame:
    """Return each provider's cluster as its ``peer_group``, excluding noise points."""
    clustered = pattern_clusters(claims).where(f"cluster_id <> {NOISE}")
    return clustered.selectExpr(
        "'learned' AS peer_grouping", "provider_id", "cluster_id AS peer_group"
    )


def radius_sweep(
    claims: Claims,
    trials: Sequence[tuple[str, float]] = STANDARD_SWEEP,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Count the clusters and the core, border and noise points for each ``(space, eps)`` trial.

    A fixed radius merges more clusters as the provider count grows, so retune it as data changes.
    """
    require_choices("space", [space for space, _ in trials], tuple(SPACES))
    points = pattern_points(claims)

    def run_trial(space: str, eps: float) -> DataFrame:
        kinds = ("core", "border", "noise")
        return (
            dbscan(points, "provider_id", SPACES[space], eps, min_samples)
            .groupBy("cluster_id")
            .agg(
                *(
                    F.expr(f"count_if(point_kind = '{kind}') AS {kind}")
                    for kind in kinds
                )
            )
            .selectExpr(
                f"'{space}' AS space",
                f"{float(eps)!r}D AS eps",
                "count_if(core > 0) AS n_clusters",
                *(f"coalesce(sum({kind}), 0) AS n_{kind}" for kind in kinds),
                "coalesce(max(core), 0) AS largest_core",
            )
        )

    results = run_concurrently(
        points.frame.sparkSession, [partial(run_trial, *trial) for trial in trials]
    )
    return reduce(DataFrame.union, results)
