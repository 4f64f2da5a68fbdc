"""Billing pattern outlier detection against a baseline's stored PCA components and clusters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.mix import revenue_mix
from claimsieve.features.rollups import Rollups
from claimsieve.operators.arrays import as_points, axis_names
from claimsieve.operators.clusters import cluster_profiles, nearest_cluster
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.neighbours import nearest_neighbours
from claimsieve.operators.staging import materialize
from claimsieve.patterns.clustering import pattern_clusters


def noise_on_stored_map(
    rollups: Rollups, k: int, eps: float, min_samples: int
) -> DataFrame:
    """Return providers with no stored core point within ``eps``, and their nearest stored cluster.

    Procedure codes missing from the baseline count towards a provider's revenue but have no
    PCA loading.
    """
    norms = rollups.norms.under("billing")
    axes = axis_names(k)
    scaled_axes = axis_names(k, "z")
    mix = revenue_mix(rollups).drop("revenue")
    if norms.learning:
        mix = materialize(mix)
    fit_clusters = partial(pattern_clusters, rollups, k, eps, min_samples)

    loadings = norms.table(
        "loadings", lambda: _compute_loadings(mix, fit_clusters(), axes)
    )
    projected = materialize(
        lookup_join(mix, loadings, "procedure_code", "left")
        .groupBy("provider_id")
        .agg(*(F.expr(f"coalesce(sum(share * {axis}), 0) AS {axis}") for axis in axes))
    )
    moments = F.struct(
        *(F.array(F.avg(axis), F.stddev_pop(axis)).alias(axis) for axis in axes)
    )
    points = materialize(
        projected.withColumn(
            "moments", norms.value("moments", projected.select(moments))
        )
        .withColumns({axis: F.expr(f"{axis} - moments.{axis}[0]") for axis in axes})
        .selectExpr(
            "provider_id",
            *axes,
            *(
                f"nvl(try_divide({pc}, moments.{pc}[1]), 0) AS {z}"
                for pc, z in zip(axes, scaled_axes)
            ),
        )
    )
    core_points = norms.table(
        "cores", lambda: _distinct_core_points(fit_clusters(), scaled_axes)
    )
    nearest = nearest_neighbours(
        as_points(points, "provider_id", scaled_axes), core_points, k=1
    )
    noise_ids = nearest.where(F.col("nearest")[0]["distance"] > eps).selectExpr(
        "id AS provider_id"
    )
    profiles = norms.table("clusters", lambda: cluster_profiles(fit_clusters(), axes))
    return nearest_cluster(
        points.join(noise_ids, "provider_id"), profiles, "provider_id", axes
    )


def _compute_loadings(
    mix: DataFrame, points: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Compute each procedure code's loadings by regressing its share on each component."""
    sum_squares = points.select(
        F.struct(*(F.expr(f"sum({a} * {a}) AS {a}") for a in axes))
    ).scalar()
    return (
        mix.join(points, "provider_id")
        .groupBy("procedure_code")
        .agg(*(F.expr(f"sum(share * {axis}) AS {axis}") for axis in axes))
        .withColumns({axis: F.try_divide(axis, sum_squares[axis]) for axis in axes})
    )


def _distinct_core_points(clustered: DataFrame, axes: Sequence[str]) -> DataFrame:
    core_points = as_points(clustered.where("point_kind = 'core'"), "provider_id", axes)
    return core_points.groupBy("x").agg(F.expr("min(id) AS id")).select("id", "x")
