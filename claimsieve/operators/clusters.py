"""Cluster centroids and radii, and nearest-centroid assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.numbers import FLOAT_TOLERANCE
from claimsieve.operators.arrays import as_points, axis_names
from claimsieve.operators.dbscan import NOISE
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.neighbours import nearest_neighbours
from claimsieve.operators.staging import Staged, stage

MAX_SCANNED_CENTRES = 256

# A point this many radii from a cluster's centroid is at relative distance 1.
_RADIUS_MULTIPLIER = 3


def cluster_profiles(labelled: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return ``n_points``, the centroid (``centre1``, ...) and ``radius`` per ``cluster_id``.

    Noise is excluded. The radius is the root-mean-square distance of the cluster's points from its
    centroid.
    """
    radius = f"sqrt({' + '.join(f'var_pop({axis})' for axis in axes)})"
    magnitude = " + ".join(f"abs(avg({axis}))" for axis in axes)
    agg_exprs = [
        "count(*) AS n_points",
        *(
            f"avg({axis}) AS {name}"
            for axis, name in zip(axes, axis_names(len(axes), "centre"))
        ),
        f"if({radius} > ({magnitude}) * {FLOAT_TOLERANCE}, {radius}, 0) AS radius",
    ]
    clustered = labelled.where(f"cluster_id <> {NOISE}")
    return clustered.groupBy("cluster_id").agg(*map(F.expr, agg_exprs))


def nearest_cluster(
    points: DataFrame,
    profiles: DataFrame | Staged,
    key: str,
    axes: Sequence[str],
    max_scanned: int = MAX_SCANNED_CENTRES,
) -> DataFrame:
    """Add the nearest centroid's ``nearest_id``, its ``distance`` and the ``relative_distance``.

    Ties go to the lowest cluster id. The relative distance is null for a cluster of radius 0, and
    all three are null if there are no clusters. With up to ``max_scanned`` centroids, each point
    uses a linear scan; with more, a nearest-neighbour join is used.
    """
    profiles = stage(profiles)
    if profiles.rows <= max_scanned:
        matched = _nearest_by_scan(points, profiles.frame, axes)
    else:
        matched = points.join(
            _nearest_by_join(points, profiles, key, axes), key, "left"
        )
    return matched.selectExpr(
        *points.columns,
        "_best.cluster_id AS nearest_id",
        "_best.distance AS distance",
        f"try_divide(_best.distance, {_RADIUS_MULTIPLIER} * _best.radius) AS relative_distance",
    )


def _nearest_by_scan(
    points: DataFrame, profiles: DataFrame, axes: Sequence[str]
) -> DataFrame:
    centres = axis_names(len(axes), "centre")
    sq_distance = " + ".join(
        f"pow({axis} - p.{centre}, 2)" for axis, centre in zip(axes, centres)
    )
    candidate = f"struct(sqrt({sq_distance}) AS distance, p.cluster_id, p.radius)"
    enriched = points.withColumn(
        "_profiles", profiles.selectExpr("collect_list(struct(*))").scalar()
    )
    return enriched.withColumn(
        "_best", F.expr(f"array_min(transform(_profiles, p -> {candidate}))")
    )


def _nearest_by_join(
    points: DataFrame, profiles: Staged, key: str, axes: Sequence[str]
) -> DataFrame:
    centres = as_points(profiles.frame, "cluster_id", axis_names(len(axes), "centre"))
    nearest = nearest_neighbours(as_points(points, key, axes), centres, k=1).selectExpr(
        f"id AS {key}",
        "nearest[0].distance AS distance",
        "int(nearest[0].target) AS cluster_id",
    )
    enriched = lookup_join(nearest, profiles, "cluster_id")
    return enriched.selectExpr(key, "struct(distance, cluster_id, radius) AS _best")
