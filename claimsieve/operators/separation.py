"""Cluster separation and agreement metrics, computed without a pairwise join of the points."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.numbers import FLOAT_TOLERANCE
from claimsieve.operators.arrays import as_points
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.neighbours import nearest_neighbours
from claimsieve.operators.staging import stage


def silhouettes(
    points: DataFrame, id_col: str, group_col: str, axes: Sequence[str]
) -> DataFrame:
    """Return ``n_points`` and the mean ``silhouette`` per group, using squared distances.

    ``group_col`` must be an integer column. A point's mean squared distance to a group equals its
    squared distance to the centroid plus the group's variance. Adding the standard deviation as an
    extra dimension therefore turns finding the closest other group into a nearest-neighbour search.

    A point scores 0 if it is the only one in its group or its distances are effectively zero. The
    silhouette is null if there is only one group.
    """
    centroids = stage(
        points.groupBy(group_col).agg(
            F.expr("count(*) AS n_points"),
            *(F.expr(f"avg({axis}) AS mean_{axis}") for axis in axes),
            F.expr(
                f"sqrt({' + '.join(f'var_pop({axis})' for axis in axes)}) AS deviation"
            ),
        )
    )
    augmented = as_points(
        centroids.frame, group_col, [*(f"mean_{axis}" for axis in axes), "deviation"]
    )
    nearest = nearest_neighbours(
        as_points(points, id_col, [*axes, "0"]), augmented, k=2
    )
    centroid_sq_dist = " + ".join(f"pow({axis} - mean_{axis}, 2)" for axis in axes)
    tolerance = (
        f"pow({FLOAT_TOLERANCE} * ({' + '.join(f'abs({axis})' for axis in axes)}), 2)"
    )
    distance_exprs = {
        "a": f"try_divide(({centroid_sq_dist} + pow(deviation, 2)) * n_points, n_points - 1)",
        "b": f"pow(get(filter(nearest, it -> it.target <> {group_col}), 0).distance, 2)",
    }
    score_expr = f"if(n_points > 1 AND greatest(a, b) > {tolerance}, (b - a) / greatest(a, b), 0)"
    return (
        lookup_join(points, centroids, group_col, frequency="n_points")
        .join(nearest.withColumnRenamed("id", id_col), id_col)
        .withColumns({name: F.expr(expr) for name, expr in distance_exprs.items()})
        .groupBy(group_col, "n_points")
        .agg(F.expr(f"avg(nvl2(b, {score_expr}, NULL)) AS silhouette"))
    )


def adjusted_rand_index(overlaps: DataFrame, one: str, other: str) -> float:
    """Compute the adjusted Rand index of two groupings (Hubert and Arabie, 1985).

    ``overlaps`` is their contingency table, with a ``count`` per combination of labels. The index
    is 1 for identical groupings and close to 0 for independent ones.
    """

    def count_pairs(*group_cols: str) -> int:
        sizes = overlaps.groupBy(*group_cols).agg(
            F.expr("CAST(sum(count) AS decimal(18)) AS n")
        )
        return int(sizes.selectExpr("coalesce(sum(n * (n - 1)), 0)").first()[0])

    pairs_both = count_pairs(one, other)
    pairs_a = count_pairs(one)
    pairs_b = count_pairs(other)
    if pairs_both == pairs_a == pairs_b:
        return 1.0
    expected = Fraction(pairs_a * pairs_b, count_pairs())
    return float((pairs_both - expected) / (Fraction(pairs_a + pairs_b, 2) - expected))
