"""Exact low-dimensional DBSCAN (Ester et al., 1996) without enumerating all neighbour pairs.

With a fixed radius the number of neighbour pairs grows quadratically, so the algorithm uses a grid
(Gan and Tao, 2015) whose cells are small enough that all points in a cell are neighbours:

* A dense cell, with at least ``min_samples`` points, has only core points and is a single *unit*.
* Each point of a sparse cell is its own unit. Only these points need a neighbour count, and a
  bounded number of them lies near any point, so that join is linear in the input.
* Clusters are the connected components of the core units. Most dense cells are linked through one
  sample point each; only pairs that could still merge two clusters are examined further.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.arrays import as_points
from claimsieve.operators.graph import connected_components
from claimsieve.operators.grid import Grid
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import Staged, materialize, stage, stage_as_table
from claimsieve.options import require_number
from claimsieve.session import run_concurrently, max_task_rows

NOISE = -1

_CELL_PAIR_COLUMNS = ["src", "dst", "src_cell", "dst_cell"]


def dbscan(
    points: DataFrame | Staged,
    key: str,
    axes: Sequence[str],
    eps: float = 0.5,
    min_samples: int = 5,
) -> DataFrame:
    """Add ``cluster_id`` and ``point_kind`` to points that have a unique integer ``key``.

    A ``core`` point has at least ``min_samples`` points within ``eps``, itself included. Connected
    core points form clusters, numbered from 0 by their smallest core key. A ``border`` point takes
    the lowest cluster id among its core neighbours. All others are ``noise``, with cluster -1.
    """
    require_number("eps", eps, positive=True)
    require_number("min_samples", min_samples, whole=True, positive=True)
    grid = Grid(len(axes), float(eps))
    coords = as_points(stage(points).frame, key, axes, "struct(*) AS point")
    coords = coords.withColumn("cell", grid.cell())
    dense = stage(grid.summarize(coords).where(f"box.n >= {min_samples}"))
    gridded = lookup_join(
        coords, dense.select("cell", "box.first_id"), "cell", "left"
    ).selectExpr("*", "coalesce(first_id, id) AS unit", "first_id IS NOT NULL AS dense")
    neighbours, cell_pairs = run_concurrently(
        gridded.sparkSession,
        [
            lambda: _sparse_point_neighbours(gridded, grid, min_samples),
            lambda: _candidate_cell_pairs(dense, grid),
        ],
    )
    components = connected_components(_known_core_edges(neighbours, cell_pairs))
    return _assign_cluster_labels(
        gridded,
        _merge_linked_components(components, cell_pairs, gridded, grid),
        neighbours,
    )


def _sparse_point_neighbours(
    gridded: DataFrame, grid: Grid, min_samples: int
) -> Staged:
    """Return, for each point ``src`` in a sparse cell, the units that contain its neighbours."""
    sparse = stage(
        gridded.where("NOT dense").selectExpr("id AS src", "x AS src_x", "cell")
    )
    probes = sparse.derive(
        grid.spread_to_nearby_cells(sparse.frame), per_row=len(grid.steps)
    )
    return stage(
        lookup_join(gridded, probes, "cell")
        .where(grid.points_close("x", "src_x"))
        .groupBy("src", "unit", "dense")
        .count()
        .withColumn(
            "src_is_core", F.sum("count").over(Window.partitionBy("src")) >= min_samples
        )
    )


def _candidate_cell_pairs(dense: Staged, grid: Grid) -> Staged:
    """Return the pairs of dense cells that may contain neighbours, including self-pairs."""
    left = dense.frame.selectExpr(
        "cell", "cell AS src_cell", "box AS a", "box.first_id AS src"
    )
    right = dense.select("cell", "box AS b", "box.first_id AS dst")
    pairs = lookup_join(grid.spread_to_nearby_cells(left), right, "cell")
    return stage(
        _prune_by_bounding_box(
            pairs.where("src <= dst").withColumnRenamed("cell", "dst_cell"), grid
        )
    )


def _prune_by_bounding_box(pairs: DataFrame, grid: Grid) -> DataFrame:
    """Drop pairs with distant bounding boxes; set ``linked`` if the samples are neighbours."""
    return pairs.where(grid.boxes_close("a", "b")).select(
        *_CELL_PAIR_COLUMNS,
        grid.points_close("a.sample", "b.sample").alias("linked"),
        F.expr("double(a.n) * b.n AS comparisons"),
    )


def _known_core_edges(neighbours: Staged, cell_pairs: Staged) -> Staged:
    """Return edges between core units known to be neighbours, including a self-loop for each."""
    from_cores = neighbours.where("src_is_core").select("src", "unit AS dst", "dense")
    sparse_cores = from_cores.where("src = dst").select("dst", "true AS dst_is_core")
    edges = lookup_join(from_cores.frame, sparse_cores, "dst", "left").where(
        "dense OR dst_is_core"
    )
    cell_edges = cell_pairs.where("linked").select("src", "dst")
    return neighbours.derive(edges.select("src", "dst")).union(cell_edges)


def _merge_linked_components(
    components: Staged, pairs: Staged, gridded: DataFrame, grid: Grid
) -> Staged:
    """Merge components that are linked through points other than their cells' sample points."""
    labelled = pairs.frame
    for endpoint in ("src", "dst"):
        labels = components.select(
            f"node AS {endpoint}", f"component AS {endpoint}_component"
        )
        labelled = lookup_join(labelled, labels, endpoint)
    unresolved = stage(labelled.where("src_component <> dst_component"))
    if not unresolved.rows:
        return components
    new_edges = stage(_find_linked_cells(gridded, unresolved, grid))
    return (
        connected_components(new_edges.union(components))
        if new_edges.rows
        else components
    )


def _find_linked_cells(gridded: DataFrame, pairs: Staged, grid: Grid) -> DataFrame:
    """Return the cell pairs in which a point of one cell is a neighbour of a point of the other.

    Points are only compared directly when both cells are small. Larger cells are halved along every
    axis, and most subcell pairs are then resolved by their bounding boxes or sample points.
    """
    is_small = F.col("comparisons") <= max_task_rows(gridded.sparkSession)
    points = gridded.select("id", "x", "cell")
    edge_dfs = []
    for level in itertools.count(1):
        edge_dfs.append(_compare_points(pairs.where(is_small), points, grid))
        large_pairs = pairs.frame.where(~is_small).select(*_CELL_PAIR_COLUMNS)
        if large_pairs.isEmpty():
            break
        split_cells = large_pairs.selectExpr(
            "explode(array(src_cell, dst_cell)) AS cell"
        ).distinct()
        points = lookup_join(points, split_cells, "cell", "left_semi")
        points = materialize(points.withColumn("cell", grid.cell(level)))
        subcell_pairs = materialize(_subcell_pairs(large_pairs, points, grid))
        resolved = subcell_pairs.where("linked").select("src", "dst").distinct()
        edge_dfs.append(resolved)
        pairs = stage_as_table(
            lookup_join(subcell_pairs, resolved, ["src", "dst"], "left_anti")
        )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _compare_points(pairs: Staged, points: DataFrame, grid: Grid) -> DataFrame:
    def join_points(cell_col: str, coords_col: str) -> DataFrame:
        renamed = points.selectExpr(f"cell AS {cell_col}", f"x AS {coords_col}")
        return lookup_join(renamed, pairs, cell_col).select(
            *_CELL_PAIR_COLUMNS, coords_col
        )

    joined = join_points("src_cell", "a").join(
        join_points("dst_cell", "b"), _CELL_PAIR_COLUMNS
    )
    return joined.where(grid.points_close("a", "b")).select("src", "dst")


def _subcell_pairs(
    pairs: DataFrame, subcell_points: DataFrame, grid: Grid
) -> DataFrame:
    subcells = stage(
        grid.summarize(subcell_points).withColumn("parent", grid.parent_cell())
    )
    for cell_col, box_col in (("src_cell", "a"), ("dst_cell", "b")):
        children = subcells.select("parent", f"cell AS {cell_col}", f"box AS {box_col}")
        by_parent = pairs.withColumnRenamed(cell_col, "parent")
        pairs = lookup_join(by_parent, children, "parent").drop("parent")
    return _prune_by_bounding_box(pairs, grid)


def _assign_cluster_labels(
    gridded: DataFrame, components: Staged, neighbours: Staged
) -> DataFrame:
    """Label core points by their component, and border points by the lowest neighbouring one."""
    cores = components.select("node AS unit", "component")
    adjacent = lookup_join(neighbours.frame.where("NOT src_is_core"), cores, "unit")
    borders = neighbours.derive(
        adjacent.groupBy("src").min("component").toDF("unit", "touched")
    )
    roots = cores.where("unit = component").select("component")
    cluster_ranks = roots.derive(rank_rows(roots, ["component"]))

    labelled = lookup_join(gridded, cores, "unit", "left")
    labelled = lookup_join(labelled, borders, "unit", "left").selectExpr(
        "point",
        "coalesce(component, touched) AS component",
        "nvl2(component, 'core', nvl2(touched, 'border', 'noise')) AS point_kind",
    )
    return lookup_join(labelled, cluster_ranks, "component", "left").selectExpr(
        "point.*", f"coalesce(int(rank - 1), {NOISE}) AS cluster_id", "point_kind"
    )
