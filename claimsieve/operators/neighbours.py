"""Exact nearest-neighbour join for low-dimensional points.

A k-d tree partitions space into tiles with roughly equal numbers of targets. Each query first
searches its own tile, which gives an upper bound on the distance to its true neighbours. It then
searches only the other tiles within that radius, and the results are merged. Tile boundaries come
from a sample, which never affects the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.operators.arrays import Batches, as_points, to_list_array, to_matrix
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import Staged, materialize, stage
from claimsieve.session import max_task_rows

TILE_ROWS = 4096

_MAX_TILES = 2**15
_SAMPLES_PER_TILE = 32
_BLOCK_ROWS = 64


def nearest_neighbours(
    queries: DataFrame, targets: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``k`` smallest ``(distance, target)`` pairs per query ``id``, as ``nearest``.

    Both inputs must have the ``as_points`` schema. The result is empty if there are no targets.
    """
    staged_targets = stage(targets)
    tile_tree = _build_tile_tree(staged_targets, tile_rows)
    tiled_targets = _assign_tiles(staged_targets.frame, tile_tree)

    candidates = _search(_assign_tiles(queries, tile_tree), tiled_targets, k)
    if tile_tree.halves:
        local_candidates = materialize(candidates)
        radius_expr = f"coalesce(get(distance, {k - 1}), double('inf')) AS reach"
        cross_tile_queries = _assign_tiles(
            local_candidates.selectExpr("id", "x", radius_expr), tile_tree
        )
        candidates = local_candidates.unionByName(
            _search(cross_tile_queries, tiled_targets, k)
        )
    merge_expr = "sort_array(flatten(collect_list(arrays_zip(distance, target))))"
    nearest = candidates.groupBy("id").agg(
        F.expr(f"slice({merge_expr}, 1, {k}) AS nearest")
    )
    return nearest.where("size(nearest) > 0")


def neighbour_distances(
    points: DataFrame, key: str, axes: Sequence[str], k: int = 4
) -> DataFrame:
    """Summarize the distances from each point to its ``k`` nearest other points.

    ``core_distance`` is the largest of those distances and ``mean_distance`` their mean. Both are
    null if there are fewer than ``k`` other points.
    """
    queries = materialize(as_points(points, key, axes))
    # Cap duplicates at k + 1 per location: only a point and its k neighbours can affect the result.
    duplicate_rank = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    targets = queries.withColumn("copy_no", duplicate_rank).where(f"copy_no <= {k + 1}")
    distance_sum = "aggregate(nearest, 0D, (so_far, other) -> so_far + other.distance)"
    return nearest_neighbours(queries, targets, k + 1).selectExpr(
        f"id AS {key}",
        f"get(nearest, {k}).distance AS core_distance",
        f"if(size(nearest) > {k}, {distance_sum} / {k}, NULL) AS mean_distance",
    )


class _KdNode:
    """A k-d tree node, split at the median until at most ``leaf_size`` points remain or all coincide."""

    def __init__(self, points: np.ndarray, indices: np.ndarray, leaf_size: int):
        self.rows, self.halves = indices, ()
        if (
            len(indices) > leaf_size
            and (widths := np.ptp(points[indices], axis=0)).any()
        ):
            self.axis = widths.argmax()
            coords = points[indices, self.axis]
            self.cut = max(np.median(coords), coords[coords > coords.min()].min())
            masks = (coords < self.cut, coords >= self.cut)
            self.rows = None
            self.halves = [_KdNode(points, indices[mask], leaf_size) for mask in masks]

    @property
    def label(self) -> int:
        """The unique ID of this leaf."""
        return int(self.rows[0]) if len(self.rows) else 0

    def homes(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[_KdNode, np.ndarray]]:
        """Yield each leaf with the indices of the points that fall inside it."""
        if len(indices) and not self.halves:
            yield self, indices
        elif len(indices):
            is_upper = points[indices, self.axis] >= self.cut
            yield from self.halves[0].homes(points, indices[~is_upper])
            yield from self.halves[1].homes(points, indices[is_upper])

    def others_in_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[_KdNode, np.ndarray]]:
        """Yield each leaf with the indices of outside points whose search radius reaches it."""
        all_indices = np.arange(len(points))
        stack = [
            (self, all_indices, np.zeros(points.shape), np.zeros(len(points), bool))
        ]
        while stack:
            node, indices, gaps, is_outside = stack.pop()
            in_range = np.linalg.norm(gaps, axis=1) <= radii[indices]
            indices = indices[in_range]
            gaps = gaps[in_range]
            is_outside = is_outside[in_range]
            if not node.halves:
                if is_outside.any():
                    yield node, indices[is_outside]
            elif len(indices):
                offset = points[indices, node.axis] - node.cut
                for child, crosses_split in zip(node.halves, (offset >= 0, offset < 0)):
                    child_gaps = gaps.copy()
                    child_gaps[crosses_split, node.axis] = offset[crosses_split]
                    stack.append(
                        (child, indices, child_gaps, is_outside | crosses_split)
                    )


def _build_tile_tree(targets: Staged, tile_rows: int) -> _KdNode:
    fraction = min(1.0, _SAMPLES_PER_TILE / max(tile_rows, targets.rows / _MAX_TILES))
    sample = np.array(
        [row.x for row in targets.frame.sample(fraction, seed=0).collect()]
    )
    return _KdNode(sample, np.arange(len(sample)), min(_SAMPLES_PER_TILE, tile_rows))


def _assign_tiles(points: DataFrame, tile_tree: _KdNode) -> DataFrame:
    """Assign each point to its own tile or, given a ``reach`` column, to other tiles in that radius."""
    has_radius = "reach" in points.columns

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            x = to_matrix(batch["x"])
            if has_radius:
                matches = list(tile_tree.others_in_reach(x, batch["reach"].to_numpy()))
            else:
                matches = list(tile_tree.homes(x, np.arange(len(x))))
            if matches:
                tile_ids = np.concatenate(
                    [np.full(len(indices), tile.label) for tile, indices in matches]
                )
                assigned = batch.select(["id", "x"]).take(
                    np.concatenate([indices for _, indices in matches])
                )
                yield assigned.append_column("tile", pa.array(tile_ids))

    return materialize(
        points.mapInArrow(assign_batches, "id bigint, x array<double>, tile bigint")
    )


def _search(tiled_queries: DataFrame, tiled_targets: DataFrame, k: int) -> DataFrame:
    """Find each query's nearest targets in its assigned tile, salting skewed tiles across tasks."""
    max_rows = max_task_rows(tiled_queries.sparkSession)
    salt_counts = stage(
        tiled_queries.groupBy("tile").agg(
            F.expr(f"ceil(count(*) / {max_rows}) AS n_parts")
        )
    )
    salted_queries = lookup_join(tiled_queries, salt_counts, "tile").selectExpr(
        "*", "pmod(xxhash64(id), n_parts) AS part"
    )
    salted_targets = lookup_join(tiled_targets, salt_counts, "tile").selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS part"
    )

    def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        distances, ids = _nearest_in_tile(queries, targets, k)
        is_found = np.isfinite(distances)
        result = queries.select(["id", "x"]).append_column(
            "distance", to_list_array(distances, is_found)
        )
        return result.append_column("target", to_list_array(ids, is_found))

    cogrouped = salted_queries.groupBy("tile", "part").cogroup(
        salted_targets.groupBy("tile", "part")
    )
    return cogrouped.applyInArrow(
        search_tile,
        "id bigint, x array<double>, distance array<double>, target array<bigint>",
    )


def _nearest_in_tile(
    queries: pa.Table, targets: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the two-phase search over small blocks of a tile. Missing neighbours get infinite distance."""
    best_distances = np.full((len(queries), k), np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    if not len(queries) or not len(targets):
        return best_distances, best_ids
    x = to_matrix(queries["x"])
    target_x = to_matrix(targets["x"])
    target_ids = targets["id"].to_numpy()
    tree = _KdNode(target_x, np.arange(len(target_x)), _BLOCK_ROWS)
    # The search radii are a view into best_distances, so they shrink as closer targets are found.
    block_queries = chain(
        tree.homes(x, np.arange(len(x))), tree.others_in_reach(x, best_distances[:, -1])
    )
    for block, indices in block_queries:
        block_distances = np.linalg.norm(
            x[indices, None] - target_x[block.rows], axis=2
        )
        distances = np.hstack([best_distances[indices], block_distances])
        ids = np.hstack(
            [best_ids[indices], np.tile(target_ids[block.rows], (len(indices), 1))]
        )
        top_k = np.lexsort((ids, distances))[:, :k]
        best_distances[indices] = np.take_along_axis(distances, top_k, axis=1)
        best_ids[indices] = np.take_along_axis(ids, top_k, axis=1)
    return best_distances, best_ids
