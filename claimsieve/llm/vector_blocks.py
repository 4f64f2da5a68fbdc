"""Task-level operations on bounded blocks of vectors. Cosine similarities use double precision."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.batches import iter_chunks, iter_runs
from claimsieve.operators.arrays import Batches, to_matrix

CANDIDATE_SCHEMA = "node bigint, other bigint, cosine double"
# Exceeds the rounding error of an angle computed from a cosine.
ANGLE_TOLERANCE = 1e-5
_CODE_BITS, _BLOCK_SIZE = 62, 128


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit length, avoiding overflow and underflow."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by ``vector`` dimension, and yield each with its L2-normalized vectors."""
    for chunk in iter_chunks(batches, "vector", 2**20):
        dimensions = chunk["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            batch = chunk.filter(dimensions == dimension)
            yield batch, l2_normalize(batch["vector"])


def project(batches: Batches, seeds: range) -> Batches:
    """Emit each row once per seed, with a ``group`` and a random-hyperplane LSH ``position``."""
    for batch, unit_vectors in split_by_dimension(batches):
        for seed in seeds:
            hyperplanes = np.random.default_rng(seed).normal(
                size=(unit_vectors.shape[1], _CODE_BITS)
            )
            lsh_codes = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(_CODE_BITS))
            grouped = batch.append_column(
                "group", pa.array(np.full(len(batch), -1 - seed))
            )
            yield grouped.append_column("position", pa.array(lsh_codes))


def propose(batches: Batches, threshold: float) -> Batches:
    """Generate nearest-neighbour candidates by comparing consecutive rows of a ``group`` in blocks.

    A row gets at most ``capacity`` candidates per block, all with a similarity above its ``bar``.
    A full neighbour list could hide an edge between two dense clusters, so blocks of LSH groups also
    emit a spanning forest of their edges, as candidates with a null cosine.
    """
    for batch, unit_vectors in split_by_dimension(batches):
        column_names = "node", "group", "capacity", "bar"
        # Deduplicate mutual neighbours, which appear in each other's group as two consecutive rows.
        is_first = np.append(
            True, (np.diff(batch["node"]) != 0) | (np.diff(batch["group"]) != 0)
        )
        nodes, groups, capacities, cutoffs = (
            batch[name].to_numpy()[is_first] for name in column_names
        )
        unit_vectors = unit_vectors[is_first]
        candidates = []
        for group_start, group_end in iter_runs(groups):
            for start in range(group_start, group_end, _BLOCK_SIZE):
                block = slice(start, min(start + _BLOCK_SIZE, group_end))
                ids = nodes[block]
                cosines = unit_vectors[block] @ unit_vectors[block].T
                if groups[start] < 0:
                    children, roots = _spanning_forest(cosines >= threshold)
                    candidates.append(
                        (ids[children], ids[roots], np.full(len(children), np.nan))
                    )
                np.fill_diagonal(cosines, -np.inf)
                order = np.argsort(-cosines, axis=1)
                sorted_cosines = np.take_along_axis(cosines, order, axis=1)
                within_capacity = np.arange(len(ids)) < capacities[block, None]
                is_candidate = within_capacity & (sorted_cosines > cutoffs[block, None])
                candidates.append(
                    (
                        ids[is_candidate.nonzero()[0]],
                        ids[order[is_candidate]],
                        sorted_cosines[is_candidate],
                    )
                )
        node, other, cosine = map(np.concatenate, zip(*candidates))
        cosine = pa.array(cosine, mask=np.isnan(cosine))
        yield pa.record_batch({"node": node, "other": other, "cosine": cosine})


def audit_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Sum the ``weight`` of each query's neighbours in the tile, omitting queries that have none."""
    queries, targets = _split_queries_and_targets(tile)
    totals = np.zeros(len(queries), np.int64)
    for block, adjacency in _adjacency_blocks(queries, targets, threshold):
        totals[block] = adjacency @ targets["weight"].to_numpy()
    return pa.table({"node": queries["node"], "n_true": totals}).filter(totals > 0)


def measure_angles(batches: Batches) -> Batches:
    """Replace ``centre`` with each vector's ``angle`` to it, or pi if the centre has no direction."""
    for batch, unit_vectors in split_by_dimension(batches):
        cosines = (unit_vectors * l2_normalize(batch["centre"])).sum(axis=1)
        angles = np.arccos(np.nan_to_num(cosines, nan=-1).clip(-1, 1))
        yield batch.drop_columns("centre").append_column("angle", pa.array(angles))


def reach_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find the rows outside each dense cluster (``crowd``) that may have an edge into it.

    The queries are the cluster centroids. By the triangle inequality, rows farther away than the
    cluster's ``radius`` plus the threshold angle can be pruned.
    """
    centroids, targets = _split_queries_and_targets(tile)
    is_candidate = np.zeros((len(centroids), len(targets)), bool)
    if is_candidate.size:
        max_angles = (
            centroids["radius"].to_numpy() + np.arccos(threshold) + ANGLE_TOLERANCE
        )
        min_cosines = np.where(max_angles < np.pi, np.cos(max_angles), -np.inf)
        out_of_range = (
            l2_normalize(centroids["vector"]) @ l2_normalize(targets["vector"]).T
            < min_cosines[:, None]
        )
        same_component = (
            centroids["node"].to_numpy()[:, None] == targets["component"].to_numpy()
        )
        is_candidate = ~(
            out_of_range | (same_component & targets["saturated"].to_numpy())
        )
    centroid_indices, target_indices = is_candidate.nonzero()
    candidates = targets.select(
        ["component", "node", "vector", "weight", "saturated"]
    ).take(target_indices)
    return candidates.add_column(0, "crowd", centroids["node"].take(centroid_indices))


def weigh_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the total ``weight`` of each row's neighbours in the tile, its cluster and its component.

    A saturated row's edges are counted where it is a query, so they count as 0 where it is a target.
    """
    queries, targets = _split_queries_and_targets(tile)
    query_totals = np.zeros(len(queries), np.int64)
    target_totals = np.zeros(len(targets), np.int64)
    for block, adjacency in _adjacency_blocks(queries, targets, threshold):
        query_totals[block] = adjacency @ targets["weight"].to_numpy()
        target_totals += queries["weight"].to_numpy()[block] @ adjacency
    rows = pa.concat_tables([queries, targets]).select(["node", "crowd", "component"])
    totals = np.append(
        query_totals, np.where(targets["saturated"].to_numpy(), 0, target_totals)
    )
    edges = rows.rename_columns(["node", "src", "dst"]).add_column(
        1, "linked", pa.array(totals)
    )
    return edges.filter(np.append(query_totals, target_totals) > 0)


def _split_queries_and_targets(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))


def _adjacency_blocks(
    queries: pa.Table, targets: pa.Table, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block of queries with its query-by-target adjacency matrix."""
    if len(queries) and len(targets):
        query_ids = queries["node"].to_numpy()
        target_ids = targets["node"].to_numpy()
        query_vectors = l2_normalize(queries["vector"])
        target_vectors = l2_normalize(targets["vector"])
        for start in range(0, len(query_ids), _BLOCK_SIZE):
            block = slice(start, start + _BLOCK_SIZE)
            yield block, (query_vectors[block] @ target_vectors.T >= threshold) & (
                query_ids[block, None] != target_ids
            )


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root rows and their roots, the lowest index in each connected component."""
    indices = roots = np.arange(len(adjacency))
    while (
        (neighbour_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(neighbour_roots, roots)
    return indices[roots < indices], roots[roots < indices]
