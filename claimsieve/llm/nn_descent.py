"""Build an approximate nearest-neighbour graph of the links above a cosine similarity threshold.

NN-descent (Dong, Charikar and Li, 2011) assumes that a neighbour's neighbour is likely to be a
neighbour too. Each pass samples every node's neighbours and reverse neighbours, compares them
pairwise, and keeps the top candidates per node. As in later implementations, candidates also come
from blocks of nodes grouped by random projections, which initializes the search and helps it escape
local optima.

Only the first two passes, and any pass after a failed recall audit, process all nodes. The others
shuffle only the *active* nodes, whose lists gained a link or capacity, and their neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.vector_blocks import CANDIDATE_SCHEMA, audit_tile, project, propose
from claimsieve.llm.vector_tiles import compare_in_tiles
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import LoopState, Staged, stage, stage_as_table
from claimsieve.options import require_number
from claimsieve.session import shuffle_partitions

_EMPTY_NEIGHBOURS_SQL = "CAST(array() AS array<struct<cosine: double, other: bigint>>)"
_CAPACITY_GROWTH_FACTOR = 4
_CONVERGENCE_RATIO = 1.002
_AUDIT_SAMPLE_FRACTION = 0.02
_LEAF_SIZE = 64


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for an NN-descent search.

    Each neighbour list starts with a capacity of ``neighbours``. It is *saturated* when it is full
    and every entry is a link, and then grows, up to ``max_neighbours``. Only links between two
    unsaturated nodes count towards convergence, because a dense cluster fills its lists at once.
    The search stops when a pass grows no list and adds almost no such links, and an audit shows
    that their recall is at least ``min_recall``. It fails if that takes more than ``max_passes``.
    The audit compares 2% of the nodes, or about ``audit_size`` if that is more, against all others.
    The sample size is quadrupled until it includes a link between unsaturated nodes.
    """

    threshold: float = 0.9
    neighbours: int = 6
    max_neighbours: int = 64
    min_recall: float = 0.97
    audit_size: int = 2000
    max_passes: int = 30

    def __post_init__(self):
        for name in ("neighbours", "max_neighbours", "audit_size", "max_passes"):
            require_number(name, getattr(self, name), whole=True, positive=True)
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"threshold must lie between 0 and 1, not {self.threshold}"
            )
        if self.neighbours > self.max_neighbours:
            raise ValueError("neighbours must not exceed max_neighbours")


@dataclass(frozen=True)
class NeighbourGraph:
    """Search result: ``links`` from ``node`` to ``other``, extra edges (``ties``) between nodes
    connected through links, and the nodes still ``saturated`` at the maximum list size.

    ``truth`` holds the audited nodes that have links, with their total link weight as ``n_true``.
    ``recall`` is measured on links between unsaturated nodes, and is 1 if there are none.
    """

    links: DataFrame
    ties: DataFrame
    saturated: DataFrame
    truth: Staged
    recall: float


def build_neighbour_graph(nodes: Staged, settings: NNDescentSettings) -> NeighbourGraph:
    """Build the graph from rows with a unique, positive ``node`` id and a valid ``vector``.

    The optional ``weight`` column is the number of identical vectors that a node represents.
    """
    if "weight" not in nodes.frame.columns:
        nodes = nodes.select("*", "1L AS weight")
    audit = _RecallAudit(nodes, settings)
    n_projections = _projections_per_pass(nodes.rows, settings.threshold)
    state = nodes.select(
        "node",
        "vector",
        f"{settings.neighbours} AS capacity",
        "-2D AS bar",
        "0 AS n_links",
        f"{_EMPTY_NEIGHBOURS_SQL} AS neighbours",
    )
    loop = LoopState()
    tie_dfs = []
    recall = 0.0
    last_full_pass = 1
    for pass_index in range(settings.max_passes):
        seeds = range(pass_index * n_projections, (pass_index + 1) * n_projections)
        candidates_df = _run_local_joins(
            state, seeds, settings, only_active=pass_index > last_full_pass
        )
        tie_dfs.append(candidates_df.where("cosine IS NULL").drop("cosine"))
        state = loop.advance(
            _resize_neighbour_lists(
                _keep_best(state.frame, candidates_df, settings), settings
            )
        )

        if pass_index == 0 or not state.frame.where("enlarged").isEmpty():
            continue
        links = state.frame.selectExpr(
            "node", "explode(slice(neighbours.other, 1, n_links)) AS other", "earlier"
        ).selectExpr("node", "other", "array_contains(earlier, other) AS known")
        saturated = state.derive(state.frame.where("n_links = capacity").select("node"))
        unsaturated_links = lookup_join(links, saturated, "node", "left_anti")
        unsaturated_links = lookup_join(
            unsaturated_links, saturated.select("node AS other"), "other", "left_anti"
        )
        n_links, n_known_links = unsaturated_links.selectExpr(
            "count(*)", "count_if(known)"
        ).first()
        if n_links <= n_known_links * _CONVERGENCE_RATIO:
            recall = audit.recall(unsaturated_links, saturated)
            if recall >= settings.min_recall:
                links = links.drop("known")
                ties = reduce(DataFrame.union, tie_dfs)
                return NeighbourGraph(links, ties, saturated.frame, audit.truth, recall)
            last_full_pass = pass_index + 1
    raise RuntimeError(
        f"Not settled after {settings.max_passes} passes, at recall {recall:.3f}"
    )


class _RecallAudit:
    """Ground truth for a sample of nodes, which is expanded until recall can be estimated."""

    def __init__(self, nodes: Staged, settings: NNDescentSettings):
        self._nodes = nodes
        self._threshold = settings.threshold
        self._size = max(
            settings.audit_size, math.ceil(_AUDIT_SAMPLE_FRACTION * nodes.rows)
        )
        self.truth = self._examine(0, self._size)

    def recall(self, unsaturated_links: DataFrame, saturated: Staged) -> float:
        """Return the mean recall per audited node, over links between unsaturated nodes."""
        while True:
            estimate = _estimate_recall(
                self._nodes, unsaturated_links, saturated, self.truth, self._threshold
            )
            if estimate is not None or self._size >= self._nodes.rows:
                return 1.0 if estimate is None else estimate
            self.truth = self.truth.union(
                self._examine(self._size, _CAPACITY_GROWTH_FACTOR * self._size)
            )
            self._size *= _CAPACITY_GROWTH_FACTOR

    def _examine(self, start: int, end: int) -> Staged:
        nodes_df = self._nodes.frame
        bucket = F.pmod(F.xxhash64("node"), F.lit(max(self._nodes.rows, 1)))
        return _compute_exact_links(
            nodes_df.where(bucket.between(start, end - 1)), nodes_df, self._threshold
        )


def _projections_per_pass(n_nodes: int, threshold: float) -> int:
    """Return the projection count for one expected collision per pass at the threshold."""
    same_side_probability = 1 - math.acos(threshold) / math.pi
    return max(
        2, math.ceil(same_side_probability ** -math.log2(1 + n_nodes / _LEAF_SIZE))
    )


def _run_local_joins(
    state: Staged, seeds: range, settings: NNDescentSettings, only_active: bool
) -> DataFrame:
    """Generate candidates by comparing nodes within each neighbourhood and projection block.

    Both are range-partitioned and sorted together, so skewed groups, such as a hub's reverse
    neighbours or a cluster of near-duplicates, are split into blocks like any other.
    """
    member_columns = "node", "vector", "capacity", "bar"
    salt = seeds.start
    hashed_ids_sql = f"transform(neighbours.other, id -> struct(xxhash64({salt}, node, id), id AS id))"
    lists = (state.where("active") if only_active else state).frame.withColumn(
        "sample",
        F.expr(f"slice(sort_array({hashed_ids_sql}).id, 1, {settings.neighbours})"),
    )
    reverse_df = lists.selectExpr(
        *member_columns, "explode(array_append(sample, node)) AS group"
    )
    sampled_edges = lists.selectExpr("node AS group", "explode(sample) AS node")
    members = state.select(*member_columns)
    if only_active:
        sampled_ids = sampled_edges.select("node").distinct()
        members = stage(lookup_join(members.frame, sampled_ids, "node", "left_semi"))
    forward_df = lookup_join(sampled_edges, members, "node")
    neighbourhoods = reverse_df.unionByName(forward_df).withColumn(
        "position", F.xxhash64(F.lit(salt), "group", "node")
    )
    blocks = lists.select(*member_columns).mapInArrow(
        partial(project, seeds=seeds), neighbourhoods.schema
    )

    sort_keys = ("group", "position", "node")
    n_partitions = shuffle_partitions(lists.sparkSession)
    partitioned_df = blocks.union(neighbourhoods).repartitionByRange(
        n_partitions, *sort_keys
    )
    compare = partial(propose, threshold=settings.threshold)
    return stage_as_table(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            compare, CANDIDATE_SCHEMA
        )
    ).frame


def _keep_best(
    lists: DataFrame, offered: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Merge candidates into the lists. The top-k limit applies pre-shuffle to reduce hub skew."""
    similarity_window = Window.partitionBy("node").orderBy(
        F.desc("cosine"), F.desc("other")
    )
    top_k_df = (
        offered.dropna()
        .unionByName(lists.selectExpr("node", "inline(neighbours)"))
        .groupBy("node", "other")
        .agg(F.expr("max(cosine) AS cosine"))
        .withColumn("place", F.row_number().over(similarity_window))
        .where(F.col("place") <= settings.max_neighbours)
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(cosine, other)), false) AS best"))
    )
    top_neighbours = F.expr(
        f"slice(coalesce(best, {_EMPTY_NEIGHBOURS_SQL}), 1, capacity)"
    )
    lists = lists.withColumn("earlier", F.col("neighbours.other"))
    return lists.join(top_k_df, "node", "left").withColumn("neighbours", top_neighbours)


def _resize_neighbour_lists(lists: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Update each list's link count, ``capacity`` and cosine cutoff for new entries (``bar``)."""
    links = F.filter(
        "neighbours", lambda neighbour: neighbour["cosine"] >= settings.threshold
    )
    should_grow_sql = f"n_links = capacity AND capacity < {settings.max_neighbours}"
    new_capacity_sql = (
        f"least({_CAPACITY_GROWTH_FACTOR} * capacity, {settings.max_neighbours})"
    )
    return lists.withColumns(
        {"n_before": F.col("n_links"), "n_links": F.size(links)}
    ).selectExpr(
        "node",
        "vector",
        "neighbours",
        "earlier",
        "n_links",
        f"{should_grow_sql} AS enlarged",
        f"n_links > n_before OR {should_grow_sql} AS active",
        f"if({should_grow_sql}, {new_capacity_sql}, capacity) AS capacity",
        f"if({should_grow_sql}, -2, coalesce(try_element_at(neighbours.cosine, capacity), -2)) AS bar",
    )


def _compute_exact_links(
    queries_df: DataFrame, corpus_df: DataFrame, threshold: float
) -> Staged:
    """Find by brute force the query nodes that have links, with their total link weight."""
    columns = "node", "vector", "weight", "size(vector) AS dimension"
    combined_df = queries_df.selectExpr(*columns, "true AS is_query").union(
        corpus_df.selectExpr(*columns, "false")
    )
    count_links = partial(audit_tile, threshold=threshold)
    counts_df = compare_in_tiles(
        combined_df, ["dimension"], count_links, "node bigint, n_true bigint"
    )
    return stage(counts_df.groupBy("node").agg(F.expr("sum(n_true) AS n_true")))


def _estimate_recall(
    nodes: Staged,
    unsaturated_links: DataFrame,
    saturated: Staged,
    ground_truth: Staged,
    threshold: float,
) -> float | None:
    """Average the recall of links between unsaturated nodes over audited nodes that have any."""
    if not saturated.frame.isEmpty():
        unsaturated_df = lookup_join(nodes.frame, saturated, "node", "left_anti")
        audited_df = lookup_join(unsaturated_df, ground_truth, "node", "left_semi")
        ground_truth = _compute_exact_links(audited_df, unsaturated_df, threshold)
    audited_links = lookup_join(unsaturated_links, ground_truth, "node", "left_semi")
    weighted_links = lookup_join(
        audited_links, nodes.select("node AS other", "weight"), "other"
    )
    found_weights = weighted_links.groupBy("node").agg(F.expr("sum(weight) AS linked"))
    audited_df = ground_truth.frame.join(found_weights, "node", "left")
    return audited_df.selectExpr("avg(nvl(linked, 0) / n_true)").first()[0]
