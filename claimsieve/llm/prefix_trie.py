"""Build a prefix trie over conversation turns to measure the savings from prefix sharing.

Conversations are sorted by their turns and split into shards of bounded size, so a common prefix
or a conversation with millions of duplicates simply spans more shards. Each shard is packed into a
double-array trie and traversed independently. Only nodes on the boundary paths between adjacent
shards are shared, and these are merged in a single aggregation.

To support conversations too long for one task, depths are also split into shard-sized *bands*.
Typical data has a single band. Multiple bands are processed bottom-up, each passing the aggregates
of its top-level nodes to the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.batches import map_texts
from claimsieve.llm.trie_shards import (
    MEMBER_COLUMNS,
    PARTIAL_NODE_SCHEMA,
    SHARD_SCHEMA,
    pack_shards,
    traverse_shards,
)
from claimsieve.operators.arrays import Batches
from claimsieve.operators.joins import lookup_join
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import (
    materialize,
    stage,
    stage_and_observe,
    stage_as_table,
)
from claimsieve.options import require_number
from claimsieve.session import shuffle_partitions

_SUM_COLUMNS = "n_convs", "n_children", "n_leaves", "saved_tokens"
_NODE_COLUMNS = "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "ends_sha256"
_CHILD_AGGREGATES = {
    "children_below": "1L",
    "leaves_below": "n_leaves",
    "saved_below": "saved_tokens",
}
_DIGESTS_PER_BATCH = 4096


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 2**16,
) -> DataFrame:
    """Return one row per distinct prefix of turns, including the empty root at ``depth`` 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list a
    ``conv_id`` with no turns. ``tokens`` computes a turn's length from its role and text (default:
    code points). A node's *members* are the conversations with that prefix. Output columns:

    * ``conv_id``: the smallest member id, which with ``depth`` is the node's key;
    * ``parent_conv_id``: the ``conv_id`` of the parent node;
    * ``n_convs``, ``n_children``, ``n_leaves``: counts of members, children and subtree leaves;
    * ``saved_tokens``: duplicate tokens in the subtree, including the node itself;
    * ``ends_sha256``: the hash of the sorted, comma-separated ids of members ending at the node.

    Turns are ordered by ``turn`` (nulls first), then role and text; duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and with no conversations there is no root. Texts of any length are
    hashed before shuffling, and turns are compared by a 128-bit hash. Each task holds about
    ``shard_turns`` turns.
    """
    require_number("shard_turns", shard_turns, whole=True, positive=True)
    numbered = _number_turns(turns, F.length("text") if tokens is None else tokens)
    bands, [max_band] = stage_and_observe(
        _group_into_bands(numbered, conversations, shard_turns),
        ["coalesce(max(band), 0)"],
    )
    paths = _anchor_bands(bands.frame, shard_turns)
    nodes, child_totals = [], None
    for band in range(max_band, -1, -1):
        members = paths.where(F.col("band") == band)
        if child_totals is None:
            members = members.withColumns(
                dict.fromkeys(_CHILD_AGGREGATES, F.expr("0L"))
            )
        else:
            members = members.join(child_totals, "conv_id", "left").fillna(
                0, list(_CHILD_AGGREGATES)
            )
        band_nodes = _merge_partial_nodes(_build_partial_nodes(members, shard_turns))
        nodes.append(
            band_nodes.withColumn("depth", F.col("depth") + band * shard_turns)
        )
        # Pass each top-level node's totals to the band above, keyed by its smallest member id.
        total_exprs = (f"{expr} AS {name}" for name, expr in _CHILD_AGGREGATES.items())
        child_totals = band_nodes.where("depth = 0").selectExpr("conv_id", *total_exprs)
    return _with_parent_ids(reduce(DataFrame.union, nodes))


def _number_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``digest`` and ``tokens``."""
    normalized = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "struct(turn) AS place",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    digest = F.expr(
        "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS digest"
    )
    turn_key = ["conv_id", "place"]
    rows = stage(
        normalized.select(
            *turn_key,
            digest,
            F.coalesce(tokens.cast("bigint"), F.lit(0)).alias("tokens"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    # Only re-read and sort texts where rows with different content share a turn key.
    key_stats = rows.frame.groupBy(*turn_key).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(xxhash64(digest)) < max(xxhash64(digest)) AS contested"),
    )
    conflicts = stage(key_stats.where("contested"))
    sort_cols = ["place", "row_no"]
    if conflicts.rows:
        conflicting_turns = lookup_join(
            normalized, conflicts, turn_key, "left_semi", "n_rows"
        ).distinct()
        ranked = rank_rows(conflicting_turns, [*turn_key, "role", "text"]).select(
            *turn_key, digest, "rank"
        )
        rows = stage(lookup_join(rows.frame, ranked, [*turn_key, "digest"], "left"))
        sort_cols.insert(1, "rank")
    numbered = rank_rows(rows, sort_cols, ["conv_id"], "depth")
    return numbered.select("conv_id", "depth", "digest", "tokens")


def _group_into_bands(
    numbered: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Collect turn hashes (``marks``) and ``tokens`` per conversation and ``band``. Turn 0 is the root."""
    root_struct = "struct(0L AS depth, X'' AS digest, 0L AS tokens)"
    turn_struct = "struct(depth, digest, tokens)"
    prepend_root = f"inline(if(depth = 1, array({root_struct}, {turn_struct}), array({turn_struct})))"
    steps = numbered.selectExpr("conv_id", prepend_root)
    if conversations is not None:
        conv_ids = (
            conversations.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        steps = steps.union(
            conv_ids.selectExpr("conv_id", f"inline(array({root_struct}))")
        )
    hash_expr = "array(xxhash64(1, depth, digest), xxhash64(2, digest, depth))"
    return (
        steps.withColumn("mark", F.expr(hash_expr))
        .groupBy("conv_id", F.expr(f"depth DIV {band_turns} AS band"))
        .agg(F.expr("sort_array(collect_set(struct(depth, mark, tokens))) AS steps"))
        .selectExpr("conv_id", "band", "steps.mark AS marks", "steps.tokens")
    )


def _anchor_bands(bands: DataFrame, band_turns: int) -> DataFrame:
    """Prefix each band's ``path`` with the hash of its parent node, and add an ``is_last`` flag."""
    band_window = Window.partitionBy("conv_id").orderBy("band")
    hash_halves = [
        f"aggregate(marks, 0L, (sum, mark) -> sum ^ mark[{i}]) AS half{i}"
        for i in (0, 1)
    ]
    long_conv_bands = bands.where(f"band > 0 OR size(marks) = {band_turns}")
    parent_hash = (
        F.bit_xor(half).over(band_window).bitwiseXOR(F.col(half))
        for half in ("half0", "half1")
    )
    anchors = long_conv_bands.selectExpr("conv_id", "band", *hash_halves).select(
        "conv_id",
        "band",
        F.array(*parent_hash).alias("anchor"),
        F.lead("band").over(band_window).alias("next_band"),
    )
    return lookup_join(bands, anchors, ["conv_id", "band"], "left").selectExpr(
        "conv_id",
        "band",
        "concat(coalesce(anchor, array(0L, 0L)), flatten(marks)) AS path",
        "concat(array(0L), tokens) AS tokens",
        "next_band IS NULL AS is_last",
    )


def _build_partial_nodes(members: DataFrame, shard_turns: int) -> DataFrame:
    """Sort the paths, pack them into shards, and traverse each shard."""
    sort_cols = "path", F.desc("is_last"), "conv_id"
    n_partitions = shuffle_partitions(members.sparkSession)
    partitioned = members.select("path", "tokens", *MEMBER_COLUMNS).repartitionByRange(
        n_partitions, *sort_cols
    )
    pack = partial(pack_shards, shard_turns=shard_turns)
    packed = map_texts(partitioned.sortWithinPartitions(*sort_cols), pack, SHARD_SCHEMA)
    shards = stage_as_table(
        packed.withColumn("shard", F.monotonically_increasing_id())
    ).frame

    # Give each shard the last path of the previous shard and the first path of the next one.
    boundaries = rank_rows(
        stage(shards.select("shard", "first_path", "last_path")), ["shard"]
    )
    shifted_boundaries = boundaries.selectExpr(
        """stack(3, rank, shard, NULL, NULL, rank + 1, NULL, last_path, NULL,
            rank - 1, NULL, NULL, first_path) AS (rank, shard, previous, next)"""
    )
    neighbours = shifted_boundaries.groupBy("rank").agg(
        F.expr("max(shard) AS shard"),
        *(
            F.expr(f"coalesce(max({side}), array()) AS {side}")
            for side in ("previous", "next")
        ),
    )
    with_neighbours = lookup_join(shards, neighbours, "shard").drop(*boundaries.columns)
    return stage_as_table(
        map_texts(with_neighbours, traverse_shards, PARTIAL_NODE_SCHEMA)
    ).frame


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate partial nodes by ``name``. Unnamed nodes are already complete and skip the shuffle."""
    shared = partial_nodes.where("size(name) > 0")
    merged = shared.groupBy("name", "parent", "depth").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    # SHA-256 is sequential, so stream each node's ids through it in order, one row per shard.
    ends = shared.select("name", "first_end", "ends").repartition("name")
    digests = map_texts(
        ends.sortWithinPartitions("name", "first_end"),
        _hash_ends,
        "name array<bigint>, ends_sha256 string",
    )
    merged = materialize(merged.join(digests, "name"))
    unshared = partial_nodes.where("size(name) = 0").withColumn(
        "ends_sha256", F.sha2("ends", 256)
    )
    return merged.union(unshared.select(merged.columns))


def _hash_ends(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, node_rows in groupby(rows, itemgetter("name")):
            digest = hashlib.sha256()
            for i, ids in enumerate(filter(None, map(itemgetter("ends"), node_rows))):
                digest.update(f",{ids}".encode() if i else ids.encode())
            yield {"name": name, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Look up ``parent_conv_id`` for the children of merged nodes, whose fan-out is unbounded."""
    parents = nodes.where("size(name) > 0").selectExpr(
        "name AS parent", "conv_id AS parent_conv_id", "n_children AS n"
    )
    children = nodes.where("size(parent) > 0").drop("parent_conv_id")
    resolved = lookup_join(children, parents, "parent", "left", "n")
    return resolved.select(*_NODE_COLUMNS).union(
        nodes.where("size(parent) = 0").select(*_NODE_COLUMNS)
    )
