"""Assign documents to a weighted tree of regions, racks and shards by rendezvous hashing.

At each level, every child gets an exponentially distributed score from a hash of its path and the
document id, with rate equal to its weight, and the lowest score is selected (after Weil et al.,
"CRUSH", 2006). Selection is proportional to weight, and siblings' scores are independent. When a
weight changes, documents therefore only move into or out of the subtrees that contain it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.documents import doc_id, hash_to_uniform
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import materialize
from claimsieve.options import require_number
from claimsieve.sources.store import write_version

LEVELS = ("region", "rack", "shard")
_NODE_FIELDS = "name: string, path: string, weight: double"
_TREE_TYPE = f"array<struct<{_NODE_FIELDS}, below: array<struct<{_NODE_FIELDS}, below: array<struct<{_NODE_FIELDS}>>>>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Rack and region weights sum their shards' weights; 0 drains a shard."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Return equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing
    region increases the region's weight, which also moves some documents to its other shards.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(f"region{n // shards_per_region}", f"rack{n // shards_per_rack}", n)
        for n in range(n_shards)
    ]


def assign_shards(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``, which depend only on ``doc_id`` and the tree.

    No shuffle is required. Rows with equal ids, including nulls, are co-located regardless of their
    text. Existing columns with these names are overwritten; empty input gives empty output.
    """
    for shard in shards:
        require_number("weight", shard.weight)
    active_shards = [shard for shard in shards if shard.weight]
    if not active_shards or len({shard.shard for shard in shards}) < len(shards):
        raise ValueError(
            "shards must have different numbers, and some weight among them"
        )
    tree = F.from_json(
        F.lit(json.dumps(_build_subtrees(active_shards, LEVELS))), _TREE_TYPE
    )

    # During traversal, each level's column temporarily holds the index of the selected child.
    children, names = tree, {}
    for level in LEVELS:
        docs = docs.withColumn(level, _select_child_by_hash(children))
        selected = F.get(children, F.col(level))
        children, names[level] = selected["below"], selected["name"]
    return docs.withColumns({**names, "shard": names["shard"].cast("int")})


def assign_slots(
    sharded: DataFrame, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot``, the 0-based row number within each ``shard``, sorted by ``order_by``.

    Nulls sort first, and ties and duplicates get consecutive slots. A shard need not fit in one task.
    """
    rows = materialize(
        sharded.drop("slot").select(
            "shard",
            F.struct(*order_by, F.monotonically_increasing_id()).alias("place"),
            F.struct("*").alias("row"),
        )
    )
    return rank_rows(rows, ["place"], ["shard"]).selectExpr("row.*", "rank - 1 AS slot")


def write_shards(docs: DataFrame, shards: Sequence[Shard], path: str) -> str:
    """Publish the documents partitioned by ``region=/rack=/shard=``, and return the base directory.

    Adaptive query execution splits a large shard into several evenly sized files.
    """
    sharded = assign_shards(docs, shards).hint("rebalance", "shard")
    return write_version(sharded, path, partitionBy=list(LEVELS))


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: tuple = ()
) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards if levels else ():
        shards_by_node[str(getattr(shard, levels[0]))].append(shard)
    return [
        {
            "name": name,
            "path": json.dumps([*parent_path, name]),
            "weight": float(sum(shard.weight for shard in node_shards)),
            "below": _build_subtrees(node_shards, levels[1:], (*parent_path, name)),
        }
        for name, node_shards in sorted(shards_by_node.items())
    ]


def _select_child_by_hash(children: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        score = -F.log(hash_to_uniform(child["path"], doc_id())) / child["weight"]
        return F.struct(score.alias("wait"), index.alias("place"))

    return F.array_min(F.transform(children, score_child))["place"]
