"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, and sets made mostly of shingles that occur nowhere
   else are filtered out. The remaining sets are the *nodes*.
2. Each node's shingles are sorted by ascending frequency for prefix filtering: two similar nodes
   must share a shingle among their first few, their *prefixes*.
3. The nodes are indexed in shards of bounded size. Each node is routed as a query to the shards
   that share a prefix shingle with it, and those shards are searched with DivideSkip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.divide_skip import LINK_SCHEMA, search_shard
from claimsieve.llm.documents import doc_key, select_kept_documents
from claimsieve.llm.shingles import filter_candidate_sets, with_set_keys, with_shingles
from claimsieve.operators.graph import connected_components
from claimsieve.operators.joins import lookup_join, salted_join
from claimsieve.operators.ordering import rank_rows, running_total
from claimsieve.operators.staging import Staged, materialize, stage, stage_as_table
from claimsieve.options import require_number
from claimsieve.session import shuffle_partitions

_SHINGLE_BYTES = 8
# Replicating a shard to fill idle tasks only pays off while each replica gets enough queries.
_MAX_INDEXED_TO_QUERY_RATIO = 4


class JaccardJoin:
    """Links documents for which 100 * intersection >= ``percent`` * union of their shingle sets.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. A shingle is ``width`` consecutive
    words, or all of them if there are fewer. A null or blank text has an empty set and no links.
    Texts are not truncated and candidates are not capped, so results are exact up to 64-bit hash
    collisions. Ids may be null or duplicated, columns other than ``doc_id`` and ``text`` are
    ignored, and empty input gives empty results.

    Each task holds about ``shard_shingles`` indexed shingles and at most as many query shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        shard_shingles: int = 2**18,
    ):
        options = {"width": width, "percent": percent, "shard_shingles": shard_shingles}
        for name, value in options.items():
            require_number(name, value, whole=True, positive=True)
        if percent > 100:
            raise ValueError(f"percent must be at most 100, not {percent}")
        self._percent = percent
        self._shard_shingles = shard_shingles
        texts = docs.select(doc_key(), "text")
        self._rows = stage_as_table(with_set_keys(texts, width)).frame
        self._sets = stage_as_table(
            self._rows.groupBy("set_key", "n_shingles").agg(
                F.expr(
                    "min(struct(isnull(doc_key.doc_id) AS no_id, doc_key)) AS first"
                ),
                F.expr("count(*) AS n_rows"),
            )
        ).where("n_shingles > 0")
        # Assign node ids by descending fraction of shared shingles, so originals precede edits.
        candidate_sets = stage(
            filter_candidate_sets(self._sets.frame, texts, width, percent)
        )
        order = [F.desc("shared_share"), "set_key"]
        self._nodes = stage(rank_rows(candidate_sets, order, name="node"))
        node_keys = self._nodes.select("first.doc_key", "node", "n_shingles")
        node_texts = lookup_join(texts, node_keys, "doc_key", frequency=self._rows)
        shingled = with_shingles(node_texts.select("node", "n_shingles", "text"), width)
        self._shingled = self._rarest_first(
            stage_as_table(shingled.dropDuplicates(["node"])).frame
        )
        self._n_shards = self._shingled.size // (_SHINGLE_BYTES * shard_shingles) + 1

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``doc_key`` per row.

        ``component_id`` is the smallest id in the connected component, and is null only if all its
        ids are. ``kept`` flags the document with that id; if the id has several texts, only one of
        them is flagged.

        A first pass searches each node only in the shards that index its most likely originals,
        which connects a near-duplicate cluster with one or two queries per node. The full search
        then skips pairs that are already connected, avoiding all-pairs comparison within a cluster.
        """
        leader_edges = stage(self._search(*self._routes_to_leaders()))
        indexed = self._shards(connected_components(leader_edges))
        remaining_edges = stage(self._search(indexed, self._routes(indexed)))
        labels = connected_components(leader_edges.union(remaining_edges))

        labelled = materialize(lookup_join(self._nodes.frame, labels, "node"))
        canonical_docs = labelled.groupBy("component").agg(
            F.expr("min(first) AS head"), F.expr("count(*) AS n_sets")
        )
        with_canonical = lookup_join(
            labelled, canonical_docs, "component", frequency="n_sets"
        )
        duplicate_sets = (
            self._sets.frame.join(
                with_canonical.select("set_key", "head"), "set_key", "left"
            )
            .where("n_rows > 1 OR head IS NOT NULL")
            .selectExpr("set_key", "coalesce(head, first).doc_key AS head")
        )
        # The empty set is not in the lookup table, so key frequencies must come from the rows.
        return lookup_join(self._rows, duplicate_sets, "set_key", "left").selectExpr(
            "doc_key.doc_id",
            "n_shingles",
            "coalesce(head, doc_key).doc_id AS component_id",
            "coalesce(head, doc_key) = doc_key AS kept",
            "doc_key",
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the smallest id with the same set."""
        sets = self._sets.select("set_key", "first.doc_key AS first")
        return lookup_join(self._rows, sets, "set_key", "left").selectExpr(
            "doc_key.doc_id", "coalesce(first, doc_key).doc_id AS set_id"
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``set_a``, ``set_b`` and ``similarity``.

        The ids are the set ids from ``members``. Output is quadratic in the size of a
        near-duplicate cluster.
        """
        indexed = self._shards(None)
        edges = self._search(indexed, self._routes(indexed))
        for side in ("src", "dst"):
            endpoints = self._nodes.select(
                f"node AS {side}",
                f"first.doc_key.doc_id AS {side}_id",
                f"n_shingles AS {side}_size",
            )
            edges = lookup_join(materialize(edges), endpoints, side)
        return edges.selectExpr(
            "if(src_id < dst_id, src_id, dst_id) AS set_a",
            "if(src_id < dst_id, dst_id, src_id) AS set_b",
            "n_common / (src_size + dst_size - n_common) AS similarity",
        )

    def _rarest_first(self, sets: DataFrame) -> Staged:
        """Sort each node's shingles by ascending frequency, dropping those unique to the node."""
        postings = sets.selectExpr("node", "explode(shingles) AS shingle")
        shared_shingles = stage_as_table(
            postings.groupBy("shingle").count().where("count > 1")
        )
        return stage_as_table(
            salted_join(postings, shared_shingles, "shingle", frequency="count")
            .groupBy("node")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, shingle))).shingle AS shingles"
                )
            )
            .join(sets.select("node", "n_shingles"), "node")
            .where(f"100L * size(shingles) >= {self._percent} * n_shingles")
        )

    def _prefixes(self, nodes: DataFrame, *columns: str) -> DataFrame:
        """Explode each node's prefix shingles, with the positional filter bound ``room``.

        ``room`` is the maximum size of a similar set whose first common shingle is this one.
        """
        percent = self._percent
        prefix_length = (
            f"int(size(shingles) - ({percent} * n_shingles + 99) DIV 100 + 1)"
        )
        max_match_size = f"({100 + percent}L * (n_shared - place) - {percent} * n_shingles) DIV {percent}"
        return nodes.selectExpr(
            *columns,
            "n_shingles",
            "size(shingles) AS n_shared",
            f"posexplode(slice(shingles, 1, {prefix_length})) AS (place, shingle)",
        ).selectExpr(*columns, "n_shingles", "shingle", f"{max_match_size} AS room")

    def _routes_to_leaders(self) -> tuple[DataFrame, DataFrame]:
        """Index each prefix shingle's lowest node (its leader); route nodes to at most two each."""
        prefixes = self._prefixes(self._shingled.frame, "node").select(
            "node", "shingle"
        )
        leaders = prefixes.groupBy("shingle").agg(
            F.expr("min(node) AS leader"), F.expr("count(*) AS n_nodes")
        )
        leaders = stage_as_table(leaders.where("n_nodes > 1"))
        assignments = materialize(
            salted_join(prefixes, leaders, "shingle", frequency="n_nodes")
            .where("leader < node")
            .groupBy("node")
            .agg(F.expr("explode(array(min(leader), mode(leader, true))) AS leader"))
            .withColumn("shard", F.expr(f"pmod(xxhash64(leader), {self._n_shards})"))
        )
        return (
            assignments.selectExpr(
                "leader AS node", "leader AS rank", "shard"
            ).distinct(),
            assignments.selectExpr("node", "node AS rank", "shard").distinct(),
        )

    def _shards(self, known_components: Staged | None) -> DataFrame:
        """Assign each node the ``rank`` of its known component, largest first, and a ``shard``.

        Shards are ranges of the cumulative shingle count, so a large component spans many shards.
        """
        nodes = self._shingled.frame.selectExpr("node", "n_shingles", "node AS label")
        if known_components:
            nodes = lookup_join(nodes, known_components, "node", "left")
            nodes = nodes.withColumn("label", F.coalesce("component", "node"))
        sizes = stage(nodes.groupBy("label").agg(F.expr("sum(n_shingles) AS weight")))
        ranked = running_total(
            sizes, F.col("weight"), [F.desc("weight"), "label"], [], "rank"
        )
        shard_expr = f"(rank - 1 - pmod(xxhash64(node), weight)) DIV {self._shard_shingles} AS shard"
        ranked_nodes = lookup_join(
            nodes, sizes.derive(ranked), "label", frequency="weight"
        )
        return materialize(ranked_nodes.selectExpr("node", "rank", shard_expr))

    def _routes(self, indexed: DataFrame) -> DataFrame:
        """Route each node to every shard that may contain a similar node of lower rank."""
        nodes = lookup_join(self._shingled.frame, indexed, "node")
        prefixes = self._prefixes(nodes, "node", "rank", "shard")
        cross_rank_shingles = stage(
            prefixes.groupBy("shingle")
            .agg(F.expr("min(rank) AS lowest"), F.expr("max(rank) AS highest"))
            .where("lowest < highest")
        )
        # Shingles confined to one large cluster match nothing here, but are hot keys and need salt.
        prefixes = materialize(salted_join(prefixes, cross_rank_shingles, "shingle"))
        shard_stats = (
            prefixes.where("rank < highest")
            .groupBy("shingle", "shard")
            .agg(
                F.expr("min(rank) AS min_rank"),
                F.expr("min(n_shingles) AS min_size"),
                F.expr("max(room) AS max_room"),
            )
        )
        return (
            salted_join(
                prefixes.where("rank > lowest").drop("shard"), shard_stats, "shingle"
            )
            .where("min_rank < rank AND min_size <= room AND n_shingles <= max_room")
            .select("node", "rank", "shard")
            .distinct()
        )

    def _search(self, indexed: DataFrame, routes: DataFrame) -> DataFrame:
        """Search the shards, replicating hot ones and splitting their queries across replicas."""
        percent = self._percent
        routes = materialize(routes)
        n_tasks = shuffle_partitions(routes.sparkSession)
        n_splits = min(
            max(self._n_shards, n_tasks), _MAX_INDEXED_TO_QUERY_RATIO * self._n_shards
        )
        queries_per_replica = self._shingled.rows // n_splits + 1
        replica_counts = routes.groupBy("shard").agg(
            F.expr(f"ceil(count(*) / {queries_per_replica}) AS n_parts")
        )
        replica_counts = stage(replica_counts)
        replica_expr = "pmod(xxhash64(node, shard), n_parts) AS part"
        queries = lookup_join(
            routes, replica_counts, "shard", frequency="n_parts"
        ).selectExpr("node", "rank", "shard", replica_expr, "true AS is_query")
        replicas = lookup_join(indexed, replica_counts, "shard").selectExpr(
            "node", "rank", "shard", "explode(sequence(0, n_parts - 1))", "false"
        )
        return (
            lookup_join(self._shingled.frame, queries.union(replicas), "node")
            .repartition(n_tasks, "shard", "part")
            .groupBy("shard", "part")
            .applyInArrow(lambda rows: search_shard(rows, percent), LINK_SCHEMA)
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return one full row per connected component. ``options`` are passed to ``JaccardJoin``."""
    return select_kept_documents(docs, JaccardJoin(docs, **options).components())
