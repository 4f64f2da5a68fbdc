"""Merkle manifest for a dataset: a root hash over all rows, and an inclusion proof for each row.

The rows of each group (e.g. a language) are the leaves of one tree, and the *subroots* of those
trees are the leaves of a top-level tree, the *crown*. All trees are built together, level by level.
Each level is self-joined on computed sibling indices, and the first node of each sibling group
emits the parent. Join keys are node positions, so uneven group sizes do not cause skew.

Digests are SHA-256, and a parent hashes the concatenated lowercase hex digests of its children. The
last sibling group may be incomplete; even a single node gets a parent, unless it is the root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm.documents import doc_id
from claimsieve.operators.joins import lookup_join, quoted
from claimsieve.operators.ordering import rank_rows
from claimsieve.operators.staging import Staged, materialize, stage, stage_and_observe
from claimsieve.options import require_number, require_texts
from claimsieve.session import max_task_rows
from claimsieve.sources import store

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# `index` is a node's position among the `width` nodes at its level of the tree. `before` and
# `after` hold the digests of its left and right siblings. Only leaves have a `doc_id`.
_LEVEL_SCHEMA = """tree bigint, index bigint, width bigint, digest binary, doc_id bigint,
    before binary, after binary"""
_PROOF_STEP_SQL = "struct(before, after)"
_BYTES_PER_DIGEST = 48


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or ``-`` if it is null."""
    values = (F.col(quoted(name)).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.unhex(
        F.sha2(
            F.concat(*(F.coalesce(part, F.lit("-")) for part in length_prefixed)), 256
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a hex leaf digest and its proof. No manifest is required."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    by: str = "lang",
    arity: int = 2,
) -> MerkleManifest:
    """Publish a manifest of the rows' ``fields`` under ``path``, with branching factor ``arity``.

    Leaves are sorted by ``doc_id`` within each ``by`` group, and subroots by group (nulls first,
    strings in byte order). Every row becomes a leaf, including duplicates, and ties on id are
    broken by digest, so the result is independent of row order. Other columns are ignored, and an
    empty table has no root. Text of any length is hashed map-side; only digests are shuffled.
    """
    require_texts("fields", fields)
    require_number("arity", arity, whole=True)
    if arity < 2:
        raise ValueError(f"arity must be at least 2, not {arity}")
    spark = docs.sparkSession
    leaves = stage(
        docs.select(
            F.struct(F.col(quoted(by)).alias("name")).alias("group"),
            doc_id(),
            leaf_digest(fields).alias("digest"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    groups, [max_width] = stage_and_observe(
        leaves.frame.groupBy("group").agg(F.expr("count(*) AS width")),
        ["coalesce(max(width), 0)"],
    )
    groups = stage(
        rank_rows(groups, ["group"]).selectExpr("group", "width", "rank - 1 AS tree")
    )
    ranked_leaves = rank_rows(leaves, ["doc_id", "digest", "row_no"], ["group"])
    indexed_leaves = lookup_join(
        ranked_leaves, groups, "group", frequency="width"
    ).selectExpr("tree", "rank - 1 AS index", "width", "digest", "doc_id")
    with store.new_version(spark, path) as folder:
        subroots = _MerkleForest(
            spark, f"{folder}/trees", arity, leaves.rows, max_width
        ).grow(indexed_leaves)
        group_subroots = groups.frame.join(subroots, "tree").selectExpr(
            "group.name", "tree", "width AS n_leaves", "digest AS subroot"
        )
        group_subroots.write.parquet(f"{folder}/subroots")
        top_tree_leaves = spark.read.parquet(f"{folder}/subroots").selectExpr(
            "0L AS tree",
            "tree AS index",
            f"{groups.rows}L AS width",
            "subroot AS digest",
        )
        root = _MerkleForest(
            spark, f"{folder}/crown", arity, groups.rows, groups.rows
        ).grow(top_tree_leaves)
        layout = {
            "arity": arity,
            "n_leaves": leaves.rows,
            "n_trees": groups.rows,
            "widest": max_width,
        }
        root.select(
            _as_hex(F.max("digest")).alias("root"),
            F.lit(list(fields)).alias("fields"),
            *(F.lit(value).alias(name) for name, value in layout.items()),
        ).write.parquet(f"{folder}/layout")
    return MerkleManifest(spark, path)


class MerkleManifest:
    """The latest manifest published under a path. ``root`` is its root hash as a hex string."""

    def __init__(self, spark: SparkSession, path: str):
        folder = store.get_latest_version_path(spark, path)
        if folder is None:
            raise FileNotFoundError(f"No manifest has been published under {path}")
        self.root, self._fields, arity, n_leaves, n_trees, max_width = (
            spark.read.parquet(f"{folder}/layout").first()
        )
        self._subroots = spark.read.parquet(f"{folder}/subroots")
        self._trees = _MerkleForest(
            spark, f"{folder}/trees", arity, n_leaves, max_width
        )
        self._crown = _MerkleForest(spark, f"{folder}/crown", arity, n_trees, n_trees)

    def subroots(self) -> DataFrame:
        """Return each group's ``name``, ``n_leaves`` and ``subroot``, for comparing datasets."""
        return self._subroots.select(
            "name", "n_leaves", _as_hex("subroot").alias("subroot")
        )

    def proofs(self, requested_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every leaf.

        A proof has one step per level, from the leaf up, with the ``before`` and ``after`` sibling
        digests. For a spot check, pass ``requested_ids`` with the ``doc_id`` values to prove (null
        included); only their ancestors are looked up. Duplicate and unknown ids add no rows.
        """
        leaves = self._trees.level(0)
        key = F.struct(doc_id()).alias("key")
        if requested_ids is None:
            return self._with_proofs(leaves)
        keys = requested_ids.select(key).distinct()
        selected_leaves = stage(
            lookup_join(leaves.select("*", key), keys, "key", "left_semi").drop("key")
        )
        return self._through_crown(
            self._trees.climb(selected_leaves), selected_leaves.frame
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``proofs`` columns, recomputed ``folded_root`` and ``verified`` flag.

        The row's current values are hashed and combined with the stored sibling digests, so any
        change to a hashed field yields a different root. If several leaves share its id (null
        included), the row uses the first with a matching digest, falling back to the first leaf. A
        row with an unknown id has no proof and fails verification.
        """
        key = F.struct(doc_id()).alias("key")
        first_leaf_sql = "min(struct(tree, index, digest, step))"
        # A unique row id distinguishes duplicate rows so the joins can spread them over partitions.
        row_no = F.monotonically_increasing_id().alias("row_no")
        hashed_rows = materialize(
            docs.select(key, leaf_digest(self._fields).alias("claimed"), row_no)
        )
        leaves = self._trees.level(0).select(
            "*", key, F.expr(f"{_PROOF_STEP_SQL} AS step")
        )
        first_leaves = stage(
            leaves.groupBy("key").agg(
                F.expr(f"{first_leaf_sql} AS first"), F.expr("count(*) AS n_leaves")
            )
        )
        duplicate_keys = first_leaves.where("n_leaves > 1").frame.select(
            "key", "n_leaves"
        )
        leaves_by_digest = (
            lookup_join(leaves, duplicate_keys, "key", "left_semi", "n_leaves")
            .groupBy("key", F.col("digest").alias("claimed"))
            .agg(F.expr(f"{first_leaf_sql} AS equal"))
        )
        matched = lookup_join(hashed_rows, first_leaves, "key", "left")
        matched = materialize(
            lookup_join(
                matched, leaves_by_digest, ["key", "claimed"], "left", hashed_rows
            )
            .selectExpr(
                "key.doc_id", "claimed", "row_no", "coalesce(equal, first) AS entry"
            )
            .selectExpr("doc_id", "claimed", "row_no", "entry.*", "entry.step.*")
            .drop("step")
        )
        return (
            self._with_proofs(matched, "claimed")
            .withColumn(
                "folded_root",
                compute_root_from_proof(_as_hex("claimed"), F.col("proof")),
            )
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
            .drop("claimed")
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` of deleted or modified rows, once per missing copy."""
        current_leaves = docs.select(doc_id(), leaf_digest(self._fields))
        missing_leaves = (
            self._trees.level(0).select("doc_id", "digest").exceptAll(current_leaves)
        )
        return missing_leaves.select("doc_id", _as_hex("digest").alias("leaf"))

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        leaf_paths = self._trees.with_paths(leaves, join=lookup_join)
        return self._through_crown(leaf_paths, leaves, *extra_cols)

    def _through_crown(
        self, leaf_paths: DataFrame, leaves: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Extend ``leaf_paths`` (the ``leaves`` with paths to their subroots) into full proofs."""
        subroot_paths = self._crown.with_paths(self._crown.level(0)).selectExpr(
            "index AS tree", "path"
        )
        subroot_paths = self._subroots.join(
            subroot_paths.withColumnRenamed("path", "upper"), "tree"
        ).drop("name")
        proof = F.transform(
            F.concat("path", "upper"),
            lambda step: F.struct(
                *(_as_hex(step[side]).alias(side) for side in ("before", "after"))
            ),
        )
        return lookup_join(leaf_paths, subroot_paths, "tree", "left", leaves).select(
            "doc_id",
            _as_hex("digest").alias("leaf"),
            _as_hex("subroot").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            proof.alias("proof"),
            *extra_cols,
        )


class _MerkleForest:
    """A set of Merkle trees, stored as one table per level.

    ``n_leaves`` is the total leaf count and ``widest`` is the leaf count of the largest tree.
    """

    def __init__(
        self, spark: SparkSession, folder: str, arity: int, n_leaves: int, widest: int
    ):
        self._spark = spark
        self._folder = folder
        self._arity = arity
        self._n_leaves = n_leaves
        self._height = next(height for height in range(64) if arity**height >= widest)

    def level(self, height: int) -> DataFrame:
        """Read the stored nodes at ``height``, where the leaves are at height 0."""
        return self._spark.read.schema(_LEVEL_SCHEMA).parquet(
            f"{self._folder}/level{height}"
        )

    def grow(self, leaves: DataFrame) -> DataFrame:
        """Build and write all levels, and return each ``tree`` with its root ``digest``."""
        nodes, arity = materialize(leaves), self._arity
        for height in range(self._height + 1):
            n_partitions = self._most_nodes(height) // max_task_rows(self._spark) + 1
            joined = self._with_siblings(nodes, height).coalesce(n_partitions)
            joined.write.parquet(f"{self._folder}/level{height}")
            first_children = self.level(height).where(
                f"width > 1 AND index % {arity} = 0"
            )
            nodes = first_children.select(
                "tree",
                F.expr(f"index DIV {arity} AS index"),
                F.expr(f"(width + {arity - 1}) DIV {arity} AS width"),
                F.unhex(F.sha2(_as_hex(F.concat("digest", "after")), 256)).alias(
                    "digest"
                ),
            )
        all_nodes = reduce(DataFrame.union, map(self.level, range(self._height + 1)))
        return all_nodes.where("width = 1").select("tree", "digest")

    def with_paths(
        self,
        nodes: DataFrame,
        height: int = 0,
        join: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Add each node's ``path``: its proof steps up to the root, or empty if it has no parent.

        Paths are propagated top-down, so the joins process each node once instead of each leaf once
        per level. Pass ``join`` to override the first join when a node can appear in many rows.
        """
        if height == self._height:
            return nodes.withColumn(
                "path", F.expr(f"slice(array({_PROOF_STEP_SQL}), 1, 0)")
            )
        parents = self.with_paths(self.level(height + 1), height + 1)
        parents = parents.selectExpr("tree", "index AS parent", "path")
        n_digests = 1 + (self._height - height - 1) * self._arity
        joined = (join or _unsalted_lookup_join)(
            nodes.withColumn("parent", F.expr(f"index DIV {self._arity}")),
            self._bounded(parents, height + 1, n_digests),
            ["tree", "parent"],
            "left",
        )
        return joined.withColumn(
            "path", F.expr(f"coalesce(concat(array({_PROOF_STEP_SQL}), path), array())")
        )

    def climb(self, leaves: Staged) -> DataFrame:
        """Add ``path`` to a subset of leaves, looking up all ancestors at once by computed index."""
        spans = F.lit([self._arity**height for height in range(self._height + 1)])
        leaf_ancestors = leaves.frame.select(
            "tree",
            "index",
            "doc_id",
            "digest",
            F.posexplode(spans).alias("height", "span"),
        ).withColumn("ancestor", F.expr("index DIV span"))
        join_keys = ["tree", "height", "ancestor"]
        levels = (
            self.level(height).withColumn("height", F.lit(height))
            for height in range(self._height + 1)
        )
        steps = reduce(DataFrame.union, levels).where("width > 1")
        steps = steps.selectExpr(
            "tree", "height", "index AS ancestor", f"{_PROOF_STEP_SQL} AS step"
        )
        ancestor_counts = leaves.derive(
            leaf_ancestors.groupBy(*join_keys).count(), self._height + 1
        )
        ancestor_steps = lookup_join(
            steps, ancestor_counts, join_keys, frequency="count"
        )
        sorted_steps_sql = "sort_array(collect_list(struct(height, step))).step"
        return (
            lookup_join(leaf_ancestors, ancestor_steps, join_keys, "left")
            .groupBy("tree", "index", "doc_id", "digest")
            .agg(F.expr(f"array_compact({sorted_steps_sql}) AS path"))
        )

    def _with_siblings(self, nodes: DataFrame, height: int) -> DataFrame:
        """Self-join a level to add each node's ``before`` and ``after`` sibling digests."""
        arity = self._arity
        siblings = nodes.selectExpr("tree", "index AS sibling", "digest AS other")
        sibling_index_sql = f"index - index % {arity} + (index + shift) % {arity}"
        explode_siblings_sql = f"explode(transform(sequence(1, {arity - 1}), shift -> {sibling_index_sql}))"
        sibling_pairs = nodes.withColumn(
            "sibling", F.expr("index ^ 1" if arity == 2 else explode_siblings_sql)
        )
        joined = _unsalted_lookup_join(
            sibling_pairs,
            self._bounded(siblings, height, 1),
            ["tree", "sibling"],
            "left",
        )
        side_conditions = {
            "before": "sibling < index",
            "after": "sibling > index AND sibling < width",
        }
        joined = joined.withColumns(
            {
                side: F.expr(f"if({condition}, other, X'')")
                for side, condition in side_conditions.items()
            }
        )
        if arity == 2:
            return joined.select(*nodes.columns, *side_conditions)
        concat_template = "aggregate(sort_array(collect_list(struct(sibling, {0}))).{0}, X'', {1}) AS {0}"
        return joined.groupBy(*nodes.columns).agg(
            *(
                F.expr(concat_template.format(side, "(a, b) -> concat(a, b)"))
                for side in side_conditions
            )
        )

    def _most_nodes(self, height: int) -> int:
        """Return an upper bound on a level's node count, allowing for each tree's partial node."""
        return self._n_leaves // self._arity ** max(height - 1, 0)

    def _bounded(self, level: DataFrame, height: int, digests_per_node: int) -> Staged:
        """Wrap a level in ``Staged``, with row and byte bounds derived from its height."""
        max_rows = self._most_nodes(height)
        return Staged(level, max_rows, max_rows * digests_per_node * _BYTES_PER_DIGEST)


def _unsalted_lookup_join(
    nodes: DataFrame, level: Staged, on: list[str], how: str
) -> DataFrame:
    """Join like ``lookup_join`` but without salting, for keys that are known not to be skewed."""
    return nodes.join(
        F.broadcast(level.frame) if level.fits_broadcast else level.frame, on, how
    )


def _as_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))
