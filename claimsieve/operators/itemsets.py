"""Exact frequent itemsets and association rules, mined level by level with DataFrame operations.

MLlib's FP-growth builds a frequent item's entire conditional tree in one task, and takes its
support threshold as a double. This module first aggregates identical baskets into counts. Each
level then holds *projections* (Pei et al., 2001): a frequent ``prefix``, the basket suffix after it
(``rest``), and the number of matching baskets. Suffixes are pruned to the items that are frequent
together with the prefix, which avoids enumerating subsets that cannot be frequent, and identical
projections are aggregated again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join
from claimsieve.operators.staging import LoopState, Staged, stage, stage_and_observe

# These two constants only select candidates for bitmask encoding. They do not affect the result.
_MAX_BITS = 1024
_LARGE_MEAN_BASKET = 16
_WORD_BITS = 64


@dataclass(frozen=True)
class FrequentItemsets:
    """Frequent itemsets as sorted ``items`` and their support count ``n``, out of ``n_baskets``."""

    counts: Staged
    n_baskets: int

    def rules(self) -> DataFrame:
        """Return one association rule per item of each itemset with at least two items.

        The item is the consequent (``added``) and the others form the antecedent (``given``).
        ``n`` is the itemset's support count, ``confidence`` is ``n`` divided by the antecedent's
        support count, and ``lift`` is the confidence divided by the consequent's relative support.
        """
        rules = (
            self.counts.frame.where("size(items) > 1")
            .selectExpr("items", "n", "explode(items) AS added")
            .selectExpr("array_remove(items, added) AS given", "added", "n")
        )
        given_counts = self.counts.select("items AS given", "n AS n_given")
        added_counts = self.counts.where("size(items) = 1").select(
            "items[0] AS added", "n AS n_added"
        )
        return lookup_join(
            lookup_join(rules, given_counts, "given"), added_counts, "added"
        ).selectExpr(
            "given",
            "added",
            "n",
            "n / n_given AS confidence",
            f"n / n_given / (n_added / {self.n_baskets}) AS lift",
        )


def frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: Fraction | float,
) -> FrequentItemsets:
    """Find all itemsets, of any size, whose relative support is at least ``min_support``.

    Rows are grouped into baskets by ``basket_cols``. An item counts once per basket, and rows with
    a null key or item are ignored. The threshold is exact: 0.07 of 100 baskets is 7.
    """
    support = Fraction(str(min_support))
    if not 0 < support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    keys = [F.col(name).alias(f"_key{i}") for i, name in enumerate(basket_cols)]
    df = df.select(*keys, F.col(item_col).alias("item")).dropna()
    baskets, n_baskets = _count_baskets(df, df.columns[:-1], support)
    min_count = math.ceil(support * n_baskets)
    loop, levels = LoopState(), []
    projections = loop.advance(
        baskets.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "n")
    )
    while projections.rows or not levels:
        extensions = stage(_frequent_extensions(projections.frame, min_count))
        levels.append(extensions.select("array_append(prefix, item) AS items", "n"))
        projections = loop.advance(_project(projections.frame, extensions))
    return FrequentItemsets(reduce(Staged.union, levels), n_baskets)


def _count_baskets(
    df: DataFrame, keys: Sequence[str], min_support: Fraction
) -> tuple[DataFrame, int]:
    """Return the basket count ``n`` per sorted item array ``rest``, and the total basket count.

    An item's row count bounds its support count, so items with too few rows can be pruned. The
    threshold is only known once the baskets are counted, so that pass also encodes likely frequent
    items as bitmasks. Baskets are aggregated again only if another item meets the threshold.
    """
    item_counts, [n_rows] = stage_and_observe(
        df.groupBy("item").count(), ["coalesce(sum(count), 0)"]
    )
    candidates = item_counts.frame.where(
        f"count >= {math.ceil(min_support * n_rows / _LARGE_MEAN_BASKET)}"
    )
    item_bits = stage(
        candidates.orderBy(F.desc("count"), "item")
        .limit(_MAX_BITS)
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("posexplode(items) AS (bit, item)")
    )
    masks, [n_baskets] = stage_and_observe(
        _count_bitmasks(df, keys, item_bits), ["coalesce(sum(n), 0)"]
    )
    frequent_items = stage(
        item_counts.frame.where(f"count >= {math.ceil(min_support * n_baskets)}")
    )
    # Both tables hold the top items by row count, so the larger is a superset of the smaller.
    if frequent_items.rows <= item_bits.rows:
        baskets = _decode_bitmasks(masks.frame, item_bits)
    else:
        # With rare items pruned, basket size is bounded by the mean size divided by min_support.
        baskets = (
            lookup_join(df, frequent_items, "item", "left_semi", "count")
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_set(item)) AS rest"), F.expr("1L AS n"))
        )
    return baskets.groupBy("rest").agg(F.expr("sum(n) AS n")), n_baskets


def _count_bitmasks(df: DataFrame, keys: Sequence[str], item_bits: Staged) -> DataFrame:
    """Return the basket count ``n`` per ``mask``, an array of words with one bit set per item.

    Unlike sets, fixed-width words can be aggregated in generated code without a sort.
    """
    word_exprs = (
        f"bit_or(if(bit DIV {_WORD_BITS} = {i}, shiftleft(1L, bit % {_WORD_BITS}), 0L))"
        for i in range(max(1, math.ceil(item_bits.rows / _WORD_BITS)))
    )
    return (
        lookup_join(df, item_bits, "item", "left")
        .groupBy(*keys)
        .agg(F.expr(f"array({', '.join(word_exprs)}) AS mask"))
        .groupBy("mask")
        .agg(F.expr("count(*) AS n"))
    )


def _decode_bitmasks(masks: DataFrame, item_bits: Staged) -> DataFrame:
    items = item_bits.frame.selectExpr("sort_array(collect_list(item))").scalar()
    is_set = f"bit_get(mask[int(bit DIV {_WORD_BITS})], bit % {_WORD_BITS}) = 1"
    return masks.withColumn("items", items).selectExpr(
        f"filter(items, (item, bit) -> {is_set}) AS rest", "n"
    )


def _frequent_extensions(projections: DataFrame, min_count: int) -> DataFrame:
    return (
        projections.selectExpr("prefix", "explode(rest) AS item", "n")
        .groupBy("prefix", "item")
        .agg(F.expr("sum(n) AS n"))
        .where(f"n >= {min_count}")
    )


def _project(projections: DataFrame, extensions: Staged) -> DataFrame:
    """Build the next level's projections by extending each prefix with one frequent item."""
    allowed_items = extensions.frame.groupBy("prefix").agg(
        F.expr("collect_list(item) AS allowed")
    )
    return (
        lookup_join(projections, extensions.derive(allowed_items), "prefix")
        .selectExpr("prefix", "array_intersect(rest, allowed) AS rest", "n")
        .selectExpr("*", "posexplode(rest) AS (place, item)")
        .where("place + 1 < size(rest)")
        .groupBy(
            F.expr("array_append(prefix, item) AS prefix"),
            F.expr("slice(rest, place + 2, size(rest)) AS rest"),
        )
        .agg(F.expr("sum(n) AS n"))
    )
